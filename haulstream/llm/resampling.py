"""Importance resampling towards a target distribution, ranked by a distributed radix sort.

Every run of one or two words falls into a bucket. A document's weight is the mean gain of its buckets: how
much more frequent they are in the target than in the corpus. Gumbel noise on the weights turns the highest
scores into a weighted draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.llm.prints import LOWER, PUNCTUATION, text_blocks, word_bounds
from haulstream.llm.tables import kept, read_corpus

BUCKETS = 10_000
#: What CRC-32 adds for each low byte of its state.
_TABLE = np.array([zlib.crc32(bytes([k ^ 255])) ^ 0xFF000000 for k in range(256)], np.uint32)
_LONG = 64
#: Bits of a key that one pass sorts by, and rows whose places one task works out.
_DIGIT, _BLOCK = 16, 1 << 20


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each data[start:end] put behind text whose own CRC-32 is ``before``."""
    state, sizes = ~before, ends - starts
    rows = np.arange(len(starts))
    for k in range(min(_LONG, int(sizes.max(initial=0)))):
        rows = rows[sizes[rows] > k]
        now = state[rows]
        state[rows] = _TABLE[(now ^ data[starts[rows] + k]) & np.uint32(255)] ^ (now >> np.uint32(8))
    state = ~state
    for row in np.flatnonzero(sizes > _LONG):
        state[row] = zlib.crc32(data[starts[row] + _LONG: ends[row]], int(state[row]))
    return state


def _features(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: buckets of all their words, of all pairs of neighbours, and each row's first word and the total."""
    for _, data, rows in text_blocks(column):
        data = LOWER[data]
        starts, ends, words = word_bounds(data, rows, PUNCTUATION)
        one = _checksums(data, starts, ends, np.zeros(len(starts), np.uint32))
        now = ~one[:-1]
        space = ~(_TABLE[(now ^ np.uint32(32)) & np.uint32(255)] ^ (now >> np.uint32(8)))
        two = _checksums(data, starts[1:], ends[1:], space)
        yield (one % np.uint32(buckets)).astype(np.int64), (two % np.uint32(buckets)).astype(np.int64), words


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many features of ``texts`` (text) fall into each bucket; the buckets are all that reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for one, two, words in _features(batch.column("text"), buckets):
                within = np.ones(len(two), bool)
                ends = words[1:-1]
                within[ends[(ends > 0) & (ends <= len(two))] - 1] = False  # the last word of a row has no neighbour
                total += np.bincount(one, minlength=buckets) + np.bincount(two[within], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "features"])

    counts = [0] * buckets
    for row in texts.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    all_corpus, all_target = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus, target, strict=True)], np.int64)


def _scores(gains: np.ndarray, seed: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums = [], []
            for one, two, words in _features(batch.column("text"), len(gains)):
                single, double = (np.concatenate(([0], np.cumsum(gains[some]))) for some in (one, two))
                last = np.maximum(words[1:] - 1, words[:-1])
                sizes.append(np.diff(words))
                sums.append(single[words[1:]] - single[words[:-1]] + double[np.minimum(last, len(two))] - double[np.minimum(words[:-1], len(two))])
            sizes = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
            features = sizes + np.maximum(sizes - 1, 0)
            weights = np.where(features > 0, (np.concatenate(sums) if sums else sizes) // np.maximum(features, 1), 0)
            noise = np.empty(batch.num_rows, np.int64)
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                draw = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
                noise[row] = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (sizes, features, weights, weights + noise))],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    return score


def _digits(rows: DataFrame, key: Column) -> list[Column]:
    """``key`` (long) cut into digits, lowest first; only as many as differ between rows."""
    least, most = rows.agg(F.min(key), F.max(key)).first()
    if least is None:
        return []
    if most - least < 1 << 63:
        ordered = key - F.lit(least)
    else:  # the difference is no long: read as unsigned numbers, with negative keys before the others
        ordered = key.bitwiseXOR(F.lit(-(1 << 63)))
    return [F.shiftrightunsigned(ordered, at).bitwiseAND(F.lit((1 << _DIGIT) - 1))
            for at in range(0, (most - least).bit_length(), _DIGIT)]


def radix_ranked(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """``rows`` with ``place``, from 0, in ascending order of ``keys`` (not null, long), the first of them leading.

    A least-significant-digit radix sort. Each pass counts the digits in every block of neighbouring places;
    running sums over these counts tell where the rows of a digit and block go, and within them rows keep
    their order. No task gets more than a block or a digit's counts, whatever the keys. Equal rows get
    different places.
    """
    count = rows.count()
    blocks = max(256, -(-count // _BLOCK))
    order = F.xxhash64(*rows.columns)  # before the first pass any order will do
    block = F.pmod(order, F.lit(blocks))
    for digit in [digit for key in reversed(keys) for digit in _digits(rows, key)] or [F.lit(0)]:
        cut = rows.withColumns({"_digit": digit, "_block": block})
        counts = cut.groupBy("_digit", "_block").agg(F.count("*").alias("_rows"))
        digits = counts.groupBy("_digit").agg(F.sum("_rows").alias("_all"))  # 65,536 at most
        begins = F.broadcast(digits.select("_digit", F.expr("sum(_all) OVER (ORDER BY _digit) - _all").alias("_begin")))
        first = F.col("_begin") + F.expr("sum(_rows) OVER (PARTITION BY _digit ORDER BY _block) - _rows")
        counts = counts.join(begins, "_digit").select("_digit", "_block", first.alias("_first"))
        within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy(order))
        placed = cut.withColumn("_within", within).join(counts, ["_digit", "_block"])
        rows = kept(placed.withColumn("place", F.col("_first") + F.col("_within") - 1).drop("_digit", "_block", "_first", "_within"))
        order, block = F.col("place"), F.floor(F.col("place") * blocks / max(1, count))
    return rows


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
              buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text), those likest to ``target`` (text) most probably.

    One row per row of ``docs``: doc_id, n_features, weight, score and rank, from 1 for the first document
    drawn; null if not drawn. Only texts of ``least_words`` words or more take part. Words are runs of letters
    and digits, ASCII case ignored, of the whole text. Null and empty texts have no features and weight 0.
    Equal scores go by doc_id, null as 0; repeated rows are drawn one by one. The same seed draws the same
    documents. Without a target all buckets are judged by their rarity alone; no documents give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = kept(docs.select("doc_id", "text").mapInArrow(
        _scores(gains, seed), "doc_id long, n_words long, n_features long, weight long, score long"))
    enough = F.col("n_words") >= least_words
    ranked = radix_ranked(scored.where(enough), [-F.col("score"), F.coalesce("doc_id", F.lit(0))])
    drawn = ranked.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")).union(
        scored.where(~enough).select(*columns, F.lit(None).cast("long")))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark."""
    return resampled(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
