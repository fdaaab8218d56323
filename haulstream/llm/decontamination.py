"""Benchmark passages in training documents, found by spaced seeds.

A seed is a hash of the words at the fixed positions of a mask; the words between may differ. Documents
and benchmark items that share a seed are laid over each other there, and the best-matching stretch
around the hit, substituted words included, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm.prints import mix, text_blocks, word_prints
from haulstream.llm.tables import kept, read_corpus, text_parts

#: 1 marks a compared word. However the substitutions lie, a stretch that ``_best_overlap`` returns with ten
#: equal words or more has a place where all compared words of some mask are equal.
MASKS = ("11101101", "1111000101", "1110101001", "1111101", "1110111")
_FILTER_BITS = 22
#: Pairs of words compared at once.
_CELLS = 1 << 18
#: Benchmark text sent to the documents at once, in bytes; its seeds take about fifteen times as much.
_BYTES_AT_ONCE = 4 << 20


@dataclass(frozen=True)
class BenchmarkSeeds:
    """The words of benchmark items, one after the other, and their seeds in order with the seeds' places."""

    items: list
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    listed: np.ndarray


def _seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each mask, the words it spans and the seed at every place."""
    for number, mask in enumerate(MASKS):
        count = max(0, len(words) - len(mask) + 1)
        total = np.full(count, np.uint64(number + 1))
        for at, compared in enumerate(mask):
            if compared == "1":
                total += words[at: at + count] * np.uint64(2 * pow(0x9E3779B97F4A7C15, at + 1, 2**62) + 1)
        yield len(mask), mix(total)


def seed_benchmark(items: list[tuple]) -> BenchmarkSeeds:
    """Index (item_id, text) pairs; items of fewer than ten words are too short to prove a leak."""
    texts = pa.array([text for _, text in items], pa.string())
    words, bounds = [np.empty(0, np.uint64)], [0]
    for _, data, rows in text_blocks(texts):
        prints, _, _, first = word_prints(data, rows)
        words.append(prints)
        bounds += list(first[1:] + bounds[-1])
    words, bounds = np.concatenate(words), np.array(bounds)
    item = np.repeat(np.arange(len(items)), np.diff(bounds))
    found = [(seeds, np.flatnonzero(item[: len(seeds)] == item[span - 1:])) for span, seeds in _seeds(words)]
    seeds = np.concatenate([seeds[whole] for seeds, whole in found])
    places = np.concatenate([whole for _, whole in found])
    order = np.argsort(seeds, kind="stable")
    listed = np.zeros(1 << _FILTER_BITS, bool)
    listed[(seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return BenchmarkSeeds([item_id for item_id, _ in items], words, bounds, seeds[order], places[order], listed)


def _overlaps(column: pa.Array, bench: BenchmarkSeeds, least_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, first word, words, equal words) of the best overlap of each row with each item it shares."""
    for first, data, rows in text_blocks(column):
        words, _, _, bounds = word_prints(data, rows)
        row = np.repeat(np.arange(len(rows) - 1), np.diff(bounds))
        hits = []
        for span, seeds in _seeds(words):
            at = np.flatnonzero(bench.listed[(seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            at = at[row[at] == row[at + span - 1]]
            low, high = (np.searchsorted(bench.seeds, seeds[at], side) for side in ("left", "right"))
            hits.append(np.column_stack((row[at], at, low, high))[high > low])
        hits = np.concatenate(hits)
        hits = hits[np.argsort(hits[:, 0], kind="stable")]
        for some in np.split(hits, np.flatnonzero(np.diff(hits[:, 0])) + 1) if len(hits) else ():
            text = int(some[0, 0])
            mine = words[bounds[text]: bounds[text + 1]]
            for item, shifts in _alignments(some[:, 1] - bounds[text], some[:, 2], some[:, 3], bench, len(mine)):
                found = _best_overlap(mine, bench.words[bench.bounds[item]: bench.bounds[item + 1]], shifts)
                if found[2] >= least_words:
                    yield first + text, item, *found


def _alignments(at: np.ndarray, low: np.ndarray, high: np.ndarray, bench: BenchmarkSeeds, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each item with a seed of the text, and how far to shift it for the two to share one there.

    ``low`` to ``high`` are the seed's places in the benchmark. Where texts repeat themselves, the pairs of equal
    seeds outnumber the possible shifts by far; then all of these are returned without listing the pairs.
    """
    low, one, seed, times = np.unique(low, return_index=True, return_inverse=True, return_counts=True)
    entries = high[one] - low
    ends = np.cumsum(entries)
    of = np.repeat(np.arange(len(low)), entries)
    places = bench.places[np.arange(ends[-1]) + np.repeat(low - ends + entries, entries)]
    items = np.searchsorted(bench.bounds, places, "right") - 1
    by_seed, begins = at[np.argsort(seed, kind="stable")], np.cumsum(times) - times
    order = np.argsort(items, kind="stable")
    for mine in np.split(order, np.flatnonzero(np.diff(items[order])) + 1):
        item = int(items[mine[0]])
        words, pairs = int(bench.bounds[item + 1] - bench.bounds[item]), times[of[mine]]
        if pairs.sum() > size + words:
            yield item, np.arange(1 - words, size)
        else:
            ends = np.cumsum(pairs)
            text_places = by_seed[np.arange(ends[-1]) + np.repeat(begins[of[mine]] - ends + pairs, pairs)]
            yield item, np.unique(text_places - np.repeat(places[mine] - bench.bounds[item], pairs))


def _best_overlap(text: np.ndarray, item: np.ndarray, shifts: np.ndarray) -> tuple[int, int, int]:
    """(first word, words, equal words) of the overlap with most equal words, over all ``shifts`` of the item.

    Of each shift that stretch counts which gains most at +1 for an equal word and -2 for another.
    """
    best, place = (0, 0, 0), np.arange(len(item) + 1, dtype=np.int32)
    step = max(1, _CELLS // len(item))
    for some in (shifts[k: k + step] for k in range(0, len(shifts), step)):
        at = some[:, None] + place[:-1]
        equal = (text[np.clip(at, 0, len(text) - 1)] == item) & (at >= 0) & (at < len(text))
        gained = np.zeros((len(some), len(item) + 1), np.int32)
        np.cumsum(np.where(equal, np.int32(1), np.int32(-2)), axis=1, out=gained[:, 1:])
        lowest = np.minimum.accumulate(gained, axis=1)
        rows, end = np.arange(len(some)), np.argmax(gained - lowest, axis=1)
        start = np.maximum.accumulate(np.where(gained == lowest, place, 0), axis=1)[rows, end]
        alike = (gained[rows, end] - lowest[rows, end] + 2 * (end - start)) // 3
        row = int(np.argmax(alike))
        if alike[row] > best[2]:
            best = int(some[row] + start[row]), int(end[row] - start[row]), int(alike[row])
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 10, bytes_at_once: int = _BYTES_AT_ONCE) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text) of ``least_words`` equal words or more.

    One row per document and item: doc_id, item_id, first_word (from 0), words and equal_words of the
    longest overlap. Up to a third of its words may be substituted. Case and punctuation don't count.
    With ``least_words`` below ten, some of the overlaps of fewer than ten equal words are not found.
    Null and empty texts have no overlaps; repeated rows are reported repeatedly; an empty table on
    either side gives an empty result; other columns are ignored. Whole texts are searched, and memory grows
    with the length of the longest, not with how often it repeats itself. ``bytes_at_once`` of the benchmark
    are looked for in one pass over the documents.
    """
    schema = "doc_id long, item_id long, first_word int, words int, equal_words int"
    found = docs.sparkSession.createDataFrame([], schema)
    for bench in map(seed_benchmark, text_parts(benchmark, bytes_at_once)):
        def search(batches: Iterator[pa.RecordBatch], bench: BenchmarkSeeds = bench) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = np.array(list(_overlaps(batch.column("text"), bench, least_words)), np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(hits[:, 0])), pa.array([bench.items[k] for k in hits[:, 1]], pa.int64()),
                     *(pa.array(hits[:, k].astype(np.int32)) for k in (2, 3, 4))], ["doc_id", "item_id", "first_word", "words", "equal_words"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 10, bytes_at_once: int = _BYTES_AT_ONCE) -> DataFrame:
    """``docs`` without the documents that overlap with a benchmark item (see ``find_leaks``); all their columns stay."""
    for number, bench in enumerate(map(seed_benchmark, text_parts(benchmark, bytes_at_once))):
        def clean(batches: Iterator[pa.RecordBatch], bench: BenchmarkSeeds = bench) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                staying = np.ones(batch.num_rows, bool)
                staying[[row for row, *_ in _overlaps(batch.column("text"), bench, least_words)]] = False
                yield batch.filter(pa.array(staying))

        docs = (kept(docs) if number else docs).mapInArrow(clean, docs.schema)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, word substitutions included."""
    return find_leaks(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
