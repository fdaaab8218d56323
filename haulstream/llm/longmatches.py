"""Exact removal of long repeated byte strings with a logarithmic family of suffix arrays.

Only matches of at least the window's length count, so a suffix is ordered by the fingerprint of its
first window, a total order that all arrays share. A new batch gets its array, is scanned in order
against the existing levels for equal windows, and joins them; levels of like size merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm.prints import BYTE_VALUES, Prints, text_blocks
from haulstream.llm.repeats import Items, asked_runs, found_batch, remove_repeats, stretches, whole_shards, word_items
from haulstream.llm.tables import read_corpus

#: A long match, in bytes, and a passage, in words, with the size of their anchors.
WINDOW, _GRAM = 400, 200
PASSAGE, _PASSAGE_GRAM = 35, 16
#: Texts whose windows of one anchor share a shard; more are spread by the windows' own fingerprints.
_TEXTS_TOGETHER = 500
_PIECES = "shard long, id binary, settled boolean, start int, windows binary, places binary"


class SuffixLevels:
    """Suffix arrays of rising size; each entry knows whether its window was met more than once."""

    def __init__(self) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, windows: np.ndarray) -> None:
        """Give a batch of suffixes, by the fingerprints of their windows, its own array and merge equals."""
        if not len(windows):
            return
        array, counts = np.unique(windows, return_counts=True)
        again = counts > 1
        for level, known in self._levels:
            at = np.minimum(np.searchsorted(level, array), len(level) - 1)
            equal = level[at] == array
            again |= equal
            known[at[equal]] = True
        self._levels.append((array, again))
        while len(self._levels) > 1 and len(self._levels[-2][0]) < 2 * len(self._levels[-1][0]):
            (a, a_again), (b, b_again) = self._levels.pop(), self._levels.pop()
            merged = np.concatenate((a, b))
            order = np.argsort(merged, kind="stable")
            merged, known = merged[order], np.concatenate((a_again, b_again))[order]
            new = np.ones(len(merged), bool)
            new[1:] = merged[1:] != merged[:-1]
            self._levels.append((merged[new], np.logical_or.reduceat(known, np.flatnonzero(new))))

    def repeated(self, windows: np.ndarray) -> np.ndarray:
        """Which windows start at more than one place of all batches."""
        found = np.zeros(len(windows), bool)
        for level, again in self._levels:
            at = np.minimum(np.searchsorted(level, windows), len(level) - 1)
            found |= (level[at] == windows) & again[at]
        return found


def _bytes(column: pa.Array) -> Iterator[tuple]:
    for first, data, rows in text_blocks(column):
        places = np.arange(len(data) + 1)
        yield first, BYTE_VALUES[data], rows, places[:-1], places[1:], data


def _pieces(items: Items, window: int):
    """The fingerprints of each run's windows; ``places`` only where they don't follow each other from ``start``."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, of, prints = [], None, None
            for text_id, values, first, run in asked_runs(batch, items):
                if values is not of:
                    of, prints = values, Prints(values)
                places = np.arange(run["start"], run["end"])
                windows = prints.of(places + first, places + first + window)
                shares = -(-run["texts"] // _TEXTS_TOGETHER)
                share = windows % np.uint64(shares)
                for k in np.unique(share) if shares > 1 else (0,):
                    mine = share == k
                    rows.append((run["anchor"] ^ int(k), text_id, run["settled"], run["start"], windows[mine].tobytes(),
                                 places[mine].astype(np.int32).tobytes() if shares > 1 else None))
                if len(rows) >= 4096:
                    yield _piece_batch(rows)
                    rows = []
            yield _piece_batch(rows)

    return pieces


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.int64(), pa.binary(), pa.bool_(), pa.int32(), pa.binary(), pa.binary()
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                      ["shard", "id", "settled", "start", "windows", "places"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for some in whole_shards(batches):
        levels = SuffixLevels()
        for batch in some:
            levels.add(np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.uint64))
        for batch in some:
            yield _matches(levels, batch.filter(pc.invert(batch.column("settled"))))


def _matches(levels: SuffixLevels, batch: pa.RecordBatch) -> pa.RecordBatch:
    bounds = np.concatenate(([0], np.cumsum(pc.binary_length(batch.column("windows")).to_numpy() // 8)))
    found = levels.repeated(np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.uint64))
    rows = []
    for row in np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(found)))[bounds])):
        mine, places = np.flatnonzero(found[bounds[row]: bounds[row + 1]]), batch.column("places")[row].as_py()
        places = mine + batch.column("start")[row].as_py() if places is None else np.frombuffer(places, np.int32)[mine]
        rows.append((batch.column("id")[row].as_py(), *stretches(places)))
    return found_batch(rows)


def remove_long_matches(docs: DataFrame) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) in a 400-byte string that also starts anywhere else.

    Texts are UTF-8 bytes and null text is empty. Overlaps count, matches within one text too, and
    strings are judged on the texts as given. Repeated rows are copies of each other, so 400 bytes or
    more of them go. Shorter texts stay as they are. See ``remove_repeats`` for the columns.
    """
    return remove_repeats(docs, _bytes, WINDOW, _GRAM, _pieces(_bytes, WINDOW), _PIECES, _index, b"")


def without_long_matches(docs: DataFrame) -> DataFrame:
    """``docs`` with long matches cut from ``text`` and ``n_chars`` to match; characters cut in two go whole."""
    return _with_cut_texts(docs, remove_long_matches(docs))


def without_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without passages of 35 words or more that also start anywhere else, and ``n_chars`` to match.

    Words stand between white space and count as written, and passages are judged on the texts as given. What
    stands between the words that stay, line breaks too, is kept. See ``remove_long_matches`` for odd rows.
    """
    return _with_cut_texts(docs, remove_repeats(
        docs, word_items, PASSAGE, _PASSAGE_GRAM, _pieces(word_items, PASSAGE), _PIECES, _index, None))


def _with_cut_texts(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs``, whatever its columns are called, with what ``remove_repeats`` left of each text."""
    cut = removed.where("removed > 0").groupBy("digest").agg(F.coalesce(F.first("kept", ignorenulls=True), F.lit("")).alias("left"))
    row = F.col("row").withField("text", F.col("left"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("left").cast(docs.schema["n_chars"].dataType))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.sha2("text", 256).alias("digest")).join(cut, "digest", "left")
    return keyed.select(F.when(F.col("left").isNull(), F.col("row")).otherwise(row).alias("row")).select("row.*")


def document_long_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once strings of 400 bytes found elsewhere are gone."""
    return remove_long_matches(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", F.col("size").alias("n_bytes"), F.col("removed").alias("n_removed"), F.col("spans").alias("n_spans"),
        "kept_sha256")
