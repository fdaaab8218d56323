"""Exact removal of repeated passages of words with a compressed FM-index per shard.

Each shard indexes the candidate pieces of text that name its anchors, then streams the same pieces
through backward search: the matching statistics give every stretch that occurs at least twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm.fmindex import WordIndex, repeated_windows
from haulstream.llm.repeats import asked_runs, found_batch, remove_repeats, stretches, whole_shards, word_items
from haulstream.llm.tables import read_corpus

WINDOW = 35
_GRAM = 16
#: Texts whose windows of one anchor share a shard; runs of more frequent anchors are cut finer.
_TEXTS_TOGETHER = 500
_FINEST = 4
_PIECES = "shard long, id binary, settled boolean, start int, words binary"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text_id, values, first, run in asked_runs(batch, word_items):
            # equal windows are equally far from their anchor, so a finer cut still brings them together
            size = WINDOW if run["texts"] <= _TEXTS_TOGETHER else _FINEST
            at = run["start"]
            while at < run["end"]:
                share = (run["place"] - at) // size
                upto = min(run["end"], run["place"] - share * size + 1)
                words = (values[first + at: first + upto - 1 + WINDOW] >> np.uint64(32)).astype(np.uint32)
                rows.append((run["anchor"] ^ share, text_id, run["settled"], at, words.tobytes()))
                at = upto
        kinds = pa.int64(), pa.binary(), pa.bool_(), pa.int32(), pa.binary()
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                         ["shard", "id", "settled", "start", "words"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for some in whole_shards(batches):
        yield from _search_shards(some)


def _search_shards(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal pieces are indexed once: that they are several settles all their windows."""
    table = pa.Table.from_batches(batches)
    coded = table.column("words").combine_chunks().dictionary_encode()
    of = coded.indices.to_numpy()
    often = np.bincount(of) > 1
    pieces = [np.frombuffer(piece, np.uint32).astype(np.int64) for piece in coded.dictionary.to_pylist()]
    sizes = np.array([len(piece) + 1 for piece in pieces])
    starts = np.cumsum(sizes) - sizes
    text = np.full(sizes.sum(), -1, np.int64)
    for start, piece in zip(starts, pieces, strict=True):
        text[start: start + len(piece)] = piece
    # no window holds a separator, and each is a word of its own
    text[starts + sizes - 1] = (1 << 32) + np.arange(len(pieces))
    found = repeated_windows(WordIndex(text), text, starts, starts + sizes - 1, WINDOW)
    runs = [stretches(np.flatnonzero(np.ones(len(some), bool) if again else some)) for some, again in zip(found, often, strict=True)]
    ids, begins = table.column("id"), table.column("start").to_numpy()
    asked = [k for k in np.flatnonzero(~table.column("settled").to_numpy()) if len(runs[of[k]][0])]
    for at in range(0, len(asked), 4096):
        yield found_batch([(ids[int(k)].as_py(), runs[of[k]][0] + begins[k], runs[of[k]][1] + begins[k]) for k in asked[at: at + 4096]])


def remove_passages(docs: DataFrame) -> DataFrame:
    """Remove each word of ``docs`` (doc_id, text) in a window of 35 words that also starts anywhere else.

    Words stand between white space and count as written; null text has none. Overlaps count, matches
    within one text too, and windows are judged on the texts as given. Repeated rows are copies of each
    other, so 35 words or more of them go. Shorter texts stay. See ``remove_repeats`` for the columns.
    """
    return remove_repeats(docs, word_items, WINDOW, _GRAM, _pieces, _PIECES, _index, b" ")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of 35 words found elsewhere are gone."""
    return remove_passages(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", F.col("size").alias("n_words"), F.col("removed").alias("n_removed"), "kept_sha256")
