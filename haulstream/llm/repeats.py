"""Windows that start at more than one place of a corpus: finding where to look, and cutting them out.

Every window of a text names one anchor, the smallest fingerprint among its grams. Equal windows name
equal anchors, so only windows whose anchor occurs twice need an index, and windows of one anchor meet
in one shard of it. The operators differ in what a text consists of and in the index of a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.llm.prints import Prints, inside_rows, text_blocks, word_prints
from haulstream.llm.tables import kept

#: (first row, values, bounds of the rows within them, start and end byte of each value, bytes) of runs of rows.
Items = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]


#: Pieces indexed together, in bytes; a larger shard is an index of its own.
_INDEX_BYTES = 8 << 20
#: Runs found most often, which are joined without a shuffle. No other run has more than a thousandth of the rows.
_FREQUENT = 1000


def word_items(column: pa.Array) -> Iterator[tuple]:
    """Items that stand between white space and count as written."""
    for first, data, rows in text_blocks(column):
        prints, starts, ends, words = word_prints(data, rows, folded=False)
        yield first, prints, words, starts, ends, data


def anchored_runs(values: np.ndarray, rows: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(row, first window, end, anchor, its place) for each run of windows that share an anchor; places count from the first row."""
    whole = inside_rows(rows, window)
    if not whole.any():
        none = np.empty(0, np.int64)
        return none, none, none, np.empty(0, np.uint64), none
    grams = Prints(values).grams(gram)
    place_bits = np.uint64(max(1, int(len(grams)).bit_length()))
    # the leftmost of equals is smallest
    least = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    span, wide = 1, window - gram + 1
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    places = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(whole), bool)
    new[1:] = (places[1:] != places[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(whole))
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    return np.searchsorted(rows, starts, "right") - 1, starts, ends, grams[places[starts]], places[starts]


def _cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, joined_by: bytes) -> list[bytes]:
    """The items of a text; all in one piece if nothing stands between them."""
    text = data[starts[0]: ends[-1]].tobytes() if len(starts) else b""
    return text.split() if joined_by else [text]


def _anchor_rows(items: Items, window: int, gram: int, joined_by: bytes | None):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, plain = [], [], []
            for _, values, rows, starts, ends, data in items(batch.column("text")):
                plain += [None if joined_by is None else hashlib.sha256(joined_by.join(_cuts(data, starts[a:b], ends[a:b], joined_by))).hexdigest()
                          for a, b in zip(rows, rows[1:], strict=False)]
                row, _, _, anchor, _ = anchored_runs(values, rows, window, gram)
                bounds = np.searchsorted(row, np.arange(len(rows)))
                for k in range(len(rows) - 1):
                    some, times = np.unique(anchor[bounds[k]: bounds[k + 1]].view(np.int64), return_counts=True)
                    found.append(np.concatenate((some, some[times > 1])))  # twice is as good as often
                sizes.append(np.diff(rows))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("digest"),
                pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(found, pa.list_(pa.int64())),
                pa.array(plain, pa.string())], ["doc_id", "digest", "size", "anchors", "plain_sha256"])

    return anchors


def remove_repeats(docs: DataFrame, items: Items, window: int, gram: int, pieces: Callable, piece_schema: str, index: Callable,
                   joined_by: bytes | None) -> DataFrame:
    """Remove every item of a text that lies in a window of ``window`` items which also starts anywhere else.

    ``docs`` has doc_id and text; windows are judged on the texts as given. Runs of windows found whole in
    several places are settled by their fingerprints and go to the index once. ``pieces`` turns texts and
    their ``runs`` into rows (shard, id, settled, ...) of ``piece_schema``; ``index`` gets all rows of its
    shards, in order of the shards, and returns (id, starts, ends) of the repeated windows of those not settled.
    Result, a row per row: doc_id, digest (of the text), size, removed, spans, kept_sha256 (of what stays, joined
    by ``joined_by``; null if that is None) and kept, the text left where some was removed but not all (else null).
    What stands between items that stay is kept as it was. No documents give no rows, other columns are ignored,
    and the memory for a text grows in proportion to its length.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.sha2("text", 256))
    signed = kept(docs.mapInArrow(_anchor_rows(items, window, gram, joined_by),
                                   "doc_id long, digest string, size long, anchors array<long>, plain_sha256 string"))
    # equal texts are indexed once
    texts = signed.where(F.col("size") >= window).groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("anchors").alias("anchors"))
    texts = kept(texts)
    met = texts.select(F.explode("anchors").alias("anchor")).groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    # a short key keeps the many anchor rows small; texts that share one only get each other's anchors to look for
    key = F.xxhash64("digest").alias("key")
    shared = texts.select(key, F.explode(F.array_distinct("anchors")).alias("anchor")).join(met, "anchor").groupBy("key").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list("texts").alias("texts"))  # as many as a text has
    shared = kept(texts.select(key, "digest", "first_id", "copies").join(shared, "key").drop("key"))
    touched = _likely(docs, shared).join(shared, "digest").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    touched = kept(touched.select(F.unhex(F.substring("digest", 1, 32)).alias("id"), "digest", "text", "copies", "anchors", "texts"))

    runs = kept(touched.select("id", "text", "anchors", "texts").mapInArrow(
        _run_rows(items, window, gram), "id binary, start int, end int, place int, anchor long, texts long, print long"))
    tally = runs.groupBy("anchor", "print").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "start", "end", "place", "texts")).alias("one"))
    whole = _found_in(runs, tally.where("times > 1")).select("id", F.array("start").alias("starts"), F.array("end").alias("ends"))
    # if an anchor's runs are all alike, nothing is left to compare
    unlike = tally.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    asked = tally.join(unlike, "anchor").select("one.*", "anchor", (F.col("times") > 1).alias("settled")).groupBy("id").agg(
        F.collect_list(F.struct("start", "end", "place", "anchor", "texts", "settled")).alias("runs"))
    sharded = touched.select("id", "text").join(asked, "id").mapInArrow(pieces, piece_schema)
    sharded = sharded.repartition("shard").sortWithinPartitions("shard")
    found = sharded.mapInArrow(index, "id binary, starts array<int>, ends array<int>").union(whole).groupBy("id").agg(
        F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))
    cut = touched.where("copies = 1").select("id", "digest", "text").join(found, "id").mapInArrow(
        _cut(items, window, joined_by), "digest string, removed long, spans long, kept_sha256 string, kept string")
    copied = texts.where("copies > 1").select("digest", F.lit(True).alias("copied"))
    everything = F.col("copied").isNotNull()
    return signed.select("doc_id", "digest", "size", "plain_sha256").join(copied, "digest", "left").join(cut, "digest", "left").select(
        "doc_id", "digest", "size",
        F.when(everything, F.col("size")).otherwise(F.coalesce("removed", F.lit(0))).alias("removed"),
        F.when(everything, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("spans"),
        F.when(everything, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("kept_sha256", "plain_sha256")).alias("kept_sha256"), "kept")


def _found_in(runs: DataFrame, several: DataFrame) -> DataFrame:
    """``runs`` that ``several`` (anchor, print, times) lists, however large a share of them is the same."""
    run = ["anchor", "print"]
    frequent = F.broadcast(kept(several.orderBy(F.desc("times"), *run).limit(_FREQUENT).select(*run)))
    others = runs.join(frequent, run, "left_anti").join(several.select(*run), run)
    return runs.join(frequent, run).unionByName(others)


def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Neighbouring shards to index together; ``batches`` are in order of the shards, and none is divided."""
    held, size = [], 0
    for batch in batches:
        if size >= _INDEX_BYTES:
            same = int(np.searchsorted(batch.column("shard").to_numpy(), held[-1].column("shard")[-1].as_py(), "right"))
            held.append(batch.slice(0, same))
            batch = batch.slice(same)
            if batch.num_rows:
                yield held
                held, size = [], 0
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
    if held:
        yield held


def _likely(docs: DataFrame, some: DataFrame) -> DataFrame:
    """``docs`` without most rows whose digest isn't in ``some``, so that a join needn't shuffle their texts.

    The digests mark bits of a map of 16 MB at most; the more there are, the fewer rows it rules out.
    """
    bit = F.pmod(F.xxhash64("digest"), F.lit(1 << 27))
    marks = some.select((bit / 32_768).cast("int").alias("part"), (bit % 32_768).alias("bit")).groupBy("part").agg(
        F.bitmap_construct_agg("bit").alias("marks"))
    place = docs.withColumns({"part": (bit / 32_768).cast("int"), "bit": (bit % 32_768).cast("int")})
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return place.join(F.broadcast(marks), "part").where(F.getbit(byte, F.col("bit") % 8) == 1).drop("part", "bit", "marks")


def _cut(items: Items, window: int, joined_by: bytes | None):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = [], np.concatenate(([0], np.cumsum(pc.binary_length(batch.column("text")).to_numpy())))
            for first, _, bounds, starts, ends, data in items(batch.column("text")):
                for row in range(len(bounds) - 1):
                    mine = slice(bounds[row], bounds[row + 1])
                    gone = _covered(batch, first + row, int(bounds[row + 1] - bounds[row]), window)
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                    begin, end = sizes[first + row: first + row + 2] - sizes[first]
                    after = np.append(starts[mine], ends[mine][-1:])  # an item goes with what parts it from the next
                    cuts = np.concatenate(([begin], after[edges], [end]))
                    left = b"".join(data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2], strict=True))
                    joined = joined_by.join(compress(_cuts(data, starts[mine], ends[mine], joined_by), ~gone)) if joined_by else left
                    rows.append((batch.column("digest")[first + row].as_py(), int(gone.sum()), len(edges) // 2,
                                 None if joined_by is None else hashlib.sha256(joined).hexdigest(), left.decode("utf-8", "ignore")))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                columns, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                ["digest", "removed", "spans", "kept_sha256", "kept"])

    return cut


def _covered(batch: pa.RecordBatch, row: int, size: int, window: int) -> np.ndarray:
    """Which of a text's ``size`` items lie in a window that goes."""
    marks = np.zeros(size + 1, np.int64)
    np.add.at(marks, batch.column("starts")[row].values.to_numpy(), 1)
    np.add.at(marks, batch.column("ends")[row].values.to_numpy() - 1 + window, -1)
    return np.cumsum(marks[:-1]) > 0


def _run_rows(items: Items, window: int, gram: int):
    """The runs of windows whose anchor other places have, too, each with a fingerprint of all its text."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, rows, *_ in items(batch.column("text")):
                row, starts, ends, anchor, places = anchored_runs(values, rows, window, gram)
                texts = np.zeros(len(row), np.int64)
                bounds = np.searchsorted(row, np.arange(len(rows)))
                for k in range(len(rows) - 1):
                    known = batch.column("anchors")[first + k].values.to_numpy().view(np.uint64)
                    order, mine = np.argsort(known), slice(bounds[k], bounds[k + 1])
                    at = order[np.minimum(np.searchsorted(known[order], anchor[mine]), len(known) - 1)]
                    texts[mine] = np.where(known[at] == anchor[mine], batch.column("texts")[first + k].values.to_numpy()[at], 0)
                row, starts, ends, anchor, places, texts = (x[texts > 0] for x in (row, starts, ends, anchor, places, texts))
                prints = Prints(values).of(starts, ends - 1 + window)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row + first)), *(pa.array((x - rows[row]).astype(np.int32)) for x in (starts, ends, places)),
                     pa.array(anchor.view(np.int64)), pa.array(texts), pa.array(prints.view(np.int64))],
                    ["id", "start", "end", "place", "anchor", "texts", "print"])

    return runs


def asked_runs(batch: pa.RecordBatch, items: Items) -> Iterator[tuple]:
    """(id, values of its block, first of them in its text, run) for every run asked for."""
    for first, values, rows, *_ in items(batch.column("text")):
        for k in range(len(rows) - 1):
            text_id = batch.column("id")[first + k].as_py()
            for run in batch.column("runs")[first + k].as_py():
                yield text_id, values, int(rows[k]), run


def stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs in rising places."""
    if not len(places):
        return places, places
    breaks = np.flatnonzero(np.diff(places) != 1)
    return places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)] + 1


def found_batch(rows: list[tuple]) -> pa.RecordBatch:
    """(id, starts, ends) rows as an index returns them."""
    kinds = pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32())
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["id", "starts", "ends"])
