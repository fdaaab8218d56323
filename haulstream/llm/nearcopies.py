"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is its five-word shingles, each weighing more the more often it occurs. Every shingle sends
arrivals of a Poisson process with its weight as rate to random registers; a register keeps the earliest
shingle. Two documents agree in a register with their probability Jaccard similarity. A shingle stops as
soon as its next arrival is later than what every register holds. Documents that repeat shingles have a
second signature in which all weigh the same, so that repeats in one copy hide no pair of similar sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm.components import connected
from haulstream.llm.prints import Prints, inside_rows, mix, text_blocks, word_prints
from haulstream.llm.tables import kept, read_corpus

SHINGLE = 5
BANDS, BAND_ROWS = 16, 4
#: Texts of one group that a task compares with as many others at once.
BLOCK_TEXTS = 500


def shingles(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, fingerprint, count) of the different shingles of each text, in order.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, _, _, bounds = word_prints(data, rows)
    prints, sizes = Prints(words), np.diff(bounds)
    whole = inside_rows(bounds, SHINGLE)
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(whole)][whole]
    grams = prints.grams(SHINGLE)[: len(whole)][whole] if len(whole) else np.empty(0, np.uint64)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    text = np.concatenate((text, short))
    grams = np.concatenate((grams, prints.of(bounds[short], bounds[short + 1])))
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    at = np.flatnonzero(first)
    return text[at], grams[at], np.diff(np.append(at, len(text)))


def signatures(texts: int, text: np.ndarray, grams: np.ndarray, counts: np.ndarray, registers: int) -> np.ndarray:
    """One row of registers per text; each holds 32 bits of the shingle that arrived first."""
    # the arrival time in the upper half and the shingle in the lower: the smallest number arrived first
    held = np.full(texts * registers, np.uint64(0x7F800000_00000000))
    rate = 1 + np.log(counts)
    arrival, draw = np.zeros(len(text)), grams
    while len(text):
        draw = mix(draw + np.uint64(0x9E3779B97F4A7C15))
        arrival = arrival - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / rate
        packed = (arrival.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (grams >> np.uint64(32))
        np.minimum.at(held, text * registers + (mix(draw) % np.uint64(registers)).astype(np.int64), packed)
        latest = (held.reshape(texts, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        going = arrival <= latest[text]
        text, grams, rate, arrival, draw = text[going], grams[going], rate[going], arrival[going], draw[going]
    return (held & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(texts, registers)


def _band_keys(texts: int, text: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of band keys per text."""
    signs = signatures(texts, text, grams, counts, BANDS * BAND_ROWS).astype(np.uint64)
    keys = np.zeros((texts, BANDS), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + signs[:, k::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return keys.view(np.int64)


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = []
        for _, data, rows in text_blocks(batch.column("text")):
            text, grams, counts = shingles(data, rows)
            found = np.bincount(text, minlength=len(rows) - 1) > 0
            keys = [key if some else None for key, some in zip(_band_keys(len(found), text, grams, np.ones_like(counts)), found, strict=True)]
            # without repeats both signatures are the same
            repeating, place = np.unique(text[counts > 1]), np.zeros(len(found), np.int64)
            place[repeating] = np.arange(len(repeating))
            own = np.isin(text, repeating)
            for row, weighted in zip(repeating, _band_keys(len(repeating), place[text[own]], grams[own], counts[own]), strict=True):
                keys[row] = np.union1d(keys[row], weighted)
            bands += keys
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(bands, pa.list_(pa.int64()))],
                                         ["doc_id", "digest", "bands"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for _, data, rows in text_blocks(batch.column("text")):
            text, grams, _ = shingles(data, rows)
            bounds = np.searchsorted(text, np.arange(len(rows)))
            grams = (grams >> np.uint64(32)).astype(np.uint32)
            sets += [grams[bounds[k]: bounds[k + 1]].tobytes() for k in range(len(rows) - 1)]
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(sets, pa.binary())], ["digest", "shingles"])


def _verified(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, other in zip(batch.column("shingles"), batch.column("leader_shingles"), strict=True):
                a, b = np.frombuffer(one.as_py(), np.uint32), np.frombuffer(other.as_py(), np.uint32)
                common = len(np.intersect1d(a, b, assume_unique=True))
                alike.append(common >= least * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("leader")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return verify


def _links_between_classes(least: float):
    def compare(rows: pa.Table) -> pa.Table:
        """(a, b) classes linked by a text that ``leads`` and any other of the block; links implied by others are left out."""
        sizes = pc.binary_length(rows["shingles"]).to_numpy() // 4
        order = np.argsort(sizes, kind="stable")
        rows, sizes = rows.take(order), sizes[order]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        _, items = np.unique(np.frombuffer(b"".join(rows["shingles"].to_pylist()), np.uint32), return_inverse=True)
        names, classes = np.unique(rows["root"].to_numpy(), return_inverse=True)
        merged, mine, links = classes.copy(), np.zeros(items.max() + 1, bool), []
        for i in np.flatnonzero(rows["leads"].to_numpy()):
            first, last = np.searchsorted(sizes, (least * sizes[i] - 1e-6, sizes[i] / least + 1e-6))
            if (merged[first:last] == merged[i]).all():
                continue
            own = items[starts[i]: starts[i + 1]]
            mine[own] = True
            common = np.add.reduceat(mine[items[starts[first]: starts[last]]], starts[first:last] - starts[first], dtype=np.int64)
            mine[own] = False
            for j in first + np.flatnonzero(common >= least * (sizes[i] + sizes[first:last] - common)):
                if merged[j] != merged[i]:
                    links.append((names[classes[i]], names[classes[j]]))
                    merged[merged == merged[j]] = merged[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.string()), "b": pa.array([b for _, b in links], pa.string())})

    return compare


def _missed_links(shared: DataFrame, roots: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between classes that have texts in a common group of ``shared`` (digest, band).

    Texts outside a group's largest class meet all texts of the group, in blocks of bounded size spread
    over the tasks; only links leave a block. Groups of a single class, the usual case, cost nothing.
    """
    placed = shared.select("digest", "band").join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("texts"))
    groups = sizes.groupBy("band").agg(F.sum("texts").alias("texts"), F.max(F.struct("texts", "root")).alias("largest")).where(
        F.col("texts") > F.col("largest.texts"))
    outside = F.col("texts") - F.col("largest.texts")
    mixed = placed.join(groups, "band").select(
        "band", "digest", "root", (F.col("root") != F.col("largest.root")).alias("leads"),
        F.ceil(outside / BLOCK_TEXTS).alias("leading"), F.ceil(F.col("texts") / BLOCK_TEXTS).alias("all"))

    def drawn(blocks: str):
        return F.pmod(F.xxhash64("digest"), F.col(blocks))

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    blocks = mixed.where("leads").select("band", "digest", "root", "leads", drawn("leading").alias("one"), every("all").alias("other")).union(
        mixed.select("band", "digest", "root", F.lit(False), every("leading"), drawn("all")))
    return blocks.join(sets, "digest").groupBy("band", "one", "other").applyInArrow(_links_between_classes(least), "a string, b string")


def near_copy_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, digest, class_id, class_rows) for every row of ``docs`` (doc_id, text).

    Documents linked by a shingle similarity of ``least`` or more, directly or through others, share a
    class, named after its smallest doc_id. Equal texts always do. Case and punctuation don't count.
    Candidates are texts with an equal band of signature registers. In each such group all are compared
    with up to three leaders, the first being the text that meets the most others, which settles most
    groups at a few comparisons for each member. Where a group still spans several classes, texts of
    different classes are compared with each other, too, so no link between candidates is lost.

    Null text has a null digest and is a class of its own. Repeated rows get a row each.
    """
    docs = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    signed = kept(docs.mapInArrow(_band_rows, "doc_id long, digest string, bands array<long>"))
    texts = signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"), F.any_value("bands").alias("bands"))
    texts = kept(texts)
    bands = texts.select("digest", F.explode("bands").alias("band"))
    shared = kept(bands.join(bands.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1"), "band"))
    met = shared.groupBy("digest").agg(F.sum("texts").alias("met"))
    members = shared.drop("texts").join(met, "digest")
    leaders = members.groupBy("band").agg(
        F.max(F.struct("met", "digest"))["digest"].alias("central"), F.min("digest").alias("least"),
        F.max("digest").alias("greatest"))
    pairs = kept(members.join(leaders, "band").select(
        "digest", F.explode(F.array("central", "least", "greatest")).alias("leader")).where("digest <> leader").select(
        F.greatest("digest", "leader").alias("digest"), F.least("digest", "leader").alias("leader")).distinct())
    needed = pairs.select("digest").union(pairs.select("leader")).distinct().join(texts.select("digest", "doc_id"), "digest")
    # one text for each digest, found by its smallest doc_id; equal rows only repeat it
    sets = docs.join(needed.withColumnRenamed("doc_id", "first_id"), "digest").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    sets = kept(sets.select("digest", "text").mapInArrow(_shingle_rows, "digest string, shingles binary"))
    compared = pairs.join(sets, "digest").join(sets.select(
        F.col("digest").alias("leader"), F.col("shingles").alias("leader_shingles")), "leader")
    links = compared.select("digest", "leader", "shingles", "leader_shingles").mapInArrow(_verified(least), "a string, b string")
    roots = connected(links).withColumnRenamed("node", "digest")
    joined = connected(_missed_links(shared, roots, sets, least)).select(F.col("node").alias("root"), F.col("root").alias("joined"))
    grouped = texts.drop("bands").join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    grouped = grouped.join(joined, "root", "left").withColumn("root", F.coalesce("joined", "root"))
    classes = grouped.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.sum("rows").alias("class_rows"))
    named = grouped.select("digest", "root").join(classes, "root").drop("root")
    return signed.select("doc_id", "digest").join(named, "digest", "left").select(
        "doc_id", "digest", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_rows", F.lit(1)).alias("class_rows"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies: that of the smallest doc_id. Null texts stay."""
    classes = near_copy_classes(docs)
    staying = classes.where("digest is not null and doc_id <=> class_id").select("digest", "class_id").distinct()
    # texts of one class may share a doc_id, too
    staying = staying.groupBy("class_id").agg(F.min("digest").alias("digest"))
    keyed = docs.withColumn("digest_", F.md5("text"))
    single = keyed.join(staying, (F.col("digest_") == staying["digest"]) & keyed["doc_id"].eqNullSafe(staying["class_id"]), "left_semi")
    return single.dropDuplicates(["digest_", "doc_id"]).drop("digest_").unionByName(docs.where("text is null"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy class of every document and the number of documents in it."""
    return near_copy_classes(read_corpus(spark, tables_dir, "documents")).drop("digest")
