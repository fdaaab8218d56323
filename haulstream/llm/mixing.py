"""Mixing corpus sources to target weights along a low-discrepancy schedule.

Every source gets a share of the mix by weight. A schedule of slots is dealt to the sources by a
golden-ratio sequence mapped through the cumulative shares, so any stretch of the schedule holds the
sources in nearly their final proportions. A source fills its slots, in rank order, with equal-sized
blocks cut from its shuffled documents, starting over when it runs out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.llm.tables import kept, read_corpus

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949

#: Ranges of the shuffled order that are summed on their own, so that no task orders a whole source.
_STRETCHES = 1024
_SLOTS_RANKED_TOGETHER = 65_536
#: Cells of the unit interval in which slots look up their source.
_CELLS = 4096


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
                block_words: int = 256) -> DataFrame:
    """Which words of ``docs`` (doc_id, text, source) fill the mix: one row per document and slot.

    The mix is as large as all documents together, counted in white-space separated words. Sources in
    code-point order, null last, weigh ``weights`` in turn. A source gives at most ``most_repeats``
    times its size; what is above that goes to the others by weight. Columns: doc_id, size, source,
    source_size, target, and for each slot filled: slot, repeat (0 for the first pass) and words.

    A document that fills no slot has one row with a null slot and 0 words, as has every document
    without words or with null text. Repeated rows count as documents of their own. Other columns
    are ignored. An empty table gives an empty result.
    """
    measured = kept(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"),
    ).withColumns({"name": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),  # null is a source of its own
                   "stretch": F.pmod("draw", F.lit(_STRETCHES))}))
    stretches = measured.groupBy("name", "stretch").agg(F.max("source").alias("source"), F.sum("size").alias("words"))
    sources = kept(_targets(stretches.groupBy("name").agg(
        F.max("source").alias("source"), F.sum("words").alias("source_size")), weights, most_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    slots = -(-total // block_words)
    schedule = kept(_schedule(sources, slots))
    schedule = schedule.unionByName(_last_slots(sources, schedule, slots))
    filled = sources.join(schedule.groupBy("name").agg(F.count("*").alias("slots")), "name", "left").withColumn(
        "block", F.greatest(F.lit(1), F.ceil(F.col("goal") / F.coalesce("slots", F.lit(1)))))

    earlier = Window.partitionBy("name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("name", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(filled.drop("source"), "name")
    ahead = Window.partitionBy("name", "stretch").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined = measured.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0))).join(starts, ["name", "stretch"])
    pieces = _pieces(lined.withColumn("at", F.col("start") + F.col("ahead")), most_repeats)
    return pieces.join(schedule, ["name", "rank"], "left").select(
        "doc_id", "size", "source", "source_size", "target", "at", "slot", "repeat", "words")


def _targets(sources: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Each source's share by weight, no more than its limit; the rest is shared by weight again.

    In order of limit per unit of weight, the sources that reach their limit come first. ``level`` is
    what a unit of weight gets if exactly those before a source reach theirs.
    """
    # one row per source: these windows order the list of sources, never documents
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most_repeats)
    sources = sources.withColumn("reach", F.col("limit") / F.col("weight"))
    before = Window.orderBy("reach", "name").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("reach", "name").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("level", (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everything)
    sources = sources.withColumn("target", F.least(F.col("limit").cast("double"), level * F.col("weight")))
    return sources.select("name", "source", "source_size", "target", F.round("target").cast("long").alias("goal"))


def _schedule(sources: DataFrame, slots: int) -> DataFrame:
    """(slot, name, rank): the source of each slot and how many of its slots come before."""
    upto = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = sources.where("target > 0").select(
        "name", (F.sum("target").over(upto) / F.sum("target").over(everything)).alias("upper"),
        (F.col("target") / F.sum("target").over(everything)).alias("share"))
    cell = lambda point: F.least(F.floor(point * _CELLS), F.lit(_CELLS - 1))
    lower = F.greatest(F.lit(0.0), F.col("upper") - F.col("share") - 1e-9)
    shares = shares.withColumn("cell", F.explode(F.sequence(cell(lower), cell(F.col("upper")))))
    # a point belongs to the first source whose share ends beyond it
    points = sources.sparkSession.range(slots).select(
        F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1.0).alias("point"))
    dealt = points.withColumn("cell", cell(F.col("point"))).join(shares, "cell").where("point < upper or upper > 0.999999999")
    dealt = dealt.groupBy("slot").agg(F.min("name").alias("name"))
    dealt = dealt.withColumn("part", F.floor(F.col("slot") / _SLOTS_RANKED_TOGETHER))
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("name", "part").agg(F.count("*").alias("slots")).select(
        "name", "part", F.coalesce(F.sum("slots").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("name", "part").orderBy("slot")) - 1
    return dealt.withColumn("within", rank).join(before, ["name", "part"]).select(
        "slot", "name", (F.col("before") + F.col("within")).alias("rank"))


def _last_slots(sources: DataFrame, schedule: DataFrame, slots: int) -> DataFrame:
    """A slot behind the others for each source whose share is so small that no point fell in it."""
    left_out = sources.where("goal > 0").join(schedule.select("name").distinct(), "name", "left_anti")
    place = F.row_number().over(Window.orderBy("name")) - 1  # one row per source
    return left_out.select((F.lit(slots) + place).cast("long").alias("slot"), "name", F.lit(0).cast("long").alias("rank"))


def _pieces(lined: DataFrame, most_repeats: int) -> DataFrame:
    """Cut each document's stretch of its source's line, in each pass, at the block bounds."""
    passed = lined.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
    passed = passed.withColumn("lo", F.col("repeat") * F.col("source_size") + F.col("at"))
    passed = passed.withColumn("hi", F.least(F.col("lo") + F.col("size"), F.col("goal")))
    passed = passed.where("repeat = 0 or lo < hi")
    block = lambda position: F.floor(position / F.col("block"))
    ranks: Column = F.when(F.col("lo") < F.col("hi"), F.sequence(block(F.col("lo")), block(F.col("hi") - 1)))
    cut = passed.withColumn("rank", F.explode_outer(ranks))
    words = F.least("hi", (F.col("rank") + 1) * F.col("block")) - F.greatest("lo", F.col("rank") * F.col("block"))
    return cut.withColumn("words", F.when(F.col("rank").isNull(), 0).otherwise(words).cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    return mix_totals(read_corpus(spark, tables_dir, "documents"))


def mix_totals(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` with its size, its source's size and target, and the words taken."""
    placed = mix_sources(docs)
    # documents with words never share a place in their source's line; those without take no words
    taken = placed.where("size > 0").groupBy("source", "at", "doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken")).select("doc_id", "size", "source_size", "target", "taken", "source")
    return taken.unionByName(placed.where("size = 0").select(
        "doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"), "source"))
