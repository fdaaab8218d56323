"""State-shape workloads: one windowed aggregation of ticks in five key/value shapes.

Each tick gets ``mod = value % 100`` and a signed bucket turned into a
vocabulary label (``functions.labels``); ticks are grouped per one-minute
window sliding every ten seconds. The patterns differ only in what the
state holds:

- ``normal``: keys window, mod and a 10-character word; max/min/avg of value.
- ``key_much_bigger``: as normal with a 1,000-character word in the key.
- ``many_keys``: as normal plus twenty derived keys ``mod_ex_i`` (23 keys).
- ``many_values``: normal's keys; max/min/avg of each ``mod_ex_i`` (60 values).
- ``value_much_bigger``: keys window and mod; value stats plus the 1,000-character
  word of the tick with the greatest value.

The stored ``ticks`` table stands in for the rate source; its bucket is the
repeatable stand-in ``((value div 100) % 99) - 49``. On a live rate stream
the bucket is the seeded Gaussian one (``random_bucket=True``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.labels import (bucket_label, gaussian_bucket, label_id, label_words, offset_columns,
                                         stand_in_bucket, stretched, synthetic_keys)
from haulstream.operators import windows
from haulstream.session import shared_root
from haulstream.tables import TICKS_TABLE, VOCABULARY_TABLE, read_table

WINDOW_SIZE = "1 minute"
WINDOW_SLIDE = "10 seconds"
TICK_DELAY = "10 seconds"
LABEL_COUNT = 50
LONG_WORD = 1000
EXTRA_KEYS = 20
PATTERNS = ("normal", "key_much_bigger", "many_keys", "many_values", "value_much_bigger")
OUTPUT_MODES = ("append", "update", "complete")


def normalize_pattern(pattern: str) -> str:
    """Pattern names are accepted in any letter case ('Key_Much_Bigger' too)."""
    name = pattern.strip().lower()
    if name not in PATTERNS:
        raise ValueError(f"unknown workload pattern {pattern!r}; expected one of {PATTERNS}")
    return name


def normalize_output_mode(mode: str) -> str:
    """Output modes are accepted in any letter case."""
    name = mode.strip().lower()
    if name not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {mode!r}; expected one of {OUTPUT_MODES}")
    return name


def keyed_ticks(ticks: DataFrame, vocabulary: DataFrame, width: int | None, random_bucket: bool = False,
                seed: int = 0) -> DataFrame:
    """Ticks with ``mod``, ``bucket`` and the ``word`` label of the bucket."""
    if random_bucket:
        keyed = ticks.select("timestamp", "value", (F.col("value") % 100).alias("mod"),
                             gaussian_bucket(LABEL_COUNT, seed).alias("bucket"))
    else:
        keyed = ticks.select("timestamp", "value", (F.col("value") % 100).alias("mod"),
                             stand_in_bucket("value").alias("bucket"))
    return bucket_label(keyed, "bucket", vocabulary, LABEL_COUNT, width)


def _shape(name: str) -> tuple[list[str], list[str], tuple[str, str, str] | None]:
    """Grouping keys, aggregated columns and 'latest' extra of a pattern (after the window)."""
    extra = [f"mod_ex_{i}" for i in range(1, EXTRA_KEYS + 1)]
    if name in ("normal", "key_much_bigger"):
        return ["mod", "word"], ["value"], None
    if name == "many_keys":
        return ["mod", "word", *extra], ["value"], None
    if name == "many_values":
        return ["mod", "word"], extra, None
    return ["mod"], ["value"], ("word", "value", "word_last")


def _keyed_for(ticks: DataFrame, vocabulary: DataFrame, pattern: str, random_bucket: bool,
               watermark: str | None) -> tuple[DataFrame, list[str], list[str], tuple[str, str, str] | None]:
    """Ticks with the pattern's keys and values, and the pattern's grouping shape. A 'latest' word is not stretched yet."""
    name = normalize_pattern(pattern)
    width = {"key_much_bigger": LONG_WORD, "value_much_bigger": None}.get(name, 10)
    src = ticks.withWatermark("timestamp", watermark) if watermark else ticks
    keyed = keyed_ticks(src, vocabulary, width, random_bucket)
    if name in ("many_keys", "many_values"):
        keyed = offset_columns(keyed, "mod", EXTRA_KEYS)
    return (keyed, *_shape(name))


def workload(ticks: DataFrame, vocabulary: DataFrame, pattern: str, random_bucket: bool = False,
             watermark: str | None = TICK_DELAY, panes: bool = False) -> DataFrame:
    """The windowed aggregation of ``pattern``, with ``window_start``/``window_end`` in front.

    Streams group by ``window()`` so the state has the pattern's shape;
    ``panes=True`` (stored ticks) aggregates each ten-second pane once and
    combines the six panes of a window, with the same result. Either way
    ticks are sorted with their short words: the long word of the latest
    tick is made as it enters the aggregate, or from the window's result.
    """
    keyed, keys, columns, last = _keyed_for(ticks, vocabulary, pattern, random_bucket, watermark)
    if panes:
        stats = windows.sliding_stats(keyed, "timestamp", WINDOW_SIZE, WINDOW_SLIDE, keys, columns, last_by=last)
        return stats.withColumn(last[2], stretched(last[2], LONG_WORD)) if last else stats
    window = windows.window_col("timestamp", WINDOW_SIZE, WINDOW_SLIDE).alias("window")
    extra = [F.max_by(stretched(last[0], LONG_WORD), last[1]).alias(last[2])] if last else []
    return windows.flatten_window(windows.column_stats(keyed, [window, *keys], columns, extra=extra))


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, TICKS_TABLE), read_table(spark, tables_dir, VOCABULARY_TABLE)


def appended(spark: SparkSession, tables_dir: str, pattern: str) -> DataFrame:
    """Append-mode result of one micro-batch: windows closed by the 10-second watermark.

    One pass over the ticks: the pane aggregates are kept (lineage cut into
    the shared checkpoint folder) and give both the final watermark and
    the windows. The latest tick's long word is looked up once a window
    has its tick; until then its short label id stands for it, so no long
    text is sorted or shuffled.
    """
    ticks, vocabulary = _tables(spark, tables_dir)
    keyed, keys, columns, last = _keyed_for(ticks, vocabulary, pattern, False, TICK_DELAY)
    if last:
        keyed = keyed.withColumn("_label", label_id(F.col("bucket"), LABEL_COUNT))
        word, last = last[2], ("_label", last[1], "_label")
    shared_root(spark)
    panes = windows.pane_partials(keyed, "timestamp", WINDOW_SLIDE, keys, columns, last_by=last).checkpoint()
    expanded = windows.expand_panes(panes, WINDOW_SIZE, WINDOW_SLIDE).drop("window_end")
    stats = windows.combine_panes(expanded, WINDOW_SIZE, keys, columns, last_by=last)
    closed = windows.closed_by(stats, windows.pane_watermark(panes, TICK_DELAY))
    return label_words(closed, "_label", vocabulary, LABEL_COUNT, LONG_WORD, word) if last else closed


def window_stats_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Normal' workload, append mode: closed windows per mod and 10-character word."""
    return appended(spark, tables_dir, "normal")


def window_stats_wide_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Key_Much_Bigger' workload, append mode: a 1,000-character word in the key."""
    return appended(spark, tables_dir, "key_much_bigger")


def window_stats_many_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Many_Keys' workload, append mode: 23 grouping columns."""
    return appended(spark, tables_dir, "many_keys")


def window_stats_many_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Many_Values' workload, append mode: 60 aggregates of the derived columns."""
    return appended(spark, tables_dir, "many_values")


def window_stats_wide_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Value_Much_Bigger' workload, append mode: value stats and the latest tick's long word."""
    return appended(spark, tables_dir, "value_much_bigger")


def window_stats_normal_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Normal' in update mode: the last version of every group; ticks never go back, so none is late."""
    ticks, vocabulary = _tables(spark, tables_dir)
    return workload(ticks, vocabulary, "normal", panes=True)


def window_stats_normal_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Normal' in complete mode: the whole result table, open windows included."""
    ticks, vocabulary = _tables(spark, tables_dir)
    return workload(ticks, vocabulary, "normal", panes=True)


def column_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick with ``mod`` and ``mod_ex_1..20`` = mod + i."""
    ticks = read_table(spark, tables_dir, TICKS_TABLE).select("value", (F.col("value") % 100).alias("mod"))
    return offset_columns(ticks, "mod", EXTRA_KEYS)


def bucket_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick with its stand-in bucket and the bucket's 10-character label (count 50)."""
    ticks, vocabulary = _tables(spark, tables_dir)
    keyed = ticks.select("value", stand_in_bucket("value").alias("bucket"))
    return bucket_label(keyed, "bucket", vocabulary, LABEL_COUNT, 10).select("value", "bucket", "word")


def synthetic_group_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick with ``mod`` and the seeded Gaussian bucket of the rate-source workloads."""
    return synthetic_keys(read_table(spark, tables_dir, TICKS_TABLE))


def counter_topic_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick counter as decimal text, one message per tick (the topic load test's payload)."""
    return read_table(spark, tables_dir, TICKS_TABLE).select(F.col("value").cast("string").alias("value"))
