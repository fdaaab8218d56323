"""Jobs as they behave when a stored topic is replayed in ingest-hour micro-batches.

The replay delivers each record in the batch of its ingest hour. What a
one-hour watermark then drops, and what the append, update and dedup
queries emit, follows from the per-batch watermark bounds
(``operators.lateness``); these functions compute that result directly
with joins and aggregations, so it scales with the data rather than with
the number of micro-batches. ``streaming.jobs`` runs the same queries as
real streams, and the tests check that both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.operators import dedup, lateness, windows
from haulstream.plans.telemetry import EVENT_DELAY, MOVING_SIZE, MOVING_SLIDE, SPEED_STATS_COLUMNS
from haulstream.sources.replay import BATCH_COL, ingest_batches
from haulstream.session import shared_root
from haulstream.sources.topics import SPEED_COLUMNS, speed_events
from haulstream.tables import SPEED_TOPIC_TABLE, read_table

RECORD = ["kafka_partition", "kafka_offset"]
DELAY = windows.parse_duration(EVENT_DELAY)


def replayed_speed(spark: SparkSession, tables_dir: str, fields=None) -> DataFrame:
    """Decoded speed events (all fields, or just ``fields``) with their replay batch and record identity."""
    batched = ingest_batches(read_table(spark, tables_dir, SPEED_TOPIC_TABLE))
    return speed_events(batched, keep=[BATCH_COL, "ingest_time", *RECORD], fields=fields)


def ingest_order_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every speed record once, labelled with its ingest-hour batch, numbered from 0 without gaps."""
    batched = ingest_batches(read_table(spark, tables_dir, SPEED_TOPIC_TABLE))
    return batched.select("kafka_partition", "kafka_offset", "ingest_time", BATCH_COL, "value")


def late_row_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed events a one-hour watermark drops as late in the ingest-hour replay, with the bound."""
    speed = replayed_speed(spark, tables_dir, fields=["driverId", "truckId", "eventTimestamp"])
    events = lateness.with_bound(speed, lateness.drop_bounds(speed, "eventTimestamp", DELAY))
    return events.where(lateness.is_late_row("eventTimestamp")).select(
        "kafka_partition", "kafka_offset", "ingest_time", "driverId", "truckId", "eventTimestamp",
        lateness.DROP_BOUND_COL)


def _replayed_panes(spark: SparkSession, tables_dir: str, size: str, slide: str) -> tuple[DataFrame, lateness.DropBounds]:
    """Pane aggregates expanded into windows, with ``accepted``, from one pass over the topic.

    Pane aggregates per driver and replay batch are kept (small, lineage
    cut); the per-batch maxima for the drop bounds come from them, and so
    do the windows: a batch's pane adds to a window only while the window's
    end is after that batch's bound.
    """
    events = replayed_speed(spark, tables_dir, fields=["driverId", "speed", "eventTimestamp"]) \
        .select(BATCH_COL, "driverId", "speed", "eventTimestamp")
    shared_root(spark)
    panes = windows.pane_partials(events, "eventTimestamp", slide, ["driverId"], ["speed"], count_as="readings",
                                  pane_keys=[BATCH_COL]).checkpoint()
    bounds = lateness.drop_bounds(panes, "_tmax", DELAY)
    expanded = windows.expand_panes(lateness.with_bound(panes, bounds), size, slide)
    return expanded.withColumn("accepted", lateness.window_accepts("window_end")).drop("window_end"), bounds


def _replayed_window_stats(spark: SparkSession, tables_dir: str, size: str = MOVING_SIZE,
                           slide: str = MOVING_SLIDE) -> tuple[DataFrame, lateness.DropBounds]:
    """Window statistics over the rows each window accepted."""
    panes, bounds = _replayed_panes(spark, tables_dir, size, slide)
    return windows.combine_panes(panes.where("accepted"), size, ["driverId"], ["speed"], count_as="readings"), bounds


def moving_speed_stats_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last emitted version of each window and driver in update mode, open windows included."""
    return _replayed_window_stats(spark, tables_dir)[0].select(*SPEED_STATS_COLUMNS)


def moving_speed_stats_streamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-mode output of the replay: late rows dropped per window, only closed windows."""
    stats, bounds = _replayed_window_stats(spark, tables_dir)
    return windows.closed_by(stats, bounds.final_watermark).select(*SPEED_STATS_COLUMNS)


def tumbling_speed_stats_streamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute tumbling statistics in append mode on the replay, to compare pane sizes."""
    stats, bounds = _replayed_window_stats(spark, tables_dir, MOVING_SLIDE, MOVING_SLIDE)
    return windows.closed_by(stats, bounds.final_watermark).select(
        "window_start", "window_end", "driverId", "readings", "max_speed", "min_speed", "avg_speed")


def speed_stats_late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published moving statistics that lack late readings, with the published and the correct values."""
    panes, bounds = _replayed_panes(spark, tables_dir, MOVING_SIZE, MOVING_SLIDE)

    def published(column: str):
        return F.when(F.col("accepted"), F.col(column))

    stats = panes.groupBy("window_start", "driverId").agg(
        F.sum("_rows").alias("readings"), F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("_rows"))).alias("dropped"),
        F.max("_max_speed").alias("max_speed"), F.min("_min_speed").alias("min_speed"),
        (F.sum("_sum_speed") / F.sum("_n_speed")).alias("avg_speed"),
        F.max(published("_max_speed")).alias("published_max_speed"),
        F.min(published("_min_speed")).alias("published_min_speed"),
        F.try_divide(F.sum(published("_sum_speed")), F.sum(published("_n_speed"))).alias("published_avg_speed"))
    window_end = F.col("window_start") + F.make_dt_interval(secs=F.lit(windows.seconds_of(MOVING_SIZE)))
    stats = stats.select("window_start", window_end.alias("window_end"), *stats.columns[1:])
    return windows.closed_by(stats.where("dropped > 0"), bounds.final_watermark)


def distinct_driver_truck_streamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dedup of the replay: per pair, a non-late record from the earliest batch that has one."""
    speed = replayed_speed(spark, tables_dir)
    events = lateness.with_bound(speed, lateness.drop_bounds(speed, "eventTimestamp", DELAY))
    kept = events.where(~lateness.is_late_row("eventTimestamp"))
    return dedup.first_per_key(kept, ["driverId", "truckId"], [BATCH_COL, "ingest_time", *RECORD], SPEED_COLUMNS)
