"""Truck-telemetry jobs over the stored speed and geo topics.

Each function reads the topic tables under ``tables_dir``, decodes them
with the fixed event schemas and returns the job's result as a DataFrame.
The whole stored topic is treated as one micro-batch: nothing is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.json_codec import encode_json
from haulstream.operators import dedup, joins, sessions, windows
from haulstream.session import shared_root
from haulstream.sources.topics import GEO_COLUMNS, SPEED_COLUMNS, geo_events, speed_events
from haulstream.tables import GEO_TOPIC_TABLE, SPEED_TOPIC_TABLE, read_table


def speed_table(spark: SparkSession, tables_dir: str, keep=(), fields=None) -> DataFrame:
    """Decoded speed events of the stored speed topic (all fields, or just ``fields``)."""
    return speed_events(read_table(spark, tables_dir, SPEED_TOPIC_TABLE), keep=keep, fields=fields)


def geo_table(spark: SparkSession, tables_dir: str, keep=(), fields=None) -> DataFrame:
    """Decoded geo events of the stored geo topic (all fields, or just ``fields``)."""
    return geo_events(read_table(spark, tables_dir, GEO_TOPIC_TABLE), keep=keep, fields=fields)


def _speed(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Just ``columns`` of the decoded speed events; other fields are not converted."""
    return speed_table(spark, tables_dir, fields=columns).select(*columns)


def _geo(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Just ``columns`` of the decoded geo events; other fields are not converted."""
    return geo_table(spark, tables_dir, fields=columns).select(*columns)


def speed_event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every speed record as a typed nine-column event, bad records as nulls."""
    return speed_table(spark, tables_dir).select(*SPEED_COLUMNS)


def geo_event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every geo record as a typed twelve-column event, bad records as nulls."""
    return geo_table(spark, tables_dir).select(*GEO_COLUMNS)


def abnormal_geo_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded geo events whose type is present and not exactly 'Normal'."""
    return joins.filter_abnormal(geo_table(spark, tables_dir)).select(*GEO_COLUMNS)


def geo_speed_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every geo/speed pair of one driver and truck with the speed time 0-1 s before the geo time."""
    geo = _geo(spark, tables_dir, "driverId", "truckId", "eventTimestamp", "eventType", "driverName", "latitude",
               "longitude", "correlationId")
    speed = _speed(spark, tables_dir, "driverId", "truckId", "eventTimestamp", "route", "speed")
    joined = joins.interval_join(geo, speed)
    return joined.select(
        F.col("geo.driverId").alias("driverId"), F.col("geo.truckId").alias("truckId"),
        F.col("geo.eventTimestamp").alias("geo_eventTimestamp"),
        F.col("speed.eventTimestamp").alias("speed_eventTimestamp"),
        F.col("geo.eventType").alias("eventType"), F.col("geo.driverName").alias("driverName"),
        F.col("geo.latitude").alias("latitude"), F.col("geo.longitude").alias("longitude"),
        F.col("geo.correlationId").alias("correlationId"),
        F.col("speed.route").alias("route"), F.col("speed.speed").alias("speed"))


def abnormal_driving_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: driver, route and speed for each abnormal geo event with a speed reading up to 1 s earlier."""
    geo = geo_table(spark, tables_dir, fields=["driverId", "truckId", "driverName", "eventType", "eventTimestamp"])
    speed = speed_table(spark, tables_dir, fields=["driverId", "truckId", "route", "speed", "eventTimestamp"])
    return joins.abnormal_alerts(geo, speed)


def alert_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts as published: one unkeyed JSON text message per alert row."""
    return encode_json(abnormal_driving_alerts(spark, tables_dir))


def speed_event_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded speed event as one JSON text, the form jobs publish to a topic."""
    return encode_json(speed_event_decode(spark, tables_dir))


# --- windowed speed statistics ------------------------------------------------------------

MOVING_SIZE = "1 hour"
MOVING_SLIDE = "10 minutes"
EVENT_DELAY = "1 hour"
SPEED_STATS_COLUMNS = ["window_start", "window_end", "driverId", "max_speed", "min_speed", "avg_speed"]
# HyperLogLog sketch size 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14


def moving_speed_table(speed: DataFrame) -> DataFrame:
    """Per one-hour window sliding every ten minutes and driver: max, min and avg speed (through panes)."""
    return windows.sliding_stats(speed, "eventTimestamp", MOVING_SIZE, MOVING_SLIDE, ["driverId"], ["speed"])


def moving_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving speed statistics in append mode: only windows closed by the one-hour watermark.

    The stored topic is one micro-batch, so nothing is late; the final
    watermark is the greatest event time minus one hour.
    """
    speed = _speed(spark, tables_dir, "driverId", "speed", "eventTimestamp")
    # One pass over the topic: pane aggregates are kept (small, lineage cut) and give both the
    # final watermark and the windows.
    shared_root(spark)
    panes = windows.pane_partials(speed, "eventTimestamp", MOVING_SLIDE, ["driverId"], ["speed"]).checkpoint()
    stats = windows.combine_panes(windows.expand_panes(panes, MOVING_SIZE, MOVING_SLIDE).drop("window_end"),
                                  MOVING_SIZE, ["driverId"], ["speed"])
    return windows.closed_by(stats, windows.pane_watermark(panes, EVENT_DELAY)).select(*SPEED_STATS_COLUMNS)


def moving_speed_stats_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving speed statistics in complete mode: every window, open ones included."""
    speed = _speed(spark, tables_dir, "driverId", "speed", "eventTimestamp")
    return moving_speed_table(speed).select(*SPEED_STATS_COLUMNS)


def speed_stats_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed moving-statistics windows as published: JSON with the window nested as start and end."""
    stats = moving_speed_stats(spark, tables_dir)
    nested = stats.select(F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end"))
                          .alias("window"), "driverId", "max_speed", "min_speed", "avg_speed")
    return encode_json(nested)


def tumbling_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and ten-minute tumbling window: readings, max, min and avg speed."""
    speed = _speed(spark, tables_dir, "driverId", "speed", "eventTimestamp")
    out = windows.windowed_stats(speed, "eventTimestamp", "10 minutes", None, ["driverId"], ["speed"],
                                 extra=[F.count(F.lit(1)).alias("readings")])
    return out.select("window_start", "window_end", "driverId", "readings", "max_speed", "min_speed", "avg_speed")


def route_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, min and avg speed per routeId (null a group), bad records included."""
    speed = _speed(spark, tables_dir, "routeId", "speed")
    return windows.column_stats(speed, ["routeId"], ["speed"])


def sliding_window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed speed event once per one-hour window, sliding every ten minutes, that holds it."""
    speed = _speed(spark, tables_dir, "driverId", "truckId", "speed", "eventTimestamp")
    return windows.sliding_windows(speed, "eventTimestamp", MOVING_SIZE, MOVING_SLIDE)


def approx_distinct_trucks_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sliding one-hour window: exact readings and an estimate of distinct trucks in bounded memory.

    Each ten-minute pane keeps one HyperLogLog sketch of truck ids; a
    window's estimate is the union of its six pane sketches, so no row is
    expanded into several windows and the state per window stays fixed.
    """
    timed = _speed(spark, tables_dir, "truckId", "eventTimestamp") \
        .where(F.col("truckId").isNotNull() & F.col("eventTimestamp").isNotNull())
    panes = timed.groupBy(F.window("eventTimestamp", MOVING_SLIDE).start.alias("_pane")).agg(
        F.count(F.lit(1)).alias("_rows"), F.hll_sketch_agg("truckId", HLL_LG_K).alias("_sketch"))
    n = int(windows.seconds_of(MOVING_SIZE) // windows.seconds_of(MOVING_SLIDE))
    expanded = panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).withColumn(
        "window_start", F.col("_pane") - F.make_dt_interval(secs=F.col("_k") * F.lit(windows.seconds_of(MOVING_SLIDE))))
    out = expanded.groupBy("window_start").agg(F.sum("_rows").alias("readings"),
                                               F.hll_union_agg("_sketch").alias("_sketch"))
    return out.select("window_start",
                      (F.col("window_start") + F.make_dt_interval(secs=F.lit(windows.seconds_of(MOVING_SIZE))))
                      .alias("window_end"), "readings", F.hll_sketch_estimate("_sketch").alias("trucks"))


def approx_speed_quantiles_per_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: readings and approximate median and 95th percentile speed (mergeable sketches)."""
    speed = _speed(spark, tables_dir, "driverId", "speed") \
        .where(F.col("driverId").isNotNull() & F.col("speed").isNotNull())
    out = speed.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("speed", [0.5, 0.95], 10000).alias("_q"))
    return out.select("driverId", "readings", F.col("_q")[0].alias("p50_speed"), F.col("_q")[1].alias("p95_speed"))


def event_type_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo events per UTC hour and verbatim event type (null a type of its own)."""
    geo = _geo(spark, tables_dir, "eventType", "eventTimestamp") \
        .where(F.col("eventTimestamp").isNotNull())
    out = geo.groupBy(windows.window_col("eventTimestamp", "1 hour").alias("window"), "eventType") \
        .agg(F.count(F.lit(1)).alias("events"))
    return windows.flatten_window(out)


# --- pairs, sessions and latest rows ------------------------------------------------------

def distinct_driver_truck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole speed event per distinct (driverId, truckId), null a value: the earliest ingested."""
    speed = speed_table(spark, tables_dir, keep=["ingest_time", "kafka_partition", "kafka_offset"])
    return dedup.first_per_key(speed, ["driverId", "truckId"], ["ingest_time", "kafka_partition", "kafka_offset"],
                               SPEED_COLUMNS)


def driver_truck_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and truck: first and last event time and number of readings."""
    speed = _speed(spark, tables_dir, "driverId", "truckId", "eventTimestamp") \
        .where(F.col("driverId").isNotNull() & F.col("truckId").isNotNull() & F.col("eventTimestamp").isNotNull())
    return speed.groupBy("driverId", "truckId").agg(
        F.min("eventTimestamp").alias("first_seen"), F.max("eventTimestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"))


def truck_trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per truck, trips of readings separated by ten quiet minutes.

    Sessions are built per truck and ten-minute chunk, then merged per
    truck, so a truck with a large share of the readings is not
    sessionized in one task.
    """
    speed = _speed(spark, tables_dir, "truckId", "speed", "eventTimestamp")
    trips = sessions.gap_sessions(speed, "truckId", "eventTimestamp", "10 minutes", ["speed"])
    return trips.select("truckId", "session_start",
                        (F.col("session_last") + F.expr("INTERVAL 10 MINUTES")).alias("session_end"),
                        F.col("rows").alias("readings"), "max_speed",
                        (F.col("sum_speed") / F.col("n_speed")).alias("avg_speed"))


def truck_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per truck, its latest geo event (ties to the highest partition and offset)."""
    geo = geo_table(spark, tables_dir, keep=["kafka_partition", "kafka_offset"],
                    fields=["truckId", "driverId", "eventTimestamp", "eventType", "latitude", "longitude"]) \
        .where(F.col("truckId").isNotNull() & F.col("eventTimestamp").isNotNull())
    return dedup.last_per_key(geo, ["truckId"], ["eventTimestamp", "kafka_partition", "kafka_offset"],
                              ["truckId", "driverId", "eventTimestamp", "eventType", "latitude", "longitude"])


# --- alert analytics ---------------------------------------------------------------------

def alert_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched abnormal geo/speed pairs with the geo time, the basis of the alert reports."""
    geo = joins.filter_abnormal(_geo(spark, tables_dir, "driverId", "truckId", "driverName", "eventType",
                                     "eventTimestamp"))
    speed = _speed(spark, tables_dir, "driverId", "truckId", "route", "speed", "eventTimestamp")
    return joins.interval_join(geo, speed).select(
        F.col("geo.driverId").alias("driverId"), F.col("geo.driverName").alias("driverName"),
        F.col("geo.eventTimestamp").alias("geo_eventTimestamp"),
        F.col("speed.route").alias("route"), F.col("speed.speed").alias("speed"))


def hourly_alert_counts_per_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per geo driver and UTC hour of the geo event, with the top paired speed."""
    pairs = alert_pairs(spark, tables_dir)
    out = pairs.groupBy(windows.window_col("geo_eventTimestamp", "1 hour").alias("window"), "driverId").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("speed").alias("max_speed"))
    return windows.flatten_window(out)


def alerts_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per speed-side route text (byte for byte): count, average speed, distinct drivers."""
    alerts = abnormal_driving_alerts(spark, tables_dir)
    return alerts.groupBy("route").agg(F.count(F.lit(1)).alias("alerts"), F.avg("speed").alias("avg_speed"),
                                       F.countDistinct("driverId").alias("drivers"))


def unmatched_abnormal_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abnormal geo events with no speed reading of the same driver and truck 0-1 s earlier.

    One anti join: events with null ids or times match nothing and stay in.
    """
    geo = joins.filter_abnormal(geo_table(spark, tables_dir))
    speed = _speed(spark, tables_dir, "driverId", "truckId", "eventTimestamp")
    return joins.interval_join(geo, speed, how="left_anti").select(*GEO_COLUMNS)
