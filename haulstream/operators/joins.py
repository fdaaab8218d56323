"""Event-time interval join of geo and speed events and the abnormal-driving alert.

A geo event g matches a speed event s of the same driver and truck when
``s.t <= g.t <= s.t + 1 second``. Every matching pair is output.

On stored tables the join adds a time bucket to the equi-join keys: speed
events fall in one bucket of ``bucket_seconds``, and each geo event is
sent to the (at most two) buckets its interval touches. A driver/truck
pair that carries a large share of all events is thereby split into many
small join groups instead of one task comparing all its rows; every pair
is still found exactly once, because a speed event lives in one bucket.
Live streams use the plain condition, which is what lets the streaming
join evict state by watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.sources.topics import EVENT_TIME_COL

JOIN_KEYS = ("driverId", "truckId")
NORMAL_EVENT_TYPE = "Normal"
DEFAULT_BUCKET_SECONDS = 10


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def interval_condition(geo_ts: Column, speed_ts: Column, lower_seconds: float = 0.0,
                       upper_seconds: float = 1.0) -> Column:
    """``speed_ts + lower <= geo_ts <= speed_ts + upper``, both ends included."""
    lower = F.make_dt_interval(secs=F.lit(lower_seconds))
    upper = F.make_dt_interval(secs=F.lit(upper_seconds))
    return (geo_ts >= speed_ts + lower) & (geo_ts <= speed_ts + upper)


def interval_join(geo: DataFrame, speed: DataFrame, keys: Sequence[str] = JOIN_KEYS,
                  lower_seconds: float = 0.0, upper_seconds: float = 1.0,
                  bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS, how: str = "inner") -> DataFrame:
    """Join geo events to speed events of the same keys ``lower..upper`` seconds earlier.

    The result keeps both inputs under the aliases ``geo`` and ``speed``
    (select with ``F.col("geo.x")``). Nulls in keys or times never match.
    ``bucket_seconds=None`` gives the plain condition required on streams;
    ``how`` may be ``inner``, ``left_semi`` or ``left_anti``.
    """
    g = geo.alias("geo")
    s = speed.alias("speed")
    equal = [F.col(f"geo.{k}") == F.col(f"speed.{k}") for k in keys]
    within = interval_condition(F.col(f"geo.{EVENT_TIME_COL}"), F.col(f"speed.{EVENT_TIME_COL}"),
                                lower_seconds, upper_seconds)
    if bucket_seconds is None:
        cond = equal[0]
        for c in equal[1:]:
            cond = cond & c
        return g.join(s, cond & within, how)
    if bucket_seconds < upper_seconds - lower_seconds:
        raise ValueError("bucket_seconds must be at least the interval length")
    width = int(bucket_seconds * 1_000_000)
    lo_us = int(lower_seconds * 1_000_000)
    hi_us = int(upper_seconds * 1_000_000)
    g_us = _micros(F.col(f"geo.{EVENT_TIME_COL}"))
    s_us = _micros(F.col(f"speed.{EVENT_TIME_COL}"))
    if how == "inner":
        g_buckets = F.array_distinct(F.array(F.floor((g_us - hi_us) / width), F.floor((g_us - lo_us) / width)))
        g = g.withColumn("_bucket", F.explode(g_buckets)).alias("geo")
        s = s.withColumn("_bucket", F.floor(s_us / width)).alias("speed")
    else:  # each geo event must stay one row
        s_buckets = F.array_distinct(F.array(F.floor((s_us + lo_us) / width), F.floor((s_us + hi_us) / width)))
        g = g.withColumn("_bucket", F.floor(g_us / width)).alias("geo")
        s = s.withColumn("_bucket", F.explode(s_buckets)).alias("speed")
    cond = F.col("geo._bucket") == F.col("speed._bucket")
    for c in equal:
        cond = cond & c
    joined = g.join(s, cond & within, how)
    return joined.drop(F.col("geo._bucket")).drop(F.col("speed._bucket")) if how == "inner" \
        else joined.drop("_bucket")


def is_abnormal(event_type: Column, normal: str = NORMAL_EVENT_TYPE) -> Column:
    """Event type present and not exactly ``normal``: case and spaces count, null is dropped."""
    return event_type.isNotNull() & (event_type != F.lit(normal))


def filter_abnormal(geo: DataFrame, normal: str = NORMAL_EVENT_TYPE) -> DataFrame:
    """Keep geo events whose type differs from ``normal``."""
    return geo.where(is_abnormal(F.col("eventType"), normal))


def project_alert(joined: DataFrame) -> DataFrame:
    """Alert row: driver id and name from the geo event, route and speed from the speed event."""
    return joined.select(F.col("geo.driverId").alias("driverId"), F.col("geo.driverName").alias("driverName"),
                         F.col("speed.route").alias("route"), F.col("speed.speed").alias("speed"))


def abnormal_alerts(geo: DataFrame, speed: DataFrame, bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
                    hold_geo_watermark: bool = False) -> DataFrame:
    """Driver, route and speed for each non-normal geo event paired with a speed reading.

    Only the columns the alert needs enter the join. The abnormal filter is
    applied to the geo side before the join (Spark would push it there
    anyway). On a stream that filter sits below the watermark, so only
    abnormal events advance the geo watermark; ``hold_geo_watermark=True``
    keeps the filter after the join instead (``OR eventTimestamp IS NULL``
    stops the pushdown and admits no extra rows, since null times never
    join), so every geo event advances the watermark.
    """
    geo_cols = ["driverId", "truckId", "driverName", "eventType", EVENT_TIME_COL]
    speed_cols = ["driverId", "truckId", "route", "speed", EVENT_TIME_COL]
    g = geo.select(*geo_cols)
    if not hold_geo_watermark:
        joined = interval_join(filter_abnormal(g), speed.select(*speed_cols), bucket_seconds=bucket_seconds)
    else:
        joined = interval_join(g, speed.select(*speed_cols), bucket_seconds=bucket_seconds)
        joined = joined.where(is_abnormal(F.col("geo.eventType"))
                              | F.col(f"geo.{EVENT_TIME_COL}").isNull())
    return project_alert(joined)
