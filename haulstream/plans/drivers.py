"""Driver and truck histories: daily safety, truck assignments, double bookings, hotspots and speed before abnormal events."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.event_time import utc_date
from haulstream.operators import joins, sessions
from haulstream.session import new_work_dir
from haulstream.sources.topics import geo_events, speed_events
from haulstream.tables import GEO_TOPIC_TABLE, SPEED_TOPIC_TABLE, read_table
from haulstream.plans.telemetry import geo_table, speed_table

SAFETY_COLUMNS = ["day", "driverId", "readings", "max_speed", "avg_speed", "geo_events", "abnormal_events", "alerts"]
CONTEXT_SECONDS = 300


# --- daily driver safety -------------------------------------------------------------------

def driver_days(speed_messages: DataFrame, geo_messages: DataFrame) -> DataFrame:
    """Readings, speeds, abnormal events and alerts per driver and UTC day.

    Redelivered records (equal bytes) count once. An abnormal geo event
    with any matching speed reading is one alert, on the geo event's day.
    """
    timed = F.col("driverId").isNotNull() & F.col("eventTimestamp").isNotNull()
    speed = speed_events(speed_messages.select("value").distinct(),
                         fields=["driverId", "truckId", "speed", "eventTimestamp"]).where(timed)
    geo = geo_events(geo_messages.select("value").distinct(),
                     fields=["driverId", "truckId", "eventType", "eventTimestamp"]).where(timed)
    alerts = joins.interval_join(joins.filter_abnormal(geo), speed, how="left_semi")
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def counted(rows: DataFrame, speed=F.lit(None).cast("int"), readings=none, geo=none, abnormal=none, alerts=none):
        return rows.select(utc_date("eventTimestamp").alias("day"), "driverId", speed.alias("speed"),
                           readings.alias("readings"), geo.alias("geo_events"), abnormal.alias("abnormal_events"),
                           alerts.alias("alerts"))

    is_abnormal = F.coalesce(joins.is_abnormal(F.col("eventType")), F.lit(False)).cast("long")
    rows = counted(speed, speed=F.col("speed"), readings=one) \
        .unionByName(counted(geo, geo=one, abnormal=is_abnormal)).unionByName(counted(alerts, alerts=one))
    counts = [F.sum(c).alias(c) for c in ("readings", "geo_events", "abnormal_events", "alerts")]
    return rows.groupBy("day", "driverId").agg(F.max("speed").alias("max_speed"), F.avg("speed").alias("avg_speed"),
                                               *counts).select(*SAFETY_COLUMNS)


def write_days(rows: DataFrame, folder: str) -> None:
    """Add ``rows`` to the table at ``folder``, divided by ``day``, as the newest run of each of their days.

    Nothing is overwritten: readers take a day's newest run, so running a
    day again replaces its rows, and a run that fails leaves the old ones.
    """
    rows.withColumn("run", F.lit(time.time_ns() // 1000)).hint("rebalance", "day") \
        .write.mode("append").partitionBy("day", "run").parquet(folder)


def read_days(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """``columns`` of the table that ``write_days`` keeps at ``folder``: the newest run of every day."""
    runs = spark.read.parquet(folder)
    newest = runs.groupBy("day").agg(F.max("run").alias("run"))
    return runs.join(newest, ["day", "run"], "left_semi").select(*columns)


def driver_day_safety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily driver safety table, written by day and read back."""
    rows = driver_days(read_table(spark, tables_dir, SPEED_TOPIC_TABLE), read_table(spark, tables_dir, GEO_TOPIC_TABLE))
    folder = new_work_dir(spark, "driver-days")
    types = rows.schema
    write_days(rows, folder)
    if not spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
            .option("pathGlobFilter", "*.parquet").load(folder).select("path").head(1):
        return spark.createDataFrame([], types)  # no driver on any day: the table has no files yet
    return read_days(spark, folder, SAFETY_COLUMNS)


# --- truck assignments ---------------------------------------------------------------------

def _numbered_runs(group: str, order: str) -> str:
    """SQL text numbering, within ``group``, the runs of equal drivers in the order given."""
    return (f"sum(CASE WHEN driverId = before THEN 0 ELSE 1 END) OVER "
            f"(PARTITION BY {group} ORDER BY {order} ROWS UNBOUNDED PRECEDING)")


def driver_runs(readings: DataFrame, group: list[str]) -> DataFrame:
    """Merge neighbouring rows (``first``, ``last``, driverId) of the same driver within ``group``."""
    over = ", ".join(group)
    marked = readings.withColumn("before", F.expr(f"lag(driverId) OVER (PARTITION BY {over} ORDER BY first, driverId)"))
    numbered = marked.withColumn("run", F.expr(_numbered_runs(over, "first, driverId")))
    return numbered.groupBy(*group, "run", "driverId").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
        .drop("run")


def truck_assignment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who drove which truck when: one row per unbroken stretch of readings by the same driver.

    Stretches are found per truck and hour first and then joined up per
    truck, so a busy truck's readings never meet in one task.
    """
    speed = speed_table(spark, tables_dir, fields=["truckId", "driverId", "eventTimestamp"]) \
        .where("truckId IS NOT NULL AND driverId IS NOT NULL AND eventTimestamp IS NOT NULL")
    readings = speed.select("truckId", "driverId", F.col("eventTimestamp").alias("first")).distinct() \
        .withColumn("last", F.col("first")).withColumn("hour", F.floor(F.unix_micros("first") / 3_600_000_000))
    stretches = driver_runs(driver_runs(readings, ["truckId", "hour"]), ["truckId"])
    return stretches.select("truckId", "driverId", F.col("first").alias("assigned_from"), F.col("last").alias("last_seen"),
                            F.expr("lead(first) OVER (PARTITION BY truckId ORDER BY first, driverId)")
                            .alias("assigned_until"))


# --- speed before abnormal events ------------------------------------------------------------

def abnormal_event_speed_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each abnormal geo event, the same driver and truck's readings of the five minutes before it.

    Both sides also join on five-minute buckets, which splits a busy pair
    into small groups; an event looks into the two buckets it can reach.
    """
    event = ["kafka_partition", "kafka_offset", "driverId", "truckId", "eventTimestamp", "eventType"]
    width = CONTEXT_SECONDS * 1_000_000
    geo = joins.filter_abnormal(geo_table(spark, tables_dir, keep=event[:2], fields=event[2:])).select(*event)
    at = F.unix_micros("eventTimestamp")
    geo = geo.withColumn("bucket", F.explode(F.array(F.floor(at / width) - 1, F.floor(at / width))))
    speed = speed_table(spark, tables_dir, fields=["driverId", "truckId", "speed", "eventTimestamp"]) \
        .where("speed IS NOT NULL AND driverId IS NOT NULL AND truckId IS NOT NULL AND eventTimestamp IS NOT NULL") \
        .select("driverId", "truckId", "speed", at.alias("read_at"), F.floor(at / width).alias("bucket"))
    g, s = geo.alias("g"), speed.alias("s")
    back = F.unix_micros("g.eventTimestamp") - F.col("s.read_at")
    joined = g.join(s, (F.col("g.driverId") == F.col("s.driverId")) & (F.col("g.truckId") == F.col("s.truckId"))
                    & (F.col("g.bucket") == F.col("s.bucket")) & back.between(0, width), "left")
    # time and speed in one integer, the later time first: its maximum is the latest reading, the fastest on a tie
    latest = (F.lit(width) - back) * F.lit(1 << 32) + F.col("s.speed").cast("long") + F.lit(1 << 31)
    out = joined.groupBy(*[F.col(f"g.{c}").alias(c) for c in event]).agg(
        F.count("s.speed").alias("readings"), F.max("s.speed").alias("max_speed"), F.avg("s.speed").alias("avg_speed"),
        F.max(latest).alias("latest"))
    return out.select(*event, "readings", "max_speed", "avg_speed",
                      (F.pmod("latest", F.lit(1 << 32)) - F.lit(1 << 31)).cast("int").alias("last_speed"))


# --- drivers in two trucks at once -------------------------------------------------------------

def driver_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drives of one driver in two trucks that overlap in time: shared log-ins or wrongly assigned devices.

    A drive is a series of readings less than ten minutes apart. Drives meet in each hour that both touch, so a
    busy driver's are spread over many tasks, and a pair counts in the hour in which its overlap starts.
    """
    speed = speed_table(spark, tables_dir, fields=["driverId", "truckId", "eventTimestamp"]) \
        .where("driverId IS NOT NULL AND truckId IS NOT NULL")
    hour = lambda column: F.floor(F.unix_micros(column) / F.lit(3_600_000_000))
    drives = sessions.gap_sessions(speed, ["driverId", "truckId"], "eventTimestamp", "10 minutes") \
        .select("driverId", "truckId", "session_start", "session_last",
                F.explode(F.sequence(hour("session_start"), hour("session_last"))).alias("hour"))
    a, b = drives.alias("a"), drives.alias("b")
    pairs = a.join(b, (F.col("a.driverId") == F.col("b.driverId")) & (F.col("a.hour") == F.col("b.hour"))
                   & (F.col("a.truckId") < F.col("b.truckId")) & (F.col("a.session_start") <= F.col("b.session_last"))
                   & (F.col("b.session_start") <= F.col("a.session_last")))
    overlaps = pairs.select("a.driverId", F.col("a.truckId").alias("truck_a"), F.col("b.truckId").alias("truck_b"),
                            F.greatest("a.session_start", "b.session_start").alias("overlap_start"),
                            F.least("a.session_last", "b.session_last").alias("overlap_end"), "a.hour")
    return overlaps.where(F.col("hour") == hour("overlap_start")).drop("hour")


# --- where abnormal driving concentrates ---------------------------------------------------------

def _cell(degrees: str) -> Column:
    """Hundredths of a degree, rounded down, of the shortest decimal that stands for the number."""
    return F.floor(F.col(degrees).cast("decimal(38,30)") * 100).cast("int")


def abnormal_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of 0.01 by 0.01 degrees with abnormal events: their share of all events, and how many drivers had them.

    Many drivers point to the road, one to the driver. Redelivered records count once.
    """
    messages = read_table(spark, tables_dir, GEO_TOPIC_TABLE).select("value").distinct()
    geo = geo_events(messages, fields=["driverId", "eventType", "latitude", "longitude"]) \
        .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    abnormal = F.coalesce(joins.is_abnormal(F.col("eventType")), F.lit(False))
    cells = geo.groupBy(_cell("latitude").alias("cell_lat"), _cell("longitude").alias("cell_lon")).agg(
        F.count("*").alias("events"), F.count_if(abnormal).alias("abnormal_events"),
        F.count_distinct(F.when(abnormal, F.col("driverId"))).alias("drivers"))
    return cells.where("abnormal_events > 0").select(
        "cell_lat", "cell_lon", "events", "abnormal_events", (F.col("abnormal_events") / F.col("events")).alias("abnormal_share"), "drivers")
