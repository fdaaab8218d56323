"""Telemetry topics: event schemas, live Kafka subscription and typed event streams.

A topic is read either live (``topic_source``) or from a stored table of
its records (topic, kafka_partition, kafka_offset, ingest_time, value).
Both give a DataFrame with a binary ``value``; ``speed_events`` and
``geo_events`` turn either into typed, watermarked events, so one function
serves the batch and the streaming form of every job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from haulstream.functions.event_time import parse_event_time
from haulstream.functions.json_codec import decode_json

SPEED_SCHEMA = StructType([
    StructField("eventTime", StringType()),
    StructField("eventSource", StringType()),
    StructField("truckId", IntegerType()),
    StructField("driverId", IntegerType()),
    StructField("driverName", StringType()),
    StructField("routeId", IntegerType()),
    StructField("route", StringType()),
    StructField("speed", IntegerType()),
])

GEO_SCHEMA = StructType([
    StructField("eventTime", StringType()),
    StructField("eventSource", StringType()),
    StructField("truckId", IntegerType()),
    StructField("driverId", IntegerType()),
    StructField("driverName", StringType()),
    StructField("routeId", IntegerType()),
    StructField("route", StringType()),
    StructField("eventType", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("correlationId", DoubleType()),
])

EVENT_TIME_COL = "eventTimestamp"
EVENT_WATERMARK = "1 hour"
SPEED_COLUMNS = [f.name for f in SPEED_SCHEMA.fields] + [EVENT_TIME_COL]
GEO_COLUMNS = [f.name for f in GEO_SCHEMA.fields] + [EVENT_TIME_COL]
MESSAGE_KEY_COLUMNS = ["topic", "kafka_partition", "kafka_offset"]


def topic_source(spark: SparkSession, brokers: str, topic: str, fail_on_data_loss: bool = True,
                 starting_offsets: str = "latest", extra_options: dict | None = None) -> DataFrame:
    """Subscribe to one Kafka topic as a stream of records.

    The columns are renamed to those of the stored topic tables, so the
    decoders accept both. Requires the Spark Kafka connector on the
    classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ingest_time"), "value")


def narrowed(schema: StructType, fields: Sequence[str] | None) -> StructType:
    """``schema`` restricted to ``fields`` (in schema order); ``eventTimestamp`` stands for ``eventTime``."""
    if fields is None:
        return schema
    wanted = set(fields) | ({"eventTime"} if EVENT_TIME_COL in fields else set())
    return StructType([f for f in schema.fields if f.name in wanted])


def decode_events(messages: DataFrame, schema: StructType, keep: Sequence[str] = (),
                  watermark: str | None = EVENT_WATERMARK, fields: Sequence[str] | None = None) -> DataFrame:
    """Decode records against ``schema`` and append ``eventTimestamp``.

    Every record gives one row, bad ones as nulls. ``fields`` limits the
    decoded fields to those a job uses (each field decodes the same on its
    own), which spares converting long text nobody reads. With
    ``watermark`` set, stateful operators downstream drop rows later than
    that delay; on a batch DataFrame the watermark changes nothing.
    """
    schema = narrowed(schema, fields)
    events = decode_json(messages, schema, keep=keep)
    if "eventTime" not in schema.fieldNames():
        return events
    events = events.withColumn(EVENT_TIME_COL, parse_event_time("eventTime"))
    if watermark:
        events = events.withWatermark(EVENT_TIME_COL, watermark)
    return events


def speed_events(messages: DataFrame, keep: Sequence[str] = (), watermark: str | None = EVENT_WATERMARK,
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Typed nine-column speed events (eight fields and ``eventTimestamp``), or just ``fields``."""
    return decode_events(messages, SPEED_SCHEMA, keep, watermark, fields)


def geo_events(messages: DataFrame, keep: Sequence[str] = (), watermark: str | None = EVENT_WATERMARK,
               fields: Sequence[str] | None = None) -> DataFrame:
    """Typed twelve-column geo events (eleven fields and ``eventTimestamp``), or just ``fields``."""
    return decode_events(messages, GEO_SCHEMA, keep, watermark, fields)
