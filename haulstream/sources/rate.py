"""Synthetic tick streams: ``(timestamp, value)`` rows generated on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def rate_source(spark: SparkSession, rows_per_second: int, ramp_up_seconds: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Ticks at a target rate after a linear ramp-up; ``value`` counts up from 0."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second)) \
        .option("rampUpTime", f"{int(ramp_up_seconds)}s")
    if partitions:
        reader = reader.option("numPartitions", int(partitions))
    return reader.load()


def rate_batches(spark: SparkSession, rows_per_batch: int, partitions: int | None = None,
                 start_ms: int = 0, advance_ms_per_batch: int = 1000) -> DataFrame:
    """Repeatable ticks: a fixed number of rows per micro-batch with event times that advance per batch."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch)) \
        .option("startTimestamp", int(start_ms)).option("advanceMillisPerBatch", int(advance_ms_per_batch))
    if partitions:
        reader = reader.option("numPartitions", int(partitions))
    return reader.load()
