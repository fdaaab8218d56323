"""Per-key running counts carried across micro-batches, with and without an idle timeout.

Input rows carry the micro-batch they are delivered in. Counts are first
reduced to one row per key and batch, so a key holding a large share of
the rows costs one row per batch afterwards; the running totals and the
timeout rows then come from window functions over those per-batch rows.
``streaming.state`` holds the same logic as a live stateful stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.tables import KEY_ARRIVALS_TABLE, read_table

# The state experiment runs batches 0..1440 five seconds apart; the last one is empty.
EXPERIMENT_LAST_BATCH = 1440
OUTPUT_COLUMNS = ["key", "batch_id", "count"]


def per_batch_counts(arrivals: DataFrame, key_col: str = "value", batch_col: str = "batch_id") -> DataFrame:
    """``(key, batch_id, n)``: rows per exact key string (null a key) and batch."""
    return arrivals.groupBy(F.col(key_col).alias("key"), F.col(batch_col).alias("batch_id")) \
        .agg(F.count(F.lit(1)).alias("n"))


def running_counts(counts: DataFrame) -> DataFrame:
    """Each key's total rows up to and including each batch in which it has rows."""
    upto = Window.partitionBy("key").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("key", "batch_id", F.sum("n").over(upto).cast("bigint").alias("count"))


def idle_timeout_counts(counts: DataFrame, last_batch: int, evict: bool) -> DataFrame:
    """Running counts when a key idle for one batch times out.

    Batches run further apart than the timeout, so a key with no rows in
    the batch after one where it had rows times out there and emits -1.
    Without ``evict`` the -1 is stored and later rows add to it (a key
    returning with n rows reports n - 1); with ``evict`` the state is
    removed and counting restarts. No timeout fires after ``last_batch``.
    """
    by_key = Window.partitionBy("key").orderBy("batch_id")
    runs = counts.withColumn("_prev", F.lag("batch_id").over(by_key)) \
        .withColumn("_next", F.lead("batch_id").over(by_key)) \
        .withColumn("_starts", F.when(F.col("_prev").isNull() | (F.col("batch_id") != F.col("_prev") + 1), 1)
                    .otherwise(0))
    runs = runs.withColumn("_run", F.sum("_starts").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    within = Window.partitionBy("key", "_run").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.lit(0) if evict else F.when(F.col("_run") > 1, F.lit(-1)).otherwise(F.lit(0))
    emitted = runs.select("key", "batch_id", (F.sum("n").over(within) + carried).cast("bigint").alias("count"),
                          "_next")
    timeouts = emitted.where((F.col("_next").isNull() | (F.col("_next") != F.col("batch_id") + 1))
                             & (F.col("batch_id") + 1 <= last_batch)) \
        .select("key", (F.col("batch_id") + 1).alias("batch_id"), F.lit(-1).cast("bigint").alias("count"))
    return emitted.select(*OUTPUT_COLUMNS).unionByName(timeouts)


def keyed_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and batch with rows: the key's running row count, with no timeout."""
    return running_counts(per_batch_counts(read_table(spark, tables_dir, KEY_ARRIVALS_TABLE)))


def keyed_count_idle_timeout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts with a one-second idle timeout that emits and stores -1."""
    counts = per_batch_counts(read_table(spark, tables_dir, KEY_ARRIVALS_TABLE))
    return idle_timeout_counts(counts, EXPERIMENT_LAST_BATCH, evict=False)


def keyed_count_timeout_evict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts with a one-second idle timeout that emits -1 and forgets the key."""
    counts = per_batch_counts(read_table(spark, tables_dir, KEY_ARRIVALS_TABLE))
    return idle_timeout_counts(counts, EXPERIMENT_LAST_BATCH, evict=True)
