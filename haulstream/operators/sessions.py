"""Gap-based sessions per key that stay parallel when one key holds most of the rows.

A plain ``session_window`` group-by sends every row of a key to one task
before merging. Here rows are first aggregated per key and time chunk, so a
busy key is spread over its chunks (chunks longer than the gap also use
``session_window``), then the partial sessions of each key are merged where the
gap between them is shorter than the session gap. With chunks as long as
the gap, a chunk holds at most one gap-length of a key's rows and yields at
most one partial session per key, so the second step has at most one row
per key and chunk. The result equals sessionizing each key's rows directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstream.functions.event_time import period_micros, utc_floor


def gap_sessions(df: DataFrame, key: str | Sequence[str], time_col: str, gap: str, measures: Sequence[str] = (),
                 chunk: str | None = None) -> DataFrame:
    """Sessions per ``key``: a new one starts where the gap to the previous row is ``gap`` or more.

    ``key`` is a column or several. Output: key, ``session_start`` (first time), ``session_last`` (last time),
    ``rows``, and for each measure ``max_<m>``, ``sum_<m>``, ``n_<m>`` (non-null
    count) to finish averages. Rows without a time are ignored.
    """
    keys = [key] if isinstance(key, str) else list(key)
    timed = df.where(F.col(time_col).isNotNull()).withColumn("_chunk", utc_floor(time_col, chunk or gap))
    parts = [F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.count(F.lit(1)).alias("_rows")]
    for m in measures:
        parts += [F.max(m).alias(f"_max_{m}"), F.sum(m).alias(f"_sum_{m}"), F.count(m).alias(f"_n_{m}")]
    # rows of a chunk no longer than the gap always belong together
    within = [F.session_window(time_col, gap)] if chunk and period_micros(chunk) > period_micros(gap) else []
    partial = timed.groupBy(*keys, "_chunk", *within).agg(*parts)
    ordered = Window.partitionBy(*keys).orderBy("_first", "_last")
    gap_interval = F.expr(f"INTERVAL {gap}")
    starts = F.when(F.lag("_last").over(ordered).isNull()
                    | (F.col("_first") >= F.lag("_last").over(ordered) + gap_interval), 1).otherwise(0)
    numbered = partial.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    merged: list[Column] = [F.min("_first").alias("session_start"), F.max("_last").alias("session_last"),
                            F.sum("_rows").alias("rows")]
    for m in measures:
        merged += [F.max(f"_max_{m}").alias(f"max_{m}"), F.sum(f"_sum_{m}").alias(f"sum_{m}"),
                   F.sum(f"_n_{m}").alias(f"n_{m}")]
    return numbered.groupBy(*keys, "_session").agg(*merged).drop("_session")
