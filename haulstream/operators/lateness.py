"""What a watermark drops when a table is replayed as ordered micro-batches.

With a delay d, batch k reports the watermark ``M(k-1) - d`` where M(k) is
the greatest event time in batches 0..k, but input rows are filtered by
the previous batch's watermark, ``M(k-2) - d``; null times are never late.
Aggregations test a window's end against that bound, deduplication and
joins the row's own time.

The per-batch maxima are one row per batch (the span of the replay, not
its volume); they are gathered once, the bounds are derived from them on
the driver, and the bound table is joined back to the rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.sources.replay import BATCH_COL, local_table

DROP_BOUND_COL = "drop_bound"


@dataclass
class DropBounds:
    """Per-batch drop bounds and the watermark after the last batch."""

    table: DataFrame  # (batch_col, drop_bound), one row per batch
    final_watermark: int | None  # epoch microseconds


def batch_maxima(events: DataFrame, time_col: str, batch_col: str = BATCH_COL) -> dict[int, int | None]:
    """Greatest time per batch in epoch microseconds (None without a timed row); one row per batch."""
    rows = events.groupBy(batch_col).agg(F.unix_micros(F.max(time_col)).alias("m")).collect()
    return {r[batch_col]: r["m"] for r in rows}


def _bounds_table(spark: SparkSession, bounds: dict[int, int | None], batch_col: str) -> DataFrame:
    table = local_table(spark, {batch_col: list(bounds), "_bound_us": list(bounds.values())})
    return table.select(batch_col, F.timestamp_micros("_bound_us").alias(DROP_BOUND_COL))


def joint_bounds(spark: SparkSession, maxima: list[dict[int, int | None]], delay: dt.timedelta,
                 batch_col: str = BATCH_COL) -> DropBounds:
    """Drop bounds of a query over one or more watermarked inputs.

    Each input's watermark is its running maximum time minus ``delay``;
    the query's watermark is the least of those of inputs that have seen
    rows, and never goes back. Rows of batch k are tested against the
    watermark as of batch k-2.
    """
    delay_us = int(delay.total_seconds() * 1_000_000)
    batches = sorted(set().union(*[m.keys() for m in maxima]))
    running: list[int | None] = [None] * len(maxima)
    watermark: int | None = None
    after: dict[int, int | None] = {}
    for b in batches:
        for i, side in enumerate(maxima):
            m = side.get(b)
            if m is not None and (running[i] is None or m > running[i]):
                running[i] = m
        seen = [r for r in running if r is not None]
        if seen:
            candidate = min(seen) - delay_us
            watermark = candidate if watermark is None or candidate > watermark else watermark
        after[b] = watermark
    bounds = {}
    at, bound = 0, None
    for b in batches:
        while batches[at] <= b - 2:  # the watermark never goes back, so the last one counts
            bound = after[batches[at]]
            at += 1
        bounds[b] = bound
    return DropBounds(_bounds_table(spark, bounds, batch_col), watermark)


def drop_bounds(events: DataFrame, time_col: str, delay: dt.timedelta, batch_col: str = BATCH_COL) -> DropBounds:
    """Drop bounds of a single watermarked input."""
    return joint_bounds(events.sparkSession, [batch_maxima(events, time_col, batch_col)], delay, batch_col)


def with_bound(events: DataFrame, bounds: DropBounds, batch_col: str = BATCH_COL) -> DataFrame:
    """Attach each row's batch drop bound (a join on the batch)."""
    return events.join(bounds.table, batch_col, "left")


def is_late_row(time_col: str) -> F.Column:
    """Row rule: the row's time at or before its batch's bound; null times are never late."""
    return F.col(DROP_BOUND_COL).isNotNull() & F.col(time_col).isNotNull() & \
        (F.col(time_col) <= F.col(DROP_BOUND_COL))


def window_accepts(end_col: str = "window_end") -> F.Column:
    """Aggregation rule: a row adds to a window only while the window's end is after the bound."""
    return F.col(DROP_BOUND_COL).isNull() | (F.col(end_col) > F.col(DROP_BOUND_COL))
