"""Event-time windows: assignment, per-group column statistics and the append rule."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_col(time_col: str, size: str, slide: str | None = None) -> Column:
    """Epoch-aligned window ``[start, start + size)``, sliding every ``slide`` (tumbling if None)."""
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def flatten_window(df: DataFrame, window: str = "window") -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` in front."""
    rest = [c for c in df.columns if c != window]
    return df.select(F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end"),
                     *rest)


def sliding_windows(df: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    """One row per window containing the row's time (size/slide rows each); null times drop out."""
    return flatten_window(df.where(F.col(time_col).isNotNull())
                          .select(window_col(time_col, size, slide).alias("window"), *df.columns))


def stat_exprs(columns: Sequence[str]) -> list[Column]:
    """max, min and avg of each column, in that order, named ``max_<c>``, ``min_<c>``, ``avg_<c>``."""
    out = []
    for c in columns:
        out += [F.max(c).alias(f"max_{c}"), F.min(c).alias(f"min_{c}"), F.avg(c).alias(f"avg_{c}")]
    return out


def column_stats(df: DataFrame, keys: Sequence[Column | str], columns: Sequence[str],
                 extra: Sequence[Column] = ()) -> DataFrame:
    """One aggregation of max, min and avg per column per group; partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(*stat_exprs(columns), *extra)


def windowed_stats(df: DataFrame, time_col: str, size: str, slide: str | None, keys: Sequence[str],
                   columns: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per window and keys, max/min/avg of ``columns``; rows without a time are ignored."""
    timed = df.where(F.col(time_col).isNotNull())
    grouped = column_stats(timed, [window_col(time_col, size, slide).alias("window"), *keys], columns, extra)
    return flatten_window(grouped)


def max_time(df: DataFrame, time_col: str) -> int | None:
    """Greatest non-null time in epoch microseconds: one scalar, as the engine's watermark tracker keeps it."""
    return df.agg(F.unix_micros(F.max(time_col)).alias("m")).first()["m"]


def watermark_after(df: DataFrame, time_col: str, delay: str) -> int | None:
    """The watermark (epoch microseconds) once every row has been seen: greatest time minus ``delay``."""
    latest = max_time(df, time_col)
    return None if latest is None else latest - int(parse_duration(delay).total_seconds() * 1_000_000)


def closed_by(df: DataFrame, watermark_us: int | None, end_col: str = "window_end") -> DataFrame:
    """Windows an append-mode query has emitted once the watermark (epoch microseconds) got there."""
    if watermark_us is None:
        return df.where(F.lit(False))
    return df.where(F.col(end_col) <= F.timestamp_micros(F.lit(watermark_us).cast("bigint")))


def parse_duration(text: str) -> dt.timedelta:
    """'1 hour', '10 minutes', '10 seconds' and the like as a timedelta."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    seconds = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return dt.timedelta(seconds=float(amount) * seconds)


def seconds_of(text: str) -> float:
    return parse_duration(text).total_seconds()


def pane_partials(df: DataFrame, time_col: str, slide: str, keys: Sequence[str], columns: Sequence[str],
                  count_as: str | None = None, last_by: tuple[str, str, str] | None = None,
                  pane_keys: Sequence[str] = ()) -> DataFrame:
    """Per tumbling pane of width ``slide`` and keys: mergeable partial aggregates ("panes").

    Each row is aggregated once (partially before the shuffle). Columns:
    ``_pane`` (start), keys, ``pane_keys``, ``_tmax`` (greatest time in the
    pane), and per column ``_max_c``, ``_min_c``, ``_sum_c``, ``_n_c``;
    ``_rows`` with ``count_as``; ``_last`` and ``_last_order`` with ``last_by``.
    """
    timed = df.where(F.col(time_col).isNotNull())
    parts = [F.max(time_col).alias("_tmax")]
    for c in columns:
        parts += [F.max(c).alias(f"_max_{c}"), F.min(c).alias(f"_min_{c}"), F.sum(c).alias(f"_sum_{c}"),
                  F.count(c).alias(f"_n_{c}")]
    if count_as:
        parts.append(F.count(F.lit(1)).alias("_rows"))
    if last_by:
        value, order, _ = last_by
        parts += [F.max_by(value, order).alias("_last"), F.max(order).alias("_last_order")]
    return timed.groupBy(F.window(time_col, slide).start.alias("_pane"), *keys, *pane_keys).agg(*parts)


def expand_panes(panes: DataFrame, size: str, slide: str) -> DataFrame:
    """Each pane once per window that contains it, with ``window_start`` and ``window_end``."""
    size_s, slide_s = seconds_of(size), seconds_of(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    n = int(size_s // slide_s)
    offset = F.make_dt_interval(secs=F.col("_k") * F.lit(slide_s))
    return panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))) \
        .withColumn("window_start", F.col("_pane") - offset) \
        .withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(size_s)))


def pane_window_stats(df: DataFrame, time_col: str, size: str, slide: str, keys: Sequence[str],
                      columns: Sequence[str], count_as: str | None = None, last_by: tuple[str, str, str] | None = None,
                      pane_keys: Sequence[str] = ()) -> DataFrame:
    """Pane partial aggregates expanded into the size/slide windows that contain each pane.

    Aggregating every row into each of its windows gives the same result
    as ``combine_panes`` over this, at a fraction of the rows expanded and
    shuffled.
    """
    partial = pane_partials(df, time_col, slide, keys, columns, count_as, last_by, pane_keys)
    return expand_panes(partial, size, slide)


def combine_panes(expanded: DataFrame, size: str, keys: Sequence[str], columns: Sequence[str],
                  count_as: str | None = None, last_by: tuple[str, str, str] | None = None) -> DataFrame:
    """Second step of ``pane_window_stats``: merge the pane aggregates of each window."""
    merged = []
    for c in columns:
        merged += [F.max(f"_max_{c}").alias(f"max_{c}"), F.min(f"_min_{c}").alias(f"min_{c}"),
                   (F.sum(f"_sum_{c}") / F.sum(f"_n_{c}")).cast("double").alias(f"avg_{c}")]
    if count_as:
        merged.append(F.sum("_rows").alias(count_as))
    if last_by:
        merged.append(F.max_by("_last", "_last_order").alias(last_by[2]))
    out = expanded.groupBy("window_start", *keys).agg(*merged)
    window_end = F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds_of(size)))
    return out.select("window_start", window_end.alias("window_end"), *out.columns[1:])


def pane_watermark(panes: DataFrame, delay: str) -> int | None:
    """Watermark (epoch microseconds) after all rows: greatest pane time minus ``delay``."""
    return watermark_after(panes, "_tmax", delay)


def sliding_stats(df: DataFrame, time_col: str, size: str, slide: str, keys: Sequence[str], columns: Sequence[str],
                  count_as: str | None = None, last_by: tuple[str, str, str] | None = None) -> DataFrame:
    """Per sliding window and keys: max/min/avg of ``columns`` through panes (batch DataFrames)."""
    expanded = pane_window_stats(df, time_col, size, slide, keys, columns, count_as, last_by)
    return combine_panes(expanded, size, keys, columns, count_as, last_by)
