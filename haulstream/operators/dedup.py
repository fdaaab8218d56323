"""Keeping one row per key.

A group-by with ``min_by`` over a struct of the columns is used instead of
a ranking window: it aggregates partially on each map task, so a key that
holds a large share of the rows reaches the shuffle as one row per task,
and the kept row is a single whole record, chosen deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (null is a value): the row smallest by ``order``.

    ``columns`` lists the output columns (all by default); they all come
    from the same input row.
    """
    cols = list(columns) if columns is not None else df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    kept = df.groupBy(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)]) \
        .agg(F.min_by(payload, ordering).alias("_row"))
    return kept.select("_row.*")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row greatest by ``order``."""
    cols = list(columns) if columns is not None else df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    kept = df.groupBy(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)]) \
        .agg(F.max_by(payload, ordering).alias("_row"))
    return kept.select("_row.*")
