"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """(key, label) of about ``most`` rows of each label at most, drawn by the hash of ``key``; the same on every run.

    Rows with a null label or key are left out. The result is small enough to send to every task that
    looks for the rows' texts, so no text is shuffled for a sample.
    """
    rows = rows.select(key, label).where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = rows.groupBy(label).agg(F.count("*").alias("rows"))
    share = F.least(F.lit(1.0), F.lit(float(most)) / F.col("rows"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = rows.join(F.broadcast(counts.select(label, share.alias("share"))), label)  # a row for each label
    return F.broadcast(drawn.where(draw < F.col("share")).select(key, label))
