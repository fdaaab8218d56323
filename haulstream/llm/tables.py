"""Corpus tables and intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.session import join_path, shared_root


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where the loss of an executor cannot reach it.

    Spark removes the files with the last reference to them if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def text_parts(items: DataFrame, most_bytes: int) -> Iterator[list[tuple]]:
    """All (item_id, text) of ``items`` with a text, about ``most_bytes`` of them at a time, in a fixed order."""
    items = items.select("item_id", "text").where("text is not null")
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // most_bytes)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield sorted((tuple(row) for row in chosen.collect()), key=repr)
