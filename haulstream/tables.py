"""Access to the stored tables the jobs read, by name, under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulstream.session import join_path

SPEED_TOPIC_TABLE = "speed_messages"
GEO_TOPIC_TABLE = "geo_messages"
TICKS_TABLE = "ticks"
VOCABULARY_TABLE = "vocabulary"
KEY_ARRIVALS_TABLE = "key_arrivals"
PROGRESS_LINES_TABLE = "progress_lines"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` as stored; column pruning and filters reach the scan."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
