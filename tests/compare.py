"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("speed_messages", "geo_messages", "ticks", "vocabulary", "key_arrivals", "progress_lines")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.12e}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ts.value // 1000
    if hasattr(value, "item") and not isinstance(value, str):
        return _norm(value.item())
    if hasattr(value, "isoformat"):
        return _norm(pd.Timestamp(value))
    return value


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(v, (bytes, bytearray, str)) and pd.isna(v)) else _norm(v)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    got_rows, want_rows = rows(got), rows(duck_df)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    diffs = [(g, w) for g, w in zip(got_rows, want_rows) if g != w]
    assert not diffs, diffs[:3]
