"""Jobs whose result is not fixed row for row: checked against brute force, tolerances and laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from haulstream.plans import replayed, telemetry, workloads
from haulstream.plans.reference_sql import RECORD_KEEP, SLIDING_HOUR, decoded
from haulstream.sources.topics import SPEED_COLUMNS, SPEED_SCHEMA
from haulstream.streaming import jobs
from tests.conftest import data_root


def _decoded_speed(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW speed_messages AS SELECT * FROM '{tables_dir}/speed_messages.parquet'")
    con.execute(f"CREATE TABLE speed AS {decoded('speed_messages', SPEED_SCHEMA, RECORD_KEEP)}")
    return con


def _key(v):
    return (v is None, str(v))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_driver_truck_one_whole_record_per_pair(spark, which, request):
    tables = request.getfixturevalue(which)
    got = [tuple(r) for r in telemetry.distinct_driver_truck(spark, tables).collect()]
    con = _decoded_speed(tables)
    pairs = con.execute("SELECT DISTINCT driverId, truckId FROM speed").fetchall()
    assert sorted(((r[3], r[2]) for r in got), key=lambda p: tuple(map(_key, p))) == \
        sorted(pairs, key=lambda p: tuple(map(_key, p)))
    decoded_rows = {tuple(r) for r in telemetry.speed_event_decode(spark, tables).collect()}
    assert all(r in decoded_rows for r in got)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_driver_truck_streamed_takes_earliest_on_time_batch(spark, which, request):
    tables = request.getfixturevalue(which)
    got = [tuple(r) for r in replayed.distinct_driver_truck_streamed(spark, tables).collect()]
    late = {(r["kafka_partition"], r["kafka_offset"]) for r in replayed.late_row_drop(spark, tables).collect()}
    records = replayed.replayed_speed(spark, tables).select("batch_index", "kafka_partition", "kafka_offset",
                                                            *SPEED_COLUMNS).collect()
    earliest, rows_of = {}, {}
    for r in records:
        if (r["kafka_partition"], r["kafka_offset"]) in late:
            continue
        pair = (r["driverId"], r["truckId"])
        b = r["batch_index"]
        if pair not in earliest or b < earliest[pair]:
            earliest[pair], rows_of[pair] = b, set()
        if b == earliest[pair]:
            rows_of[pair].add(tuple(r[c] for c in SPEED_COLUMNS))
    assert sorted(((r[3], r[2]) for r in got), key=str) == sorted(earliest, key=str)
    assert all(r in rows_of[(r[3], r[2])] for r in got)


def _within_watermark_brute_force(spark, tables):
    """Plain-Python walk of the replay: record by record in batch order, expiring entries by the bound."""
    bounds = {}
    rows = replayed.replayed_speed(spark, tables).select("batch_index", "ingest_time", "kafka_partition",
                                                         "kafka_offset", *SPEED_COLUMNS).collect()
    maxima = {}
    for r in rows:
        if r["eventTimestamp"] is not None:
            maxima[r["batch_index"]] = max(maxima.get(r["batch_index"], r["eventTimestamp"]), r["eventTimestamp"])
    batches = sorted({r["batch_index"] for r in rows})
    running = None
    after = {}
    for b in batches:
        if b in maxima and (running is None or maxima[b] > running):
            running = maxima[b]
        after[b] = None if running is None else running - dt.timedelta(hours=1)
    for b in batches:
        earlier = [after[x] for x in batches if x <= b - 2 and after[x] is not None]
        bounds[b] = max(earlier) if earlier else None
    state, out = {}, []
    for r in sorted(rows, key=lambda r: (r["batch_index"], r["ingest_time"], r["kafka_partition"], r["kafka_offset"])):
        bound, t = bounds[r["batch_index"]], r["eventTimestamp"]
        if bound is not None and t is not None and t <= bound:
            continue
        key = (r["driverId"], r["truckId"])
        expiry, batch = state.get(key, (None, None))
        if expiry is not None and (bound is None or expiry > bound or batch == r["batch_index"]):
            continue  # what a batch stores lasts until its end at least
        state[key] = (dt.datetime(1970, 1, 1) if t is None else t) + dt.timedelta(hours=1), r["batch_index"]
        out.append(tuple(r[c] for c in SPEED_COLUMNS))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_pairs_within_watermark_matches_brute_force(spark, which, request):
    tables = request.getfixturevalue(which)
    got = [tuple(r) for r in jobs.distinct_pairs_within_watermark(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(_within_watermark_brute_force(spark, tables), key=str)


def test_approx_distinct_trucks_within_tolerance(spark, small_dir):
    got = {r["window_start"]: (r["readings"], r["trucks"])
           for r in telemetry.approx_distinct_trucks_per_window(spark, small_dir).collect()}
    con = _decoded_speed(small_dir)
    exact = con.execute("SELECT window_start, count(*), count(DISTINCT truckId) FROM "
                        + SLIDING_HOUR.format(src="(SELECT * FROM speed WHERE truckId IS NOT NULL)")
                        + " w GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for start, readings, trucks in exact:
        est = got[start.replace(tzinfo=None) if start.tzinfo else start]
        assert est[0] == readings and abs(est[1] - trucks) <= max(2, 0.05 * trucks)


def _rank_ok(values, answer, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(ranks) and any(abs(r - q * n) <= max(1, 0.01 * n) for r in ranks)


def test_approx_speed_quantiles_within_rank_tolerance(spark, small_dir):
    got = telemetry.approx_speed_quantiles_per_driver(spark, small_dir).collect()
    con = _decoded_speed(small_dir)
    speeds = {}
    for d, s in con.execute("SELECT driverId, speed FROM speed WHERE driverId IS NOT NULL AND speed IS NOT NULL"
                            ).fetchall():
        speeds.setdefault(d, []).append(s)
    assert {r["driverId"] for r in got} == set(speeds)
    for r in got:
        assert r["readings"] == len(speeds[r["driverId"]])
        assert _rank_ok(speeds[r["driverId"]], r["p50_speed"], 0.5)
        assert _rank_ok(speeds[r["driverId"]], r["p95_speed"], 0.95)


def test_synthetic_bucket_distribution(spark):
    tables = os.path.join(data_root(), "sf0.1")
    rows = workloads.synthetic_group_keys(spark, tables).groupBy("bucket").count().collect()
    n = sum(r["count"] for r in rows)
    shares = {r["bucket"]: r["count"] / n for r in rows}
    assert all(-49 <= b <= 49 for b in shares)
    for b in range(-49, 50):
        p = 0.02 if b == 0 else 0.01
        assert abs(shares.get(b, 0.0) - p) <= 4 * math.sqrt(p * (1 - p) / n), b
    mods = workloads.synthetic_group_keys(spark, tables).where("mod != value % 100").count()
    assert mods == 0
