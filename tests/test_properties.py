"""Properties over generated inputs: bucketed join equals the plain join, windows, stats and dedup laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulstream.operators import dedup, joins, windows

BASE = dt.datetime(2025, 6, 2, 12, 0, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Times within a minute, in milliseconds, so many fall near bucket edges and one second apart.
times = st.one_of(st.none(), st.integers(min_value=0, max_value=60_000).map(lambda ms: BASE + dt.timedelta(milliseconds=ms)))
keys = st.one_of(st.none(), st.integers(min_value=1, max_value=3))
events = st.lists(st.tuples(keys, keys, times), min_size=0, max_size=25)


def _df(spark, rows):
    return spark.createDataFrame(rows, "driverId int, truckId int, eventTimestamp timestamp")


@SETTINGS
@given(geo=events, speed=events, bucket=st.sampled_from([1, 2, 10, 60]))
def test_bucketed_interval_join_equals_plain_join(spark, geo, speed, bucket):
    g = _df(spark, geo).withColumn("gid", F.monotonically_increasing_id())
    s = _df(spark, speed).withColumn("sid", F.monotonically_increasing_id())
    pick = [F.col("geo.gid"), F.col("speed.sid")]
    bucketed = joins.interval_join(g, s, bucket_seconds=bucket).select(*pick).collect()
    plain = joins.interval_join(g, s, bucket_seconds=None).select(*pick).collect()
    assert sorted(map(tuple, bucketed)) == sorted(map(tuple, plain))


@SETTINGS
@given(rows=events)
def test_six_sliding_windows_per_timed_row(spark, rows):
    df = _df(spark, rows)
    assigned = windows.sliding_windows(df, "eventTimestamp", "1 hour", "10 minutes")
    timed = [r for r in rows if r[2] is not None]
    assert assigned.count() == 6 * len(timed)
    assert assigned.where((F.col("eventTimestamp") < F.col("window_start"))
                          | (F.col("eventTimestamp") >= F.col("window_end"))).count() == 0


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(-5, 200))), max_size=30))
def test_min_avg_max_order(spark, rows):
    df = spark.createDataFrame(rows, "k int, speed int")
    for r in windows.column_stats(df, ["k"], ["speed"]).collect():
        if r["avg_speed"] is not None:
            assert r["min_speed"] <= r["avg_speed"] <= r["max_speed"]


@SETTINGS
@given(rows=events)
def test_first_per_key_is_idempotent_and_keeps_whole_rows(spark, rows):
    df = _df(spark, rows).withColumn("rid", F.monotonically_increasing_id())
    once = dedup.first_per_key(df, ["driverId", "truckId"], ["rid"])
    twice = dedup.first_per_key(once, ["driverId", "truckId"], ["rid"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == len({(r[0], r[1]) for r in rows})
    same = once.alias("o").join(df.alias("d"), "rid")
    whole = F.col("o.driverId").eqNullSafe(F.col("d.driverId")) & F.col("o.truckId").eqNullSafe(F.col("d.truckId")) \
        & F.col("o.eventTimestamp").eqNullSafe(F.col("d.eventTimestamp"))
    assert same.count() == once.count() and same.where(~whole).count() == 0


def _python_sessions(rows, gap):
    out = {}
    for key in {r[0] for r in rows}:
        times = sorted(t for k, t in rows if k == key and t is not None)
        sessions, start, last, n = [], None, None, 0
        for t in times:
            if last is not None and t - last >= gap:
                sessions.append((key, start, last, n))
                start, n = None, 0
            start = t if start is None else start
            last, n = t, n + 1
        if start is not None:
            sessions.append((key, start, last, n))
        out[key] = sessions
    return sorted(s for v in out.values() for s in v)


minutes = st.integers(min_value=0, max_value=180).map(lambda m: BASE + dt.timedelta(minutes=m, seconds=m % 7))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 2), st.one_of(st.none(), minutes)), max_size=30),
       chunk=st.sampled_from(["1 minute", "10 minutes", "hour"]))
def test_two_level_sessions_equal_plain_sessions(spark, rows, chunk):
    from haulstream.operators.sessions import gap_sessions
    df = spark.createDataFrame(rows, "k int, t timestamp")
    got = gap_sessions(df, "k", "t", "10 minutes", chunk=chunk).select("k", "session_start", "session_last", "rows")
    # The session runs in UTC, so collected times are naive UTC wall-clock values.
    as_utc = [(k, t.replace(tzinfo=None) if t else None) for k, t in rows]
    want = _python_sessions(as_utc, dt.timedelta(minutes=10))
    assert sorted(map(tuple, got.collect())) == want
