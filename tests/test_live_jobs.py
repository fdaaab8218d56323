"""Live jobs on scripted or generated streams: workloads, replay, progress logs, latest positions."""

from __future__ import annotations

import json
import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulstream.plans import telemetry, workloads
from haulstream.session import STATE_RECORDS, divide_state
from haulstream.streaming import jobs
from haulstream.streaming.latest import (LatestTable, latest_position_table,
                                         truck_latest_position_streamed)
from haulstream.tables import read_table
from tests import scripted
from tests.scripted import speed_event


@pytest.fixture(scope="module")
def vocabulary(spark, small_dir):
    return read_table(spark, small_dir, "vocabulary")


# Made-up readings of the lateness script: each batch is one ingest hour.
LATENESS_SCRIPT = [[speed_event(1, "2025-06-02 10:00:00.000")],
                   [speed_event(1, "2025-06-02 13:00:00.000"), speed_event(2, "2025-06-02 13:00:00.000")],
                   [speed_event(3, "2025-06-02 10:30:00.000")],
                   [speed_event(4, "2025-06-02 10:30:00.000"), speed_event(5, "2025-06-02 12:00:00.000"),
                    speed_event(6, "2025-06-02 12:00:00.001")]]


def test_upsert_leaves_other_buckets_alone(spark):
    root = tempfile.mkdtemp(prefix="latest-buckets-")
    table = LatestTable(spark, root, ["k"], ["at"], ["k", "v"], buckets=8)
    rows = lambda pairs, at: spark.createDataFrame([(k, v, at) for k, v in pairs], "k int, v string, at int")
    table.upsert(rows([(k, "old") for k in range(50)], 5), 0)
    before = dict(table.newest())
    for at in (9, 9, 1):  # the second time repeats the batch, the third brings an older row
        table.upsert(rows([(7, f"at {at}")], at), 1)
    again = LatestTable(spark, root, ["k"], ["at"], ["k", "v"], buckets=8)
    assert len(before) == 8 and sum(before[b] != again.newest()[b] for b in before) == 1
    assert {r["k"]: r["v"] for r in again.read().collect()} == {k: "at 9" if k == 7 else "old" for k in range(50)}


def test_replayed_positions_leave_out_late_events(spark):
    """The last batches come after one truck's clock ran a day ahead: they are late, but for those in its own and the next batch."""
    event = lambda truck, hour, kind: {**scripted.geo_event(truck, f"2025-06-02 {hour:02d}:00:00.000", kind), "truckId": truck}
    batches = [[event(1, 8, "a"), event(2, 8, "a")], [event(1, 9, "b"), event(None, 23, "no truck")], [event(1, 10, "c")],
               [event(1, 11, "late"), event(2, 22, "late to the minute"), event(3, 12, "late")], [event(2, 23, "d")]]
    tables = tempfile.mkdtemp(prefix="positions-")
    scripted.write_table(os.path.join(tables, "geo_messages.parquet"), [r for b in scripted.records("telemetry-geo", batches) for r in b])
    got = truck_latest_position_streamed(spark, tables)
    assert {r["truckId"]: r["eventType"] for r in got.collect()} == {1: "c", 2: "d"}
    scripted.write_table(os.path.join(tables, "geo_messages.parquet"), [])
    assert truck_latest_position_streamed(spark, tables).collect() == []


def test_latest_table_knows_the_time_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="latest-times-")
    rows = spark.sql("select 1 truckId, 1 driverId, timestamp_seconds(id * 60) eventTimestamp, '' eventType, 0d latitude, 0d longitude, "
                     "0 kafka_partition, id kafka_offset from range(3)")
    latest_position_table(spark, root).upsert(rows, 0, F.col("eventTimestamp") < F.timestamp_seconds(F.lit(100)))
    latest_position_table(spark, root).upsert(rows.where("kafka_offset = 0"), 1, F.lit(False))
    again = latest_position_table(spark, root)
    assert [again.latest_before(k) for k in range(3)] == [None, 120_000_000, 120_000_000]
    assert [r["kafka_offset"] for r in again.read().collect()] == [1]


def test_long_words_are_not_sorted(spark, small_dir):
    result = workloads.window_stats_wide_value(spark, small_dir)
    assert "SortAggregate" not in result._jdf.queryExecution().executedPlan().toString()
    assert {len(r["word_last"]) for r in result.select("word_last").distinct().collect()} == {1000}


def test_latest_words_grow_long_after_the_sort(spark):
    at = "2025-06-02 12:00:05"
    ticks = spark.createDataFrame([(5, at), (105, at), (105, at), (None, at), (7, None)], "value long, timestamp string") \
        .withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    words = spark.createDataFrame([(k, None if k == 48 else "lengthyword" if k == 49 else f"né{k}") for k in range(50)], "word_id long, word string")
    for extra in (0, 9600):  # the latest tick is in bucket -48, then 48
        moved = ticks.withColumn("value", F.col("value") + extra)
        for panes in (False, True):
            result = workloads.workload(moved, words, "value_much_bigger", panes=panes)
            latest = {(r["mod"], r["max_value"], r["min_value"], r["word_last"]) for r in result.collect()}
            assert latest == {(5, 105 + extra, 5 + extra, None if extra else ("lengthyword" * 91)[:1000]), (None, None, None, None)}
            assert result.count() == 12
        plan = workloads.workload(moved, words, "value_much_bigger")._jdf.queryExecution().executedPlan().toString()
        assert all("SortAggregate" in line for line in plan.splitlines() if "1000" in line and "Expand" not in line)


def test_all_jobs_report_every_day_to_the_status_topic(spark, small_dir):
    rows = jobs.telemetry_job_status_topic(spark, small_dir).collect()
    days = lambda *names: [n for _, n in sorted(Counter(
        r["d"] for name in names for r in read_table(spark, small_dir, name).select(F.to_date("ingest_time").alias("d")).collect()).items())]
    speed, both = days("speed_messages"), days("speed_messages", "geo_messages")
    got = {name: [r["input_rows"] for r in sorted((r for r in rows if r["query_name"] == name), key=lambda r: r["data_batch"])]
           for name in {r["query_name"] for r in rows}}
    assert got == {"abnormal_driving_alerts": both, "moving_speed_stats": speed, "distinct_driver_truck": speed}
    assert len({r["run_id"] for r in rows}) == 3
    assert all(json.loads(r["message"])["runId"] == r["run_id"] for r in rows)
    operators = [operator for r in rows for operator in json.loads(r["message"])["stateOperators"]]
    assert operators and all(any(name.startswith("rocksdb") for name in operator["customMetrics"]) for operator in operators)
    assert {operator["numShufflePartitions"] for operator in operators} == {spark.sparkContext.defaultParallelism}


def test_state_is_divided_by_cores_and_input(spark):
    session, cores = spark.newSession(), spark.sparkContext.defaultParallelism
    parts = []
    for records in (0, cores * STATE_RECORDS, cores * STATE_RECORDS + 1):
        divide_state(session, records)
        parts.append(int(session.conf.get("spark.sql.shuffle.partitions")))
    assert parts == [cores, cores, 2 * cores]


class _LoggedQuery:
    """Stands in for a streaming query whose batches the test makes up."""

    name, runId, isActive = "made_up", "run-1", True

    def __init__(self):
        self.recentProgress = []

    def run_batches(self, ids):
        self.recentProgress = [{"id": "q", "runId": self.runId, "name": self.name, "batchId": k} for k in ids]


def test_latest_table_does_not_replace_what_it_cannot_read(spark):
    root = tempfile.mkdtemp(prefix="latest-broken-")
    table = latest_position_table(spark, root)
    assert table.read() is None
    os.makedirs(os.path.join(root, "_commits"))
    with open(os.path.join(root, "_commits", "part-0.parquet"), "w") as log:
        log.write("made-up damage")
    with pytest.raises(Exception):
        table.read()
