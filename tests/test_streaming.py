"""Live streams on scripted micro-batches agree with the batch results of the same jobs."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from haulstream.plans.reference_sql import RECORD_KEEP, decoded
from haulstream.sources.topics import SPEED_COLUMNS, SPEED_SCHEMA
from haulstream.streaming import jobs, state
from tests import scripted
from tests.scripted import geo_event, speed_event

# Four batches: an abnormal pair, two later normal pairs that raise the speed watermark,
# then an abnormal pair whose time is far behind the speed side's watermark.
GEO = [[geo_event(1, "2025-06-02 10:00:00.500", "Overspeed")], [geo_event(1, "2025-06-02 15:00:00.000")],
       [geo_event(1, "2025-06-02 15:00:01.000")], [geo_event(2, "2025-06-02 11:00:00.000", "Overspeed")]]
SPEED = [[speed_event(1, "2025-06-02 10:00:00.000")], [speed_event(1, "2025-06-02 15:00:00.000")],
         [speed_event(1, "2025-06-02 15:00:01.000")], [speed_event(2, "2025-06-02 11:00:00.000")]]


MESSAGES_DDL = "topic string, kafka_partition int, kafka_offset bigint, ingest_time timestamp, value binary"


def _stream(spark, folder):
    return spark.readStream.schema(MESSAGES_DDL).option("maxFilesPerTrigger", 1).parquet(folder)


def test_a_hot_key_is_one_row_per_task(spark):
    keys = spark.range(40_000, numPartitions=4).selectExpr("if(id % 10 = 0, null, 'hot') AS key")
    assert sorted(map(tuple, state.partial_counts(keys).collect()), key=str) == [("hot", 9000)] * 4 + [(None, 1000)] * 4


@pytest.mark.parametrize("evict", [False, True])
def test_idle_timeout_stream_emits_minus_one(spark, evict):
    work = tempfile.mkdtemp(prefix="timeout-")
    src = os.path.join(work, "src")
    os.makedirs(src)

    def add(name, keys):
        pq.write_table(pa.table({"value": pa.array(keys, pa.string())}), os.path.join(src, name))

    add("b0.parquet", ["a", "a"])
    stream = spark.readStream.schema("value string").parquet(src)
    q = state.running_count(stream, idle_timeout="1 second", evict=evict).writeStream.format("memory").queryName("idle_counts") \
        .outputMode("append").option("checkpointLocation", os.path.join(work, "ckpt")) \
        .trigger(processingTime="2 seconds").start()

    def emitted():
        return [r["count"] for r in spark.sql("SELECT * FROM idle_counts").collect()]

    def wait_for(pred, seconds=60):
        end = time.time() + seconds
        while time.time() < end and not pred(emitted()):
            time.sleep(0.3)
        return emitted()

    try:
        assert wait_for(lambda e: 2 in e)[:1] == [2]
        assert wait_for(lambda e: -1 in e)[-1] == -1
        add("b1.parquet", ["a", "a"])
        # A stored -1 is kept, so two new rows report 1; a forgotten key starts anew.
        assert wait_for(lambda e: len(e) >= 3)[2] == (2 if evict else 1)
    finally:
        q.stop()


def test_dedup_restart_delivers_each_pair_once(spark, small_dir):
    out = jobs.dedup_restart_resume(spark, small_dir)
    got = [tuple(r) for r in out.select(*SPEED_COLUMNS).collect()]
    pairs = [(r[3], r[2]) for r in got]
    assert len(pairs) == len(set(pairs))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW speed_messages AS SELECT * FROM '{small_dir}/speed_messages.parquet'")
    con.execute(f"CREATE TABLE d AS {decoded('speed_messages', SPEED_SCHEMA, RECORD_KEEP)}")
    cut = "TIMESTAMP '2025-06-03 12:00:00'"
    want = con.execute(f"""
      WITH r1 AS (SELECT DISTINCT driverId, truckId FROM d WHERE ingest_time < {cut}),
      w AS (SELECT max(eventTimestamp) - INTERVAL 1 HOUR AS w FROM d WHERE ingest_time < {cut}),
      r2 AS (SELECT DISTINCT driverId, truckId FROM d, w WHERE ingest_time >= {cut}
             AND (eventTimestamp IS NULL OR w.w IS NULL OR eventTimestamp > w.w))
      SELECT * FROM r1 UNION SELECT * FROM (SELECT * FROM r2 EXCEPT SELECT * FROM r1)""").fetchall()
    assert sorted(pairs, key=str) == sorted(want, key=str)
