"""Scripted topic records for stream tests: made-up events, written as stored topic tables or batch files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

MESSAGE_SCHEMA = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                            ("ingest_time", pa.timestamp("us", tz="UTC")), ("value", pa.binary())])
BASE = dt.datetime(2025, 6, 2, 0, 0, tzinfo=dt.timezone.utc)


def speed_event(key: int, time: str, speed: int = 50, route: str = "r") -> dict:
    """A made-up speed event for driver and truck ``key``."""
    return {"eventTime": time, "eventSource": "truck_speed_event", "truckId": key, "driverId": key,
            "driverName": f"driver {key}", "routeId": 1, "route": route, "speed": speed}


def geo_event(key: int, time: str, event_type: str = "Normal") -> dict:
    """A made-up geo event for driver and truck ``key``."""
    return {"eventTime": time, "eventSource": "truck_geo_event", "truckId": key, "driverId": key,
            "driverName": f"driver {key}", "routeId": 1, "route": "g", "eventType": event_type,
            "latitude": 36.0, "longitude": -90.0, "correlationId": 1}


def records(topic: str, batches: list[list[dict]]) -> list[list[dict]]:
    """Topic records per batch; batch k is ingested in clock hour k after BASE."""
    out, offset = [], 0
    for k, events in enumerate(batches):
        rows = []
        for i, event in enumerate(events):
            rows.append({"topic": topic, "kafka_partition": 0, "kafka_offset": offset,
                         "ingest_time": BASE + dt.timedelta(hours=k, seconds=i),
                         "value": json.dumps(event).encode()})
            offset += 1
        out.append(rows)
    return out


def write_table(path: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=MESSAGE_SCHEMA), path)


def write_batch_files(folder: str, batches: list[list[dict]]) -> None:
    """One file per batch with rising modification times, so a file stream delivers them in order."""
    os.makedirs(folder, exist_ok=True)
    for k, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{k:05d}.parquet")
        write_table(path, rows)
        stamp = 1_700_000_000 + k * 10
        os.utime(path, (stamp, stamp))


def write_hourly_batch_files(table_path: str, folder: str, hours: list[int]) -> None:
    """Split a stored topic table into one file per ingest hour (epoch-hour numbers in ``hours``, in order).

    Hours without records get an empty file, so several topics staged on the same hours advance together
    when each stream takes one file per trigger.
    """
    import pyarrow.compute as pc

    table = pq.read_table(table_path)
    hour_of = pc.divide(pc.cast(pc.cast(table["ingest_time"], pa.timestamp("us")), pa.int64()), 3_600_000_000)
    os.makedirs(folder, exist_ok=True)
    for k, hour in enumerate(hours):
        part = table.filter(pc.equal(hour_of, hour))
        path = os.path.join(folder, f"batch-{k:05d}.parquet")
        pq.write_table(part, path)
        stamp = 1_700_000_000 + k * 10
        os.utime(path, (stamp, stamp))


def ingest_hours(*table_paths: str) -> list[int]:
    """Sorted epoch-hour numbers of ingest_time that hold records in any of the tables."""
    import pyarrow.compute as pc

    hours = set()
    for path in table_paths:
        col = pq.read_table(path, columns=["ingest_time"])["ingest_time"]
        hours |= set(pc.divide(pc.cast(pc.cast(col, pa.timestamp("us")), pa.int64()), 3_600_000_000).to_pylist())
    return sorted(hours)
