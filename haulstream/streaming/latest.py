"""A table of the latest row per key, updated in place by a stream.

Rows lie in buckets by key. A micro-batch writes new files for the buckets it touches and leaves the others
alone; a small log says, once all files are there, which folder holds the newest version of a bucket. So a
batch that fails changes nothing, a repeated one gives the same rows, and nothing is overwritten or removed:
older versions are history that an operator may clean up.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.operators import windows
from haulstream.operators.dedup import last_per_key
from haulstream.session import join_path, new_work_dir
from haulstream.sources.replay import stored_replay
from haulstream.sources.topics import EVENT_WATERMARK, geo_events
from haulstream.streaming.runner import run_all_available
from haulstream.tables import GEO_TOPIC_TABLE, read_table

POSITION_COLUMNS = ["truckId", "driverId", "eventTimestamp", "eventType", "latitude", "longitude"]
POSITION_ORDER = ["eventTimestamp", "kafka_partition", "kafka_offset"]
_COMMIT = "version bigint, batch_id bigint, folder string, buckets array<int>, latest bigint"


class LatestTable:
    """A keyed table in ``buckets`` where a key's row is replaced only by a later one. One stream writes it.

    ``clock`` names a time that is the first of the ``order``; the log then also keeps the latest one of each batch.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str], buckets: int = 64, clock: str | None = None):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.keys, self.order = list(keys), list(order)
        self.columns = [*columns, *(c for c in order if c not in columns)]
        self._clock = F.unix_micros(clock) if clock else F.lit(None).cast("bigint")
        self._versions = 0
        self._folders: dict[int, str] = {}
        self._latest: dict[int, int | None] = {}

    def newest(self) -> dict[int, str]:
        """The folder with the newest version of each bucket that has rows."""
        if not self._folders:
            for commit in self._log():
                self._versions = commit["version"] + 1
                self._folders |= dict.fromkeys(commit["buckets"], commit["folder"])
                self._latest[commit["batch_id"]] = commit["latest"]
        return self._folders

    def latest_before(self, batch_id: int) -> int | None:
        """The latest time (epoch microseconds) that came in a batch before ``batch_id``, stored or not."""
        self.newest()
        return max((time for batch, time in self._latest.items() if batch < batch_id and time is not None), default=None)

    def _log(self) -> list:
        try:
            return self.spark.read.schema(_COMMIT).parquet(join_path(self.root, "_commits")).orderBy("version").collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise  # an existing table that can't be read must stop the batch, not be replaced by it

    def _paths(self, buckets: Iterable[int]) -> list[str]:
        return [join_path(self.root, self._folders[b], f"bucket={b}") for b in buckets]

    def read(self) -> DataFrame | None:
        """The rows; None if there are none yet."""
        paths = self._paths(self.newest())
        return self.spark.read.parquet(*paths) if paths else None

    def upsert(self, updates: DataFrame, batch_id: int, usable: Column | None = None) -> None:
        """Merge the ``usable`` rows (all by default) of ``updates``, which have the order columns, into the buckets of their keys."""
        usable = F.lit(True) if usable is None else usable
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")
        current = self.newest()
        updates = updates.select(*self.columns).persist()
        try:
            latest, touched = updates.agg(F.max(self._clock), F.sort_array(F.collect_set(F.when(usable, bucket)))).first()
            folder = f"v{self._versions:012d}-{uuid.uuid4().hex[:8]}"
            if touched:
                rows = updates.where(usable)
                if paths := self._paths(b for b in touched if b in current):
                    rows = rows.unionByName(self.spark.read.schema(updates.schema).parquet(*paths))
                last_per_key(rows, self.keys, self.order, self.columns).select("*", bucket) \
                    .write.partitionBy("bucket").parquet(join_path(self.root, folder))
        finally:
            updates.unpersist()
        if not touched and latest is None:
            return
        commit = {"version": self._versions, "batch_id": batch_id, "folder": folder, "buckets": touched, "latest": latest}
        self.spark.range(1, numPartitions=1).select(F.from_json(F.lit(json.dumps(commit)), _COMMIT).alias("commit")).select("commit.*") \
            .write.mode("append").parquet(join_path(self.root, "_commits"))
        self._versions += 1
        self._folders |= dict.fromkeys(touched, folder)
        self._latest[batch_id] = latest


def latest_position_table(spark: SparkSession, root: str) -> LatestTable:
    """The truck position table: one row per truck, replaced only by a later geo event."""
    return LatestTable(spark, root, ["truckId"], POSITION_ORDER, POSITION_COLUMNS, clock="eventTimestamp")


def start_latest_position_job(geo_messages: DataFrame, root: str, checkpoint: str,
                              trigger: str | None = "10 seconds", drop_late: bool = False) -> StreamingQuery:
    """Keep each truck's latest position from a geo topic stream in the table at ``root``.

    ``drop_late`` leaves out events an hour or more behind the latest of all micro-batches but this and the one before,
    as a watermark does, so a wrong clock can't bring back an old position. The table's log keeps these times.
    """
    table = latest_position_table(geo_messages.sparkSession, root)
    events = geo_events(geo_messages, keep=["kafka_partition", "kafka_offset"], fields=POSITION_COLUMNS, watermark=None) \
        .where("eventTimestamp IS NOT NULL")
    delay = windows.parse_duration(EVENT_WATERMARK) // dt.timedelta(microseconds=1)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # trucks are told apart here, not in the stream: events without one tell the time, too
        usable = F.col("truckId").isNotNull()
        latest = table.latest_before(batch_id - 1) if drop_late else None
        if latest is not None:
            usable &= F.unix_micros("eventTimestamp") > latest - delay
        table.upsert(batch, batch_id, usable)

    writer = events.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)
    return writer.start()


def truck_latest_position_streamed(spark: SparkSession, tables_dir: str, deadline_seconds: float = 3600.0) -> DataFrame:
    """Each truck's latest position as the job keeps it when the geo topic is replayed hour by hour, without late events."""
    work = new_work_dir(spark, "latest-position")
    messages = read_table(spark, tables_dir, GEO_TOPIC_TABLE)
    root = join_path(work, "table")
    query = start_latest_position_job(*stored_replay([messages], join_path(work, "topics")), root, join_path(work, "checkpoint"),
                                      trigger="0 seconds", drop_late=True)
    run_all_available(query, deadline_seconds)
    rows = latest_position_table(spark, root).read()
    if rows is None:
        rows = geo_events(messages, fields=POSITION_COLUMNS).limit(0)
    return rows.select(*POSITION_COLUMNS)
