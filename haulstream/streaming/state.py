"""Keyed running counts as a live stateful stream.

Each key keeps one long in state. A batch with n rows for a key adds n
and emits the total; with an idle timeout, a key that receives nothing
for that long emits -1 and either stores -1 (later rows add to it, as
the original experiment did) or is forgotten (``evict=True``).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from haulstream.session import keep_state_on_disk

#: Different keys counted in a task before they are passed on.
_KEYS_AT_ONCE = 1_000_000


def _duration_ms(text: str) -> int:
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    return int(float(amount) * {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000}[unit])


def partial_counts(keys: DataFrame) -> DataFrame:
    """``(key, n)`` of a stream's ``key``, counted within each task, so a hot key goes on as one row per task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for found in batch.column("key").value_counts().to_pylist():
                seen[found["values"]] += found["counts"]
            if len(seen) >= _KEYS_AT_ONCE:
                yield counted(seen)
                seen = Counter()
        yield counted(seen)

    def counted(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["key", "n"])

    return keys.select("key").mapInArrow(count, "key string, n long")


class RunningCount(StatefulProcessor):
    """Adds a key's partial counts to the stored total, and handles its idle timer."""

    def __init__(self, idle_ms: int | None, evict: bool):
        self._idle_ms, self._evict = idle_ms, evict

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._total = handle.getValueState("total", "count long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        total = (self._total.get()[0] if self._total.exists() else 0) + sum(int(part["n"].sum()) for part in rows)
        self._total.update((total,))
        if self._idle_ms is not None:
            for timer in list(self._handle.listTimers()):
                self._handle.deleteTimer(timer)
            self._handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self._idle_ms)
        yield pd.DataFrame({"key": [key[0]], "count": [total]})

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self._evict:
            self._total.clear()
        else:
            self._total.update((-1,))
        yield pd.DataFrame({"key": [key[0]], "count": [-1]})


def running_count(df: DataFrame, key_col: str = "value", idle_timeout: str | None = None,
                  evict: bool = False, append: bool = False) -> DataFrame:
    """Stream of ``(key, count)``: per key, the running row count after each batch with rows.

    Keys are exact strings (null is a key). The default is a streaming
    ``count`` per key, to be run in **update** mode. With ``append``, or
    ``idle_timeout`` (for example '1 second'), a state function emits the
    counts in **append** mode, so further operators and any sink can follow;
    its state is kept on disk. The timer runs on processing time, is reset
    by each arrival and emits -1 when it fires. In every form rows are
    counted before the shuffle, so a key with a large share of them reaches
    its state as one row per task.
    """
    keyed = df.select(F.col(key_col).cast("string").alias("key"))
    if not (idle_timeout or append):
        return keyed.groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    keep_state_on_disk(df.sparkSession)
    processor = RunningCount(_duration_ms(idle_timeout) if idle_timeout else None, evict)
    return partial_counts(keyed).groupBy("key").transformWithStateInPandas(
        processor, "key string, count long", "append", "processingTime" if idle_timeout else "none")
