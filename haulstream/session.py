"""Session construction and the shared work folder for checkpoints and sinks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Input records of a bounded stream for each part of its state.
STATE_RECORDS = 2_000_000


def build_session(app_name: str = "haulstream", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Event times are read as UTC explicitly, so the session time zone only
    affects display; it is still pinned to UTC so printed windows match
    the data. AQE stays on so skewed join and aggregation partitions are
    split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let the session's streams started from now on keep their state in RocksDB, so that it may outgrow memory.

    Each micro-batch saves its changes alone. A stream that is restarted keeps the store it began with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def divide_state(spark: SparkSession, records: int) -> None:
    """Let the session's streams started from now on divide their state to suit a bounded input of ``records``.

    Each part is saved on its own in every micro-batch, however little it holds, so there are no more than the cores
    can work on at once for every ``STATE_RECORDS`` records a core. A stream that is restarted keeps its division.
    """
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(cores * max(1, -(-records // (cores * STATE_RECORDS)))))


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). On a local master with nothing configured a fresh temporary
    folder is taken and given to the context; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect sessions have no local context
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(root)  # set in the session only: let checkpoint() use it too
        return root.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running streaming jobs")
    root = tempfile.mkdtemp(prefix="haulstream-")
    context.setCheckpointDir(root)  # later calls find it through the context
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as s3a:// intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out if "://" in out else os.path.normpath(out)
