"""The telemetry jobs as live streams, and their results on a replayed stream.

Live: ``alert_stream``, ``moving_speed_stream`` and ``distinct_pair_stream``
build the streaming DataFrames from two topic streams (Kafka or a file
replay); ``start_*`` functions add the sink, trigger and checkpoint.

Replayed: the stored topics are delivered in ingest-hour micro-batches.
``abnormal_alerts_streamed`` and ``distinct_pairs_within_watermark``
compute what the live query emits on that replay from the per-batch
watermark bounds; ``dedup_restart_resume`` really runs the dedup stream
twice on one checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.functions.json_codec import decode_json
from haulstream.operators import dedup, joins, lateness, windows
from haulstream.session import divide_state, join_path, keep_state_on_disk, new_work_dir
from haulstream.sources.progress import PROGRESS_SCHEMA, ProgressTopicPublisher, wait_for_progress
from haulstream.sources.replay import BATCH_COL, batch_starts, ingest_batches, stored_replay
from haulstream.sources.topics import EVENT_TIME_COL, EVENT_WATERMARK, SPEED_COLUMNS, geo_events, speed_events
from haulstream.streaming.runner import checkpointed_run, json_topic_sink, run_all_available, run_bounded
from haulstream.tables import GEO_TOPIC_TABLE, SPEED_TOPIC_TABLE, read_table

DELAY = windows.parse_duration(EVENT_WATERMARK)
PAIR = ["driverId", "truckId"]
RECORD = ["ingest_time", "kafka_partition", "kafka_offset"]
STATUS_TOPIC = "telemetry-status"
# Run 1 of the restart experiment reads the records ingested before this instant.
RESTART_CUT = dt.datetime(2025, 6, 3, 12, 0, tzinfo=dt.timezone.utc)


# --- live jobs ---------------------------------------------------------------------------

def alert_stream(geo_messages: DataFrame, speed_messages: DataFrame, hold_geo_watermark: bool = False,
                 bucket_seconds: int | None = joins.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Streaming abnormal-driving alerts over two watermarked topic streams.

    The join state is keyed by driver, truck and time bucket, so one busy
    driver/truck pair spreads its hour of buffered events over many state
    partitions; the interval condition stays in the join, which is what
    lets the watermark evict state. ``bucket_seconds=None`` keys by driver
    and truck only.
    """
    geo = geo_events(geo_messages, fields=["driverId", "truckId", "driverName", "eventType", EVENT_TIME_COL])
    speed = speed_events(speed_messages, fields=["driverId", "truckId", "route", "speed", EVENT_TIME_COL])
    return joins.abnormal_alerts(geo, speed, bucket_seconds=bucket_seconds, hold_geo_watermark=hold_geo_watermark)


def moving_speed_stream(speed_messages: DataFrame) -> DataFrame:
    """Streaming moving speed statistics, window nested as start/end for publishing."""
    stats = windows.column_stats(
        speed_events(speed_messages, fields=["driverId", "speed", EVENT_TIME_COL]),
        [windows.window_col(EVENT_TIME_COL, "1 hour", "10 minutes").alias("window"), "driverId"], ["speed"])
    return stats


DEDUP_SALTS = 16


def distinct_pair_stream(speed_messages: DataFrame, within_watermark: bool = False,
                         salts: int = DEDUP_SALTS) -> DataFrame:
    """Streaming driver/truck dedup; the event time stays selected so late rows are dropped.

    The default keeps every pair for the life of the checkpoint, in two
    stages: first per pair and a salt taken from the record identity
    (partition, offset), which spreads a busy pair's rows over ``salts``
    tasks and lets at most one row per salt through, then per pair. Both
    stages keep only keys in state and drop late rows against the same
    watermark, so the result is that of one dedup on the pair. With
    ``within_watermark`` a pair is forgotten once the watermark passes its
    time plus the delay, so state stays bounded and the pair may reappear.
    """
    events = speed_events(speed_messages, keep=["kafka_partition", "kafka_offset"])
    if within_watermark:
        return events.select(*SPEED_COLUMNS).dropDuplicatesWithinWatermark(PAIR)
    salted = events.withColumn("_salt", F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(salts)))
    return salted.dropDuplicates([*PAIR, "_salt"]).dropDuplicates(PAIR).select(*SPEED_COLUMNS)


def _start_job(name: str, result: DataFrame, brokers: str | None, output_topic: str, checkpoint: str,
               status_topic: str | None, trigger: str) -> StreamingQuery:
    """Publish ``result`` as JSON in append mode and the query's progress to ``status_topic``, keyed by run id."""
    query = json_topic_sink(result, brokers, output_topic, checkpoint, trigger=trigger, query_name=name)
    if status_topic:
        ProgressTopicPublisher(query, result.sparkSession, brokers, status_topic).start()
    return query


def start_alert_job(geo_messages: DataFrame, speed_messages: DataFrame, brokers: str | None, output_topic: str,
                    checkpoint: str, status_topic: str | None = STATUS_TOPIC,
                    trigger: str = "10 seconds") -> StreamingQuery:
    """Publish alerts, and each batch's progress to the status topic (None: nowhere)."""
    return _start_job("abnormal_driving_alerts", alert_stream(geo_messages, speed_messages), brokers, output_topic,
                      checkpoint, status_topic, trigger)


def start_moving_speed_job(speed_messages: DataFrame, brokers: str | None, output_topic: str, checkpoint: str,
                           status_topic: str | None = STATUS_TOPIC, trigger: str = "10 seconds") -> StreamingQuery:
    """Publish closed moving-statistics windows, and each batch's progress to the status topic (None: nowhere)."""
    return _start_job("moving_speed_stats", moving_speed_stream(speed_messages), brokers, output_topic, checkpoint,
                      status_topic, trigger)


def start_distinct_pair_job(speed_messages: DataFrame, brokers: str | None, output_topic: str, checkpoint: str,
                            status_topic: str | None = STATUS_TOPIC, trigger: str = "10 seconds") -> StreamingQuery:
    """Publish the first event of each driver/truck pair, and each batch's progress to the status topic (None: nowhere)."""
    return _start_job("distinct_driver_truck", distinct_pair_stream(speed_messages), brokers, output_topic, checkpoint,
                      status_topic, trigger)


def telemetry_job_status_topic(spark: SparkSession, tables_dir: str, deadline_seconds: float = 3600.0) -> DataFrame:
    """What the three jobs send to the status topic when the stored topics are replayed day by day: a row per batch with input.

    The jobs run side by side, each publishing its own result, too. Their state lies on disk, in parts that grow in
    number with the tables.
    """
    work, session = new_work_dir(spark, "job-status"), spark.newSession()  # the caller's other streams keep their settings
    geo, speed = (read_table(session, tables_dir, name) for name in (GEO_TOPIC_TABLE, SPEED_TOPIC_TABLE))
    keep_state_on_disk(session)
    divide_state(session, geo.count() + speed.count())
    status = join_path(work, STATUS_TOPIC)
    spark.createDataFrame([], "key string, value string").write.parquet(join_path(status, "created"))  # a topic exists before its messages
    both = stored_replay([geo, speed], join_path(work, "both"), unit="day")
    alone = stored_replay([speed], join_path(work, "speed"), unit="day")
    places = {name: [join_path(work, part, name) for part in ("results", "checkpoints")] for name in ("alerts", "speeds", "pairs")}
    queries = [start_alert_job(*both, None, *places["alerts"], status_topic=status, trigger="0 seconds"),
               start_moving_speed_job(*alone, None, *places["speeds"], status_topic=status, trigger="0 seconds"),
               start_distinct_pair_job(*alone, None, *places["pairs"], status_topic=status, trigger="0 seconds")]
    for query in queries:
        run_all_available(query, deadline_seconds)
        wait_for_progress(query)
    messages = spark.read.schema("key string, value string").option("recursiveFileLookup", "true").parquet(status)
    sent = decode_json(messages, PROGRESS_SCHEMA, keep=["key", "value"]).where("numInputRows > 0")
    batches = F.row_number().over(Window.partitionBy("name", "key").orderBy("batchId"))
    return sent.select(F.col("name").alias("query_name"), (batches - 1).cast("long").alias("data_batch"),
                       F.col("numInputRows").alias("input_rows"), F.col("key").alias("run_id"), F.col("value").alias("message"))


# --- results on the ingest-hour replay --------------------------------------------------

def _replayed_topics(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    geo_msgs = read_table(spark, tables_dir, GEO_TOPIC_TABLE)
    speed_msgs = read_table(spark, tables_dir, SPEED_TOPIC_TABLE)
    starts = batch_starts(geo_msgs.select("ingest_time").unionByName(speed_msgs.select("ingest_time")))
    geo = geo_events(ingest_batches(geo_msgs, starts=starts), keep=[BATCH_COL],
                     fields=["driverId", "truckId", "driverName", "eventType", EVENT_TIME_COL])
    speed = speed_events(ingest_batches(speed_msgs, starts=starts), keep=[BATCH_COL],
                         fields=["driverId", "truckId", "route", "speed", EVENT_TIME_COL])
    return geo, speed


def abnormal_alerts_streamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts the live join emits when both topics are replayed in ingest-hour batches.

    The abnormal filter runs below the geo watermark, so only abnormal geo
    events (with both ids) advance it; the query's watermark is the least
    of the two inputs'. A row late in its batch (time at or before the
    watermark as of two batches earlier) never joins; every other matching
    pair is emitted once, as the state keeps each row until no partner can
    still arrive.
    """
    geo, speed = _replayed_topics(spark, tables_dir)
    keyed = F.col("driverId").isNotNull() & F.col("truckId").isNotNull()
    geo = joins.filter_abnormal(geo.where(keyed)).select(BATCH_COL, "driverId", "truckId", "driverName",
                                                          "eventType", EVENT_TIME_COL)
    speed = speed.where(keyed).select(BATCH_COL, "driverId", "truckId", "route", "speed", EVENT_TIME_COL)
    bounds = lateness.joint_bounds(spark, [lateness.batch_maxima(geo, EVENT_TIME_COL),
                                           lateness.batch_maxima(speed, EVENT_TIME_COL)], DELAY)
    on_time = ~lateness.is_late_row(EVENT_TIME_COL)
    geo_kept = lateness.with_bound(geo, bounds).where(on_time).drop(lateness.DROP_BOUND_COL, BATCH_COL)
    speed_kept = lateness.with_bound(speed, bounds).where(on_time).drop(lateness.DROP_BOUND_COL, BATCH_COL)
    return joins.project_alert(joins.interval_join(geo_kept, speed_kept))


def _first_while_remembered(candidates: Column) -> Column:
    """The events of one pair, in batch order, that come when no earlier emitted one is remembered.

    An emitted event is remembered until the bound of a batch reaches its
    time plus the delay; one without a time counts as of the epoch.
    """
    event = F.col("events")[0]["event"]
    nothing = F.struct(F.lit(None).cast("timestamp").alias("until"), F.array(event).alias("emitted"))

    def step(state: Column, row: Column) -> Column:
        remembered = state["until"].isNotNull() & (row["bound"].isNull() | (state["until"] > row["bound"]))
        time = F.coalesce(row["event"][EVENT_TIME_COL], F.timestamp_micros(F.lit(0)))
        emitted = F.struct((time + F.lit(DELAY)).alias("until"), F.concat(state["emitted"], F.array(row["event"])).alias("emitted"))
        return F.when(remembered, state).otherwise(emitted)

    # the list starts with an event only to have its type
    return F.aggregate(candidates, nothing, step, lambda state: F.slice(state["emitted"], 2, F.size(candidates)))


def distinct_pairs_within_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver/truck dedup that forgets a pair once the watermark passes its time plus one hour.

    On the ingest-hour replay a pair's first on-time event is emitted and
    remembered until the watermark passes its time plus the delay; a later
    event of the pair is emitted again after that. Rows are reduced to one
    candidate per pair and batch first, so a pair brings at most one row
    per batch however hot it is.
    """
    speed_msgs = read_table(spark, tables_dir, SPEED_TOPIC_TABLE)
    events = speed_events(ingest_batches(speed_msgs), keep=[BATCH_COL, *RECORD])
    bounded = lateness.with_bound(events, lateness.drop_bounds(events, EVENT_TIME_COL, DELAY))
    on_time = bounded.where(~lateness.is_late_row(EVENT_TIME_COL))
    candidates = dedup.first_per_key(on_time, [*PAIR, BATCH_COL], [*RECORD],
                                     [*SPEED_COLUMNS, BATCH_COL, lateness.DROP_BOUND_COL])
    row = F.struct(BATCH_COL, F.col(lateness.DROP_BOUND_COL).alias("bound"), F.struct(*SPEED_COLUMNS).alias("event"))
    pairs = candidates.groupBy(*PAIR).agg(F.sort_array(F.collect_list(row)).alias("events"))
    return pairs.select(F.inline(_first_while_remembered(F.col("events"))))


def dedup_restart_resume(spark: SparkSession, tables_dir: str, cut: dt.datetime = RESTART_CUT,
                         deadline_seconds: float = 900.0) -> DataFrame:
    """Run the pair dedup stream, stop, restart on the same checkpoint with the rest, and return the sink.

    Run 1 delivers the records ingested before ``cut`` as one micro-batch,
    run 2 the others. The checkpoint carries offsets, dedup state and the
    watermark across the stop, so the file sink holds each pair at most once.
    """
    messages = read_table(spark, tables_dir, SPEED_TOPIC_TABLE)
    work = new_work_dir(spark, "dedup-restart")
    source, sink, checkpoint = (join_path(work, p) for p in ("source", "sink", "checkpoint"))
    before = F.col("ingest_time") < F.lit(cut)
    for run, part in enumerate((messages.where(before), messages.where(~before)), start=1):
        part.write.parquet(join_path(source, f"run{run}"))
        stream = spark.readStream.schema(messages.schema).option("recursiveFileLookup", "true").parquet(source)
        run_bounded(checkpointed_run(distinct_pair_stream(stream), checkpoint, "parquet", sink,
                                     trigger="availableNow"), deadline_seconds)
    return spark.read.parquet(sink)
