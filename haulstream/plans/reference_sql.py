"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each query reads the stored tables registered as views under their own
names (speed_messages, geo_messages, ticks, vocabulary, key_arrivals,
progress_lines) and spells out the decoding rules itself: exact-name JSON
fields, wrong JSON types as null, non-object values as all-null rows and
event times read as UTC with one to three fraction digits. Times come out
as UTC wall-clock TIMESTAMP values. The tests run these queries and
compare them with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from haulstream.sources.topics import GEO_SCHEMA, SPEED_SCHEMA


def _field(json: str, name: str, dtype) -> str:
    path = f"'$.\"{name}\"'"
    kind = f"json_type({json}, {path})"
    if isinstance(dtype, StringType):
        return (f"CASE {kind} WHEN 'VARCHAR' THEN json_extract_string({json}, {path}) WHEN 'NULL' THEN NULL "
                f"ELSE CAST(json_extract({json}, {path}) AS VARCHAR) END")
    if isinstance(dtype, (IntegerType, LongType)):
        target = "INTEGER" if isinstance(dtype, IntegerType) else "BIGINT"
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract_string({json}, {path}) AS {target}) END")
    if isinstance(dtype, DoubleType):
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract_string({json}, {path}) AS DOUBLE) END")
    raise TypeError(dtype)


EVENT_TIME_SQL = ("CASE WHEN regexp_full_match(eventTime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{1,3}') "
                  "THEN TRY_CAST(eventTime AS TIMESTAMP) END")


def utc(col: str) -> str:
    """A stored TIMESTAMPTZ column as a UTC wall-clock TIMESTAMP."""
    return f"make_timestamp(epoch_us({col}))"


def decoded(table: str, schema: StructType, keep: tuple[str, ...] = ()) -> str:
    """SELECT decoding every record of a topic table with ``schema`` plus ``eventTimestamp``."""
    fields = ",\n    ".join(f"{_field('j', f.name, f.dataType)} AS {f.name}" for f in schema.fields)
    kept = "".join(f"{utc(k) if k == 'ingest_time' else k} AS {k}, " for k in keep)
    return (f"SELECT *, {EVENT_TIME_SQL} AS eventTimestamp FROM (SELECT {kept}\n    {fields}\n"
            f"  FROM (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j\n"
            f"        FROM (SELECT *, decode(value) AS s FROM {table}) raw_text) valid_json) fields")


SPEED_COLS = "eventTime, eventSource, truckId, driverId, driverName, routeId, route, speed, eventTimestamp"
GEO_COLS = ("eventTime, eventSource, truckId, driverId, driverName, routeId, route, eventType, latitude, "
            "longitude, correlationId, eventTimestamp")
RECORD_KEEP = ("topic", "kafka_partition", "kafka_offset", "ingest_time")


def _with(body: str, speed: bool = False, geo: bool = False) -> str:
    ctes = []
    if speed:
        ctes.append(f"speed AS ({decoded('speed_messages', SPEED_SCHEMA, RECORD_KEEP)})")
    if geo:
        ctes.append(f"geo AS ({decoded('geo_messages', GEO_SCHEMA, RECORD_KEEP)})")
    return f"WITH {', '.join(ctes)}\n{body}" if ctes else body


ALERT_PAIRS = """pairs AS (
  SELECT g.driverId, g.driverName, g.eventTimestamp AS g_ts, s.route, s.speed
  FROM geo g JOIN speed s ON g.driverId = s.driverId AND g.truckId = s.truckId
   AND g.eventTimestamp BETWEEN s.eventTimestamp AND s.eventTimestamp + INTERVAL 1 SECOND
  WHERE g.eventType IS NOT NULL AND g.eventType <> 'Normal')"""

SPEED_EVENT_DECODE = _with(f"SELECT {SPEED_COLS} FROM speed", speed=True)
GEO_EVENT_DECODE = _with(f"SELECT {GEO_COLS} FROM geo", geo=True)
ABNORMAL_GEO_EVENTS = _with(f"SELECT {GEO_COLS} FROM geo WHERE eventType IS NOT NULL AND eventType <> 'Normal'",
                            geo=True)
GEO_SPEED_INTERVAL_JOIN = _with("""
SELECT g.driverId, g.truckId, g.eventTimestamp AS geo_eventTimestamp, s.eventTimestamp AS speed_eventTimestamp,
  g.eventType, g.driverName, g.latitude, g.longitude, g.correlationId, s.route, s.speed
FROM geo g JOIN speed s ON g.driverId = s.driverId AND g.truckId = s.truckId
 AND g.eventTimestamp BETWEEN s.eventTimestamp AND s.eventTimestamp + INTERVAL 1 SECOND""", speed=True, geo=True)
ABNORMAL_DRIVING_ALERTS = _with(f", {ALERT_PAIRS}\nSELECT driverId, driverName, route, speed FROM pairs",
                                speed=True, geo=True)
HOURLY_ALERT_COUNTS_PER_DRIVER = _with(f""", {ALERT_PAIRS}
SELECT date_trunc('hour', g_ts) AS window_start, date_trunc('hour', g_ts) + INTERVAL 1 HOUR AS window_end,
  driverId, count(*) AS alerts, max(speed) AS max_speed
FROM pairs GROUP BY ALL""", speed=True, geo=True)
ALERTS_PER_ROUTE = _with(f""", {ALERT_PAIRS}
SELECT route, count(*) AS alerts, avg(speed) AS avg_speed, count(DISTINCT driverId) AS drivers
FROM pairs GROUP BY route""", speed=True, geo=True)
UNMATCHED_ABNORMAL_GEO = _with(f"""
SELECT {GEO_COLS} FROM geo g
WHERE g.eventType IS NOT NULL AND g.eventType <> 'Normal' AND NOT EXISTS (
  SELECT 1 FROM speed s WHERE g.driverId = s.driverId AND g.truckId = s.truckId
   AND g.eventTimestamp BETWEEN s.eventTimestamp AND s.eventTimestamp + INTERVAL 1 SECOND)""", speed=True, geo=True)

# Sliding one-hour windows every ten minutes: the six window starts covering a time.
SLIDING_HOUR = """(SELECT *, time_bucket(INTERVAL 10 MINUTE, eventTimestamp) - INTERVAL (k * 10) MINUTE AS window_start
  FROM {src}, range(0, 6) r(k) WHERE eventTimestamp IS NOT NULL)"""

MOVING_COMPLETE_BODY = """SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, driverId,
  max(speed) AS max_speed, min(speed) AS min_speed, avg(speed) AS avg_speed
FROM """ + SLIDING_HOUR.format(src="speed") + " w GROUP BY ALL"
MOVING_SPEED_STATS_COMPLETE = _with(MOVING_COMPLETE_BODY, speed=True)
MOVING_SPEED_STATS = _with(f"""SELECT * FROM ({MOVING_COMPLETE_BODY}) t
WHERE window_end <= (SELECT max(eventTimestamp) FROM speed) - INTERVAL 1 HOUR""", speed=True)
SLIDING_WINDOW_ASSIGN = _with("SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, driverId, truckId, "
                              "speed, eventTimestamp FROM " + SLIDING_HOUR.format(src="speed") + " w", speed=True)
TUMBLING_SPEED_STATS = _with("""
SELECT time_bucket(INTERVAL 10 MINUTE, eventTimestamp) AS window_start,
  time_bucket(INTERVAL 10 MINUTE, eventTimestamp) + INTERVAL 10 MINUTE AS window_end, driverId,
  count(*) AS readings, max(speed) AS max_speed, min(speed) AS min_speed, avg(speed) AS avg_speed
FROM speed WHERE eventTimestamp IS NOT NULL GROUP BY ALL""", speed=True)
ROUTE_SPEED_STATS = _with("SELECT routeId, max(speed) AS max_speed, min(speed) AS min_speed, avg(speed) AS avg_speed "
                          "FROM speed GROUP BY routeId", speed=True)
EVENT_TYPE_HOURLY_COUNTS = _with("""
SELECT date_trunc('hour', eventTimestamp) AS window_start, date_trunc('hour', eventTimestamp) + INTERVAL 1 HOUR
  AS window_end, eventType, count(*) AS events
FROM geo WHERE eventTimestamp IS NOT NULL GROUP BY ALL""", geo=True)
DRIVER_TRUCK_FIRST_SEEN = _with("""
SELECT driverId, truckId, min(eventTimestamp) AS first_seen, max(eventTimestamp) AS last_seen, count(*) AS readings
FROM speed WHERE driverId IS NOT NULL AND truckId IS NOT NULL AND eventTimestamp IS NOT NULL GROUP BY ALL""",
                                speed=True)
TRUCK_TRIP_SESSIONS = _with("""
, marked AS (
  SELECT truckId, speed, eventTimestamp,
    CASE WHEN lag(eventTimestamp) OVER w IS NULL OR eventTimestamp - lag(eventTimestamp) OVER w >= INTERVAL 10 MINUTE
         THEN 1 ELSE 0 END AS starts
  FROM speed WHERE eventTimestamp IS NOT NULL
  WINDOW w AS (PARTITION BY truckId ORDER BY eventTimestamp)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY truckId ORDER BY eventTimestamp
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM marked)
SELECT truckId, min(eventTimestamp) AS session_start, max(eventTimestamp) + INTERVAL 10 MINUTE AS session_end,
  count(*) AS readings, max(speed) AS max_speed, avg(speed) AS avg_speed
FROM numbered GROUP BY truckId, session""", speed=True)
TRUCK_LATEST_POSITION = _with("""
SELECT truckId, arg_max_null(driverId, k) AS driverId, max(eventTimestamp) AS eventTimestamp,
  arg_max_null(eventType, k) AS eventType, arg_max_null(latitude, k) AS latitude, arg_max_null(longitude, k) AS longitude
FROM (SELECT *, (epoch_us(eventTimestamp), kafka_partition, kafka_offset) AS k FROM geo
      WHERE truckId IS NOT NULL AND eventTimestamp IS NOT NULL) t GROUP BY truckId""", geo=True)

TELEMETRY_QUARANTINE = """
WITH msgs AS (SELECT topic, kafka_partition, kafka_offset, decode(value) AS s FROM speed_messages
              UNION ALL SELECT topic, kafka_partition, kafka_offset, decode(value) FROM geo_messages),
judged AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j FROM msgs),
fields AS (SELECT topic, kafka_partition, kafka_offset, j,
  """ + _field("j", "driverId", IntegerType()) + """ AS driverId,
  """ + _field("j", "truckId", IntegerType()) + """ AS truckId,
  """ + _field("j", "eventTime", StringType()) + """ AS eventTime FROM judged)
SELECT topic, kafka_partition, kafka_offset,
  CASE WHEN j IS NULL THEN 'undecodable' WHEN driverId IS NULL OR truckId IS NULL THEN 'no_key'
       ELSE 'no_event_time' END AS reason
FROM fields WHERE j IS NULL OR driverId IS NULL OR truckId IS NULL OR (""" + EVENT_TIME_SQL + """) IS NULL"""

DUPLICATE_MESSAGE_REPORT = """
SELECT topic, value, count(*) AS copies, """ + utc("min(ingest_time)") + """ AS first_ingest_time,
  """ + utc("max(ingest_time)") + """ AS last_ingest_time
FROM (SELECT topic, value, ingest_time FROM speed_messages UNION ALL SELECT topic, value, ingest_time FROM geo_messages)
WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY topic, value HAVING count(*) >= 2"""

INGEST_LAG_BY_PARTITION = _with("""
, both_topics AS (SELECT topic, kafka_partition, ingest_time, eventTimestamp FROM speed
                  UNION ALL SELECT topic, kafka_partition, ingest_time, eventTimestamp FROM geo)
SELECT topic, kafka_partition, count(*) AS records, count(eventTimestamp) AS timed,
  count(*) FILTER (WHERE ingest_time - eventTimestamp > INTERVAL 1 HOUR) AS late_over_1h,
  count(*) FILTER (WHERE eventTimestamp > ingest_time) AS ahead_of_ingest,
  max((epoch_us(ingest_time) - epoch_us(eventTimestamp)) // 1000) AS max_lag_ms
FROM both_topics GROUP BY ALL""", speed=True, geo=True)

DRIVER_NAME_VARIANTS = _with("""
, names AS (SELECT driverId, driverName FROM speed UNION ALL SELECT driverId, driverName FROM geo)
SELECT driverId, count(DISTINCT driverName) AS raw_names,
  count(DISTINCT regexp_replace(nfc_normalize(driverName), '^\\s+|\\s+$', '', 'g')) AS clean_names
FROM names WHERE driverId IS NOT NULL AND driverName IS NOT NULL GROUP BY driverId""", speed=True, geo=True)

# Ingest-hour replay: batches numbered over hours that hold records; bounds from two batches back.
REPLAY_CTES = """
, batches AS (SELECT h, row_number() OVER (ORDER BY h) - 1 AS batch_index
              FROM (SELECT DISTINCT date_trunc('hour', ingest_time) AS h FROM speed) t),
replayed AS (SELECT s.*, b.batch_index FROM speed s JOIN batches b ON date_trunc('hour', s.ingest_time) = b.h),
per_batch AS (SELECT batch_index, max(eventTimestamp) AS m FROM replayed GROUP BY batch_index),
bounds AS (SELECT batch_index, max(m) OVER (ORDER BY batch_index RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                               - INTERVAL 1 HOUR AS drop_bound FROM per_batch),
bounded AS (SELECT r.*, b.drop_bound FROM replayed r JOIN bounds b USING (batch_index))"""

INGEST_ORDER_REPLAY = """
WITH batches AS (SELECT h, row_number() OVER (ORDER BY h) - 1 AS batch_index
                 FROM (SELECT DISTINCT date_trunc('hour', ingest_time) AS h FROM speed_messages) t)
SELECT kafka_partition, kafka_offset, """ + utc("ingest_time") + """ AS ingest_time, batch_index, value
FROM speed_messages m JOIN batches b ON date_trunc('hour', m.ingest_time) = b.h"""
LATE_ROW_DROP = _with(REPLAY_CTES + """
SELECT kafka_partition, kafka_offset, ingest_time, driverId, truckId, eventTimestamp, drop_bound
FROM bounded WHERE drop_bound IS NOT NULL AND eventTimestamp <= drop_bound""", speed=True)
_ACCEPTED = REPLAY_CTES + """,
accepted AS (SELECT * FROM """ + SLIDING_HOUR.format(src="bounded") + """ w
             WHERE drop_bound IS NULL OR window_start + INTERVAL 1 HOUR > drop_bound),
stats AS (SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, driverId,
            max(speed) AS max_speed, min(speed) AS min_speed, avg(speed) AS avg_speed FROM accepted GROUP BY ALL)"""
MOVING_SPEED_STATS_UPDATE = _with(_ACCEPTED + "\nSELECT * FROM stats", speed=True)
MOVING_SPEED_STATS_STREAMED = _with(_ACCEPTED + """
SELECT * FROM stats WHERE window_end <= (SELECT max(eventTimestamp) FROM speed) - INTERVAL 1 HOUR""", speed=True)

TUMBLING_SPEED_STATS_STREAMED = _with(REPLAY_CTES + """
SELECT * FROM (SELECT time_bucket(INTERVAL 10 MINUTE, eventTimestamp) AS window_start,
  time_bucket(INTERVAL 10 MINUTE, eventTimestamp) + INTERVAL 10 MINUTE AS window_end, driverId,
  count(*) AS readings, max(speed) AS max_speed, min(speed) AS min_speed, avg(speed) AS avg_speed
FROM bounded WHERE eventTimestamp IS NOT NULL
  AND (drop_bound IS NULL OR time_bucket(INTERVAL 10 MINUTE, eventTimestamp) + INTERVAL 10 MINUTE > drop_bound)
GROUP BY ALL) t
WHERE window_end <= (SELECT max(eventTimestamp) FROM speed) - INTERVAL 1 HOUR""", speed=True)
SPEED_STATS_LATE_CORRECTIONS = _with(REPLAY_CTES + """,
judged AS (SELECT *, drop_bound IS NULL OR window_start + INTERVAL 1 HOUR > drop_bound AS taken
           FROM """ + SLIDING_HOUR.format(src="bounded") + """ w)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, driverId, count(*) AS readings,
  count(*) FILTER (WHERE NOT taken) AS dropped, max(speed) AS max_speed, min(speed) AS min_speed, avg(speed) AS avg_speed,
  max(speed) FILTER (WHERE taken) AS published_max_speed, min(speed) FILTER (WHERE taken) AS published_min_speed,
  avg(speed) FILTER (WHERE taken) AS published_avg_speed
FROM judged GROUP BY ALL
HAVING dropped > 0 AND window_end <= (SELECT max(eventTimestamp) FROM speed) - INTERVAL 1 HOUR""", speed=True)

# Driver and truck histories.
DRIVER_DAY_SAFETY = _with("""
, s1 AS (SELECT * FROM speed WHERE driverId IS NOT NULL AND eventTimestamp IS NOT NULL),
g1 AS (SELECT *, eventType IS NOT NULL AND eventType <> 'Normal' AS abnormal FROM geo
       WHERE driverId IS NOT NULL AND eventTimestamp IS NOT NULL),
g2 AS (SELECT *, abnormal AND EXISTS (SELECT 1 FROM s1 s WHERE s.driverId = g1.driverId AND s.truckId = g1.truckId
         AND g1.eventTimestamp BETWEEN s.eventTimestamp AND s.eventTimestamp + INTERVAL 1 SECOND) AS alerted FROM g1),
s3 AS (SELECT CAST(eventTimestamp AS DATE) AS day, driverId, count(*) AS readings, max(speed) AS max_speed,
         avg(speed) AS avg_speed FROM s1 GROUP BY ALL),
g3 AS (SELECT CAST(eventTimestamp AS DATE) AS day, driverId, count(*) AS geo_events,
         count(*) FILTER (WHERE abnormal) AS abnormal_events, count(*) FILTER (WHERE alerted) AS alerts FROM g2 GROUP BY ALL)
SELECT day, driverId, coalesce(readings, 0) AS readings, max_speed, avg_speed, coalesce(geo_events, 0) AS geo_events,
  coalesce(abnormal_events, 0) AS abnormal_events, coalesce(alerts, 0) AS alerts
FROM s3 FULL JOIN g3 USING (day, driverId)""", speed=True, geo=True) \
    .replace("FROM speed_messages)", "FROM (SELECT DISTINCT ON (value) * FROM speed_messages))") \
    .replace("FROM geo_messages)", "FROM (SELECT DISTINCT ON (value) * FROM geo_messages))")
TRUCK_ASSIGNMENT_HISTORY = _with("""
, marked AS (SELECT truckId, driverId, eventTimestamp AS t,
    CASE WHEN lag(driverId) OVER w = driverId THEN 0 ELSE 1 END AS starts
  FROM speed WHERE truckId IS NOT NULL AND driverId IS NOT NULL AND eventTimestamp IS NOT NULL
  WINDOW w AS (PARTITION BY truckId ORDER BY eventTimestamp, driverId)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY truckId ORDER BY t, driverId ROWS UNBOUNDED PRECEDING) AS run
             FROM marked),
runs AS (SELECT truckId, driverId, run, min(t) AS assigned_from, max(t) AS last_seen FROM numbered GROUP BY ALL)
SELECT truckId, driverId, assigned_from, last_seen,
  lead(assigned_from) OVER (PARTITION BY truckId ORDER BY run) AS assigned_until FROM runs""", speed=True)
ABNORMAL_EVENT_SPEED_CONTEXT = _with("""
SELECT g.kafka_partition, g.kafka_offset, g.driverId, g.truckId, g.eventTimestamp, g.eventType,
  count(s.speed) AS readings, max(s.speed) AS max_speed, avg(s.speed) AS avg_speed,
  arg_max(s.speed, (epoch_us(s.eventTimestamp), s.speed)) AS last_speed
FROM geo g LEFT JOIN speed s ON s.speed IS NOT NULL AND s.driverId = g.driverId AND s.truckId = g.truckId
  AND s.eventTimestamp BETWEEN g.eventTimestamp - INTERVAL 5 MINUTE AND g.eventTimestamp
WHERE g.eventType IS NOT NULL AND g.eventType <> 'Normal' GROUP BY ALL""", speed=True, geo=True)

# Tick workloads: stand-in bucket, labels from the vocabulary, one-minute windows every ten seconds.
def _ticks_keyed(width: int) -> str:
    return f"""
WITH labels AS (SELECT word_id, substr(repeat(word, {width} // length(word) + 1), 1, {width}) AS word
                FROM vocabulary WHERE word_id < 50),
keyed AS (SELECT {utc('timestamp')} AS ts, value, value % 100 AS mod,
            CAST(((value // 100) % 99) - 49 AS INTEGER) AS bucket FROM ticks),
labelled AS (SELECT k.*, l.word FROM keyed k LEFT JOIN labels l
             ON l.word_id = CASE WHEN k.bucket BETWEEN 0 AND 48 THEN k.bucket ELSE 49 END),
windowed AS (SELECT *, time_bucket(INTERVAL 10 SECOND, ts) - INTERVAL (n * 10) SECOND AS window_start
             FROM labelled, range(0, 6) r(n))"""


_CLOSED_TICKS = "window_start + INTERVAL 1 MINUTE <= (SELECT max(ts) FROM keyed) - INTERVAL 10 SECOND"
_NORMAL_ALL = _ticks_keyed(10) + """
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, mod, word,
  max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value FROM windowed GROUP BY ALL"""
WINDOW_STATS_NORMAL_COMPLETE = _NORMAL_ALL
WINDOW_STATS_NORMAL_UPDATE = _NORMAL_ALL
WINDOW_STATS_NORMAL = _NORMAL_ALL + f" HAVING {_CLOSED_TICKS}"
WINDOW_STATS_WIDE_KEY = _ticks_keyed(1000) + f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, mod, word,
  max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value FROM windowed GROUP BY ALL
HAVING {_CLOSED_TICKS}"""
WINDOW_STATS_MANY_KEYS = _ticks_keyed(10) + f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, mod, word,
  {', '.join(f'mod + {i} AS mod_ex_{i}' for i in range(1, 21))},
  max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value FROM windowed GROUP BY ALL
HAVING {_CLOSED_TICKS}"""
WINDOW_STATS_MANY_VALUES = _ticks_keyed(10) + f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, mod, word,
  {', '.join(f'max(mod + {i}) AS max_mod_ex_{i}, min(mod + {i}) AS min_mod_ex_{i}, avg(mod + {i}) AS avg_mod_ex_{i}'
             for i in range(1, 21))}
FROM windowed GROUP BY ALL HAVING {_CLOSED_TICKS}"""
WINDOW_STATS_WIDE_VALUE = _ticks_keyed(1000) + f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, mod,
  max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value, arg_max_null(word, value) AS word_last
FROM windowed GROUP BY ALL HAVING {_CLOSED_TICKS}"""
COLUMN_OFFSETS = ("SELECT value, value % 100 AS mod, "
                  + ", ".join(f"value % 100 + {i} AS mod_ex_{i}" for i in range(1, 21)) + " FROM ticks")
BUCKET_LABELS = _ticks_keyed(10) + "\nSELECT value, bucket, word FROM labelled"
COUNTER_TOPIC_LOAD = "SELECT CAST(value AS VARCHAR) AS value FROM ticks"

# Keyed running counts: per key and batch, totals within runs of consecutive batches.
_KEY_RUNS = """
WITH per AS (SELECT value AS key, batch_id, count(*) AS n FROM key_arrivals GROUP BY ALL),
marked AS (SELECT *, lead(batch_id) OVER w AS next_batch,
             CASE WHEN lag(batch_id) OVER w IS NULL OR batch_id <> lag(batch_id) OVER w + 1 THEN 1 ELSE 0 END AS starts
           FROM per WINDOW w AS (PARTITION BY key ORDER BY batch_id)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY batch_id) AS run FROM marked),
emitted AS (SELECT key, batch_id, next_batch, run,
              sum(n) OVER (PARTITION BY key, run ORDER BY batch_id) AS within FROM runs)"""
KEYED_RUNNING_COUNT = """
SELECT value AS key, batch_id, CAST(sum(count(*)) OVER (PARTITION BY value ORDER BY batch_id) AS BIGINT) AS count
FROM key_arrivals GROUP BY value, batch_id"""
_TIMEOUTS = """
UNION ALL SELECT key, batch_id + 1, -1 FROM emitted
WHERE (next_batch IS NULL OR next_batch <> batch_id + 1) AND batch_id + 1 <= 1440"""
KEYED_COUNT_IDLE_TIMEOUT = _KEY_RUNS + """
SELECT key, batch_id, CAST(within + CASE WHEN run > 1 THEN -1 ELSE 0 END AS BIGINT) AS count FROM emitted""" + _TIMEOUTS
KEYED_COUNT_TIMEOUT_EVICT = _KEY_RUNS + """
SELECT key, batch_id, CAST(within AS BIGINT) AS count FROM emitted""" + _TIMEOUTS

# Progress logs: one row per run and batch from lines that are JSON objects with runId and integer batchId.
_PROGRESS_CTES = """
WITH lines AS (SELECT line_id, value AS j FROM progress_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
fields AS (SELECT line_id, j,
  """ + _field("j", "id", StringType()) + """ AS query_id,
  """ + _field("j", "runId", StringType()) + """ AS run_id,
  """ + _field("j", "name", StringType()) + """ AS query_name,
  """ + _field("j", "timestamp", StringType()) + """ AS ts_text,
  """ + _field("j", "batchId", LongType()) + """ AS batch_id,
  """ + _field("j", "batchDuration", LongType()) + """ AS batch_duration_ms,
  """ + _field("j", "numInputRows", LongType()) + """ AS num_input_rows,
  """ + _field("j", "inputRowsPerSecond", DoubleType()) + """ AS input_rows_per_second,
  """ + _field("j", "processedRowsPerSecond", DoubleType()) + """ AS processed_rows_per_second,
  json_extract_string(j, '$.eventTime.watermark') AS wm_text,
  TRY_CAST(json_extract(j, '$.sink.numOutputRows') AS BIGINT) AS num_output_rows,
  (SELECT sum(TRY_CAST(json_extract(o, '$.numRowsTotal') AS BIGINT)) FROM unnest(CAST(json_extract(j, '$.stateOperators') AS JSON[])) t(o)) AS state_rows_total,
  (SELECT sum(TRY_CAST(json_extract(o, '$.memoryUsedBytes') AS BIGINT)) FROM unnest(CAST(json_extract(j, '$.stateOperators') AS JSON[])) t(o)) AS state_memory_bytes,
  (SELECT sum(TRY_CAST(json_extract(o, '$.numRowsDroppedByWatermark') AS BIGINT)) FROM unnest(CAST(json_extract(j, '$.stateOperators') AS JSON[])) t(o)) AS rows_dropped_by_watermark
  FROM lines),
latest AS (SELECT * FROM fields WHERE run_id IS NOT NULL AND batch_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY line_id DESC) = 1),
log AS (SELECT query_id, run_id, query_name,
  make_timestamp(epoch_us(TRY_CAST(ts_text AS TIMESTAMPTZ))) AS batch_time, batch_id, batch_duration_ms,
  num_input_rows, input_rows_per_second, processed_rows_per_second,
  make_timestamp(epoch_us(TRY_CAST(wm_text AS TIMESTAMPTZ))) AS watermark, num_output_rows, state_rows_total,
  state_memory_bytes, rows_dropped_by_watermark, j AS line FROM latest)"""
PROGRESS_LOG_TABLE = _PROGRESS_CTES + """
SELECT query_id, run_id, query_name, batch_time, batch_id, batch_duration_ms, num_input_rows, input_rows_per_second,
  processed_rows_per_second, watermark, num_output_rows, state_rows_total, state_memory_bytes,
  rows_dropped_by_watermark FROM log"""
PROGRESS_STATUS_MESSAGES = _PROGRESS_CTES + "\nSELECT run_id AS key, line AS value FROM log"
PROGRESS_TRIGGER_OVERRUNS = _PROGRESS_CTES + """,
timed AS (SELECT *, CASE WHEN query_name IN ('abnormal_driving_alerts', 'moving_speed_stats', 'distinct_driver_truck')
                         THEN 10000 WHEN query_name = 'keyed_count_idle_timeout' OR starts_with(query_name, 'window_stats_')
                         THEN 5000 END AS trigger_ms FROM log WHERE batch_duration_ms IS NOT NULL)
SELECT run_id, batch_id, query_name, batch_duration_ms, CAST(trigger_ms AS BIGINT) AS trigger_ms,
  batch_duration_ms - trigger_ms AS overrun_ms FROM timed WHERE batch_duration_ms > trigger_ms"""
PROGRESS_STATE_GROWTH = _PROGRESS_CTES + """
SELECT run_id, arg_max_null(query_name, batch_id) AS query_name, count(*) AS batches,
  arg_min_null(state_rows_total, batch_id) AS first_state_rows, arg_max_null(state_rows_total, batch_id) AS last_state_rows,
  arg_max_null(state_rows_total, batch_id) - arg_min_null(state_rows_total, batch_id) AS growth,
  max(state_rows_total) AS max_state_rows, max(state_memory_bytes) AS max_state_memory_bytes
FROM log WHERE state_rows_total IS NOT NULL GROUP BY run_id"""
PROGRESS_RUN_SUMMARY = _PROGRESS_CTES + """
SELECT run_id, arg_max_null(query_id, batch_id) AS query_id, arg_max_null(query_name, batch_id) AS query_name,
  count(*) AS batches, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
  min(batch_time) AS started_at, max(batch_time) AS last_at, CAST(sum(num_input_rows) AS BIGINT) AS input_rows,
  CAST(sum(num_output_rows) AS BIGINT) AS output_rows, count(*) FILTER (WHERE num_input_rows = 0) AS idle_batches
FROM log GROUP BY run_id"""
PROGRESS_WATERMARK_LAG = _PROGRESS_CTES + """
SELECT run_id, batch_id, query_name, batch_time, watermark, epoch_ms(batch_time) - epoch_ms(watermark) AS lag_ms
FROM log WHERE watermark IS NOT NULL AND watermark > TIMESTAMP '1970-01-01 00:00:00' AND batch_time IS NOT NULL"""
PROGRESS_LATE_ROWS_PER_QUERY = _PROGRESS_CTES + """
SELECT query_id, arg_max_null(query_name, batch_time) AS query_name, count(DISTINCT run_id) AS runs,
  CAST(sum(rows_dropped_by_watermark) AS BIGINT) AS rows_dropped,
  count(*) FILTER (WHERE rows_dropped_by_watermark > 0) AS batches_with_drops
FROM log GROUP BY query_id"""
PROGRESS_RESTARTS = _PROGRESS_CTES + """,
per_batch AS (SELECT query_id, batch_id, count(DISTINCT run_id) AS r FROM log GROUP BY ALL)
SELECT q.query_id, q.query_name, q.runs, q.runs - 1 AS restarts, coalesce(b.repeated, 0) AS repeated_batches
FROM (SELECT query_id, arg_max_null(query_name, batch_time) AS query_name, count(DISTINCT run_id) AS runs
      FROM log GROUP BY query_id) q
LEFT JOIN (SELECT query_id, count(*) FILTER (WHERE r > 1) AS repeated FROM per_batch GROUP BY query_id) b
  ON q.query_id IS NOT DISTINCT FROM b.query_id"""

DRIVER_DOUBLE_BOOKINGS = _with("""
, marked AS (
  SELECT driverId, truckId, eventTimestamp AS t,
    coalesce(eventTimestamp - lag(eventTimestamp) OVER pair >= INTERVAL 10 MINUTE, true) AS starts
  FROM speed WHERE driverId IS NOT NULL AND truckId IS NOT NULL AND eventTimestamp IS NOT NULL
  WINDOW pair AS (PARTITION BY driverId, truckId ORDER BY eventTimestamp)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY driverId, truckId ORDER BY t) AS drive FROM marked),
drives AS (SELECT driverId, truckId, min(t) AS f, max(t) AS l FROM numbered GROUP BY driverId, truckId, drive)
SELECT a.driverId, a.truckId AS truck_a, b.truckId AS truck_b, greatest(a.f, b.f) AS overlap_start, least(a.l, b.l) AS overlap_end
FROM drives a JOIN drives b ON a.driverId = b.driverId AND a.truckId < b.truckId AND a.f <= b.l AND b.f <= a.l""", speed=True)

ABNORMAL_HOTSPOTS = f"""WITH once AS (SELECT DISTINCT value FROM geo_messages),
geo AS ({decoded('once', GEO_SCHEMA)}),
cells AS (
  SELECT floor(latitude::VARCHAR::DECIMAL(38,30) * 100)::INT AS cell_lat, floor(longitude::VARCHAR::DECIMAL(38,30) * 100)::INT AS cell_lon,
    eventType IS NOT NULL AND eventType <> 'Normal' AS abnormal, driverId
  FROM geo WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT cell_lat, cell_lon, count(*) AS events, count(*) FILTER (abnormal) AS abnormal_events,
  count(*) FILTER (abnormal) / count(*) AS abnormal_share, count(DISTINCT driverId) FILTER (abnormal) AS drivers
FROM cells GROUP BY cell_lat, cell_lon HAVING count(*) FILTER (abnormal) > 0"""


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL, for every job with an exactly stated result."""
    return {
        "speed_event_decode": SPEED_EVENT_DECODE,
        "geo_event_decode": GEO_EVENT_DECODE,
        "abnormal_geo_events": ABNORMAL_GEO_EVENTS,
        "geo_speed_interval_join": GEO_SPEED_INTERVAL_JOIN,
        "abnormal_driving_alerts": ABNORMAL_DRIVING_ALERTS,
        "hourly_alert_counts_per_driver": HOURLY_ALERT_COUNTS_PER_DRIVER,
        "alerts_per_route": ALERTS_PER_ROUTE,
        "unmatched_abnormal_geo": UNMATCHED_ABNORMAL_GEO,
        "moving_speed_stats": MOVING_SPEED_STATS,
        "moving_speed_stats_complete": MOVING_SPEED_STATS_COMPLETE,
        "sliding_window_assign": SLIDING_WINDOW_ASSIGN,
        "tumbling_speed_stats": TUMBLING_SPEED_STATS,
        "route_speed_stats": ROUTE_SPEED_STATS,
        "event_type_hourly_counts": EVENT_TYPE_HOURLY_COUNTS,
        "driver_truck_first_seen": DRIVER_TRUCK_FIRST_SEEN,
        "truck_trip_sessions": TRUCK_TRIP_SESSIONS,
        "truck_latest_position": TRUCK_LATEST_POSITION,
        "ingest_order_replay": INGEST_ORDER_REPLAY,
        "late_row_drop": LATE_ROW_DROP,
        "moving_speed_stats_update": MOVING_SPEED_STATS_UPDATE,
        "moving_speed_stats_streamed": MOVING_SPEED_STATS_STREAMED,
        "tumbling_speed_stats_streamed": TUMBLING_SPEED_STATS_STREAMED,
        "speed_stats_late_corrections": SPEED_STATS_LATE_CORRECTIONS,
        "driver_day_safety": DRIVER_DAY_SAFETY,
        "truck_assignment_history": TRUCK_ASSIGNMENT_HISTORY,
        "abnormal_event_speed_context": ABNORMAL_EVENT_SPEED_CONTEXT,
        "driver_double_bookings": DRIVER_DOUBLE_BOOKINGS,
        "abnormal_hotspots": ABNORMAL_HOTSPOTS,
        "window_stats_normal": WINDOW_STATS_NORMAL,
        "window_stats_wide_key": WINDOW_STATS_WIDE_KEY,
        "window_stats_many_keys": WINDOW_STATS_MANY_KEYS,
        "window_stats_many_values": WINDOW_STATS_MANY_VALUES,
        "window_stats_wide_value": WINDOW_STATS_WIDE_VALUE,
        "window_stats_normal_update": WINDOW_STATS_NORMAL_UPDATE,
        "window_stats_normal_complete": WINDOW_STATS_NORMAL_COMPLETE,
        "column_offsets": COLUMN_OFFSETS,
        "bucket_labels": BUCKET_LABELS,
        "counter_topic_load": COUNTER_TOPIC_LOAD,
        "keyed_running_count": KEYED_RUNNING_COUNT,
        "keyed_count_idle_timeout": KEYED_COUNT_IDLE_TIMEOUT,
        "keyed_count_timeout_evict": KEYED_COUNT_TIMEOUT_EVICT,
    }
