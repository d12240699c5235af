"""Jobs over upload requests and socket sessions: which requests are
accepted, what each file part becomes, the object store after ingest, the
per-request summaries and per-session activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sessions
from quarry.session import new_run_dir
from quarry.sources import files
from quarry.sources.tables import read_table

# Wording of a file's outcome in a request's summary map.
RESULT_WORDS = {"success": "uploaded", "error": "upload failed", "open_error": "open error"}


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_events")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).select("request_id", "session_id", "requested_at").dropDuplicates(["request_id"])


def session_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every upload request: was its session connected when it was made?"""
    return sessions.session_gate(_events(spark, data_dir), _requests(spark, data_dir))


_EVENTS_SQL = "SELECT DISTINCT event_id, session_id, ts, kind FROM session_events WHERE kind IN ('connect', 'disconnect')"

_GATE_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
r AS (SELECT request_id, any_value(session_id) AS session_id, any_value(requested_at) AS requested_at FROM upload_files GROUP BY request_id),
tl AS (SELECT session_id, ts, 0 AS is_req, event_id, kind, CAST(NULL AS BIGINT) AS request_id FROM e
       UNION ALL SELECT session_id, requested_at, 1, NULL, NULL, request_id FROM r),
s AS (SELECT *, last_value(kind IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY ts, is_req, event_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM tl)
SELECT r.request_id, r.session_id, r.requested_at, coalesce(s.st = 'connect', false) AS accepted
FROM r LEFT JOIN s ON s.is_req = 1 AND s.request_id = r.request_id
"""

SESSION_GATE_SQL = _GATE_SQL


def file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file part as name, size and read status."""
    return files.read_file_parts(_files(spark, data_dir).select("file_row_id", "request_id", "file_name", "content"))


FILE_INGEST_SQL = """
SELECT file_row_id, request_id, file_name, CAST(octet_length(content) AS BIGINT) AS size,
       CASE WHEN content IS NULL THEN 'open_error' ELSE 'read' END AS status
FROM upload_files
"""

_STATUS_SQL = """CASE WHEN content IS NULL THEN 'open_error'
     WHEN file_name = '' OR file_name = '.' OR file_name = '..' OR contains(file_name, '/') OR contains(file_name, '\\')
          OR list_contains(regexp_split_to_array(file_name, '[/\\\\]'), '..') THEN 'error'
     ELSE 'success' END"""


def object_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every readable, safely named file at ``uploads/<name>`` (the last
    write per key wins) regardless of session, and return a status per file."""
    statuses = files.object_statuses(_files(spark, data_dir))
    files.write_objects(files.stored_objects(statuses), new_run_dir(spark, "object_sink") + "/objects")
    return statuses.select("file_row_id", "key", "status")


OBJECT_SINK_SQL = f"""
SELECT file_row_id, CASE WHEN st = 'success' THEN 'uploads/' || file_name END AS key, st AS status
FROM (SELECT *, {_STATUS_SQL} AS st FROM upload_files)
"""


def _accepted_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    gate = sessions.session_gate(_events(spark, data_dir), _requests(spark, data_dir))
    accepted = gate.where(F.col("accepted")).select("request_id")
    return files.object_statuses(_files(spark, data_dir).join(accepted, "request_id", "left_semi"))


def upload_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept requests from connected sessions, store each readable file of
    an accepted request under ``uploads/``, and return the store's content:
    one row per key with its winning request, size and MD5. Also stores the
    requests (accepted or not), the per-file statuses and the per-request summaries."""
    run = new_run_dir(spark, "upload_ingest_run")
    sessions.session_gate(_events(spark, data_dir), _requests(spark, data_dir)).write.parquet(f"{run}/requests")
    gate = spark.read.parquet(f"{run}/requests")
    accepted = gate.where("accepted").select("request_id")
    statuses = files.object_statuses(_files(spark, data_dir).join(accepted, "request_id", "left_semi"))
    statuses.select("file_row_id", "request_id", "seq", "file_name", "status").write.parquet(f"{run}/statuses")
    _summaries(spark.read.parquet(f"{run}/statuses")).write.parquet(f"{run}/summaries")
    files.write_objects(files.stored_objects(statuses), f"{run}/objects")
    return spark.read.parquet(f"{run}/objects").select("key", "request_id", "size", "md5")


UPLOAD_INGEST_RUN_SQL = f"""
WITH g AS ({_GATE_SQL}),
f AS (SELECT u.*, {_STATUS_SQL} AS st FROM upload_files u WHERE request_id IN (SELECT request_id FROM g WHERE accepted))
SELECT 'uploads/' || file_name AS key, request_id, CAST(octet_length(content) AS BIGINT) AS size, md5(content) AS md5
FROM f WHERE st = 'success'
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY requested_at DESC, request_id DESC, seq DESC, file_row_id DESC) = 1
"""


def _summaries(statuses: DataFrame) -> DataFrame:
    words = F.create_map(*[x for k, v in RESULT_WORDS.items() for x in (F.lit(k), F.lit(v))])
    last = statuses.groupBy("request_id", "file_name").agg(F.max(F.struct("seq", "status")).alias("_l"))
    entries = last.select("request_id", F.struct(F.col("file_name"), words[F.col("_l.status")].alias("result")).alias("e"))
    return entries.groupBy("request_id").agg(F.map_from_entries(F.array_sort(F.collect_list("e"))).alias("result"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``file -> result`` map per accepted request, as the upload call
    returns it: the last file of each name (in seq order) decides."""
    return _summaries(_accepted_statuses(spark, data_dir))


INGEST_SUMMARY_SQL = f"""
WITH g AS ({_GATE_SQL}),
f AS (SELECT u.*, {_STATUS_SQL} AS st FROM upload_files u WHERE request_id IN (SELECT request_id FROM g WHERE accepted)),
l AS (SELECT request_id, file_name, CASE st WHEN 'success' THEN 'uploaded' WHEN 'error' THEN 'upload failed' ELSE 'open error' END AS result
      FROM f QUALIFY row_number() OVER (PARTITION BY request_id, file_name ORDER BY seq DESC) = 1)
SELECT request_id, map_from_entries(list({{'k': file_name, 'v': result}} ORDER BY file_name)) AS result FROM l GROUP BY request_id
"""


def upload_outcome_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: accepted and rejected requests, and the outcomes of the
    files of accepted requests."""
    gate = sessions.session_gate(_events(spark, data_dir), _requests(spark, data_dir))
    statuses = files.object_statuses(_files(spark, data_dir).join(gate.select("request_id", "accepted"), "request_id"))
    acc = F.col("accepted")
    return statuses.groupBy("session_id").agg(
        F.count_distinct(F.when(acc, F.col("request_id"))).alias("accepted_requests"),
        F.count_distinct(F.when(~acc, F.col("request_id"))).alias("rejected_requests"),
        F.count(F.when(acc & (F.col("status") == "success"), 1)).alias("files_success"),
        F.count(F.when(acc & (F.col("status") == "error"), 1)).alias("files_error"),
        F.count(F.when(acc & (F.col("status") == "open_error"), 1)).alias("files_open_error"),
    )


UPLOAD_OUTCOME_BY_SESSION_SQL = f"""
WITH g AS ({_GATE_SQL}),
f AS (SELECT u.*, g.accepted, {_STATUS_SQL} AS st FROM upload_files u JOIN g USING (request_id))
SELECT f.session_id,
       count(DISTINCT request_id) FILTER (WHERE accepted) AS accepted_requests,
       count(DISTINCT request_id) FILTER (WHERE NOT accepted) AS rejected_requests,
       count(*) FILTER (WHERE accepted AND st = 'success') AS files_success,
       count(*) FILTER (WHERE accepted AND st = 'error') AS files_error,
       count(*) FILTER (WHERE accepted AND st = 'open_error') AS files_open_error
FROM f GROUP BY f.session_id
"""


def session_connected_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total connected seconds and connects per session; a session still
    connected after its last event counts until the log's last instant."""
    events = _events(spark, data_dir)
    end = events.agg(F.max("ts")).first()[0]
    return sessions.connected_seconds(events, F.lit(end).cast("timestamp"))


SESSION_CONNECTED_SECONDS_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
m AS (SELECT max(ts) AS mx FROM session_events),
s AS (SELECT *, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS nts FROM e)
SELECT session_id,
       CAST(sum(CASE WHEN kind = 'connect' THEN epoch_us(coalesce(nts, m.mx)) - epoch_us(ts) ELSE 0 END) AS DOUBLE) / 1000000.0 AS connected_seconds,
       count(*) FILTER (WHERE kind = 'connect') AS connects
FROM s, m GROUP BY session_id
"""


def session_upload_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every accepted upload request: when its session's connect in
    effect happened and how many seconds before the request that was."""
    out = sessions.connected_since(_events(spark, data_dir), _requests(spark, data_dir))
    seconds = (F.unix_micros("requested_at") - F.unix_micros("connected_at")) / F.lit(1_000_000.0)
    return out.select("request_id", "session_id", "requested_at", "connected_at", seconds.alias("seconds"))


SESSION_UPLOAD_LATENCY_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
r AS (SELECT request_id, any_value(session_id) AS session_id, any_value(requested_at) AS requested_at FROM upload_files GROUP BY request_id),
tl AS (SELECT session_id, ts, 0 AS is_req, event_id, kind, ts AS ev_ts, CAST(NULL AS BIGINT) AS request_id FROM e
       UNION ALL SELECT session_id, requested_at, 1, NULL, NULL, NULL, request_id FROM r),
s AS (SELECT *, last_value(CASE WHEN is_req = 0 THEN {{'kind': kind, 'at': ev_ts}} END IGNORE NULLS)
                OVER (PARTITION BY session_id ORDER BY ts, is_req, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM tl)
SELECT r.request_id, r.session_id, r.requested_at, s.st.at AS connected_at,
       CAST(epoch_us(r.requested_at) - epoch_us(s.st.at) AS DOUBLE) / 1000000.0 AS seconds
FROM r JOIN s ON s.is_req = 1 AND s.request_id = r.request_id WHERE s.st.kind = 'connect'
"""


def peak_connected_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour the largest number of sessions that were connected at once, and
    since when, to size the socket server."""
    return sessions.hourly_peaks(_events(spark, data_dir))


PEAK_CONNECTED_SESSIONS_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
s AS (SELECT session_id, ts, kind FROM e QUALIFY row_number() OVER (PARTITION BY session_id, ts ORDER BY event_id DESC) = 1),
d AS (SELECT ts, (kind = 'connect')::INT - coalesce(lag(kind) OVER (PARTITION BY session_id ORDER BY ts) = 'connect', false)::INT AS delta FROM s),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS hour FROM e),
a AS (SELECT ts, sum(delta) AS delta FROM (SELECT * FROM d UNION ALL SELECT hour, 0 FROM h) GROUP BY ts),
r AS (SELECT ts, sum(delta) OVER (ORDER BY ts) AS n FROM a)
SELECT date_trunc('hour', ts) AS hour, CAST(max(n) AS BIGINT) AS peak_sessions, arg_max(ts, (n, -epoch_us(ts))) AS peak_at
FROM r GROUP BY ALL
"""


def object_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the files of all accepted requests without losing overwritten
    ones, and list every version of every object."""
    path = new_run_dir(spark, "object_version_history") + "/objects"
    files.store_versions(_accepted_statuses(spark, data_dir), path)
    return spark.read.parquet(path).drop("content")


OBJECT_VERSION_HISTORY_SQL = f"""
WITH g AS ({_GATE_SQL}),
f AS (SELECT u.*, {_STATUS_SQL} AS st FROM upload_files u WHERE request_id IN (SELECT request_id FROM g WHERE accepted))
SELECT 'uploads/' || file_name AS key, CAST(row_number() OVER k AS INTEGER) AS version, file_row_id,
       CAST(octet_length(content) AS BIGINT) AS size, md5(content) AS md5, requested_at AS stored_at, lead(requested_at) OVER k AS replaced_at
FROM f WHERE st = 'success'
WINDOW k AS (PARTITION BY file_name ORDER BY requested_at, request_id, seq, file_row_id)
"""
