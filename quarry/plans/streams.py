"""Streaming jobs over the input tables: each reads its table as a file
stream, runs until caught up and returns the result; a second run with the
same output folder resumes where the first stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.accounts import vault_accounts_with_pads
from quarry.session import new_run_dir
from quarry.sources.tables import read_table
from quarry.streaming.codes import run_code_stream
from quarry.streaming.commands import run_mutation_stream
from quarry.streaming.sessions import run_session_stream
from quarry.streaming.sources import stream_files
from quarry.streaming.uploads import run_upload_stream


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return stream_files(spark, data_dir, f"{name}.parquet", schema)


def todo_mutation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the to-do table current from the command stream, one version per
    micro-batch; the final table equals the batch replay."""
    return run_mutation_stream(spark, _stream(spark, data_dir, "todo_commands"), new_run_dir(spark, "todo_mutation_stream"))


def session_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sessions are connected, applying events in arrival order and
    counting late ones."""
    return run_session_stream(spark, _stream(spark, data_dir, "session_events"), new_run_dir(spark, "session_state_stream"))


def upload_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store uploaded files as they arrive and emit one status per file of
    an accepted request."""
    events = read_table(spark, data_dir, "session_events")
    return run_upload_stream(spark, _stream(spark, data_dir, "upload_files"), events, new_run_dir(spark, "upload_status_stream"))


def code_rotation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One code per requested account and 30-second window from the stream
    of code requests, late rows bounded by a 6-hour watermark."""
    accounts, _, _ = vault_accounts_with_pads(read_table(spark, data_dir, "vault_files"))
    return run_code_stream(spark, _stream(spark, data_dir, "code_requests"), accounts, new_run_dir(spark, "code_rotation_stream"))


SESSION_STATE_STREAM_SQL = """
WITH e AS (SELECT DISTINCT event_id, session_id, ts, kind FROM session_events WHERE kind IN ('connect', 'disconnect')),
s AS (SELECT *, max(ts) OVER (PARTITION BY session_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM e),
m AS (SELECT *, coalesce(ts < prev_max, false) AS late FROM s)
SELECT session_id, arg_max(kind, event_id) FILTER (WHERE NOT late) = 'connect' AS connected,
       arg_max(ts, event_id) FILTER (WHERE NOT late) AS last_ts, count(*) FILTER (WHERE late) AS late_events
FROM m GROUP BY session_id
"""


def _upload_status_sql() -> str:
    from quarry.plans.uploads import _GATE_SQL, _STATUS_SQL

    return f"""
WITH g AS ({_GATE_SQL}),
f AS (SELECT u.*, {_STATUS_SQL} AS st FROM upload_files u WHERE request_id IN (SELECT request_id FROM g WHERE accepted))
SELECT file_row_id, request_id, file_name AS file, st AS status FROM f
"""


UPLOAD_STATUS_STREAM_SQL = _upload_status_sql()
