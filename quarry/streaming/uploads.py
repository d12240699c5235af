"""Storing uploaded files as they arrive and emitting one status per file.

Each micro-batch gates its requests against the session log (an as-of join
with the static event table), writes one status event per file of an
accepted request and the successful writes (the object log) under a new attempt
id, and then names that attempt in a list of finished ones. Readers take one
finished attempt per batch, so a retried batch neither repeats nor loses
anything; the object store is the latest write per key over the log (by
requested_at, request_id, seq, file_row_id).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sessions
from quarry.sources import files
from quarry.streaming.sources import foreach_batch, run_until_caught_up, stored_rows

EVENT_SCHEMA = "file_row_id bigint, request_id bigint, file string, status string"
OBJECT_LOG_SCHEMA = "key string, requested_at timestamp, request_id bigint, seq int, file_row_id bigint, content binary"
ATTEMPT_SCHEMA = "batch bigint, attempt string"


def finished(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """Rows of the output ``name``, from one finished attempt per batch."""
    attempts = stored_rows(spark, f"{out}/attempts", ATTEMPT_SCHEMA).groupBy("batch").agg(F.max("attempt").alias("attempt"))
    rows = stored_rows(spark, f"{out}/{name}", f"{schema}, {ATTEMPT_SCHEMA}")
    return rows.join(attempts, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def apply_batch(spark: SparkSession, session_events: DataFrame, out: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        requests = batch.select("request_id", "session_id", "requested_at").dropDuplicates(["request_id"]).cache()
        latest = requests.agg(F.max("requested_at")).first()[0]
        # Only events of this batch's sessions, up to its latest request, can decide it.
        relevant = session_events.where(F.col("ts") <= F.lit(latest)).join(
            requests.select("session_id").distinct(), "session_id", "left_semi"
        )
        gate = sessions.session_gate(relevant, requests).where(F.col("accepted")).select("request_id")
        statuses = files.object_statuses(batch.join(gate, "request_id", "left_semi")).cache()
        attempt = uuid.uuid4().hex
        folder = f"batch={batch_id}/attempt={attempt}"
        statuses.select("file_row_id", "request_id", F.col("file_name").alias("file"), "status").write.parquet(
            f"{out}/events/{folder}"
        )
        statuses.where(F.col("status") == "success").select(
            "key", "requested_at", "request_id", "seq", "file_row_id", "content"
        ).write.parquet(f"{out}/objects/{folder}")
        statuses.unpersist()
        requests.unpersist()
        spark.createDataFrame([(batch_id, attempt)], ATTEMPT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/attempts")

    return apply


def stored_objects(spark: SparkSession, out: str) -> DataFrame:
    return files.stored_objects(finished(spark, out, "objects", OBJECT_LOG_SCHEMA).withColumn("status", F.lit("success")))


def run_upload_stream(spark: SparkSession, stream: DataFrame, session_events: DataFrame, out: str) -> DataFrame:
    run_until_caught_up(foreach_batch(stream, apply_batch(spark, session_events, out)), f"{out}/_checkpoint")
    return finished(spark, out, "events", EVENT_SCHEMA)
