"""Tracking connected sessions from a stream of connect/disconnect events.

Events apply in arrival (event_id) order. An event is late, and not applied,
when its ts is earlier than the ts of the last applied event of its session;
since applied events never go back in time, that is the same as being earlier
than the largest ts seen so far in the session, a running maximum. Each
micro-batch computes that maximum with the bucketed scan (a busy session is
not one task) and stores the new state of the sessions it changed, in a folder
named by the batch id. The latest row of a session is its state; a retried
batch stores the same rows again, which changes nothing. Repeats of
already-seen event ids are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sequences import bucketed_scan, range_bucket
from quarry.operators.sessions import counted_events
from quarry.streaming.sources import before_batch, foreach_batch, run_until_caught_up, stored_rows

STATE_SCHEMA = "session_id string, connected boolean, last_ts timestamp, last_event_id bigint, late_events bigint"


def latest_state(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The state of every session after the stored batches (before ``before``)."""
    rows = before_batch(stored_rows(spark, f"{out}/state", STATE_SCHEMA + ", batch bigint"), before)
    newest = F.max(F.struct("last_event_id", "connected", "last_ts", "late_events")).alias("_s")
    return rows.groupBy("session_id").agg(newest).select(
        "session_id", *[f"_s.{c}" for c in ("connected", "last_ts", "last_event_id", "late_events")]
    )


def advance(state: DataFrame | None, events: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """The new state of every session that has new events, given the ``state``
    before them."""
    if state is None:
        state = events.sparkSession.createDataFrame([], STATE_SCHEMA)
    before = state.select("session_id", F.struct("connected", "last_ts", "last_event_id", "late_events").alias("_prev"))
    ev = counted_events(events).join(before, "session_id", "left")
    ev = ev.where(F.col("_prev").isNull() | (F.col("event_id") > F.col("_prev.last_event_id")))
    ev = ev.withColumn("_b", range_bucket("event_id", bucket_width))
    scanned = bucketed_scan(ev, ["session_id"], "_b", ["event_id"], "ts", "max", "_max_before", inclusive=False)
    late = F.coalesce(F.col("ts") < F.greatest("_max_before", "_prev.last_ts"), F.lit(False))
    new = scanned.withColumn("_late", late).groupBy("session_id").agg(
        F.max(F.when(~F.col("_late"), F.struct("event_id", "kind", "ts"))).alias("_last"),
        F.count(F.when(F.col("_late"), 1)).alias("_n_late"),
        F.max("event_id").alias("last_event_id"),
        F.max("_prev").alias("_prev"),
    )
    applied = F.col("_last").isNotNull()
    return new.select(
        "session_id",
        F.when(applied, F.col("_last.kind") == "connect").otherwise(F.col("_prev.connected")).alias("connected"),
        F.when(applied, F.col("_last.ts")).otherwise(F.col("_prev.last_ts")).alias("last_ts"),
        "last_event_id",
        (F.coalesce("_prev.late_events", F.lit(0)) + F.col("_n_late")).alias("late_events"),
    )


def apply_batch(spark: SparkSession, out: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        advance(latest_state(spark, out, batch_id), batch).write.mode("append").parquet(f"{out}/state/batch={batch_id}")

    return apply


def run_session_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    run_until_caught_up(foreach_batch(stream, apply_batch(spark, out)), f"{out}/_checkpoint")
    return latest_state(spark, out).select("session_id", "connected", "last_ts", "late_events")
