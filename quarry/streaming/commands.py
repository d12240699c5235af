"""Keeping the to-do table current from a stream of commands.

Each micro-batch stores the summaries (see ``quarry.operators.commands``) of the
ids it changed as one version, in a folder named by the batch id; the table is
all of them merged. Merging takes the maximum, so what a retried batch stores a
second time changes nothing, and a restart resumes after the last finished
batch. A command whose seq is not above the last applied seq of its id is late
and ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import commands
from quarry.streaming.sources import before_batch, foreach_batch, run_until_caught_up, stored_rows


def stored_summaries(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """What each micro-batch (before ``before``) stored for the ids it changed."""
    return before_batch(stored_rows(spark, f"{out}/state", commands.SUMMARY_SCHEMA + ", batch bigint"), before)


def apply_batch(spark: SparkSession, out: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = stored_summaries(spark, out, batch_id).join(batch.select("id").distinct(), "id", "left_semi")
        last = seen.groupBy("id").agg(F.max(F.greatest("cd.seq", "upd.seq")).alias("_last"))
        fresh = batch.join(last, "id", "left").where(F.col("_last").isNull() | (F.col("seq") > F.col("_last")))
        commands.summarize(fresh).write.mode("append").parquet(f"{out}/state/batch={batch_id}")

    return apply


def run_mutation_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Run the stream until caught up and return the current records."""
    run_until_caught_up(foreach_batch(stream, apply_batch(spark, out)), f"{out}/_checkpoint")
    return commands.state_of(commands.merged(stored_summaries(spark, out)))
