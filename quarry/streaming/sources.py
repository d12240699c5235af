"""Streaming sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def stream_files(
    spark: SparkSession, folder: str, pattern: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``;
    files added later are picked up by later micro-batches."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now (in as many micro-batches as the
    source asks for) and stop. Progress is kept in ``checkpoint``, so a second
    run resumes after the last committed batch."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that earlier micro-batches stored at ``path``, if any."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing stored yet


def before_batch(rows: DataFrame, batch_id: int | None) -> DataFrame:
    """Leave out what a failed attempt at ``batch_id`` may have stored."""
    return (rows if batch_id is None else rows.where(F.col("batch") < batch_id)).drop("batch")


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    return stream.writeStream.foreachBatch(fn)
