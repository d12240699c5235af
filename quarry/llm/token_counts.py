"""Token counts of the documents in flat token files.

The files hold nothing but token ids of a fixed width, with an end-of-document
id after each document and no index. They are cut into blocks, every block
finds its separators in one vectorised comparison, and a prefix scan over one
small row per block tells where the document that a block starts in began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ids in one block.
BLOCK_TOKENS = 4 << 20


def _read(path: str, start: int, count: int, width: int) -> np.ndarray:
    uri = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path
    system, name = fs.FileSystem.from_uri(uri)
    with system.open_input_file(name) as file:
        return np.frombuffer(file.read_at(count * width, start * width), f"<u{width}")


def _ends(batch: pa.RecordBatch, separator: int, width: int) -> Iterator[tuple[dict, np.ndarray]]:
    for row in batch.to_pylist():
        yield row, np.flatnonzero(_read(row["file"], row["start"], row["tokens"], width) == separator) + row["start"]


def _summaries(batches: Iterator[pa.RecordBatch], separator: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(row, len(ends), int(ends[-1]) + 1 if len(ends) else None) for row, ends in _ends(batch, separator, width)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([n for _, n, _ in rows], pa.int64()), pa.array([end for *_, end in rows], pa.int64())],
            [*batch.schema.names, "found", "next_start"],
        )


def _documents(batches: Iterator[pa.RecordBatch], separator: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, ends in _ends(batch, separator, width):
            size = row["start"] + row["tokens"]
            if row["last"] and max(row["opened"], int(ends[-1]) + 1 if len(ends) else 0) < size:
                ends = np.append(ends, size)  # the file ends without a separator
            starts = np.concatenate(([row["opened"]], ends[:-1] + 1))[: len(ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["file"]] * len(ends), pa.string()),
                    pa.array(np.arange(len(ends), dtype=np.int64) + row["before"]),
                    pa.array(starts.astype(np.int64)),
                    pa.array((ends - starts).astype(np.int64)),
                ],
                ["file", "document", "start", "n_tokens"],
            )


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in the token files under ``path``: ``file``,
    ``document`` (its place in the file from 0), ``start`` (ids before it) and
    ``n_tokens``, without the separator.

    Ids are little-endian unsigned integers of ``width`` bytes. Two separators
    in a row enclose an empty document; ids after the last separator are a
    document too; an empty file has none. The storage must be one that Arrow
    reads (local or shared folders, HDFS, object stores).
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("size"))
    blocks = files.where("size > 0").select(
        "file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long"))).alias("start")
    )
    blocks = blocks.select(
        "file",
        "start",
        F.least(F.lit(block_tokens), F.col("size") - F.col("start")).alias("tokens"),
        (F.col("start") + block_tokens >= F.col("size")).alias("last"),
    ).repartition("file", "start")
    summary = blocks.mapInArrow(
        lambda b: _summaries(b, separator, width), "file string, start long, tokens long, last boolean, found long, next_start long"
    )
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    carried = summary.select(
        "file",
        "start",
        "tokens",
        "last",
        F.coalesce(F.sum("found").over(earlier), none).alias("before"),
        F.coalesce(F.last("next_start", ignorenulls=True).over(earlier), none).alias("opened"),
    ).repartition("file", "start")
    return carried.mapInArrow(lambda b: _documents(b, separator, width), "file string, document long, start long, n_tokens long")
