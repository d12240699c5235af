"""Files as rows: reading file parts, naming objects, and the object store.

Uploaded files arrive as rows ``(file_name, content)``; content is NULL when
the part could not be opened. The object store is a Parquet table with one
row per key (``key, request_id, size, md5, content``): Spark's commit protocol
makes writing it atomic and a retried job rewrites the same rows, so storing
objects is idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.latest import latest_per_key
from quarry.operators.sequences import bucketed_scan, hour_bucket
from quarry.session import local_path

# Key prefix of every stored object.
PREFIX = "uploads/"


def read_status(content: str = "content") -> Column:
    return F.when(F.col(content).isNull(), "open_error").otherwise("read")


def read_file_parts(parts: DataFrame) -> DataFrame:
    """Name, size and read status of every file part; a part that could not
    be opened gets ``open_error`` and NULL size, and the batch continues."""
    return parts.select(
        *[c for c in parts.columns if c != "content"],
        F.length("content").cast("long").alias("size"),
        read_status().alias("status"),
    )


def read_directory(spark: SparkSession, path: str, expected: Sequence[str] | None = None) -> DataFrame:
    """Read the files below ``path`` as ``(file, content)``.

    Spark's binary reader skips names starting with '_' or '.'; when the
    caller passes the expected names, those are opened on the executors
    instead, and a name that cannot be opened gets NULL content.
    """
    if expected is None:
        df = spark.read.format("binaryFile").load(path)
        return df.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    names = spark.createDataFrame([(n,) for n in expected], "file string").repartition(
        max(1, min(len(expected) // 64, spark.sparkContext.defaultParallelism * 4))
    )
    root = local_path(path)

    def open_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            contents = []
            for name in pdf["file"]:
                try:
                    with open(os.path.join(root, name), "rb") as fh:
                        contents.append(fh.read())
                except OSError:
                    contents.append(None)
            yield pd.DataFrame({"file": pdf["file"], "content": contents})

    return names.mapInPandas(open_all, "file string, content binary")


def safe_name(name: str = "file_name") -> Column:
    """True when a name stays inside the destination: not empty, '.' or
    '..', and without '/', a backslash or a '..' segment."""
    n = F.col(name)
    bad = (
        n.isNull()
        | (n == "")
        | (n == ".")
        | (n == "..")
        | n.contains("/")
        | n.contains("\\")
        | F.array_contains(F.split(n, r"[/\\\\]"), "..")
    )
    return ~bad


WRITE_ORDER = ["requested_at", "request_id", "seq", "file_row_id"]


def object_statuses(files: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Key and status of every file: ``open_error`` for NULL content,
    ``error`` for an unsafe name, else ``success`` with key prefix + name."""
    status = F.when(F.col("content").isNull(), "open_error").when(~safe_name(), "error").otherwise("success")
    return files.withColumn("status", status).withColumn(
        "key", F.when(F.col("status") == "success", F.concat(F.lit(prefix), F.col("file_name")))
    )


def stored_objects(statuses: DataFrame, order: Sequence[str] = WRITE_ORDER) -> DataFrame:
    """The object store's content: for each key, the last successful write by
    ``order`` (superseded writes still reported success)."""
    ok = statuses.where(F.col("status") == "success")
    last = latest_per_key(ok.select("key", *order), ["key"], list(order), [])
    # Contents take no part in choosing, so they are never sorted or aggregated.
    latest = ok.join(last, ["key", *order], "left_semi")
    return latest.select(
        "key",
        "request_id",
        F.length("content").cast("long").alias("size"),
        F.md5("content").alias("md5"),
        "content",
    )


def store_versions(statuses: DataFrame, path: str) -> None:
    """Store every successful write as a version of the object at its key,
    numbered from 1: ``key``, ``version``, ``file_row_id``, ``size``, ``md5``,
    ``stored_at``, ``replaced_at`` (NULL for the newest) and ``content``.

    Versions are numbered without their contents, and a key that is written
    very often in more than one task. Files are sorted by key, so a read of one
    object opens few of them."""
    ok = statuses.where(F.col("status") == "success")
    writes = ok.select("key", *WRITE_ORDER).withColumn("_b", hour_bucket("requested_at"))
    numbered = bucketed_scan(writes, ["key"], "_b", WRITE_ORDER, None, "count", "version")
    ended = bucketed_scan(numbered, ["key"], "_b", WRITE_ORDER, "requested_at", "next", "replaced_at", inclusive=False)
    versions = ended.select("file_row_id", F.col("version").cast("int").alias("version"), "replaced_at")
    ok.join(versions, "file_row_id").select(
        "key",
        "version",
        "file_row_id",
        F.length("content").cast("long").alias("size"),
        F.md5("content").alias("md5"),
        F.col("requested_at").alias("stored_at"),
        "replaced_at",
        "content",
    ).repartitionByRange("key", "version").sortWithinPartitions("key", "version").write.parquet(path)


def read_version(spark: SparkSession, path: str, key: str, version: int | None = None) -> DataFrame:
    """The object at ``key`` as it was in ``version``, by default the newest."""
    chosen = F.col("replaced_at").isNull() if version is None else F.col("version") == version
    return spark.read.parquet(path).where((F.col("key") == key) & chosen)


def write_objects(objects: DataFrame, dest: str) -> None:
    """Store objects (one row per key) at a new location ``dest``."""
    objects.repartition("key").write.parquet(dest)


def export_object_files(objects: DataFrame, dest_dir: str) -> DataFrame:
    """Write every object as its own file ``dest_dir/key`` from the executors
    (for a mounted destination). Each file is written to a temporary name and
    renamed into place, so a retried task leaves the same files. Returns
    ``(key, written)``."""
    root = local_path(dest_dir)

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            done = []
            for key, content in zip(pdf["key"], pdf["content"]):
                target = os.path.join(root, key)
                os.makedirs(os.path.dirname(target), exist_ok=True)
                tmp = f"{target}.part-{os.getpid()}"
                with open(tmp, "wb") as fh:
                    fh.write(bytes(content))
                os.replace(tmp, target)
                done.append(True)
            yield pd.DataFrame({"key": pdf["key"], "written": done})

    return objects.select("key", "content").mapInPandas(put, "key string, written boolean")
