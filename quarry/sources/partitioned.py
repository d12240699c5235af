"""Partitioned Parquet tables: append rows into their partition folders and
scan them back with a declared schema.

A folder name cannot tell an empty text from NULL, so the folders are named by
an encoded copy and the partition columns stay in the files as they are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def folder_column(name: str) -> str:
    return f"{name}_folder"


def folder_of(value: Column) -> Column:
    """The folder of a partition value: ``=`` and the value, NULL for NULL."""
    return F.concat(F.lit("="), value.cast("string"))


def append_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows to the table at ``path``; duplicates are kept."""
    named = df.withColumns({folder_column(c): folder_of(F.col(c)) for c in partition_by})
    named.write.mode("append").partitionBy(*[folder_column(c) for c in partition_by]).parquet(path)


def scan_partitioned(spark: SparkSession, path: str, schema: StructType | str, where: dict[str, str | None] | None = None) -> DataFrame:
    """Read a partitioned table, or only the partitions whose columns have the
    values in ``where``; other folders are not opened."""
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = spark.read.option("basePath", path).schema(declared).parquet(path)
    for name, value in (where or {}).items():
        table = table.where(F.col(folder_column(name)).eqNullSafe(folder_of(F.lit(value))))
    return table.select(*declared.names)
