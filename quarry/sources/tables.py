"""Reading the input tables and registering frames for SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder) from ``data_dir``.

    Only the columns and rows a query uses are read: Catalyst prunes columns
    and pushes filters into the Parquet scan.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_records(
    spark: SparkSession,
    rows: DataFrame | Iterable | object,
    view_name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Make a table from a DataFrame, a pandas frame or a list of tuples and
    register it as a temporary view so SQL can read it.

    Types are inferred unless ``schema`` is given; no value is changed.
    """
    if isinstance(rows, DataFrame):
        df = rows if schema is None else _conform(rows, schema)
    else:
        df = spark.createDataFrame(rows, schema=schema)
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def _conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster before heavy per-row work, but only when
    the scan produced fewer partitions than there are cores (a file with a
    single row group is read by one task). Large inputs made of many files
    already have enough partitions and are not shuffled."""
    spark = df.sparkSession
    want = min_partitions or max(spark.sparkContext.defaultParallelism, 1)
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
