"""Namespaces and table definitions in the session catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a namespace if it does not exist (a repeat is a no-op)."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_ident(name)}")


def drop_namespace(spark: SparkSession, name: str, cascade: bool = True) -> None:
    """Drop a namespace if it exists, with its tables when ``cascade``."""
    spark.sql(f"DROP NAMESPACE IF EXISTS {_ident(name)}{' CASCADE' if cascade else ''}")


def list_namespaces(spark: SparkSession, pattern: str | None = None) -> DataFrame:
    """Namespaces of the current catalog, optionally filtered by a LIKE pattern."""
    df = spark.sql("SHOW NAMESPACES")
    if pattern:
        df = df.where(F.col("namespace").like(pattern))
    return df.select("namespace")


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    key: Sequence[str] = (),
    replace: bool = False,
) -> None:
    """Declare an empty Parquet table, optionally partitioned; key column
    names are kept as a table property."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    sql = f"CREATE TABLE IF NOT EXISTS {_ident(name)} ({cols}) USING parquet"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if key:
        sql += f" TBLPROPERTIES ('primary_key' = '{','.join(key)}')"
    spark.sql(sql)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Give the partitioned Parquet table stored at ``path`` a new name in the
    catalog. Its files stay where they are, also if the name is dropped."""
    spark.sql(f"CREATE TABLE {_ident(name)} USING parquet LOCATION '{path}'")
    spark.catalog.recoverPartitions(_ident(name))


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Remove a table; with ``if_exists`` a missing table is not an error."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{_ident(name)}")


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """The declared columns of a table: ``position`` (from 0), ``col_name``,
    ``data_type`` and ``is_partition``."""
    cols = spark.catalog.listColumns(name)
    rows = [(i, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, is_partition boolean")


def list_tables(spark: SparkSession, namespace: str, pattern: str = "*") -> DataFrame:
    """Tables of a namespace whose names match ``pattern``."""
    return spark.sql(f"SHOW TABLES IN {_ident(namespace)} LIKE '{pattern}'").select(
        F.col("tableName").alias("table_name")
    )
