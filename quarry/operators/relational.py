"""Projections, equality filters, simple aggregates and limits.

These are thin on purpose: Catalyst pushes the filters and the column
selection into the Parquet scan and runs the aggregates as partial plus final
hash aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, cols: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select columns; a mapping gives ``{column: alias}``."""
    if isinstance(cols, Mapping):
        return df.select([F.col(c).alias(a) for c, a in cols.items()])
    return df.select(*cols)


def equals_all(values: Mapping[str, object]) -> Column:
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(v))
    return cond


def filter_by_value(df: DataFrame, **values: object) -> DataFrame:
    """Rows equal to every given value; NULL never matches. Exact comparison."""
    return df.where(equals_all(values))


def filter_by_partition(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows of one partition value; on partitioned storage only that folder is read."""
    return df.where(F.col(column) == F.lit(value))


def filter_by_key(df: DataFrame, requests: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose full key is in ``requests``; missing keys give no row."""
    return df.join(requests.select(*key).distinct(), list(key), "left_semi")


def count_rows(df: DataFrame, alias: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_distinct(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def max_value(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.agg(F.max(column).alias(alias))


def sum_by(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Sum of non-NULL values per key as a long; NULL when all are NULL."""
    return df.groupBy(*keys).agg(F.sum(F.col(column).cast("long")).alias(alias))


def limit_rows(df: DataFrame, n: int, order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a top-n, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def first_row(df: DataFrame, order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first row in ``order``, or no row."""
    return limit_rows(df, 1, order)
