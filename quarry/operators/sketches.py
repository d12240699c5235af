"""Approximate aggregates that keep the shuffle small.

* Distinct counts use Spark's mergeable HyperLogLog sketches
  (``hll_sketch_agg``): each task builds one sketch per group and only the
  sketches are shuffled. Small groups stay in the sketch's exact list mode.
* Heavy hitters use Spark's mergeable frequent-items sketch (``approx_top_k``):
  each task keeps the counts of a fixed number of keys and only those are
  shuffled, so a key holding a third of all rows costs one count per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14


def approx_distinct_per_group(df: DataFrame, keys: Sequence[str], value: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per group."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(out))


def heavy_hitters(df: DataFrame, column: str, k: int, out: str, tracked: int = 10_000) -> DataFrame:
    """The ``k`` non-NULL values of ``column`` with the largest estimated row
    counts. An estimate is off by at most ``2.7 * rows / tracked``, and exact
    while there are no more than ``tracked`` values."""
    keys = df.where(F.col(column).isNotNull()).select(F.col(column).alias("key"))
    top = keys.agg(F.expr(f"approx_top_k(key, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF(column, out)
