"""Consecutive ids without a global window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import storage_root


def consecutive_ids(df: DataFrame, order: Sequence[str], start: int, out: str = "id") -> DataFrame:
    """Give the rows of ``df`` the ids ``start + 1, start + 2, ...`` in ``order``.

    ``order`` must be a total order. The frame is range-partitioned and sorted
    once, then written to the checkpoint folder so the partition numbers are
    stable; each row's id is its partition's offset (one row per partition,
    so the offset table is bounded by the partition count) plus its index
    inside the partition. No single task ever sees all rows.
    """
    storage_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    # monotonically_increasing_id puts the partition id above bit 33.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
    )
    # At most one row per partition of ``ordered``: a proven, small bound.
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.lit(start) + F.col("_off") + local + F.lit(1))
        .drop("_pid", "_mid", "_off")
    )
