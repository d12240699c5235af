"""Ordered scans per key that survive a key holding a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task. Here the order is cut into coarse buckets (for instance the hour of a
timestamp, or a range of sequence numbers) and the scan runs in two levels:

1. within each (key, bucket) with an ordinary window, and
2. across buckets on one aggregated row per (key, bucket), which is small,

then the two are combined. This is the classic parallel prefix scan; a hot key
is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def _as_cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def bucketed_scan(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str | None,
    kind: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``out`` to every row of ``df``.

    ``kind``:
      * ``"last"``  -- the ``value`` of the latest row at or before this one
        (strictly before with ``inclusive=False``) among rows of the same key
        whose ``value`` is not NULL;
      * ``"next"``  -- the same, looking forward (the earliest row at or after);
      * ``"max"``   -- the largest ``value`` over those earlier rows;
      * ``"count"`` -- the number of earlier rows (0-based position when
        ``inclusive=False``).

    ``bucket`` must be a column that never decreases along ``order`` within a
    key; ``keys`` must not be NULL. Ties in ``order`` must be broken by the
    caller for a deterministic result.
    """
    keys = list(keys)
    order = list(order)
    part = keys + [bucket]
    order_cols = _as_cols(order)
    ks = [F.col(k) for k in keys]

    if kind == "next":
        frame_in = (0 if inclusive else 1, _UNF)
        w_in = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(*frame_in)
        inner = F.first(F.col(value), ignorenulls=True).over(w_in)
    else:
        frame_in = (_UNB, 0 if inclusive else -1)
        w_in = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(*frame_in)
        if kind == "last":
            inner = F.last(F.col(value), ignorenulls=True).over(w_in)
        elif kind == "max":
            inner = F.max(F.col(value)).over(w_in)
        elif kind == "count":
            inner = F.count(F.lit(1)).over(w_in)
        else:
            raise ValueError(f"unknown scan kind {kind!r}")

    scanned = df.withColumn("_inner", inner)

    # One row per (key, bucket) summarising the bucket.
    if kind in ("last", "next"):
        packed = F.when(F.col(value).isNotNull(), F.struct(*order_cols, F.col(value).alias("_v")))
        summary = F.max(packed) if kind == "last" else F.min(packed)
        per_bucket = df.groupBy(*part).agg(summary.alias("_fin")).select(*part, F.col("_fin._v").alias("_fin"))
    elif kind == "max":
        per_bucket = df.groupBy(*part).agg(F.max(value).alias("_fin"))
    else:
        per_bucket = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_fin"))

    w_b = Window.partitionBy(*ks).orderBy(F.col(bucket))
    if kind == "last":
        carry = F.last("_fin", ignorenulls=True).over(w_b.rowsBetween(_UNB, -1))
    elif kind == "next":
        carry = F.first("_fin", ignorenulls=True).over(w_b.rowsBetween(1, _UNF))
    elif kind == "max":
        carry = F.max("_fin").over(w_b.rowsBetween(_UNB, -1))
    else:
        carry = F.sum("_fin").over(w_b.rowsBetween(_UNB, -1))
    carried = per_bucket.select(*part, carry.alias("_carry"))

    joined = scanned.join(carried, on=part, how="left")
    if kind in ("last", "next"):
        result = F.coalesce(F.col("_inner"), F.col("_carry"))
    elif kind == "max":
        result = F.greatest(F.col("_inner"), F.col("_carry"))
    else:
        result = F.col("_inner") + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.withColumn(out, result).drop("_inner", "_carry")


def hour_bucket(ts: str | Column) -> Column:
    """Bucket a timestamp by UTC hour (as seconds since the epoch)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / F.lit(3600)).cast("long")


def range_bucket(seq: str | Column, width: int = 1 << 16) -> Column:
    """Bucket a long sequence number into ranges of ``width``."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(col / F.lit(width)).cast("long")
