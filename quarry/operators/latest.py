"""Latest row per key, as an aggregate.

``max(struct(order..., payload...))`` is an ordinary hash aggregate: Spark
combines it map-side before the shuffle, so a key holding a large share of
the rows costs one small partial row per input partition instead of one huge
sorted window partition. Struct comparison is field by field, and a NULL
field sorts first, which is what "latest, ties to the larger id" needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
    earliest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple
    (or the smallest with ``earliest=True``), keeping ``order`` and ``payload``.
    """
    keys = list(keys)
    order = list(order)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    fields = order + [c for c in payload if c not in order]
    packed = F.struct(*[F.col(c) for c in fields])
    agg = F.min(packed) if earliest else F.max(packed)
    return df.groupBy(*keys).agg(agg.alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in fields]
    )
