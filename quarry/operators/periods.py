"""From a log of states to periods in which a key's state stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sequences import bucketed_scan


def periods(log: DataFrame, keys: Sequence[str], at: str, values: Sequence[str], bucket: Column) -> DataFrame:
    """One row for each period: ``keys``, ``valid_from``, ``valid_to`` (NULL if
    it lasts) and the ``values`` that held.

    ``log`` has one row per key and instant ``at``, with all values that hold
    from then on; neither may be NULL. Successive rows with equal values (NULL
    equals NULL) are one period. ``bucket`` cuts the instants into coarse
    ranges, so that a key with very many rows is spread over many tasks.
    """
    states = log.select(*keys, F.col(at).alias("valid_from"), F.struct(*values).alias("_state"), bucket.alias("_b"))
    scanned = bucketed_scan(states, keys, "_b", ["valid_from"], "_state", "last", "_before", inclusive=False)
    changes = scanned.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_state"))).drop("_before")
    ended = bucketed_scan(changes, keys, "_b", ["valid_from"], "valid_from", "next", "valid_to", inclusive=False)
    return ended.select(*keys, "valid_from", "valid_to", *[F.col(f"_state.{v}").alias(v) for v in values])


def starts_and_ends(held: DataFrame, keep: Sequence[str], at: str) -> DataFrame:
    """Two rows for each period: ``change`` is 1 at the instant ``at`` where it
    starts and -1 where it ends. Periods that last have no end."""
    ends = [F.struct(F.col(c).alias(at), F.lit(n).alias("change")) for c, n in (("valid_from", 1), ("valid_to", -1))]
    return held.select(*keep, F.inline(F.array(*ends))).where(F.col(at).isNotNull())
