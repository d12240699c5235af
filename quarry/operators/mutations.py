"""Row mutations and schema changes as DataFrame transforms.

Each function returns the new table state; nothing is rewritten in place.
A NULL condition never matches, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.latest import latest_per_key


def _hit(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set columns on rows where ``cond`` is true. Every assignment reads the old row."""
    missing = set(assignments) - set(df.columns)
    if missing:
        raise ValueError(f"unknown columns in update: {sorted(missing)}")
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in assignments:
            new = assignments[c]
            new = new if isinstance(new, Column) else F.lit(new)
            out.append(F.when(_hit(cond), new.cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.where(~_hit(cond))


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a nullable column as the last column; existing rows read NULL."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(data_type))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column, keeping its values and position."""
    if old not in df.columns:
        raise ValueError(f"cannot rename missing column {old!r}")
    if new in df.columns:
        raise ValueError(f"column {new!r} already exists")
    return df.withColumnRenamed(old, new)


def drop_column(df: DataFrame, name: str, protected: Sequence[str] = ()) -> DataFrame:
    """Drop a column; key and partition columns (``protected``) are refused."""
    if name in protected:
        raise ValueError(f"cannot drop key or partition column {name!r}")
    if name not in df.columns:
        raise ValueError(f"cannot drop missing column {name!r}")
    return df.drop(name)


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update_cols: Sequence[str],
    source_id: str | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """``MERGE INTO target USING source ON keys WHEN MATCHED UPDATE SET
    update_cols WHEN NOT MATCHED INSERT *``.

    Matched target rows take the listed source columns and keep the others.
    Source rows that match nothing are inserted by column name (missing
    columns are NULL). NULL keys never match. Several source rows matching one
    target row is an error. With ``source_id`` the result carries that source
    column: the matching row's id on updates and the row's own id on inserts.

    Plan: the target is joined once to the source (broadcast only when the
    source is proven small); inserts are the source rows anti-joined with the
    target's distinct keys, which are combined map-side before the shuffle.
    """
    on = list(on)
    update_cols = list(update_cols)
    keyed_source = source.where(_keys_present(on))
    target_keys = target.where(_keys_present(on)).select(*on).distinct()
    if check_unique:
        dup = keyed_source.groupBy(*on).count().where(F.col("count") > 1).join(target_keys, on, "left_semi")
        if not dup.isEmpty():
            raise ValueError("several source rows match one target row")

    picked = [F.col(c).alias(f"_src_{c}") for c in update_cols]
    if source_id:
        picked.append(F.col(source_id).alias("_src_id"))
    src_side = keyed_source.select(*on, *picked, F.lit(True).alias("_matched"))
    joined = target.join(src_side, on, "left")
    types = dict(target.dtypes)
    cols = []
    for c in target.columns:
        if c in update_cols:
            cols.append(F.when(F.col("_matched"), F.col(f"_src_{c}").cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if source_id:
        cols.append(F.col("_src_id").alias(source_id))
    updated = joined.select(*cols)

    inserts = source.join(target_keys, on, "left_anti")
    ins_cols = [
        (F.col(c).cast(types[c]) if c in source.columns else F.lit(None).cast(types[c])).alias(c) for c in target.columns
    ]
    if source_id:
        ins_cols.append(F.col(source_id))
    return updated.unionByName(inserts.select(*ins_cols))


def keyed_upsert(
    writes: DataFrame, key: Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply writes to a table keyed by ``key``; the last write per key (by
    ``order``) replaces the whole row, NULLs included.

    Returns ``(table, quarantined)`` where ``quarantined`` holds the writes
    rejected for a NULL key part. Applying the same writes again, in any
    storage order, gives the same table.
    """
    accepted = writes.where(_keys_present(key))
    quarantined = writes.where(~_keys_present(key))
    table = latest_per_key(accepted, key, order, payload)
    return table, quarantined
