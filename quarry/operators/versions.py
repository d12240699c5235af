"""Time travel and branches over a change table.

A change table holds one row per row change: ``row_id``, ``branch``,
``version``, ``op`` (``upsert`` or ``delete``) and the data columns (NULL on
deletes). ``version`` rises across the whole table. A branch holds only its own
changes after it was forked from ``parent_branch`` at ``fork_version``.

A branch ``b`` read at version ``v`` sees its own changes up to ``v`` and its
parent's view at ``min(v, fork_version)``, recursively. A read keeps the latest
visible change per ``row_id`` and drops deletes. Reads are one aggregate per
``row_id`` (combined map-side, so a row with many versions is cheap), and
several views can be read in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REF_SCHEMA = "branch string, parent_branch string, fork_version long"


# --------------------------------------------------------------------- refs


def branch_refs(changes: DataFrame) -> DataFrame:
    """Branch references ``(branch, parent_branch, fork_version)`` recorded in a
    change table: one row per branch, ignoring rows where the attributes were
    left NULL. They are read once and kept as a small local table."""
    refs = changes.groupBy("branch").agg(
        F.max("parent_branch").alias("parent_branch"), F.max("fork_version").alias("fork_version")
    )
    return changes.sparkSession.createDataFrame(refs.collect(), REF_SCHEMA)


def create_branch(refs: DataFrame, name: str, parent: str, fork_version: int) -> DataFrame:
    """Add a branch forked from ``parent`` at ``fork_version``. No change row is copied."""
    if not refs.where(F.col("branch") == name).isEmpty():
        raise ValueError(f"branch {name!r} already exists")
    if refs.where(F.col("branch") == parent).isEmpty():
        raise ValueError(f"parent branch {parent!r} does not exist")
    spark = refs.sparkSession
    new = spark.createDataFrame([(name, parent, int(fork_version))], REF_SCHEMA)
    return refs.unionByName(new)


CEILING_SCHEMA = "view string, branch string, ceiling long, depth int"


def view_ceilings(refs: DataFrame, readers: Sequence[tuple[str, str, int]]) -> DataFrame:
    """For each reader ``(view, branch, version)``, the branches it sees and the
    highest version it sees on each: ``(view, branch, ceiling, depth)``, where
    depth counts the steps from the reader's own branch (0).

    The references are metadata, one row per branch. A malformed cycle of
    parents ends where it would repeat a branch.
    """
    parents = {r.branch: (r.parent_branch, r.fork_version) for r in refs.collect()}
    rows = []
    for view, branch, version in readers:
        ceiling, depth, seen = int(version), 0, set()
        while branch is not None and branch not in seen:
            seen.add(branch)
            rows.append((view, branch, ceiling, depth))
            branch, fork = parents.get(branch, (None, None))
            ceiling = ceiling if fork is None else min(ceiling, fork)
            depth += 1
    return refs.sparkSession.createDataFrame(rows, CEILING_SCHEMA)


def visible_changes(changes: DataFrame, ceilings: DataFrame, max_version: int | None = None) -> DataFrame:
    """Change rows visible to each view, tagged with ``view``.

    The ceiling table has one row per (view, ancestor) and is metadata, so it
    is broadcast, and a branch holding most changes is never one hot
    shuffle key. ``max_version`` (the highest version any reader asks for)
    becomes a literal filter, so later versions are pruned at the scan.
    """
    if max_version is not None:
        changes = changes.where(F.col("version") <= F.lit(int(max_version)))
    return changes.join(F.broadcast(ceilings), "branch").where(F.col("version") <= F.col("ceiling")).drop("ceiling")


def _state_struct(data_cols: Sequence[str]) -> Column:
    """Ordering key and payload of a change on one branch: the latest version wins."""
    return F.struct(F.col("version"), F.col("op"), *[F.col(c) for c in data_cols])


def _visible_state(data_cols: Sequence[str]) -> Column:
    """Ordering key and payload of a visible change: the latest version wins;
    at one version the branch nearest the reader wins."""
    return F.struct(F.col("version"), (-F.col("depth")).alias("_near"), F.col("op"), *[F.col(c) for c in data_cols])


def read_views(
    changes: DataFrame,
    refs: DataFrame,
    readers: Sequence[tuple[str, str, int]],
    data_cols: Sequence[str],
) -> DataFrame:
    """Table state of every reader: one row per (view, row_id) still present."""
    vis = visible_changes(changes, view_ceilings(refs, readers), max(int(r[2]) for r in readers))
    latest = vis.groupBy("view", "row_id").agg(F.max(_visible_state(data_cols)).alias("_s"))
    return latest.where(F.col("_s.op") != "delete").select("view", "row_id", *[F.col(f"_s.{c}").alias(c) for c in data_cols])


def read_branch(
    changes: DataFrame,
    refs: DataFrame,
    branch: str,
    version: int,
    data_cols: Sequence[str],
) -> DataFrame:
    """The branch as it was at ``version``, isolated from later changes of its ancestors."""
    return read_views(changes, refs, [(branch, branch, version)], data_cols).drop("view")


def time_travel(changes: DataFrame, version: int, data_cols: Sequence[str], branch: str = "main") -> DataFrame:
    """A branch without ancestors (such as ``main``) as of ``version``.

    Filters on the result apply after the latest change is chosen, so an
    older value never reappears.
    """
    cut = changes.where((F.col("branch") == branch) & (F.col("version") <= version))
    latest = cut.groupBy("row_id").agg(F.max(_state_struct(data_cols)).alias("_s"))
    return latest.where(F.col("_s.op") != "delete").select("row_id", *[F.col(f"_s.{c}").alias(c) for c in data_cols])


def wide_states(
    changes: DataFrame,
    refs: DataFrame,
    readers: Sequence[tuple[str, str, int]],
    data_cols: Sequence[str],
) -> DataFrame:
    """One row per row_id with one struct column per view: the row's state in
    that view, or NULL when absent. All views are read in one shuffle."""
    vis = visible_changes(changes, view_ceilings(refs, readers), max(int(r[2]) for r in readers))
    aggs = [F.max(F.when(F.col("view") == v, _visible_state(data_cols))).alias(v) for v, _, _ in readers]
    wide = vis.groupBy("row_id").agg(*aggs)
    present = []
    for v, _, _ in readers:
        live = F.col(v).isNotNull() & (F.col(f"{v}.op") != "delete")
        present.append(F.when(live, F.struct(*[F.col(f"{v}.{c}").alias(c) for c in data_cols])).alias(v))
    return wide.select("row_id", *present)


def same_state(a: str, b: str, data_cols: Sequence[str]) -> Column:
    """NULL-safe equality of two state structs; absence equals only absence."""
    both = F.lit(True)
    for c in data_cols:
        both = both & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return F.when(F.col(a).isNull() & F.col(b).isNull(), True).when(F.col(a).isNull() | F.col(b).isNull(), False).otherwise(
        both
    )


def three_way_merge(
    changes: DataFrame,
    refs: DataFrame,
    base: tuple[str, int],
    ours: tuple[str, int],
    theirs: tuple[str, int],
    data_cols: Sequence[str],
) -> DataFrame:
    """Resolve every row present in base, ours or theirs.

    If theirs equals base, keep ours; else if ours equals base or theirs, take
    theirs; otherwise the row is a conflict. Returns ``row_id, resolution,
    present`` and the chosen values (NULL when absent or in conflict).
    """
    readers = [("base", base[0], base[1]), ("ours", ours[0], ours[1]), ("theirs", theirs[0], theirs[1])]
    wide = wide_states(changes, refs, readers, data_cols).where(
        F.col("base").isNotNull() | F.col("ours").isNotNull() | F.col("theirs").isNotNull()
    )
    resolution = (
        F.when(same_state("theirs", "base", data_cols), "ours")
        .when(same_state("ours", "base", data_cols) | same_state("ours", "theirs", data_cols), "theirs")
        .otherwise("conflict")
    )
    res = wide.withColumn("resolution", resolution)
    chosen = F.when(F.col("resolution") == "ours", F.col("ours")).when(F.col("resolution") == "theirs", F.col("theirs"))
    return res.select(
        "row_id",
        "resolution",
        chosen.isNotNull().alias("present"),
        *[chosen.getField(c).alias(c) for c in data_cols],
    )


def merge_changes(resolved: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """Change rows that bring a merge without conflicts into the branch that was
    merged into: what it took from the other branch."""
    op = F.when(F.col("present"), "upsert").otherwise("delete")
    return resolved.where(F.col("resolution") == "theirs").select("row_id", op.alias("op"), *data_cols)


def version_diff(
    changes: DataFrame, refs: DataFrame, branch: str, v_from: int, v_to: int, data_cols: Sequence[str]
) -> DataFrame:
    """Rows that were added, removed or changed between two versions of a branch."""
    wide = wide_states(changes, refs, [("a", branch, v_from), ("b", branch, v_to)], data_cols)
    change = (
        F.when(F.col("a").isNull() & F.col("b").isNotNull(), "added")
        .when(F.col("a").isNotNull() & F.col("b").isNull(), "removed")
        .when(~same_state("a", "b", data_cols), "changed")
    )
    return wide.select("row_id", change.alias("change")).where(F.col("change").isNotNull())


def snapshot_history(changes: DataFrame) -> DataFrame:
    """Every committed (branch, version) with its upsert and delete counts and
    latest commit time; repeated identical change rows count once."""
    dedup = changes.dropDuplicates(["branch", "row_id", "version"])
    return dedup.groupBy("branch", "version").agg(
        F.count(F.when(F.col("op") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        F.max("committed_at").alias("committed_at"),
    )


def needed_versions(refs: DataFrame, low: int, high: int) -> DataFrame:
    """The versions of each branch that reads of any branch at ``low`` to
    ``high`` go back to: ``(branch, first, last)``. A later branch sees its
    ancestors as they were where it forked."""
    names = [r.branch for r in refs.collect()]  # one row per branch
    ends = [view_ceilings(refs, [(name, name, v) for name in names]).withColumnRenamed("ceiling", end) for end, v in (("first", low), ("last", high))]
    return ends[0].join(ends[1], ["view", "branch", "depth"]).select("branch", "first", "last").distinct()


def expire_changes(changes: DataFrame, needed: DataFrame) -> DataFrame:
    """The change rows that are still the latest of their row at one of the
    needed versions of their branch (see ``needed_versions``), each once."""
    once = changes.dropDuplicates(["branch", "row_id", "version"])
    following = F.lead("version").over(Window.partitionBy("branch", "row_id").orderBy("version"))
    held = once.withColumn("_until", following)
    read = (F.col("version") <= F.col("last")) & (F.col("_until").isNull() | (F.col("_until") > F.col("first")))
    # One row per branch and range, so it is sent to all tasks.
    wanted = F.broadcast(needed.withColumnRenamed("branch", "_branch"))
    return held.join(wanted, (F.col("branch") == F.col("_branch")) & read, "left_semi").drop("_until")


# ---------------------------------------------------------- writing changes


def row_changes(prev: dict[str, Column], new: dict[str, Column], keep: Column, row_id: Column) -> list[Column]:
    """Columns of one change row computed from a row's old and new values in the
    same record (for row-local mutations, no join needed). The caller filters
    on ``op IS NOT NULL``."""
    same = F.lit(True)
    for c in new:
        same = same & prev[c].eqNullSafe(new[c])
    keep = F.coalesce(keep, F.lit(True))
    op = F.when(~keep, "delete").when(~same, "upsert")
    return [row_id.alias("row_id"), op.alias("op")] + [F.when(keep, new[c]).alias(c) for c in new]


def append_changes(rows: DataFrame, path: str, branch: str, version: int) -> None:
    """Add change rows (``row_id``, ``op`` and the data columns under their names
    at ``version``) to the log at ``path`` as one version of ``branch``."""
    stamped = rows.withColumns({"branch": F.lit(branch), "version": F.lit(version).cast("long")})
    stamped.write.mode("append").partitionBy("branch", "version").parquet(path)


def read_changes(spark: SparkSession, path: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """The log at ``path``. ``fields`` names every data column it ever had;
    versions written without one of them read NULL there."""
    columns = ["row_id long", "op string", *[f"`{name}` {kind}" for name, kind in fields], "branch string", "version long"]
    return spark.read.schema(", ".join(columns)).parquet(path)


# ----------------------------------------------------------- schema changes

SCHEMA_CHANGE_SCHEMA = "version long, change string, column string, detail string"


def at_schema(
    changes: DataFrame,
    fields: Sequence[tuple[str, str]],
    schema_changes: Sequence[tuple[int, str, str, str | None]],
    version: int,
) -> tuple[DataFrame, list[str]]:
    """The change log with the data columns that the table has at ``version``,
    and their names. Nothing is copied: each column is read from where the rows
    of a version have it.

    ``fields`` are the first columns ``(name, type)``. A schema change is
    ``(version, "add", column, type)``, ``(version, "rename", column, new name)``
    or ``(version, "drop", column, None)``, in version order; rows from that
    version on are written under the new names. A column that was dropped and
    added again does not show its old values.
    """
    # For each column its type, and the names it was written under since when.
    known = {name: (kind, [(0, name)]) for name, kind in fields}
    for since, change, name, detail in schema_changes:
        if (name in known) == (change == "add") or (change == "rename" and detail in known):
            raise ValueError(f"cannot {change} column {name!r} at version {since}")
        if since > version:
            break
        if change == "add":
            known[name] = (detail, [(since, name)])
        elif change == "drop":
            del known[name]
        else:
            known = {detail if n == name else n: (k, w + [(since, detail)] if n == name else w) for n, (k, w) in known.items()}

    def value(kind: str, written: list[tuple[int, str]]) -> Column:
        out = F.lit(None)
        for since, name in written:
            stored = F.col(name) if name in changes.columns else F.lit(None)
            out = F.when(F.col("version") >= since, stored).otherwise(out) if since else stored
        return out.cast(kind)

    data = [value(kind, written).alias(name) for name, (kind, written) in known.items()]
    return changes.select("row_id", "branch", "version", "op", *data), list(known)
