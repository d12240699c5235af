"""Jobs over the stored change log of the specimen table: history, time
travel, branch reads and references, three-way merges, diffs between versions
and reads across schema changes.

The log holds one row per row change (see ``quarry.operators.versions``);
identical repeated rows are retried commits and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import versions
from quarry.operators.periods import periods, starts_and_ends
from quarry.operators.sequences import range_bucket
from quarry.session import new_run_dir
from quarry.sources import partitioned
from quarry.sources.tables import read_table

DATA_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width", "species"]
DATA_TYPES = [("sepal_length", "double"), ("sepal_width", "double"), ("petal_length", "double"), ("petal_width", "double"), ("species", "string")]
HEAD = 120


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimen_changes")


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every committed (branch, version), oldest first, with its upsert and
    delete counts and latest commit time."""
    return versions.snapshot_history(_changes(spark, data_dir)).orderBy("version", "branch")


SNAPSHOT_HISTORY_SQL = """
SELECT branch, version, count(*) FILTER (WHERE op = 'upsert') AS upserts, count(*) FILTER (WHERE op = 'delete') AS deletes,
       max(committed_at) AS committed_at
FROM (SELECT DISTINCT branch, row_id, version, op, committed_at FROM specimen_changes)
GROUP BY branch, version ORDER BY version, branch
"""


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest snapshot on main with its latest commit time, or no row."""
    main = _changes(spark, data_dir).where(F.col("branch") == "main")
    per_version = main.groupBy("version").agg(F.max("committed_at").alias("committed_at"))
    return per_version.orderBy("version").limit(1)


FIRST_ROW_SQL = """
SELECT version, max(committed_at) AS committed_at FROM specimen_changes WHERE branch = 'main'
GROUP BY version ORDER BY version LIMIT 1
"""


def time_travel_read(spark: SparkSession, data_dir: str, version: int = 40) -> DataFrame:
    """Main as it was at ``version``."""
    return versions.time_travel(_changes(spark, data_dir), version, DATA_COLUMNS, "main")


def _chain_sql(readers: str) -> str:
    """Recursive ancestry of each reader ``(view, branch, ceiling)``."""
    return f"""
refs AS (SELECT branch, max(parent_branch) AS parent_branch, max(fork_version) AS fork_version
         FROM specimen_changes GROUP BY branch),
chain(view, branch, ceiling, depth) AS (
  SELECT view, branch, CAST(ceiling AS BIGINT), 0 FROM (VALUES {readers}) AS r(view, branch, ceiling)
  UNION ALL
  SELECT c.view, r.parent_branch, CASE WHEN r.fork_version IS NULL THEN c.ceiling ELSE least(c.ceiling, r.fork_version) END, c.depth + 1
  FROM chain c JOIN refs r ON r.branch = c.branch WHERE r.parent_branch IS NOT NULL),
latest AS (
  SELECT c.view, s.* FROM specimen_changes s JOIN chain c ON s.branch = c.branch AND s.version <= c.ceiling
  QUALIFY row_number() OVER (PARTITION BY c.view, s.row_id ORDER BY s.version DESC, c.depth ASC) = 1),
states AS (SELECT * FROM latest WHERE op <> 'delete')"""


_COLS = ", ".join(DATA_COLUMNS)

TIME_TRAVEL_READ_SQL = f"""
WITH RECURSIVE {_chain_sql("('v', 'main', 40)")}
SELECT row_id, {_COLS} FROM states
"""


def branch_read(spark: SparkSession, data_dir: str, branch: str = "qa_fix", version: int = HEAD) -> DataFrame:
    """A branch at ``version``, isolated from later changes of its ancestors."""
    changes = _changes(spark, data_dir)
    return versions.read_branch(changes, versions.branch_refs(changes), branch, version, DATA_COLUMNS)


BRANCH_READ_SQL = f"""
WITH RECURSIVE {_chain_sql("('v', 'qa_fix', 120)")}
SELECT row_id, {_COLS} FROM states
"""


def create_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create branch ``review`` from ``backfill`` at version 100 without
    copying rows, store the references, and list them all."""
    refs = versions.create_branch(versions.branch_refs(_changes(spark, data_dir)), "review", "backfill", 100)
    path = new_run_dir(spark, "create_branch") + "/refs"
    refs.write.parquet(path)
    return spark.read.schema(versions.REF_SCHEMA).parquet(path)


CREATE_BRANCH_SQL = """
SELECT branch, max(parent_branch) AS parent_branch, max(fork_version) AS fork_version FROM specimen_changes GROUP BY branch
UNION ALL SELECT 'review', 'backfill', CAST(100 AS BIGINT)
"""


def branch_merge(spark: SparkSession, data_dir: str, source: str = "dev_load", into: str = "main") -> DataFrame:
    """Three-way merge of ``source`` into ``into``: base is ``into`` at the
    fork, ours ``into`` at its head, theirs ``source`` at its head.

    With any conflict ``into`` stays unchanged and the conflicts are reported;
    otherwise the merged state is written as a new version and the branch is
    closed. Returns the resolution of every row.
    """
    changes = _changes(spark, data_dir)
    refs = versions.branch_refs(changes)
    fork = refs.where(F.col("branch") == source).select("fork_version").first()[0]
    head = changes.agg(F.max("version")).first()[0]
    res = versions.three_way_merge(changes, refs, (into, fork), (into, head), (source, head), DATA_COLUMNS)
    run = new_run_dir(spark, "branch_merge")
    res.write.parquet(f"{run}/resolution")
    stored = spark.read.parquet(f"{run}/resolution")
    conflicts = stored.where(F.col("resolution") == "conflict")
    if conflicts.isEmpty():
        versions.append_changes(versions.merge_changes(stored, DATA_COLUMNS), f"{run}/changes", into, head + 1)
        refs.where(F.col("branch") != source).write.parquet(f"{run}/refs")
    else:
        conflicts.select("row_id").write.parquet(f"{run}/conflicts")
    return stored.select("row_id", "resolution", "present", *DATA_COLUMNS)


def _eq(a: str, b: str) -> str:
    cols = " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in DATA_COLUMNS)
    return f"(({a}.row_id IS NULL AND {b}.row_id IS NULL) OR ({a}.row_id IS NOT NULL AND {b}.row_id IS NOT NULL AND {cols}))"


BRANCH_MERGE_SQL = f"""
WITH RECURSIVE {_chain_sql("('base', 'main', 40), ('ours', 'main', 120), ('theirs', 'dev_load', 120)")},
ids AS (SELECT DISTINCT row_id FROM states),
r AS (
  SELECT i.row_id, b.row_id AS b_id, o.row_id AS o_id, t.row_id AS t_id,
         CASE WHEN {_eq('t', 'b')} THEN 'ours' WHEN {_eq('o', 'b')} OR {_eq('o', 't')} THEN 'theirs' ELSE 'conflict' END AS resolution,
         {", ".join(f"o.{c} AS o_{c}, t.{c} AS t_{c}" for c in DATA_COLUMNS)}
  FROM ids i
  LEFT JOIN (SELECT * FROM states WHERE view = 'base') b ON b.row_id = i.row_id
  LEFT JOIN (SELECT * FROM states WHERE view = 'ours') o ON o.row_id = i.row_id
  LEFT JOIN (SELECT * FROM states WHERE view = 'theirs') t ON t.row_id = i.row_id)
SELECT row_id, resolution,
       CASE resolution WHEN 'ours' THEN o_id IS NOT NULL WHEN 'theirs' THEN t_id IS NOT NULL ELSE false END AS present,
       {", ".join(f"CASE resolution WHEN 'ours' THEN o_{c} WHEN 'theirs' THEN t_{c} END AS {c}" for c in DATA_COLUMNS)}
FROM r
"""


def version_diff(spark: SparkSession, data_dir: str, v_from: int = 40, v_to: int = HEAD) -> DataFrame:
    """Rows of main added, removed or changed between two versions."""
    changes = _changes(spark, data_dir)
    return versions.version_diff(changes, versions.branch_refs(changes), "main", v_from, v_to, DATA_COLUMNS)


VERSION_DIFF_SQL = f"""
WITH RECURSIVE {_chain_sql("('a', 'main', 40), ('b', 'main', 120)")},
ids AS (SELECT DISTINCT row_id FROM states),
r AS (
  SELECT i.row_id,
         CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed'
              WHEN NOT {_eq('a', 'b')} THEN 'changed' END AS change
  FROM ids i
  LEFT JOIN (SELECT * FROM states WHERE view = 'a') a ON a.row_id = i.row_id
  LEFT JOIN (SELECT * FROM states WHERE view = 'b') b ON b.row_id = i.row_id)
SELECT row_id, change FROM r WHERE change IS NOT NULL
"""


def species_count_by_branch(spark: SparkSession, data_dir: str, version: int = HEAD) -> DataFrame:
    """Rows and distinct species of every branch at ``version``, all branches
    read in one pass."""
    changes = _changes(spark, data_dir)
    refs = versions.branch_refs(changes)
    readers = [(r.branch, r.branch, version) for r in refs.collect()]
    states = versions.read_views(changes, refs, readers, ["species"])
    return states.groupBy(F.col("view").alias("branch")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("species").alias("species_count")
    )


SPECIES_COUNT_BY_BRANCH_SQL = f"""
WITH RECURSIVE {_chain_sql("('main', 'main', 120), ('dev_load', 'dev_load', 120), ('backfill', 'backfill', 120), ('qa_fix', 'qa_fix', 120)")}
SELECT view AS branch, count(*) AS row_count, count(DISTINCT species) AS species_count FROM states GROUP BY view
"""


# Changes to the table's columns after the last version with row changes.
SCHEMA_CHANGES = [
    (HEAD + 1, "add", "source", "string"),
    (HEAD + 2, "rename", "sepal_width", "sepal_width_cm"),
    (HEAD + 3, "drop", "petal_width", None),
]


def schema_versioned_read(spark: SparkSession, data_dir: str, version: int = HEAD) -> DataFrame:
    """Main as of ``version`` with the columns it had then. By default that is
    the last version before ``source`` was added, sepal_width renamed and
    petal_width dropped."""
    changes, columns = versions.at_schema(_changes(spark, data_dir), DATA_TYPES, SCHEMA_CHANGES, version)
    return versions.time_travel(changes, version, columns)


SCHEMA_VERSIONED_READ_SQL = f"""
WITH RECURSIVE {_chain_sql("('v', 'main', 120)")}
SELECT row_id, {_COLS} FROM states
"""


# The stored history of main: what each row held from which version to which.
HISTORY_TYPES = [("row_id", "bigint"), ("valid_from", "bigint"), ("valid_to", "bigint"), *DATA_TYPES]


def store_history(changes: DataFrame, path: str) -> None:
    """Write all versions of main as one table in a folder for each species. A
    row is stored once for as long as it stays the same."""
    main = changes.where(F.col("branch") == "main").dropDuplicates(["row_id", "version"])
    held = periods(main, ["row_id"], "version", ["op", *DATA_COLUMNS], range_bucket("version", 64)).where("op != 'delete'").drop("op")
    partitioned.append_partitioned(held, path, ["species"])


def partition_at(spark: SparkSession, path: str, species: str | None, version: int) -> DataFrame:
    """One partition of the table at ``path`` as it was at ``version``; no other
    partition is read."""
    rows = partitioned.scan_partitioned(spark, path, ", ".join(f"{c} {t}" for c, t in HISTORY_TYPES), {"species": species})
    at = F.lit(version)
    return rows.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


def partition_changes(history: DataFrame) -> DataFrame:
    """How each version changed each partition of a stored history. The end of
    a row's period and the start of the next one meet in one group, which tells
    whether the row came, went or changed its values."""
    steps = starts_and_ends(history, ["row_id", "species"], "version")
    rows = steps.groupBy("version", "species", "row_id").agg(F.sum("change").alias("came"))
    counts = rows.groupBy("version", "species").agg(
        *[F.count_if(F.col("came") == n).alias(name) for name, n in (("rows_added", 1), ("rows_removed", -1), ("rows_changed", 0))]
    )
    # One row per version and species is left by now.
    so_far = Window.partitionBy("species").orderBy("version")
    return counts.withColumn("row_count", F.sum(F.col("rows_added") - F.col("rows_removed")).over(so_far))


def partition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep main as a versioned table partitioned by species, and report how
    each version changed each partition."""
    path = new_run_dir(spark, "partition_history") + "/specimens"
    store_history(_changes(spark, data_dir), path)
    return partition_changes(partitioned.scan_partitioned(spark, path, ", ".join(f"{c} {t}" for c, t in HISTORY_TYPES)))


PARTITION_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT row_id, version, op, sepal_length, sepal_width, petal_length, petal_width, species FROM specimen_changes WHERE branch = 'main'),
v AS (SELECT *, op = 'upsert' AS live, row(sepal_length, sepal_width, petal_length, petal_width) AS data FROM m),
p AS (SELECT *, coalesce(lag(live) OVER k, false) AS was_live, lag(data) OVER k AS old, lag(species) OVER k AS from_species
      FROM v WINDOW k AS (PARTITION BY row_id ORDER BY version)),
e AS (
  SELECT version, species, 1 AS a, 0 AS r, 0 AS c FROM p WHERE live AND (NOT was_live OR species IS DISTINCT FROM from_species)
  UNION ALL
  SELECT version, from_species, 0, 1, 0 FROM p WHERE was_live AND (NOT live OR species IS DISTINCT FROM from_species)
  UNION ALL
  SELECT version, species, 0, 0, 1 FROM p WHERE live AND was_live AND species IS NOT DISTINCT FROM from_species AND data IS DISTINCT FROM old),
g AS (SELECT version, species, sum(a) AS a, sum(r) AS r, sum(c) AS c FROM e GROUP BY ALL)
SELECT version, species, CAST(a AS BIGINT) AS rows_added, CAST(r AS BIGINT) AS rows_removed, CAST(c AS BIGINT) AS rows_changed,
       CAST(sum(a - r) OVER (PARTITION BY species ORDER BY version) AS BIGINT) AS row_count
FROM g
"""


def version_expiry_run(spark: SparkSession, data_dir: str, low: int = 100, high: int = HEAD) -> DataFrame:
    """Store the change log without what no read of a branch at versions
    ``low`` to ``high`` needs."""
    changes, path = _changes(spark, data_dir), new_run_dir(spark, "version_expiry_run") + "/changes"
    needed = versions.needed_versions(versions.branch_refs(changes), low, high)
    versions.expire_changes(changes, needed).write.partitionBy("branch").parquet(path)
    return spark.read.parquet(path).select("branch", "row_id", "version", "op", *DATA_COLUMNS)


VERSION_EXPIRY_RUN_SQL = f"""
WITH c AS (SELECT DISTINCT branch, row_id, version, op, {_COLS} FROM specimen_changes),
n AS (SELECT *, coalesce(lead(version) OVER (PARTITION BY branch, row_id ORDER BY version), 1000000) AS until FROM c),
needed(b, v) AS (
  SELECT b, v FROM (VALUES ('main'), ('dev_load'), ('backfill'), ('qa_fix')) AS t(b), generate_series(100, {HEAD}) AS g(v)
  UNION ALL VALUES ('main', 40), ('main', 70), ('dev_load', 90))
SELECT branch, row_id, version, op, {_COLS} FROM n
WHERE EXISTS (SELECT 1 FROM needed WHERE b = branch AND v >= version AND v < until)
"""
