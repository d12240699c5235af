"""Jobs over the measured-specimen table: load, partitioned storage, row
changes, schema changes, merges and the full versioned-table lifecycle.

Each job takes a session and the folder holding the input tables. Jobs that
must persist something write below a fresh run folder in shared storage.
The ``*_SQL`` constants state what a job returns, as DuckDB SQL over the
input tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import mutations, relational, versions
from quarry.operators.ids import consecutive_ids
from quarry.operators.latest import latest_per_key
from quarry.session import new_run_dir
from quarry.sources import catalog
from quarry.sources.partitioned import append_partitioned as append_rows
from quarry.sources.partitioned import scan_partitioned
from quarry.sources.tables import load_records, read_table

VALUE_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width", "species"]
VALUE_TYPES = [("sepal_length", "double"), ("sepal_width", "double"), ("petal_length", "double"), ("petal_width", "double"), ("species", "string")]
SPECIMEN_DDL = (
    "specimen_id bigint, sepal_length double, sepal_width double, petal_length double, "
    "petal_width double, species string, loaded_at timestamp"
)
NAMESPACE = "specimen_db"
TABLE = "specimen_db.specimen_table"


def _specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def _is_setosa_35() -> F.Column:
    return (F.col("species") == "setosa") & (F.col("sepal_width") == 3.5)


def _updated_length() -> F.Column:
    """sepal_length after the update; a NULL condition leaves the row alone."""
    return F.when(F.coalesce(_is_setosa_35(), F.lit(False)), F.lit(5.55)).otherwise(F.col("sepal_length"))


# ------------------------------------------------------------------ loading

def specimen_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows with their declared types and register them for SQL
    as ``specimen_records``. Nothing is changed or dropped."""
    return load_records(spark, _specimens(spark, data_dir), "specimen_records", SPECIMEN_DDL)


SPECIMEN_LOAD_RECORDS_SQL = "SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, species, loaded_at FROM specimens"


def _append_partitioned(spark: SparkSession, data_dir: str, job: str) -> str:
    path = new_run_dir(spark, job) + "/specimen_table"
    append_rows(_specimens(spark, data_dir).select(*VALUE_COLUMNS), path, ["species"])
    return path


def _read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return scan_partitioned(spark, path, ", ".join(f"{c} {t}" for c, t in VALUE_TYPES))


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every specimen to a table partitioned by species (repeats kept,
    species as written, NULL its own partition) and count rows per partition."""
    table = _read_partitioned(spark, _append_partitioned(spark, data_dir, "append_partitioned"))
    return table.groupBy("species").agg(F.count(F.lit(1)).alias("row_count"))


APPEND_PARTITIONED_SQL = "SELECT species, count(*) AS row_count FROM specimens GROUP BY species"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every stored row and value column back from the partitioned table."""
    return _read_partitioned(spark, _append_partitioned(spark, data_dir, "table_scan")).select(*VALUE_COLUMNS)


TABLE_SCAN_SQL = "SELECT sepal_length, sepal_width, petal_length, petal_width, species FROM specimens"


# ----------------------------------------------------------------- catalog

def _value_schema(spark: SparkSession, data_dir: str):
    return _specimens(spark, data_dir).select(*VALUE_COLUMNS).schema


def create_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the empty specimen table, partitioned by species, replacing any
    earlier one, and list its declared columns."""
    catalog.create_namespace(spark, NAMESPACE)
    catalog.create_table(spark, TABLE, _value_schema(spark, data_dir), partition_by=["species"], replace=True)
    return catalog.describe_columns(spark, TABLE)


CREATE_PARTITIONED_TABLE_SQL = """
SELECT * FROM (VALUES
  (0, 'sepal_length', 'double', false), (1, 'sepal_width', 'double', false),
  (2, 'petal_length', 'double', false), (3, 'petal_width', 'double', false),
  (4, 'species', 'string', true)) AS t(position, col_name, data_type, is_partition)
"""


def drop_table_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the specimen table if it exists, twice (the second drop is a
    no-op), and list what is left under its name: nothing."""
    create_partitioned_table(spark, data_dir)
    catalog.drop_table(spark, TABLE, if_exists=True)
    catalog.drop_table(spark, TABLE, if_exists=True)
    return catalog.list_tables(spark, NAMESPACE, "specimen_table")


DROP_TABLE_IF_EXISTS_SQL = "SELECT CAST(NULL AS VARCHAR) AS table_name WHERE false"


def namespace_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the specimen namespace twice (idempotent), create a scratch
    namespace with one empty table, drop it with its tables twice, and list
    the namespaces that remain of the two."""
    catalog.create_namespace(spark, NAMESPACE)
    catalog.create_namespace(spark, NAMESPACE)
    catalog.create_namespace(spark, "scratch_db")
    catalog.create_table(spark, "scratch_db.scratch_table", _value_schema(spark, data_dir))
    catalog.drop_namespace(spark, "scratch_db", cascade=True)
    catalog.drop_namespace(spark, "scratch_db", cascade=True)
    return catalog.list_namespaces(spark).where(F.col("namespace").isin(NAMESPACE, "scratch_db"))


NAMESPACE_LIFECYCLE_SQL = "SELECT 'specimen_db' AS namespace"


# ------------------------------------------------------- reads and counts

def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of specimen rows, repeats and NULL-filled rows included."""
    return relational.count_rows(_specimens(spark, data_dir), "count")


COUNT_ROWS_SQL = "SELECT count(*) AS count FROM specimens"


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL species, compared exactly (case and spaces count)."""
    return relational.count_distinct(_specimens(spark, data_dir), "species", "species_count")


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT species) AS species_count FROM specimens"


def filter_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens with species exactly 'setosa' and sepal width exactly 3.5."""
    return relational.filter_by_value(_specimens(spark, data_dir), species="setosa", sepal_width=3.5)


FILTER_BY_VALUE_SQL = "SELECT * FROM specimens WHERE species = 'setosa' AND sepal_width = 3.5"


def _evolved(df: DataFrame) -> DataFrame:
    """The specimen table after the schema changes: source added, sepal_width
    renamed to sepal_width_cm, petal_width dropped."""
    df = mutations.add_column(df, "source", "string")
    df = mutations.rename_column(df, "sepal_width", "sepal_width_cm")
    return mutations.drop_column(df, "petal_width", protected=["species"])


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows by specimen_id, in the evolved schema."""
    df = _evolved(_specimens(spark, data_dir).select("specimen_id", *VALUE_COLUMNS))
    return relational.limit_rows(df, 5, ["specimen_id"]).select(
        "specimen_id", "sepal_length", "sepal_width_cm", "petal_length", "species", "source"
    )


LIMIT_ROWS_SQL = """
SELECT specimen_id, sepal_length, sepal_width AS sepal_width_cm, petal_length, species, CAST(NULL AS VARCHAR) AS source
FROM specimens ORDER BY specimen_id LIMIT 5
"""


# ----------------------------------------------------------- schema changes

def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a nullable string column ``source``; existing rows read NULL."""
    return mutations.add_column(_specimens(spark, data_dir).select("specimen_id", *VALUE_COLUMNS), "source", "string")


ADD_COLUMN_SQL = """
SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, species, CAST(NULL AS VARCHAR) AS source FROM specimens
"""


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename sepal_width to sepal_width_cm, keeping its values."""
    return mutations.rename_column(_specimens(spark, data_dir).select("specimen_id", *VALUE_COLUMNS), "sepal_width", "sepal_width_cm")


RENAME_COLUMN_SQL = """
SELECT specimen_id, sepal_length, sepal_width AS sepal_width_cm, petal_length, petal_width, species FROM specimens
"""


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop petal_width and add it back: the re-added column is NULL."""
    df = mutations.drop_column(_specimens(spark, data_dir).select("specimen_id", *VALUE_COLUMNS), "petal_width", protected=["species"])
    return mutations.add_column(df, "petal_width", "double")


DROP_COLUMN_SQL = """
SELECT specimen_id, sepal_length, sepal_width, petal_length, species, CAST(NULL AS DOUBLE) AS petal_width FROM specimens
"""


# ------------------------------------------------------------ row changes

def _stored_log(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    """A new change log in a fresh run folder that has every specimen as version
    1 of main (row_id = specimen_id), and those rows."""
    log = new_run_dir(spark, job) + "/changes"
    rows = _specimens(spark, data_dir).select(F.col("specimen_id").alias("row_id"), *VALUE_COLUMNS)
    versions.append_changes(rows.withColumn("op", F.lit("upsert")), log, "main", 1)
    return log, rows


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set sepal_length to 5.55 where species = 'setosa' and sepal_width =
    3.5, record the change as version 2, and return the new table state."""
    log, rows = _stored_log(spark, data_dir, "update_where")
    new = mutations.update_where(rows, _is_setosa_35(), {"sepal_length": 5.55})
    versions.append_changes(_pair(rows, {"sepal_length": _updated_length()}), log, "main", 2)
    return new.withColumnRenamed("row_id", "specimen_id")


def _pair(rows: DataFrame, assignments: dict, keep: F.Column | None = None) -> DataFrame:
    """Change rows of a row-local mutation; rows it leaves alone have none."""
    prev = {c: F.col(c) for c in VALUE_COLUMNS}
    new = {c: assignments.get(c, F.col(c)) for c in VALUE_COLUMNS}
    keep = F.lit(True) if keep is None else keep
    return rows.select(*versions.row_changes(prev, new, keep, F.col("row_id"))).where(F.col("op").isNotNull())


UPDATE_WHERE_SQL = """
SELECT specimen_id,
       CASE WHEN species = 'setosa' AND sepal_width = 3.5 THEN 5.55 ELSE sepal_length END AS sepal_length,
       sepal_width, petal_length, petal_width, species
FROM specimens
"""


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete species = 'setosa' (exact), record it as version 2, and return
    the remaining rows."""
    log, rows = _stored_log(spark, data_dir, "delete_where")
    cond = F.col("species") == "setosa"
    versions.append_changes(_pair(rows, {}, ~F.coalesce(cond, F.lit(False))), log, "main", 2)
    return mutations.delete_where(rows, cond).withColumnRenamed("row_id", "specimen_id")


DELETE_WHERE_SQL = """
SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, species
FROM specimens WHERE species IS DISTINCT FROM 'setosa'
"""


def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the load (version 1), the update (2) and the delete (3) as
    change rows on main, so every earlier state stays readable.

    The three versions are computed in one pass over the rows (both
    mutations are row-local) and written in one job.
    """
    run = new_run_dir(spark, "record_changes")
    rows = _specimens(spark, data_dir).select(F.col("specimen_id").alias("row_id"), *VALUE_COLUMNS)
    v2_len = _updated_length()
    hit_del = F.coalesce(F.col("species") == "setosa", F.lit(False))

    def state(length: F.Column) -> F.Column:
        return F.struct(length.alias("sepal_length"), *[F.col(c) for c in VALUE_COLUMNS[1:]])

    null_state = F.struct(*[F.lit(None).cast(t).alias(c) for c, t in VALUE_TYPES])
    changes = F.array(
        F.struct(F.lit(1).cast("long").alias("version"), F.lit("upsert").alias("op"), state(F.col("sepal_length")).alias("s")),
        F.when(
            ~F.col("sepal_length").eqNullSafe(v2_len),
            F.struct(F.lit(2).cast("long").alias("version"), F.lit("upsert").alias("op"), state(v2_len).alias("s")),
        ),
        F.when(hit_del, F.struct(F.lit(3).cast("long").alias("version"), F.lit("delete").alias("op"), null_state.alias("s"))),
    )
    out = (
        rows.select("row_id", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
        .select("row_id", F.lit("main").alias("branch"), "c.version", "c.op", *[F.col(f"c.s.{c}").alias(c) for c in VALUE_COLUMNS])
    )
    out.write.mode("append").partitionBy("branch", "version").parquet(f"{run}/changes")
    schema = "row_id long, op string, " + ", ".join(f"{c} {t}" for c, t in VALUE_TYPES) + ", branch string, version long"
    stored = spark.read.schema(schema).parquet(f"{run}/changes")
    return stored.select("row_id", "branch", "version", "op", *VALUE_COLUMNS)


RECORD_CHANGES_SQL = """
WITH s AS (SELECT specimen_id AS row_id, sepal_length, sepal_width, petal_length, petal_width, species,
                  CASE WHEN species = 'setosa' AND sepal_width = 3.5 THEN 5.55 ELSE sepal_length END AS len2
           FROM specimens)
SELECT row_id, 'main' AS branch, CAST(1 AS BIGINT) AS version, 'upsert' AS op, sepal_length, sepal_width, petal_length, petal_width, species FROM s
UNION ALL
SELECT row_id, 'main', 2, 'upsert', len2, sepal_width, petal_length, petal_width, species FROM s WHERE sepal_length IS DISTINCT FROM len2
UNION ALL
SELECT row_id, 'main', 3, 'delete', NULL, NULL, NULL, NULL, NULL FROM s WHERE species = 'setosa'
"""


# ------------------------------------------------------------------ merges

def _reduced_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows reduced to one per non-NULL (species, petal_length): the
    latest arrived_at, ties to the larger batch_row_id. Rows with a NULL key
    part all stay (they never match)."""
    batches = read_table(spark, data_dir, "specimen_batches").select(
        "batch_row_id", "sepal_length", "sepal_width_cm", "petal_length", "species", "source", "arrived_at"
    )
    keyed = batches.where(F.col("species").isNotNull() & F.col("petal_length").isNotNull())
    unkeyed = batches.where(F.col("species").isNull() | F.col("petal_length").isNull())
    latest = latest_per_key(
        keyed, ["species", "petal_length"], ["arrived_at", "batch_row_id"], ["sepal_length", "sepal_width_cm", "source"]
    )
    return latest.unionByName(unkeyed).drop("arrived_at")


EVOLVED_COLUMNS = ["sepal_length", "sepal_width_cm", "petal_length", "species", "source"]


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reduced specimen batches into the evolved specimen table on
    (species, petal_length): matches take the batch sepal_length and source,
    unmatched batch rows are inserted. The merge is recorded as version 2 of a
    change table; inserted rows get consecutive new row ids."""
    target = _evolved(_specimens(spark, data_dir).select("specimen_id", *VALUE_COLUMNS))
    run = new_run_dir(spark, "merge_upsert")
    loaded = target.select(F.col("specimen_id").alias("row_id"), *EVOLVED_COLUMNS).withColumn("op", F.lit("upsert"))
    versions.append_changes(loaded, f"{run}/changes", "main", 1)
    return _merge_batches(spark, data_dir, target, run, 2)


def _merge_batches(spark: SparkSession, data_dir: str, target: DataFrame, run: str, version: int) -> DataFrame:
    """Merge the reduced batches into ``target``, store the merged table below
    ``run`` and add its changes to the run's log as ``version`` of main."""
    keys, updates = ["species", "petal_length"], ["sepal_length", "source"]
    merged = mutations.merge_upsert(target, _reduced_batches(spark, data_dir), keys, updates, source_id="batch_row_id")
    merged.select("specimen_id", "batch_row_id", *EVOLVED_COLUMNS).write.parquet(f"{run}/merged")
    merged = spark.read.parquet(f"{run}/merged")
    updated = merged.where(F.col("specimen_id").isNotNull() & F.col("batch_row_id").isNotNull())
    start = merged.agg(F.max("specimen_id")).first()[0] or 0
    inserted = consecutive_ids(merged.where(F.col("specimen_id").isNull()), ["batch_row_id"], start, out="row_id")
    changed = updated.withColumnRenamed("specimen_id", "row_id").select("row_id", *EVOLVED_COLUMNS).unionByName(
        inserted.select("row_id", *EVOLVED_COLUMNS)
    )
    versions.append_changes(changed.withColumn("op", F.lit("upsert")), f"{run}/changes", "main", version)
    return merged


MERGE_UPSERT_SQL = """
WITH t AS (SELECT specimen_id, sepal_length, sepal_width AS sepal_width_cm, petal_length, species, CAST(NULL AS VARCHAR) AS source FROM specimens),
k AS (SELECT * FROM specimen_batches WHERE species IS NOT NULL AND petal_length IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY species, petal_length ORDER BY arrived_at DESC, batch_row_id DESC) = 1),
n AS (SELECT * FROM specimen_batches WHERE species IS NULL OR petal_length IS NULL)
SELECT t.specimen_id, k.batch_row_id,
       CASE WHEN k.batch_row_id IS NULL THEN t.sepal_length ELSE k.sepal_length END AS sepal_length,
       t.sepal_width_cm, t.petal_length, t.species,
       CASE WHEN k.batch_row_id IS NULL THEN t.source ELSE k.source END AS source
FROM t LEFT JOIN k ON t.species = k.species AND t.petal_length = k.petal_length
UNION ALL
SELECT NULL, batch_row_id, sepal_length, sepal_width_cm, petal_length, species, source FROM k
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.species = k.species AND t.petal_length = k.petal_length)
UNION ALL
SELECT NULL, batch_row_id, sepal_length, sepal_width_cm, petal_length, species, source FROM n
"""


# ------------------------------------------------------------- full run

# Versions 3 to 5 of the table change its columns.
SCHEMA_CHANGES = [
    (3, "add", "source", "string"),
    (4, "rename", "sepal_width", "sepal_width_cm"),
    (5, "drop", "petal_width", None),
]
LOG_TYPES = [*VALUE_TYPES, ("sepal_width_cm", "double"), ("source", "string")]


def stored_version(spark: SparkSession, run: str, branch: str, version: int) -> DataFrame:
    """A branch of the table that ``specimen_lakehouse_run`` stored below ``run``,
    as it was at ``version``, with the columns it had then."""
    log = versions.read_changes(spark, f"{run}/changes", LOG_TYPES)
    changes, columns = versions.at_schema(log, VALUE_TYPES, SCHEMA_CHANGES, version)
    refs = spark.read.schema(versions.REF_SCHEMA).parquet(f"{run}/branches")
    return versions.read_branch(changes, refs, branch, version, columns)


def specimen_lakehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole versioned-table lifecycle, each step a version:

    1. append every specimen to a table whose files lie in a folder for each
       species, name it in its namespace, and record its rows as the first version;
    2. update sepal_length to 5.55 where setosa and sepal_width = 3.5;
    3-5. add ``source``, rename sepal_width to sepal_width_cm, drop petal_width;
    6. merge the reduced batches on (species, petal_length);
    7. fork ``etl_dev`` and delete setosa there;
    8. merge it back into main, and return main.

    Rows and distinct species of both branches are stored before the last step,
    and those of main after it. ``stored_version`` reads any version later.
    """
    return stored_version(spark, run_lifecycle(spark, data_dir), "main", 8).select(*EVOLVED_COLUMNS)


def table_name(run: str) -> str:
    """What the first version of the table stored below ``run`` is called in its
    namespace. Each run has a table of its own."""
    return "specimens_" + run.rsplit("/", 1)[-1]


def run_lifecycle(spark: SparkSession, data_dir: str) -> str:
    """Do the steps of ``specimen_lakehouse_run`` and return the run's folder."""
    catalog.create_namespace(spark, NAMESPACE)
    run = new_run_dir(spark, "specimen_lakehouse_run")
    log = f"{run}/changes"
    append_rows(_specimens(spark, data_dir).select("specimen_id", *VALUE_COLUMNS), f"{run}/specimens", ["species"])
    catalog.register_table(spark, f"{NAMESPACE}.{table_name(run)}", f"{run}/specimens")
    table = scan_partitioned(spark, f"{run}/specimens", ", ".join(f"{c} {t}" for c, t in [("specimen_id", "bigint"), *VALUE_TYPES]))
    rows = table.withColumnRenamed("specimen_id", "row_id")
    versions.append_changes(rows.withColumn("op", F.lit("upsert")), log, "main", 1)
    versions.append_changes(_pair(rows, {"sepal_length": _updated_length()}), log, "main", 2)
    spark.createDataFrame(SCHEMA_CHANGES, versions.SCHEMA_CHANGE_SCHEMA).write.parquet(f"{run}/schema_changes")

    refs = spark.createDataFrame([("main", None, None)], versions.REF_SCHEMA)
    refs = versions.create_branch(refs, "etl_dev", "main", 6)
    refs.coalesce(1).write.parquet(f"{run}/branches")
    _merge_batches(spark, data_dir, stored_version(spark, run, "main", 5).withColumnRenamed("row_id", "specimen_id"), run, 6)

    setosa = stored_version(spark, run, "etl_dev", 6).where(F.col("species") == "setosa")
    versions.append_changes(setosa.select("row_id", F.lit("delete").alias("op")), log, "etl_dev", 7)
    changes, columns = versions.at_schema(versions.read_changes(spark, log, LOG_TYPES), VALUE_TYPES, SCHEMA_CHANGES, 8)
    _report_branches(changes, refs, ["main", "etl_dev"], 7).write.parquet(f"{run}/reports/before_merge")
    resolved = versions.three_way_merge(changes, refs, ("main", 6), ("main", 7), ("etl_dev", 7), columns)
    resolved.write.parquet(f"{run}/resolution")
    resolved = spark.read.parquet(f"{run}/resolution")
    if not resolved.where(F.col("resolution") == "conflict").isEmpty():
        raise RuntimeError("branch etl_dev conflicts with main")
    versions.append_changes(versions.merge_changes(resolved, columns), log, "main", 8)
    changes, _ = versions.at_schema(versions.read_changes(spark, log, LOG_TYPES), VALUE_TYPES, SCHEMA_CHANGES, 8)
    _report_branches(changes, refs, ["main"], 8).write.parquet(f"{run}/reports/after_merge")
    return run


def _report_branches(changes: DataFrame, refs: DataFrame, branches: list[str], version: int) -> DataFrame:
    """Rows and distinct species of each branch at ``version``."""
    states = versions.read_views(changes, refs, [(b, b, version) for b in branches], ["species"])
    return states.groupBy(F.col("view").alias("branch")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("species").alias("species_count")
    )


SPECIMEN_LAKEHOUSE_RUN_SQL = """
WITH t AS (SELECT specimen_id,
                  CASE WHEN species = 'setosa' AND sepal_width = 3.5 THEN 5.55 ELSE sepal_length END AS sepal_length,
                  sepal_width AS sepal_width_cm, petal_length, species, CAST(NULL AS VARCHAR) AS source FROM specimens),
k AS (SELECT * FROM specimen_batches WHERE species IS NOT NULL AND petal_length IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY species, petal_length ORDER BY arrived_at DESC, batch_row_id DESC) = 1),
n AS (SELECT * FROM specimen_batches WHERE species IS NULL OR petal_length IS NULL),
m AS (
  SELECT CASE WHEN k.batch_row_id IS NULL THEN t.sepal_length ELSE k.sepal_length END AS sepal_length,
         t.sepal_width_cm, t.petal_length, t.species,
         CASE WHEN k.batch_row_id IS NULL THEN t.source ELSE k.source END AS source
  FROM t LEFT JOIN k ON t.species = k.species AND t.petal_length = k.petal_length
  UNION ALL
  SELECT sepal_length, sepal_width_cm, petal_length, species, source FROM k
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.species = k.species AND t.petal_length = k.petal_length)
  UNION ALL
  SELECT sepal_length, sepal_width_cm, petal_length, species, source FROM n)
SELECT * FROM m WHERE species IS DISTINCT FROM 'setosa'
"""
