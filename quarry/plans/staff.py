"""Jobs over the keyed employee table built from a log of whole-row writes.

The table is keyed by ``(emp_id, emp_dept)``; a write replaces the whole row
of its key and the latest ``written_at`` wins (ties to the larger
``write_id``). Writes with a NULL key part are quarantined. Departments
compare exactly, so 'IT', 'it' and 'IT ' are three keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import mutations, relational
from quarry.operators.latest import latest_per_key
from quarry.operators.periods import periods
from quarry.session import new_run_dir
from quarry.sources import catalog
from quarry.sources.tables import read_table

KEY = ["emp_id", "emp_dept"]
ORDER = ["written_at", "write_id"]
VALUES = ["emp_name", "emp_salary", "emp_email", "emp_phone"]
TABLE_COLUMNS = ["emp_id", "emp_dept", "emp_name", "emp_salary", "emp_email", "emp_phone"]


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_writes")


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all writes with last-write-wins per key, reporting the write that
    holds each key. Rejected writes go to a quarantine table."""
    table, quarantined = mutations.keyed_upsert(_writes(spark, data_dir), KEY, ORDER, VALUES)
    quarantined.write.parquet(new_run_dir(spark, "keyed_upsert") + "/quarantine")
    return table.select("emp_id", "emp_dept", "write_id", *VALUES)


_LATEST_SQL = """
SELECT * FROM staff_writes WHERE emp_id IS NOT NULL AND emp_dept IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY emp_id, emp_dept ORDER BY written_at DESC, write_id DESC) = 1
"""

KEYED_UPSERT_SQL = f"SELECT emp_id, emp_dept, write_id, emp_name, emp_salary, emp_email, emp_phone FROM ({_LATEST_SQL})"


def current_table(spark: SparkSession, data_dir: str, values: list[str] = VALUES) -> DataFrame:
    """The current employee table (one row per key), without writing it.
    Only the listed value columns are carried through the aggregate, so
    the scan reads nothing else."""
    table, _ = mutations.keyed_upsert(_writes(spark, data_dir), KEY, ORDER, values)
    return table.select(*KEY, *values)


def staff_keyed_table_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the keyspace and keyed table, drop and re-add the email column
    before any write, quarantine NULL-key writes, apply every write
    (last write per key wins) and store the table."""
    catalog.create_namespace(spark, "staff_db")
    declared = StructType.fromDDL(
        "emp_id bigint, emp_dept string, emp_name string, emp_salary int, emp_email string, emp_phone string"
    )
    catalog.create_table(spark, "staff_db.employees", declared, key=KEY, replace=True)
    empty = spark.createDataFrame([], declared)
    evolved = mutations.add_column(mutations.drop_column(empty, "emp_email", protected=KEY), "emp_email", "string")
    writes = _writes(spark, data_dir)
    table, quarantined = mutations.keyed_upsert(writes, KEY, ORDER, VALUES)
    run = new_run_dir(spark, "staff_keyed_table_run")
    quarantined.write.parquet(f"{run}/quarantine")
    stored = table.select(*[F.col(c).cast(t) for c, t in evolved.dtypes]).select(*TABLE_COLUMNS)
    stored.repartition("emp_id").sortWithinPartitions(*KEY).write.parquet(f"{run}/employees")
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in stored.dtypes)).parquet(f"{run}/employees")


STAFF_KEYED_TABLE_RUN_SQL = f"SELECT emp_id, emp_dept, emp_name, emp_salary, emp_email, emp_phone FROM ({_LATEST_SQL})"


def staff_write_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes that do not hold their key: NULL-key rejects, and writes
    superseded by a later write on the same key (with the winner)."""
    writes = _writes(spark, data_dir)
    table, quarantined = mutations.keyed_upsert(writes, KEY, ORDER, VALUES)
    winners = table.select(*KEY, F.col("write_id").alias("winner"))
    accepted = writes.where(F.col("emp_id").isNotNull() & F.col("emp_dept").isNotNull()).select("write_id", *KEY)
    superseded = (
        accepted.join(winners, KEY)
        .where(F.col("write_id") != F.col("winner"))
        .select("write_id", F.lit("superseded").alias("reason"), "winner")
    )
    rejected = quarantined.select("write_id", F.lit("null_key").alias("reason"), F.lit(None).cast("long").alias("winner"))
    return rejected.unionByName(superseded)


STAFF_WRITE_QUARANTINE_SQL = f"""
SELECT write_id, 'null_key' AS reason, CAST(NULL AS BIGINT) AS winner FROM staff_writes WHERE emp_id IS NULL OR emp_dept IS NULL
UNION ALL
SELECT w.write_id, 'superseded', l.write_id FROM staff_writes w JOIN ({_LATEST_SQL}) l
  ON w.emp_id = l.emp_id AND w.emp_dept = l.emp_dept WHERE w.write_id <> l.write_id
"""


def max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest salary in the current table."""
    return relational.max_value(current_table(spark, data_dir, ["emp_salary"]), "emp_salary", "max_salary")


MAX_VALUE_SQL = f"SELECT max(emp_salary) AS max_salary FROM ({_LATEST_SQL})"


def sum_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary per emp_id, the partition key."""
    return relational.sum_by(current_table(spark, data_dir, ["emp_salary"]), ["emp_id"], "emp_salary", "total_salary")


SUM_BY_PARTITION_SQL = f"SELECT emp_id, CAST(sum(emp_salary) AS BIGINT) AS total_salary FROM ({_LATEST_SQL}) GROUP BY emp_id"


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary per full key (one row per key, so the salary itself)."""
    return relational.sum_by(current_table(spark, data_dir, ["emp_salary"]), KEY, "emp_salary", "total_salary")


SUM_BY_KEY_SQL = f"SELECT emp_id, emp_dept, CAST(sum(emp_salary) AS BIGINT) AS total_salary FROM ({_LATEST_SQL}) GROUP BY emp_id, emp_dept"


def salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, total and average salary per department as written."""
    return current_table(spark, data_dir, ["emp_salary"]).groupBy("emp_dept").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum(F.col("emp_salary").cast("long")).alias("total_salary"),
        F.avg("emp_salary").alias("avg_salary"),
    )


SALARY_BY_DEPARTMENT_SQL = f"""
SELECT emp_dept, count(*) AS employees, CAST(sum(emp_salary) AS BIGINT) AS total_salary, avg(emp_salary) AS avg_salary
FROM ({_LATEST_SQL}) GROUP BY emp_dept
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """emp_id, emp_name as name and emp_salary as salary, one row per key."""
    return relational.project(current_table(spark, data_dir, ["emp_name", "emp_salary"]), {"emp_id": "emp_id", "emp_name": "name", "emp_salary": "salary"})


PROJECT_COLUMNS_SQL = f"SELECT emp_id, emp_name AS name, emp_salary AS salary FROM ({_LATEST_SQL})"


def filter_by_partition(spark: SparkSession, data_dir: str, dept: str = "Software") -> DataFrame:
    """Current rows of one department, exactly as written."""
    return relational.filter_by_partition(current_table(spark, data_dir), "emp_dept", dept)


FILTER_BY_PARTITION_SQL = f"SELECT emp_id, emp_dept, emp_name, emp_salary, emp_email, emp_phone FROM ({_LATEST_SQL}) WHERE emp_dept = 'Software'"


def filter_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a list of full keys: (emp_id, 'Software') and (emp_id, 'IT')
    for every emp_id written. Missing keys give no row."""
    ids = _writes(spark, data_dir).where(F.col("emp_id").isNotNull()).select("emp_id").distinct()
    requests = ids.select("emp_id", F.lit("Software").alias("emp_dept")).unionByName(
        ids.select("emp_id", F.lit("IT").alias("emp_dept"))
    )
    return current_table(spark, data_dir).join(requests, KEY, "left_semi")


FILTER_BY_KEY_SQL = f"""
SELECT emp_id, emp_dept, emp_name, emp_salary, emp_email, emp_phone FROM ({_LATEST_SQL}) t
WHERE (emp_id, emp_dept) IN (
  SELECT (emp_id, 'Software') FROM staff_writes WHERE emp_id IS NOT NULL
  UNION SELECT (emp_id, 'IT') FROM staff_writes WHERE emp_id IS NOT NULL)
"""


def staff_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the whole history of the employee table: which values each key
    held from when to when. The rows without an end are the current table."""
    keyed = _writes(spark, data_dir).where(F.col("emp_id").isNotNull() & F.col("emp_dept").isNotNull())
    # Of several writes to a key at one instant, only the last counts.
    writes = latest_per_key(keyed, [*KEY, "written_at"], ["write_id"], VALUES)
    path = new_run_dir(spark, "staff_history_run") + "/history"
    history = periods(writes, KEY, "written_at", VALUES, F.date_trunc("month", "written_at"))
    history.write.parquet(path)
    return spark.read.parquet(path)


STAFF_HISTORY_RUN_SQL = """
WITH w AS (
  SELECT * FROM staff_writes WHERE emp_id IS NOT NULL AND emp_dept IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY emp_id, emp_dept, written_at ORDER BY write_id DESC) = 1),
s AS (SELECT *, row(emp_name, emp_salary, emp_email, emp_phone) AS state FROM w),
c AS (
  SELECT * FROM s
  WINDOW k AS (PARTITION BY emp_id, emp_dept ORDER BY written_at)
  QUALIFY row_number() OVER k = 1 OR state IS DISTINCT FROM lag(state) OVER k)
SELECT emp_id, emp_dept, written_at AS valid_from, lead(written_at) OVER (PARTITION BY emp_id, emp_dept ORDER BY written_at) AS valid_to,
       emp_name, emp_salary, emp_email, emp_phone FROM c
"""
