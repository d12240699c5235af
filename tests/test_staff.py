import pytest

from quarry.operators import mutations
from quarry.plans import staff as st
from tests.oracle import assert_matches_sql

CASES = [
    (st.keyed_upsert, st.KEYED_UPSERT_SQL),
    (st.staff_keyed_table_run, st.STAFF_KEYED_TABLE_RUN_SQL),
    (st.staff_write_quarantine, st.STAFF_WRITE_QUARANTINE_SQL),
    (st.max_value, st.MAX_VALUE_SQL),
    (st.sum_by_partition, st.SUM_BY_PARTITION_SQL),
    (st.sum_by_key, st.SUM_BY_KEY_SQL),
    (st.salary_by_department, st.SALARY_BY_DEPARTMENT_SQL),
    (st.project_columns, st.PROJECT_COLUMNS_SQL),
    (st.filter_by_partition, st.FILTER_BY_PARTITION_SQL),
    (st.filter_by_key, st.FILTER_BY_KEY_SQL),
    (st.staff_history_run, st.STAFF_HISTORY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_fixture_keyed_table(spark):
    rows = [
        (1, 1, "Ada", 10000, "Software"),
        (2, 2, "Bo", 20000, "IT"),
        (3, 3, "Cy", 22000, "HR"),
        (4, 4, "Di", 30000, "Software"),
        (5, 1, "Ada", 5000, "HR"),
        (6, 2, "Bo", 25000, "IT"),
    ]
    w = spark.createDataFrame(rows, "write_id long, emp_id long, emp_name string, emp_salary int, emp_dept string")
    table, q = mutations.keyed_upsert(w, ["emp_id", "emp_dept"], ["write_id"])
    assert table.count() == 5 and q.count() == 0
    sums = {r.emp_id: r.s for r in table.groupBy("emp_id").agg({"emp_salary": "sum"}).withColumnRenamed("sum(emp_salary)", "s").collect()}
    assert sums == {1: 15000, 2: 25000, 3: 22000, 4: 30000}
    again, _ = mutations.keyed_upsert(w.unionByName(w), ["emp_id", "emp_dept"], ["write_id"])
    assert sorted(again.collect()) == sorted(table.collect())


def test_open_periods_are_the_current_table(spark, odd):
    history = st.staff_history_run(spark, odd)
    current = st.staff_keyed_table_run(spark, odd)
    assert sorted(map(repr, history.where("valid_to IS NULL").select(current.columns).collect())) == sorted(map(repr, current.collect()))
