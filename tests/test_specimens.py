import pytest
from pyspark.sql import functions as F

from quarry.operators import mutations
from quarry.plans import specimens as sp
from tests.oracle import assert_matches_sql

CASES = [
    (sp.specimen_load_records, sp.SPECIMEN_LOAD_RECORDS_SQL),
    (sp.append_partitioned, sp.APPEND_PARTITIONED_SQL),
    (sp.table_scan, sp.TABLE_SCAN_SQL),
    (sp.create_partitioned_table, sp.CREATE_PARTITIONED_TABLE_SQL),
    (sp.drop_table_if_exists, sp.DROP_TABLE_IF_EXISTS_SQL),
    (sp.namespace_lifecycle, sp.NAMESPACE_LIFECYCLE_SQL),
    (sp.count_rows, sp.COUNT_ROWS_SQL),
    (sp.count_distinct, sp.COUNT_DISTINCT_SQL),
    (sp.filter_by_value, sp.FILTER_BY_VALUE_SQL),
    (sp.limit_rows, sp.LIMIT_ROWS_SQL),
    (sp.add_column, sp.ADD_COLUMN_SQL),
    (sp.rename_column, sp.RENAME_COLUMN_SQL),
    (sp.drop_column, sp.DROP_COLUMN_SQL),
    (sp.update_where, sp.UPDATE_WHERE_SQL),
    (sp.delete_where, sp.DELETE_WHERE_SQL),
    (sp.record_changes, sp.RECORD_CHANGES_SQL),
    (sp.merge_upsert, sp.MERGE_UPSERT_SQL),
    (sp.specimen_lakehouse_run, sp.SPECIMEN_LAKEHOUSE_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_fixture_versioned_table(spark):
    rows = [
        (1, 5.1, 3.5, 1.4, 0.2, "setosa"),
        (2, 5.0, 3.5, 1.3, 0.3, "setosa"),
        (3, 4.9, 3.0, 1.4, 0.2, "setosa"),
        (4, 6.4, 3.2, 4.7, 1.5, "versicolor"),
        (5, 6.3, 3.3, 4.7, 2.5, "virginica"),
        (6, 5.8, 2.7, 4.7, 1.9, "virginica"),
    ]
    df = spark.createDataFrame(rows, "specimen_id long, sepal_length double, sepal_width double, petal_length double, petal_width double, species string")
    upd = mutations.update_where(df, (F.col("species") == "setosa") & (F.col("sepal_width") == 3.5), {"sepal_length": 5.55})
    got = {r.specimen_id: r.sepal_length for r in upd.collect()}
    assert got[1] == 5.55 and got[2] == 5.55 and got[3] == 4.9
    evolved = sp._evolved(upd)
    assert evolved.where(F.col("source").isNotNull()).count() == 0
    source = spark.createDataFrame(
        [(6.6, 3.0, 4.7, "virginica", "field_trip"), (5.2, 2.4, 3.1, "mixed", "field_trip")],
        "sepal_length double, sepal_width_cm double, petal_length double, species string, source string",
    )
    merged = mutations.merge_upsert(evolved, source, ["species", "petal_length"], ["sepal_length", "source"])
    out = merged.collect()
    assert len(out) == 7
    assert sum(1 for r in out if r.source == "field_trip") == 3
    widths = sorted(r.sepal_width_cm for r in out if r.species == "virginica" and r.specimen_id is not None)
    assert widths == [2.7, 3.3]
    assert all(r.sepal_length == 6.6 for r in out if r.species == "virginica" and r.specimen_id is not None)


def test_merge_rejects_two_sources_for_one_target(spark):
    target = spark.createDataFrame([(1, "a", 1.0)], "id long, k string, v double")
    source = spark.createDataFrame([("a", 2.0), ("a", 3.0)], "k string, v double")
    with pytest.raises(ValueError):
        mutations.merge_upsert(target, source, ["k"], ["v"])


def test_null_condition_keeps_row(spark):
    df = spark.createDataFrame([(1, None), (2, "setosa")], "id long, species string")
    assert mutations.delete_where(df, F.col("species") == "setosa").count() == 1
    upd = mutations.update_where(df, F.col("species") == "setosa", {"species": "x"}).collect()
    assert sorted((r.id, r.species) for r in upd) == [(1, None), (2, "x")]


def test_schema_change_errors(spark):
    df = spark.createDataFrame([(1, "a")], "id long, species string")
    with pytest.raises(ValueError):
        mutations.rename_column(df, "missing", "x")
    with pytest.raises(ValueError):
        mutations.drop_column(df, "species", protected=["species"])


def test_every_version_of_the_lifecycle_stays_readable(spark, sf):
    run = sp.run_lifecycle(spark, sf)
    raw = sp._specimens(spark, sf)
    first = sp.stored_version(spark, run, "main", 1)
    assert first.columns == ["row_id", *sp.VALUE_COLUMNS]
    assert sorted(map(str, first.drop("row_id").collect())) == sorted(map(str, raw.select(*sp.VALUE_COLUMNS).collect()))
    assert sp.stored_version(spark, run, "main", 7).where("species = 'setosa'").count() > 0
    assert sp.stored_version(spark, run, "etl_dev", 7).where("species = 'setosa'").count() == 0
    report = {r.branch: r.row_count for r in spark.read.parquet(f"{run}/reports/before_merge").collect()}
    assert report["main"] > report["etl_dev"] == sp.stored_version(spark, run, "main", 8).count()


def test_lakehouse_table_is_in_its_namespace(spark, sf):
    folder = sf
    run = sp.run_lifecycle(spark, folder)
    name = f"{sp.NAMESPACE}.{sp.table_name(run)}"
    assert spark.table(name).count() == spark.read.parquet(f"{folder}/specimens.parquet").count()
    assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == ["species_folder"]
