import re

import pytest

from quarry.operators import versions
from quarry.plans import changelog as cl
from tests.oracle import assert_matches_sql

CASES = [
    (cl.snapshot_history, cl.SNAPSHOT_HISTORY_SQL),
    (cl.first_row, cl.FIRST_ROW_SQL),
    (cl.time_travel_read, cl.TIME_TRAVEL_READ_SQL),
    (cl.branch_read, cl.BRANCH_READ_SQL),
    (cl.create_branch, cl.CREATE_BRANCH_SQL),
    (cl.branch_merge, cl.BRANCH_MERGE_SQL),
    (cl.version_diff, cl.VERSION_DIFF_SQL),
    (cl.species_count_by_branch, cl.SPECIES_COUNT_BY_BRANCH_SQL),
    (cl.schema_versioned_read, cl.SCHEMA_VERSIONED_READ_SQL),
    (cl.partition_history, cl.PARTITION_HISTORY_SQL),
    (cl.version_expiry_run, cl.VERSION_EXPIRY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


SCHEMA = "row_id long, branch string, version long, op string, v double, parent_branch string, fork_version long"


def _changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_branch_isolated_from_later_parent_changes(spark):
    rows = [
        (1, "main", 1, "upsert", 1.0, None, None),
        (2, "main", 1, "upsert", 2.0, None, None),
        (1, "dev", 3, "upsert", 10.0, "main", 2),
        (2, "main", 4, "upsert", 20.0, None, None),
    ]
    ch = _changes(spark, rows)
    refs = versions.branch_refs(ch)
    dev = {r.row_id: r.v for r in versions.read_branch(ch, refs, "dev", 10, ["v"]).collect()}
    assert dev == {1: 10.0, 2: 2.0}
    main = {r.row_id: r.v for r in versions.read_branch(ch, refs, "main", 10, ["v"]).collect()}
    assert main == {1: 1.0, 2: 20.0}


def test_merge_conflict_when_both_sides_change(spark):
    rows = [
        (1, "main", 1, "upsert", 1.0, None, None),
        (1, "dev", 3, "upsert", 10.0, "main", 2),
        (1, "main", 4, "upsert", 20.0, None, None),
    ]
    ch = _changes(spark, rows)
    res = versions.three_way_merge(ch, versions.branch_refs(ch), ("main", 2), ("main", 10), ("dev", 10), ["v"]).collect()
    assert [(r.resolution, r.present) for r in res] == [("conflict", False)]


def test_merge_takes_theirs_for_branch_only_delete(spark):
    rows = [
        (1, "main", 1, "upsert", 1.0, None, None),
        (1, "dev", 3, "delete", None, "main", 2),
    ]
    ch = _changes(spark, rows)
    res = versions.three_way_merge(ch, versions.branch_refs(ch), ("main", 2), ("main", 10), ("dev", 10), ["v"]).collect()
    assert [(r.resolution, r.present) for r in res] == [("theirs", False)]


def test_time_travel_every_version_gives_recorded_state(spark):
    rows = [
        (1, "main", 1, "upsert", 1.0, None, None),
        (1, "main", 2, "upsert", 2.0, None, None),
        (1, "main", 3, "delete", None, None, None),
        (1, "main", 4, "upsert", 4.0, None, None),
    ]
    ch = _changes(spark, rows)
    seen = [[r.v for r in versions.time_travel(ch, v, ["v"]).collect()] for v in range(1, 5)]
    assert seen == [[1.0], [2.0], [], [4.0]]


def test_a_view_sees_its_ancestors_up_to_each_fork(spark):
    refs = spark.createDataFrame([("main", None, None), ("a", "main", 5), ("b", "a", 9), ("x", "y", 3), ("y", "x", 2)], versions.REF_SCHEMA)
    got = versions.view_ceilings(refs, [("v", "b", 20), ("w", "b", 4), ("u", "x", 7)]).collect()
    assert sorted(map(tuple, got)) == [
        ("u", "x", 7, 0), ("u", "y", 3, 1),  # parents in a circle end
        ("v", "a", 9, 1), ("v", "b", 20, 0), ("v", "main", 5, 2),
        ("w", "a", 4, 1), ("w", "b", 4, 0), ("w", "main", 4, 2),
    ]


FIELDS = [("v", "double"), ("s", "string")]


def _log(spark, folder):
    """A stored log with three rows on main at version 1."""
    rows = spark.createDataFrame([(1, 1.0, "a", "upsert"), (2, 2.0, "b", "upsert"), (3, 3.0, "c", "upsert")], "row_id long, v double, s string, op string")
    versions.append_changes(rows, folder, "main", 1)
    return versions.create_branch(spark.createDataFrame([("main", None, None)], versions.REF_SCHEMA), "dev", "main", 1)


CHANGE = "row_id long, op string, v double, s string"


def test_merging_a_branch_applies_its_changes(spark, tmp_path):
    log, names = str(tmp_path / "log"), ["v", "s"]
    refs = _log(spark, log)
    versions.append_changes(spark.createDataFrame([(1, "delete", None, None), (2, "upsert", 20.0, "b")], CHANGE), log, "dev", 2)
    versions.append_changes(spark.createDataFrame([(2, "upsert", 21.0, "b")], CHANGE), log, "dev", 3)
    changes = versions.read_changes(spark, log, FIELDS)
    resolved = versions.three_way_merge(changes, refs, ("main", 1), ("main", 3), ("dev", 3), names)
    assert resolved.where("resolution = 'conflict'").isEmpty()
    versions.append_changes(versions.merge_changes(resolved, names), log, "main", 4)
    changes = versions.read_changes(spark, log, FIELDS)
    assert sorted(map(tuple, versions.read_branch(changes, refs, "main", 4, names).collect())) == [(2, 21.0, "b"), (3, 3.0, "c")]
    # Earlier versions stay readable after the merge.
    assert sorted(map(tuple, versions.read_branch(changes, refs, "main", 3, names).collect())) == [(1, 1.0, "a"), (2, 2.0, "b"), (3, 3.0, "c")]


def test_merging_finds_rows_changed_on_both_sides(spark, tmp_path):
    log = str(tmp_path / "log")
    refs = _log(spark, log)
    versions.append_changes(spark.createDataFrame([(2, "upsert", 5.0, "b")], CHANGE), log, "main", 2)
    versions.append_changes(spark.createDataFrame([(2, "upsert", 6.0, "b")], CHANGE), log, "dev", 3)
    versions.append_changes(spark.createDataFrame([(3, "upsert", 7.0, "c")], CHANGE), log, "main", 4)
    resolved = versions.three_way_merge(versions.read_changes(spark, log, FIELDS), refs, ("main", 1), ("main", 4), ("dev", 4), ["v", "s"])
    assert {r.row_id: r.resolution for r in resolved.collect()} == {1: "ours", 2: "conflict", 3: "ours"}


def test_stored_merge_of_a_moved_branch_reports_conflicts(spark, sf):
    merged = cl.branch_merge(spark, sf)
    assert merged.where("resolution = 'conflict'").count() > 0


def test_columns_follow_the_version_read(spark):
    rows = [
        (1, "main", 1, "upsert", 1.0, 10.0, None),
        (2, "main", 1, "upsert", 2.0, 20.0, None),
        (2, "main", 4, "upsert", None, 21.0, 2.5),  # v is named w from version 2 on; u is new since 4
    ]
    log = spark.createDataFrame(rows, "row_id long, branch string, version long, op string, v double, u double, w double")
    steps = [(2, "rename", "v", "w"), (3, "drop", "u", None), (4, "add", "u", "double")]

    def read(version):
        changes, names = versions.at_schema(log, [("v", "double"), ("u", "double")], steps, version)
        state = versions.time_travel(changes, version, names)
        return state.columns, sorted(map(tuple, state.collect()))

    assert read(1) == (["row_id", "v", "u"], [(1, 1.0, 10.0), (2, 2.0, 20.0)])
    assert read(2) == (["row_id", "w", "u"], [(1, 1.0, 10.0), (2, 2.0, 20.0)])
    assert read(3) == (["row_id", "w"], [(1, 1.0), (2, 2.0)])
    assert read(4) == (["row_id", "w", "u"], [(1, 1.0, None), (2, 2.5, 21.0)])


@pytest.mark.parametrize("step", [(2, "add", "v", "double"), (2, "drop", "x", None), (2, "rename", "x", "y"), (2, "rename", "v", "u")])
def test_impossible_schema_changes_are_refused(spark, step):
    log = spark.createDataFrame([], "row_id long, branch string, version long, op string, v double, u double")
    with pytest.raises(ValueError):
        versions.at_schema(log, [("v", "double"), ("u", "double")], [step], 3)


def test_schema_versioned_read_after_the_changes(spark, sf):
    before = cl.schema_versioned_read(spark, sf)
    after = cl.schema_versioned_read(spark, sf, cl.HEAD + 3)
    assert before.columns == ["row_id", *cl.DATA_COLUMNS]
    assert after.columns == ["row_id", "sepal_length", "sepal_width_cm", "petal_length", "species", "source"]
    want = before.selectExpr("row_id", "sepal_length", "sepal_width", "petal_length", "species", "CAST(NULL AS string)")
    assert sorted(map(str, after.collect())) == sorted(map(str, want.toDF(*after.columns).collect()))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_time_travel_equals_python_replay(spark, name):
    from tests.conftest import data_dir

    changes = cl._changes(spark, data_dir(name))
    rows = changes.where("branch = 'main'").select("row_id", "version", "op", *cl.DATA_COLUMNS).collect()
    for version in (1, 40, 77, 120):
        state = {}
        for r in sorted((r for r in rows if r.version <= version), key=lambda r: r.version):
            if r.op == "delete":
                state.pop(r.row_id, None)
            else:
                state[r.row_id] = tuple(getattr(r, c) for c in cl.DATA_COLUMNS)
        got = {r.row_id: tuple(r[1:]) for r in versions.time_travel(changes, version, cl.DATA_COLUMNS).collect()}
        assert got == state


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_branch_read_equals_python_replay(spark, name):
    from tests.conftest import data_dir

    changes = cl._changes(spark, data_dir(name))
    rows = changes.select("row_id", "branch", "version", "op", *cl.DATA_COLUMNS).collect()
    refs = {r.branch: (r.parent_branch, r.fork_version) for r in versions.branch_refs(changes).collect()}
    chain, b, ceiling, depth = {}, "qa_fix", 120, 0
    while b is not None:
        chain[b] = (ceiling, depth)
        parent, fork = refs[b]
        ceiling = min(ceiling, fork) if fork is not None else ceiling
        b, depth = parent, depth + 1
    best = {}
    for r in rows:
        if r.branch in chain and r.version <= chain[r.branch][0]:
            key = (r.version, -chain[r.branch][1], r.op)
            if r.row_id not in best or key > best[r.row_id][0]:
                best[r.row_id] = (key, tuple(getattr(r, c) for c in cl.DATA_COLUMNS))
    want = {k: v for k, ((_, _, op), v) in best.items() if op != "delete"}
    got = {r.row_id: tuple(r[1:]) for r in cl.branch_read(spark, data_dir(name)).collect()}
    assert got == want


def test_every_version_of_a_partition_can_be_read(spark, odd, tmp_path):
    changes, path = spark.read.parquet(f"{odd}/specimen_changes.parquet"), str(tmp_path / "history")
    cl.store_history(changes, path)
    for version in (1, 40, 119):
        whole = versions.time_travel(changes, version, cl.DATA_COLUMNS).collect()
        for species in ("setosa", "SETOSA", None):
            found = cl.partition_at(spark, path, species, version)
            assert sorted(map(repr, found.collect())) == sorted(repr(r) for r in whole if r.species == species)
            assert re.search(r"PartitionFilters: \[[^\]]*species_folder", found._jdf.queryExecution().executedPlan().toString())


def test_moves_between_partitions(spark, tmp_path):
    rows = [
        (1, "upsert", "a", 1.0),
        (2, "upsert", "a", 1.0),  # leaves all as it is
        (3, "upsert", "b", 1.0),
        (4, "upsert", "b", 2.0),
        (5, "delete", None, None),
        (7, "upsert", "a", None),
    ]
    columns = "row_id long, branch string, version long, op string, species string, sepal_length double, sepal_width double, petal_length double, petal_width double"
    changes = spark.createDataFrame([(9, "main", v, op, s, x, None, None, None) for v, op, s, x in rows], columns)
    cl.store_history(changes, str(tmp_path / "h"))
    found = cl.partition_changes(spark.read.parquet(str(tmp_path / "h"))).collect()
    assert {tuple(r) for r in found} == {
        (1, "a", 1, 0, 0, 1), (3, "a", 0, 1, 0, 0), (3, "b", 1, 0, 0, 1), (4, "b", 0, 0, 1, 1), (5, "b", 0, 1, 0, 0), (7, "a", 1, 0, 0, 1)
    }


def test_expired_log_reads_the_same_and_stays_as_it_is(spark, odd):
    changes = spark.read.parquet(f"{odd}/specimen_changes.parquet")
    refs = versions.branch_refs(changes)
    kept = versions.expire_changes(changes, versions.needed_versions(refs, 100, 120)).checkpoint()
    assert kept.count() < changes.count()
    assert sorted(map(repr, versions.expire_changes(kept, versions.needed_versions(refs, 100, 120)).collect())) == sorted(map(repr, kept.collect()))
    readers = [(f"{r.branch}{v}", r.branch, v) for r in refs.collect() for v in (100, 111, 120)]
    before, after = (versions.read_views(log, refs, readers, cl.DATA_COLUMNS).collect() for log in (changes, kept))
    assert sorted(map(repr, before)) == sorted(map(repr, after))
