"""Plan properties that matter at scale: filters reach the scan, only used
columns are read, hot keys are combined map-side, small sides are broadcast
and no pairwise product is planned."""

import re

from quarry.operators.latest import latest_per_key
from quarry.plans import accounts, changelog, pages, specimens, staff, uploads


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_filters_are_pushed_to_the_scan(spark, sf):
    p = plan(specimens.filter_by_value(spark, sf))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", p).group(1)
    assert "EqualTo(species,setosa)" in pushed and "EqualTo(sepal_width,3.5)" in pushed


def test_time_travel_prunes_branch_and_version_at_the_scan(spark, sf):
    p = plan(changelog.time_travel_read(spark, sf))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", p).group(1)
    assert "EqualTo(branch,main)" in pushed and "LessThanOrEqual(version,40)" in pushed


def test_count_reads_no_columns(spark, sf):
    assert "ReadSchema: struct<>" in plan(specimens.count_rows(spark, sf))


def scanned_columns(p: str) -> str:
    return re.search(r"FileScan parquet \[([^\]]*)\]", p).group(1)


def test_projection_reads_only_needed_columns(spark, sf):
    cols = scanned_columns(plan(staff.project_columns(spark, sf)))
    assert "emp_phone" not in cols and "emp_email" not in cols
    cols = scanned_columns(plan(staff.max_value(spark, sf)))
    assert "emp_name" not in cols
    cols = scanned_columns(plan(uploads.file_ingest(spark, sf)))
    assert "session_id" not in cols and "requested_at" not in cols


def test_latest_per_key_is_a_partial_aggregate_not_a_window(spark, sf):
    df = latest_per_key(spark.read.parquet(f"{sf}/staff_writes.parquet"), ["emp_id", "emp_dept"], ["written_at", "write_id"])
    p = plan(df)
    assert "Window" not in p and "partial_max" in p


def test_session_gate_windows_are_bucketed(spark, sf):
    p = plan(uploads.session_gate(spark, sf))
    windows = re.findall(r"Window \[[^\n]*", p)
    assert windows and all("_b" in w or "session_id" in w for w in windows)
    assert all("_b" in w for w in windows if "ts" in w and "rowsbetween" in w.lower() and "unboundedpreceding, currentrow" in w.lower())


def test_code_accounts_are_broadcast_after_a_size_check(spark, sf):
    p = plan(accounts.totp_codes(spark, sf))
    assert "BroadcastHashJoin" in p


def test_no_pairwise_products(spark, sf):
    for df in (pages.knn_join(spark, sf), pages.approx_knn_join(spark, sf), pages.graph_components(spark, sf)):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_branch_read_prunes_later_versions(spark, sf):
    p = plan(changelog.branch_read(spark, sf, "qa_fix", 50))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", p).group(1)
    assert "LessThanOrEqual(version,50)" in pushed
