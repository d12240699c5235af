import datetime as dt
import os
import tempfile

import pytest

from quarry.operators import sessions
from quarry.plans import uploads as up
from quarry.sources import files
from tests.oracle import assert_matches_sql

CASES = [
    (up.session_gate, up.SESSION_GATE_SQL),
    (up.file_ingest, up.FILE_INGEST_SQL),
    (up.object_sink, up.OBJECT_SINK_SQL),
    (up.upload_ingest_run, up.UPLOAD_INGEST_RUN_SQL),
    (up.ingest_summary, up.INGEST_SUMMARY_SQL),
    (up.upload_outcome_by_session, up.UPLOAD_OUTCOME_BY_SESSION_SQL),
    (up.session_connected_seconds, up.SESSION_CONNECTED_SECONDS_SQL),
    (up.session_upload_latency, up.SESSION_UPLOAD_LATENCY_SQL),
    (up.peak_connected_sessions, up.PEAK_CONNECTED_SESSIONS_SQL),
    (up.object_version_history, up.OBJECT_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def _t(hours, seconds=0):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours, seconds=seconds)


def test_gate_fixture_across_hour_buckets(spark):
    events = spark.createDataFrame(
        [(1, "s", _t(0, 10), "connect"), (2, "s", _t(1, 20), "connect"), (3, "s", _t(5, 30), "disconnect"), (4, "s", _t(5, 30), "connect")],
        "event_id long, session_id string, ts timestamp, kind string",
    )
    requests = spark.createDataFrame(
        [(1, "s", _t(0, 5)), (2, "s", _t(3, 25)), (3, "s", _t(5, 30)), (4, "s", _t(9)), (5, "t", _t(9))],
        "request_id long, session_id string, requested_at timestamp",
    )
    got = {r.request_id: r.accepted for r in sessions.session_gate(events, requests).collect()}
    # Event 4 (a connect) wins the tie at the same instant by its larger id.
    assert got == {1: False, 2: True, 3: True, 4: True, 5: False}


def test_connected_seconds_across_buckets(spark):
    events = spark.createDataFrame(
        [(1, "s", _t(0), "connect"), (2, "s", _t(2), "connect"), (3, "s", _t(3), "disconnect"), (4, "s", _t(7), "connect")],
        "event_id long, session_id string, ts timestamp, kind string",
    )
    end = spark.createDataFrame([(_t(8),)], "e timestamp").first()[0]
    from pyspark.sql import functions as F

    row = sessions.connected_seconds(events, F.lit(end).cast("timestamp")).first()
    assert row.connected_seconds == 4 * 3600.0 and row.connects == 3


def test_unsafe_names_and_last_write(spark):
    rows = [
        (1, 1, 0, "a.txt", b"1"),
        (2, 2, 0, "a.txt", b"2"),
        (3, 2, 1, "b.txt", None),
        (4, 2, 2, "../x", b"x"),
        (5, 2, 3, "_x.txt", b""),
    ]
    df = spark.createDataFrame(rows, "file_row_id long, request_id long, seq int, file_name string, content binary")
    from pyspark.sql import functions as F

    df = df.withColumn("requested_at", F.col("request_id").cast("timestamp"))
    st = {r.file_row_id: (r.status, r.key) for r in files.object_statuses(df).collect()}
    assert st == {1: ("success", "uploads/a.txt"), 2: ("success", "uploads/a.txt"), 3: ("open_error", None), 4: ("error", None), 5: ("success", "uploads/_x.txt")}
    objs = {r.key: r for r in files.stored_objects(files.object_statuses(df)).collect()}
    assert bytes(objs["uploads/a.txt"].content) == b"2" and objs["uploads/_x.txt"].size == 0
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert all(r.written for r in files.export_object_files(files.stored_objects(files.object_statuses(df)), out).collect())
    with open(os.path.join(out, "uploads", "a.txt"), "rb") as fh:
        assert fh.read() == b"2"


def test_read_directory_reports_unopenable_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, body in [("a.txt", b"1"), ("_x.txt", b"x"), ("empty.txt", b"")]:
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
    got = {r.file: r.content for r in files.read_directory(spark, root, ["a.txt", "_x.txt", "empty.txt", "missing.txt"]).collect()}
    assert got == {"a.txt": b"1", "_x.txt": b"x", "empty.txt": b"", "missing.txt": None}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_gate_equals_per_request_python(spark, name):
    from tests.conftest import data_dir

    d = data_dir(name)
    ev = {}
    for r in up._events(spark, d).where("kind IN ('connect', 'disconnect')").distinct().collect():
        ev.setdefault(r.session_id, []).append((r.ts, r.event_id, r.kind))
    got = {r.request_id: r.accepted for r in up.session_gate(spark, d).collect()}
    for r in up._requests(spark, d).collect():
        before = [e for e in ev.get(r.session_id, []) if e[0] <= r.requested_at]
        want = bool(before) and max(before)[2] == "connect"
        assert got[r.request_id] == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_connected_seconds_and_store_equal_python(spark, name):
    from tests.conftest import data_dir

    d = data_dir(name)
    raw = up._events(spark, d).collect()
    end = max(r.ts for r in raw)
    ev = {}
    for r in {(r.event_id, r.session_id, r.ts, r.kind) for r in raw if r.kind in ("connect", "disconnect")}:
        ev.setdefault(r[1], []).append((r[2], r[0], r[3]))
    want = {}
    for s, items in ev.items():
        items.sort()
        total = 0.0
        for i, (ts, _, kind) in enumerate(items):
            if kind == "connect":
                nxt = items[i + 1][0] if i + 1 < len(items) else end
                total += (nxt - ts).total_seconds()
        want[s] = (round(total, 3), sum(k == "connect" for _, _, k in items))
    got = {r.session_id: (round(r.connected_seconds, 3), r.connects) for r in up.session_connected_seconds(spark, d).collect()}
    assert got == want

    accepted = {r.request_id for r in up.session_gate(spark, d).collect() if r.accepted}
    store = {}
    for f in up._files(spark, d).collect():
        name_ok = f.file_name not in ("", ".", "..") and "/" not in f.file_name and "\\" not in f.file_name
        if f.request_id in accepted and f.content is not None and name_ok:
            k = "uploads/" + f.file_name
            order = (f.requested_at, f.request_id, f.seq)
            if k not in store or order > store[k][0]:
                store[k] = (order, f.request_id, len(f.content))
    got = {r.key: (r.request_id, r.size) for r in up.upload_ingest_run(spark, d).collect()}
    assert got == {k: (v[1], v[2]) for k, v in store.items()}


def test_read_directory_with_binary_file_source(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, body in [("a.txt", b"1"), ("b.bin", bytes(range(256))), ("_hidden.txt", b"x")]:
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
    got = {r.file: bytes(r.content) for r in files.read_directory(spark, root).collect()}
    # Spark's binary reader skips names starting with '_'; a manifest is needed to see them.
    assert got == {"a.txt": b"1", "b.bin": bytes(range(256))}


def test_peaks_of_each_hour(spark):
    # Made up for the test: "a" connects twice, "b" leaves just as "c" comes.
    rows = [("a", 0, 10, "connect"), ("a", 0, 20, "connect"), ("b", 0, 30, "connect"), ("b", 2, 0, "disconnect"), ("c", 2, 0, "connect"), ("a", 3, 5, "disconnect"), ("c", 3, 5, "disconnect")]
    events = spark.createDataFrame([(i, s, _t(h, n), k) for i, (s, h, n, k) in enumerate(rows)], "event_id long, session_id string, ts timestamp, kind string")
    found = [(r.hour.hour, r.peak_sessions, r.peak_at.minute * 60 + r.peak_at.second) for r in sessions.hourly_peaks(events).orderBy("hour").collect()]
    assert found == [(0, 2, 30), (1, 2, 0), (2, 2, 0), (3, 2, 0)]
    assert sessions.hourly_peaks(events.limit(0)).count() == 0


def test_equal_ranked_writes_leave_one_object(spark):
    files_ = [(i, 1, 0, "a.txt", bytes([i]), _t(0)) for i in (1, 2)]
    df = spark.createDataFrame(files_, "file_row_id long, request_id long, seq int, file_name string, content binary, requested_at timestamp")
    assert [bytes(r.content) for r in files.stored_objects(files.object_statuses(df)).collect()] == [b"\x02"]


def test_overwritten_objects_can_be_read(spark, tmp_path):
    rows = [(i, i, 0, name, body, _t(i)) for i, (name, body) in enumerate([("a", b"1"), ("a", b""), ("A", b"x"), ("a", b"3")])]
    df = spark.createDataFrame(rows, "file_row_id long, request_id long, seq int, file_name string, content binary, requested_at timestamp")
    path = str(tmp_path / "objects")
    files.store_versions(files.object_statuses(df), path)
    read = [files.read_version(spark, path, "uploads/a", v).first() for v in (1, 2, 3, None)]
    assert [bytes(r.content) for r in read] == [b"1", b"", b"3", b"3"]
