import os
import tempfile

import pytest
from pyspark.sql import functions as F
from quarry.plans import accounts as ac
from quarry.plans import streams as st
from quarry.plans import uploads as up
from quarry.streaming import codes, sessions
from quarry.streaming.sources import stream_files
from quarry.streaming.uploads import run_upload_stream, stored_objects
from tests.oracle import assert_matches_sql


def _split(spark, df, order, parts, folder, name):
    """Write ``df`` as ``parts`` files ordered by ``order`` (one range each)."""
    from pyspark.sql import Window

    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(1, parts + 1)]


def _feed(src_dirs, feed, upto, name):
    for i, d in enumerate(src_dirs[:upto]):
        target = os.path.join(feed, f"{name}-{i}.parquet")
        if not os.path.exists(target):
            f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
            os.link(os.path.join(d, f), target)


def test_session_stream_late_events_and_retry(spark):
    import datetime as dt


    def t(s):
        return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)

    rows = [(1, "s", t(10), "connect"), (2, "s", t(5), "disconnect"), (3, "s", t(20), "disconnect"), (3, "s", t(20), "disconnect"), (4, "s", t(15), "connect")]
    ev = spark.createDataFrame(rows, "event_id long, session_id string, ts timestamp, kind string")
    state = sessions.advance(None, ev.where(F.col("event_id") <= 2))
    state = sessions.advance(state, ev.where(F.col("event_id") > 2))
    r = state.first()
    assert (r.connected, r.last_ts, r.late_events) == (False, t(20).replace(tzinfo=None), 2)
    once = sessions.advance(None, ev).first()
    assert (once.connected, once.last_ts, once.late_events) == (False, t(20).replace(tzinfo=None), 2)


def test_upload_stream_restart_and_objects(spark, sf):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files_df = up._files(spark, sf)
    parts = _split(spark, files_df, "file_row_id", 3, os.path.join(scratch, "parts"), "up")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out = os.path.join(scratch, "out")
    events = up._events(spark, sf)
    _feed(parts, feed, 1, "up")
    run_upload_stream(spark, stream_files(spark, feed, "up-*.parquet", files_df.schema, 1), events, out)
    _feed(parts, feed, 3, "up")
    got = run_upload_stream(spark, stream_files(spark, feed, "up-*.parquet", files_df.schema, 1), events, out)
    assert got.count() == got.select("file_row_id").distinct().count()
    assert_matches_sql(got, st.UPLOAD_STATUS_STREAM_SQL, sf)
    objs = stored_objects(spark, out).select("key", "request_id", "size", "md5")
    assert_matches_sql(objs, up.UPLOAD_INGEST_RUN_SQL, sf)


def test_code_stream_equals_batch(spark, sf):
    got = st.code_rotation_stream(spark, sf)
    accounts, _, _ = ac.vault_accounts_with_pads(ac._vault_files(spark, sf))
    want = codes.code_windows(ac._requests(spark, sf), accounts)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == ac._requests(spark, sf).select("owner_id", "account_key", codes.window_start()).distinct().count()


def test_session_stream_restart_equals_batch(spark, sf):
    from quarry.streaming.sessions import advance, run_session_stream

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = up._events(spark, sf)
    parts = _split(spark, events, "event_id", 3, os.path.join(scratch, "parts"), "ev")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out = os.path.join(scratch, "out")
    _feed(parts, feed, 2, "ev")
    run_session_stream(spark, stream_files(spark, feed, "ev-*.parquet", events.schema, 1), out)
    _feed(parts, feed, 3, "ev")
    got = run_session_stream(spark, stream_files(spark, feed, "ev-*.parquet", events.schema, 1), out)
    want = advance(None, events).select("session_id", "connected", "last_ts", "late_events")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_code_stream_watermark_keeps_rows_within_six_hours(spark):
    import datetime as dt

    from quarry.functions import crypto

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = os.path.join(scratch, "feed")
    schema = "request_id long, ts timestamp, owner_id long, account_key string, device string"
    base = dt.datetime(2026, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up requests for one made-up account.
    first = [(1, base, 1, "X:a", "d"), (2, base + dt.timedelta(hours=8), 1, "X:a", "d")]
    late = [(3, base + dt.timedelta(hours=3), 1, "X:a", "d"), (4, base + dt.timedelta(hours=1, minutes=30), 1, "X:a", "d")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(scratch, "p1"))
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(scratch, "p2"))
    os.makedirs(feed)

    def link(src, name):
        f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
        os.link(os.path.join(src, f), os.path.join(feed, name))

    accounts = spark.createDataFrame([(1, "X:a", "GEZDGNBVGY3TQOJQGEZDGNBVGY3TQOJQ")], "owner_id long, account_key string, secret string")
    accounts = accounts.select("owner_id", "account_key", crypto.hmac_pads(crypto.base32_decode(F.col("secret"))).alias("pads"))
    out = os.path.join(scratch, "out")
    link(os.path.join(scratch, "p1"), "req-1.parquet")
    codes.run_code_stream(spark, stream_files(spark, feed, "req-*.parquet", schema, 1), accounts, out)
    link(os.path.join(scratch, "p2"), "req-2.parquet")
    got = codes.run_code_stream(spark, stream_files(spark, feed, "req-*.parquet", schema, 1), accounts, out)
    starts = sorted(r.window_start for r in got.collect())
    # The max ts so far is 20:00; 15:00 is 5 hours behind (kept), 13:30 is 6.5 hours behind (dropped).
    want = [base, base + dt.timedelta(hours=3), base + dt.timedelta(hours=8)]
    assert starts == [w.replace(tzinfo=None) for w in want]
    assert all(r.code is not None and len(r.code) == 6 for r in got.collect())
