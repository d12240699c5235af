"""Session state from connect/disconnect events.

A connect overwrites a session's entry and any disconnect removes it, so at
an instant a session is connected exactly when its latest counted event at or
before that instant is a connect. Both jobs here are ordered scans per
session; they use the bucketed scan (hour buckets) so one session that is
busy everywhere is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.latest import latest_per_key
from quarry.operators.periods import periods, starts_and_ends
from quarry.operators.sequences import bucketed_scan, hour_bucket

KINDS = ("connect", "disconnect")


def counted_events(events: DataFrame) -> DataFrame:
    """Events of kind exactly 'connect' or 'disconnect'; repeats count once."""
    return (
        events.where(F.col("kind").isin(*KINDS) & F.col("session_id").isNotNull() & F.col("ts").isNotNull())
        .select("event_id", "session_id", "ts", "kind")
        .dropDuplicates(["event_id"])
    )


def session_gate(events: DataFrame, requests: DataFrame, key: str = "request_id", at: str = "requested_at") -> DataFrame:
    """Add ``accepted`` to every request (one row per ``key``): was its
    session connected at ``at``?

    Events and requests form one timeline per session ordered by time, events
    before requests at the same instant, events by event_id; each request
    takes the kind of the latest event before it (an as-of join).
    """
    ev = counted_events(events).select(
        "session_id", "ts", F.lit(0).alias("_req"), "event_id", "kind", F.lit(None).cast(dict(requests.dtypes)[key]).alias("_key")
    )
    tl = ev.unionByName(
        requests.select(
            "session_id",
            F.col(at).alias("ts"),
            F.lit(1).alias("_req"),
            F.lit(None).cast("long").alias("event_id"),
            F.lit(None).cast("string").alias("kind"),
            F.col(key).alias("_key"),
        )
    ).where(F.col("session_id").isNotNull() & F.col("ts").isNotNull())
    tl = tl.withColumn("_b", hour_bucket("ts"))
    scanned = bucketed_scan(tl, ["session_id"], "_b", ["ts", "_req", "event_id"], "kind", "last", "_state")
    gates = scanned.where(F.col("_req") == 1).select(F.col("_key").alias(key), (F.col("_state") == "connect").alias("_acc"))
    return requests.join(gates, key, "left").select(
        *requests.columns, F.coalesce(F.col("_acc"), F.lit(False)).alias("accepted")
    )


def connected_since(events: DataFrame, requests: DataFrame, key: str = "request_id", at: str = "requested_at") -> DataFrame:
    """For every request whose session was connected at ``at``: the instant
    of the connect in effect (``connected_at``). Same as-of timeline as
    ``session_gate``; the scan carries the latest event's kind and time."""
    ev = counted_events(events).select(
        "session_id", "ts", F.lit(0).alias("_req"), "event_id",
        F.struct(F.col("kind"), F.col("ts").alias("at")).alias("_ev"),
        F.lit(None).cast(dict(requests.dtypes)[key]).alias("_key"),
    )
    tl = ev.unionByName(
        requests.select(
            "session_id", F.col(at).alias("ts"), F.lit(1).alias("_req"), F.lit(None).cast("long").alias("event_id"),
            F.lit(None).cast("struct<kind:string,at:timestamp>").alias("_ev"), F.col(key).alias("_key"),
        )
    ).where(F.col("session_id").isNotNull() & F.col("ts").isNotNull()).withColumn("_b", hour_bucket("ts"))
    scanned = bucketed_scan(tl, ["session_id"], "_b", ["ts", "_req", "event_id"], "_ev", "last", "_state")
    hits = scanned.where((F.col("_req") == 1) & (F.col("_state.kind") == "connect")).select(
        F.col("_key").alias(key), F.col("_state.at").alias("connected_at")
    )
    return requests.join(hits, key)


def connected_seconds(events: DataFrame, until_ts) -> DataFrame:
    """Total connected time per session and its number of connect events.

    A session is connected from each counted event that leaves it connected
    (a connect) until its next counted event; after its last event it stays
    connected until ``until_ts`` (a timestamp column expression or literal).
    Times are summed in microseconds, so the total is exact.
    """
    ev = counted_events(events).withColumn("_b", hour_bucket("ts"))
    scanned = bucketed_scan(ev, ["session_id"], "_b", ["ts", "event_id"], "ts", "next", "_next", inclusive=False)
    end = F.coalesce(F.col("_next"), until_ts)
    micros = F.when(F.col("kind") == "connect", F.unix_micros(end) - F.unix_micros(F.col("ts"))).otherwise(F.lit(0))
    return scanned.groupBy("session_id").agg(
        (F.sum(micros) / F.lit(1_000_000.0)).alias("connected_seconds"),
        F.count(F.when(F.col("kind") == "connect", 1)).alias("connects"),
    )


HOUR, MINUTE = 3600 * 1_000_000, 60 * 1_000_000


def hourly_peaks(events: DataFrame) -> DataFrame:
    """Per hour, from the first counted event to the last: the largest number of
    sessions connected at one instant (``peak_sessions``) and the earliest such
    instant of the hour (``peak_at``).

    Each connection adds one session where it starts and takes it away where it
    ends. These changes are added up over time in two steps, inside each minute
    and then over the minutes, so no task sees all of them.
    """
    counted = counted_events(events)
    # Of a session's events at one instant, the last decides.
    states = latest_per_key(counted, ["session_id", "ts"], ["event_id"], ["kind"])
    connected = periods(states, ["session_id"], "ts", ["kind"], hour_bucket("ts")).where("kind = 'connect'")
    changes = starts_and_ends(connected, [], "ts").select(F.unix_micros("ts").alias("at"), "change")

    def floor(at: str, unit: int) -> Column:
        return F.col(at) - F.pmod(F.col(at), F.lit(unit))

    span = counted.agg(F.unix_micros(F.min("ts")).alias("first"), F.unix_micros(F.max("ts")).alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.sequence(floor("first", HOUR), floor("last", HOUR), F.lit(HOUR))).alias("at"), F.lit(0).alias("change"))
    summed = changes.unionByName(hours).groupBy("at").agg(F.sum("change").alias("change")).withColumn("minute", floor("at", MINUTE))

    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = summed.groupBy("minute").agg(F.sum("change").alias("_sum"))  # one row a minute
    carried = minutes.select("minute", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry"))
    within = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    running = summed.withColumn("_within", within).join(carried, "minute").withColumn("count", F.col("_carry") + F.col("_within"))
    peak = F.max(F.struct(F.col("count"), (-F.col("at")).alias("_first"))).alias("_peak")
    return running.groupBy(floor("at", HOUR).alias("_hour")).agg(peak).select(
        F.timestamp_micros("_hour").alias("hour"), F.col("_peak.count").alias("peak_sessions"), F.timestamp_micros(-F.col("_peak._first")).alias("peak_at")
    )
