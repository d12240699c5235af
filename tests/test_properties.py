"""Property tests of the core building blocks on small random inputs."""

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from quarry.operators import mutations
from quarry.operators.ids import consecutive_ids
from quarry.operators.sequences import bucketed_scan
from quarry.plans import uploads

SETTINGS = dict(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def brute(rows, kind, inclusive):
    out = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for i, r in enumerate(seq):
            if kind == "next":
                window = seq[i:] if inclusive else seq[i + 1 :]
                vals = [x[2] for x in window if x[2] is not None]
                out[(key, r[1])] = vals[0] if vals else None
                continue
            window = seq[: i + 1] if inclusive else seq[:i]
            vals = [x[2] for x in window if x[2] is not None]
            if kind == "last":
                out[(key, r[1])] = vals[-1] if vals else None
            elif kind == "max":
                out[(key, r[1])] = max(vals) if vals else None
            else:
                out[(key, r[1])] = len(window)
    return out


@settings(**SETTINGS)
@given(rows=rows_strategy, width=st.integers(1, 50), kind=st.sampled_from(["last", "next", "max", "count"]), inclusive=st.booleans())
def test_bucketed_scan_equals_plain_scan(spark, rows, width, kind, inclusive):
    df = spark.createDataFrame(rows, "k string, t long, v long").withColumn("b", F.floor(F.col("t") / width).cast("long"))
    got = {(r.k, r.t): r.out for r in bucketed_scan(df, ["k"], "b", ["t"], "v", kind, "out", inclusive).collect()}
    assert got == brute(rows, kind, inclusive)


@settings(**SETTINGS)
@given(values=st.lists(st.integers(-1000, 1000), min_size=0, max_size=60, unique=True), parts=st.integers(1, 7), start=st.integers(0, 100))
def test_consecutive_ids_follow_the_order(spark, values, parts, start):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(parts)
    got = sorted((r.v, r.id) for r in consecutive_ids(df, ["v"], start).collect())
    assert got == [(v, start + i + 1) for i, v in enumerate(sorted(values))]


@settings(**SETTINGS)
@given(
    target=st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 3), st.integers(0, 9)), max_size=12),
    source=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 3), st.integers(0, 9)), max_size=6, unique_by=lambda r: (r[0], r[1])),
)
def test_merge_with_unique_keys_is_idempotent(spark, target, source):
    t = spark.createDataFrame(target, "k string, j long, v long")
    s = spark.createDataFrame(source, "k string, j long, v long")
    once = mutations.merge_upsert(t, s, ["k", "j"], ["v"])
    twice = mutations.merge_upsert(once, s, ["k", "j"], ["v"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_partitioning_never_changes_a_result(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, uploads.session_gate(spark, sf).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@settings(max_examples=200, deadline=None)
@given(
    text=st.lists(st.sampled_from(["a", "b", " ", "c", "\n", "\n\n", "é", "日", "abc "]), max_size=150).map("".join),
    size=st.integers(5, 60),
    overlap_fraction=st.floats(0, 0.9),
)
def test_recursive_chunks_fit_and_lose_no_text(text, size, overlap_fraction):
    from quarry.functions.text import split_recursive

    overlap = int(size * overlap_fraction)
    chunks = split_recursive(text, size, overlap)
    assert all(0 < len(c) <= size and c == c.strip() and c in text for c in chunks)
    # Every non-space character of the text is in some chunk, in order.
    kept = "".join("".join(c.split()) for c in chunks)
    it = iter(kept)
    assert all(ch in it for ch in "".join(text.split()))


@settings(**SETTINGS)
@given(
    keys=st.lists(st.sampled_from([f"k{i}" for i in range(40)] + ["hot"] * 30), min_size=1, max_size=400),
    parts=st.integers(1, 6),
    tracked=st.integers(5, 64),
)
def test_heavy_hitters_stay_within_their_error_bound(spark, keys, parts, tracked):
    from collections import Counter

    from quarry.operators.sketches import heavy_hitters

    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(parts)
    got = {r.key: r.n for r in heavy_hitters(df, "key", 5, "n", tracked=tracked).collect()}
    true = Counter(keys)
    bound = 2.7 * len(keys) / tracked if len(true) > tracked else 0
    assert all(abs(true[k] - n) <= bound for k, n in got.items())
    assert all(k in got for k, n in true.items() if n > len(keys) / 5 + 2 * bound)


@settings(**SETTINGS)
@given(
    groups=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 150)), min_size=1, max_size=300),
    parts=st.integers(1, 6),
)
def test_sketch_distinct_is_exact_for_small_groups(spark, groups, parts):
    from quarry.operators.sketches import approx_distinct_per_group

    df = spark.createDataFrame([(g, str(v)) for g, v in groups], "g string, v string").repartition(parts)
    got = {r.g: r.n for r in approx_distinct_per_group(df, ["g"], "v", "n").collect()}
    true = {}
    for g, v in groups:
        true.setdefault(g, set()).add(str(v))
    assert got == {g: len(v) for g, v in true.items() if len(v) <= 100} | {g: got[g] for g, v in true.items() if len(v) > 100}
    assert all(abs(got[g] - len(v)) <= 0.05 * len(v) for g, v in true.items())
