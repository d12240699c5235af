import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.functions import text
from quarry.operators import ann
from quarry.plans import pages as pg
from tests.oracle import assert_matches_sql

CASES = [
    (pg.html_to_text, pg.HTML_TO_TEXT_SQL),
    (pg.chunk_fixed, pg.CHUNK_FIXED_SQL),
    (pg.page_language_summary, pg.PAGE_LANGUAGE_SUMMARY_SQL),
    (pg.extract_graph, pg.EXTRACT_GRAPH_SQL),
    (pg.graph_nodes, pg.GRAPH_NODES_SQL),
    (pg.graph_edges, pg.GRAPH_EDGES_SQL),
    (pg.graph_upsert, pg.GRAPH_UPSERT_SQL),
    (pg.page_graph_build, pg.PAGE_GRAPH_BUILD_SQL),
    (pg.reporting_chain_closure, pg.REPORTING_CHAIN_CLOSURE_SQL),
    (pg.graph_components, pg.GRAPH_COMPONENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_html_fixture(spark):
    df = spark.createDataFrame([('<script>t="</p>"</script><p>a &amp;lt; b</p>',), ("<p>&#233;&#x4E2D; &amp;#39;</p>",)], "html string")
    got = [r[0] for r in df.select(text.visible_text(F.col("html"))).collect()]
    assert got == ["a &lt; b", "é中 &#39;"]


def test_recursive_split_fixtures():
    assert text.split_recursive("aa bb cc dd ee ff", 10, 4) == ["aa bb cc", "cc dd ee", "ee ff"]
    for n, want in [(1000, 1), (1001, 2), (1800, 2), (1801, 3)]:
        assert len(text.split_recursive("x" * n)) == want
    assert text.split_recursive("") == [] and text.split_recursive(None) == []


def test_fixed_chunk_counts(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1000, 1001, 1800, 1801)], "n int").withColumn("t", F.repeat(F.lit("x"), F.col("n")))
    got = {r.n: (len(r.c) if r.c is not None else 0) for r in df.select("n", text.fixed_chunks(F.col("t")).alias("c")).collect()}
    assert got == {0: 0, 1000: 1, 1001: 2, 1800: 2, 1801: 3}


def test_recursive_chunks_properties(spark, sf):
    chunks = pg.chunk_recursive(spark, sf).collect()
    docs = {r.page_id: r.text for r in pg.html_to_text(spark, sf).collect()}
    assert chunks
    by_page = {}
    for r in chunks:
        assert 0 < len(r.chunk) <= 1000 and r.chunk in docs[r.page_id]
        by_page.setdefault(r.page_id, []).append((r.chunk_no, r.chunk))
    for pid, t in docs.items():
        got = [c for _, c in sorted(by_page.get(pid, []))]
        assert got == text.split_recursive(t)
        assert set("".join(t.split())) <= set("".join("".join(got).split()))


def test_answers_and_prompts(spark, sf):
    ans = pg.page_question_answering(spark, sf).collect()
    qs = pg.questions_of(spark, sf).count()
    assert len(ans) == qs
    for r in ans:
        if r.context is None:
            assert r.answer is None and r.error == "no context"
        else:
            assert r.error is None and r.answer in r.context.split("\n")
            assert r.prompt.endswith("\n\nQuestion: " + (r.question or "") + "\nAnswer:")


def test_chunks_of_few_texts_at_once():
    texts = ["word " * 500] * 1000
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "text": texts})
    parts = list(text.split_batches(iter([batch]), "text", ["page_id"]))
    assert max(p.num_rows for p in parts) <= text.SPLIT_ROWS * len(text.split_recursive(texts[0]))
    assert [r for p in parts for r in p.column("chunk").to_pylist()] == text.split_recursive(texts[0]) * 1000


def test_lists_of_an_item_share_its_weights():
    w = pa.array([[3, -1, 0], [0, 0, 0], [1, 1, 1]] * 1000, pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), w], ["page_id", "_w"])
    parts = list(ann._listed(np.full(3, -0.1), np.full(3, 0.5))(iter([batch])))
    assert max(p.num_rows for p in parts) <= ann.LISTED_ROWS
    assert [r for p in parts for r in p.column("_lists").to_pylist()] == [[1, -2], [], [1, 2, 3]] * 1000


def test_vectors_are_stored_from_a_few_rows_at_once(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([0], pa.int32()), pa.array(["a"]), pa.array(["b"])], ["page_id", "chunk_no", "url", "chunk"])

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    chunks = spark.range(0, 5000, 1, 1).mapInArrow(sizes, "page_id long, chunk_no int, url string, chunk string")
    pg.store_vector_table(chunks, str(tmp_path / "vectors"))
    seen = [r.page_id for r in spark.read.parquet(str(tmp_path / "vectors")).collect()]
    assert sum(seen) == 5000 and max(seen) <= pg.STORE_ROWS
    assert spark.conf.get(setting) == before
