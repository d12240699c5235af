import numpy as np
from pyspark.sql import functions as F

from quarry.operators import models as mo
from quarry.plans import models, pages as pg


def test_model_embed_text_covers_every_text(spark, sf):
    rows = models.model_embed_text(spark, sf).collect()
    chunks = pg.chunk_recursive(spark, sf).collect()
    questions = pg.questions_of(spark, sf).count()
    assert len(rows) == len(chunks) + questions
    assert all(len(r.embedding) == models.VECTOR_SIZE for r in rows)
    # Copies of a page give identical chunk texts, hence identical vectors.
    text = {(r.page_id, r.chunk_no): r.chunk for r in chunks}
    by_text = {}
    for r in rows:
        if r.kind == "chunk":
            by_text.setdefault(text[(r.id, r.chunk_no)], set()).add(tuple(np.round(r.embedding, 5)))
    assert by_text and all(len(v) == 1 for v in by_text.values())


def test_generate_with_model_keeps_errors(spark):
    df = spark.createDataFrame([(1, "hello"), (2, None)], "question_id long, prompt string")

    def factory():
        return lambda texts: [t.upper() for t in texts]

    got = {r.question_id: (r.answer, r.error) for r in mo.generate_with_model(df, factory).collect()}
    assert got == {1: ("HELLO", None), 2: ("", None)}

    def broken():
        def model(texts):
            raise RuntimeError("model unavailable")

        return model

    bad = mo.generate_with_model(df, broken).collect()
    assert all(r.answer is None and "model unavailable" in r.error for r in bad)


def test_extract_with_model(spark):
    docs = spark.createDataFrame([(1, "Bo reports to Ada. Cy reports to Ada."), (2, "Di reports to Cy. Bo reports to Ada.")], "page_id long, text string")

    def factory():
        import re

        def extract(texts):
            out = []
            for t in texts:
                rels = [(s, "REPORTS_TO", d) for s, d in re.findall(r"(\w+) reports to (\w+)\.", t)]
                names = list(dict.fromkeys(n for s, _, d in rels for n in (s, d)))
                out.append(([(n, "Person") for n in names], rels))
            return out

        return extract

    ex = mo.extract_with_model(docs, factory)
    assert ex.select(F.inline("relationships")).count() == 4
    from quarry.operators import graph

    nodes = graph.upsert_nodes(ex)
    edges = graph.upsert_edges(ex)
    assert nodes.count() == 4 and edges.count() == 3
    assert graph.upsert_nodes(ex, nodes).count() == 4 and graph.upsert_edges(ex, edges).count() == 3
