"""Running pluggable batch models inside Spark tasks.

A model is given as a picklable factory; each task builds the model once and
feeds it Arrow batches of texts. A failing batch does not fail the job: its
rows get a NULL result and the error text, so a retry can target them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

TextModel = Callable[[list[str]], list[str]]


def generate_with_model(
    df: DataFrame, model_factory: Callable[[], TextModel], text_col: str = "prompt", out: str = "answer"
) -> DataFrame:
    """Add ``out`` (the model's reply as text) and ``error`` to every row."""
    schema = ", ".join(f"`{c}` {t}" for c, t in df.dtypes) + f", `{out}` string, error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            texts = [t if isinstance(t, str) else "" for t in pdf[text_col]]
            try:
                replies = [None if r is None else str(r) for r in model(texts)]
                errors = [None] * len(texts)
            except Exception as exc:
                replies = [None] * len(texts)
                errors = [f"{type(exc).__name__}: {exc}"] * len(texts)
            yield pdf.assign(**{out: replies, "error": errors})

    return df.mapInPandas(run, schema)


GraphExtractor = Callable[[list[str]], list[tuple[list[tuple[str, str]], list[tuple[str, str, str]]]]]


def extract_with_model(
    docs: DataFrame, extractor_factory: Callable[[], GraphExtractor], text_col: str = "text", doc_id: str = "page_id"
) -> DataFrame:
    """``(doc_id, nodes, relationships, error)`` from an extractor returning,
    per text, its ``(id, type)`` nodes and ``(src, type, dst)`` relationships."""
    id_type = dict(docs.dtypes)[doc_id]
    schema = (
        f"`{doc_id}` {id_type}, nodes array<struct<id:string,type:string>>, "
        "relationships array<struct<src:string,type:string,dst:string>>, error string"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extractor = extractor_factory()
        for pdf in batches:
            texts = [t if isinstance(t, str) else "" for t in pdf[text_col]]
            try:
                graphs = extractor(texts)
                nodes = [[{"id": i, "type": t} for i, t in g[0]] for g in graphs]
                rels = [[{"src": s, "type": t, "dst": d} for s, t, d in g[1]] for g in graphs]
                errors = [None] * len(texts)
            except Exception as exc:
                nodes, rels = [None] * len(texts), [None] * len(texts)
                errors = [f"{type(exc).__name__}: {exc}"] * len(texts)
            yield pd.DataFrame({doc_id: pdf[doc_id], "nodes": nodes, "relationships": rels, "error": errors})

    return docs.select(doc_id, text_col).mapInPandas(run, schema)
