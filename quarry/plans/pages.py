"""Jobs over fetched web pages and questions: page text, chunks, stand-in
embeddings, the vector collection, nearest-chunk retrieval, contexts,
prompts and answers, and the who-reports-to-whom knowledge graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import embed, text
from quarry.operators import ann, graph, retrieval
from quarry.session import new_run_dir, rows_at_once
from quarry.sources.tables import read_table, spread

CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200
TOP_K = 4
# Pages that are split, and chunks that are embedded, at once.
STORE_ROWS = 1024


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def questions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions").select("question_id", "question")


def documents(pages: DataFrame) -> DataFrame:
    """Page text and metadata for every page with HTML."""
    html = F.col("html")
    return spread(pages.where(html.isNotNull())).select(
        "page_id",
        "url",
        text.visible_text(html).alias("text"),
        text.page_title(html).alias("title"),
        text.page_description(html).alias("description"),
        text.page_language(html).alias("language"),
    )


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched page as a document: visible text, title, description and language."""
    return documents(_pages(spark, data_dir))


def _decode_sql(x: str) -> str:
    named = "".join(f" WHEN '{ent}' THEN '{ch.replace(chr(39), chr(39) * 2)}'" for ent, ch in [("&amp;", "&"), *text.NAMED_ENTITIES])
    code = "TRY_CAST(CASE WHEN lower(r[3]) = 'x' THEN '0x' || r[4:-2] ELSE r[3:-2] END AS INTEGER)"
    decoded = f"CASE r{named} ELSE chr(CASE WHEN {code} <= 1114111 THEN {code} ELSE 65533 END) END"
    refs = f"list_transform(regexp_extract_all({x}, '{text.REFERENCE}'), lambda r: {decoded})"
    return f"(SELECT array_to_string(list_transform(range(1, len(p) + 1), lambda i: p[i] || coalesce(c[i], '')), '') FROM (SELECT regexp_split_to_array({x}, '{text.REFERENCE}') AS p, {refs} AS c))"


_WS = r"[ \t\n\r\f\x0B]"

_DOCS_SQL = rf"""
h0 AS (SELECT page_id, url, html, regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS nc FROM web_pages WHERE html IS NOT NULL),
h1 AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(nc, '(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'),
                                               '(?is)<style\b[^>]*>.*?</style\s*>', '', 'g'), '<[^>]*>', '', 'g') AS raw,
              regexp_extract(nc, '(?is)<meta\b[^>]*\bname\s*=\s*["'']description["''][^>]*>', 0) AS dtag FROM h0),
docs AS (
  SELECT page_id, url,
         regexp_replace({_decode_sql("raw")}, '^{_WS}+|{_WS}+$', '', 'g') AS text,
         CASE WHEN regexp_matches(nc, '(?is)<title\b[^>]*>(.*?)</title\s*>')
              THEN regexp_replace({_decode_sql("regexp_extract(nc, '(?is)<title\\b[^>]*>(.*?)</title\\s*>', 1)")}, '^{_WS}+|{_WS}+$', '', 'g') END AS title,
         CASE WHEN dtag <> '' THEN CASE WHEN regexp_matches(dtag, '(?is)\bcontent\s*=\s*"') THEN regexp_extract(dtag, '(?is)\bcontent\s*=\s*"([^"]*)"', 1)
                                        WHEN regexp_matches(dtag, '(?is)\bcontent\s*=\s*''') THEN regexp_extract(dtag, '(?is)\bcontent\s*=\s*''([^'']*)''', 1) END END AS description,
         CASE WHEN regexp_matches(nc, '(?is)<html\b[^>]*\blang\s*=\s*["'']([^"'']*)["'']')
              THEN regexp_extract(nc, '(?is)<html\b[^>]*\blang\s*=\s*["'']([^"'']*)["'']', 1) END AS language
  FROM h1)"""

HTML_TO_TEXT_SQL = f"WITH {_DOCS_SQL}\nSELECT page_id, url, text, title, description, language FROM docs"


def page_language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page language (the html lang attribute; NULL is its own group):
    pages, pages with text, characters of text and fixed chunks, to size
    retrieval work per language."""
    docs = documents(_pages(spark, data_dir))
    n = F.length("text")
    chunks = F.size(F.coalesce(text.fixed_chunks(F.col("text")), F.array()))
    return docs.groupBy("language").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(n > 0, 1)).alias("pages_with_text"),
        F.sum(n.cast("long")).alias("characters"),
        F.sum(chunks.cast("long")).alias("chunks"),
    )


PAGE_LANGUAGE_SUMMARY_SQL = f"""
WITH {_DOCS_SQL}
SELECT language, count(*) AS pages, count(*) FILTER (WHERE length(text) > 0) AS pages_with_text,
       CAST(sum(length(text)) AS BIGINT) AS characters,
       CAST(sum(CASE WHEN length(text) > 0 THEN (greatest(length(text) - 201, 0) // 800) + 1 ELSE 0 END) AS BIGINT) AS chunks
FROM docs GROUP BY language
"""


def fixed_chunks(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    chunks = docs.select(
        "page_id", "url", F.posexplode_outer(text.fixed_chunks(F.col("text"), size, overlap)).alias("chunk_no", "chunk")
    )
    return chunks.where(F.col("chunk_no").isNotNull()).select("page_id", F.col("chunk_no").cast("int"), "url", "chunk")


def chunk_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed windows of 1,000 characters overlapping by 200 over each page text."""
    return fixed_chunks(documents(_pages(spark, data_dir)))


CHUNK_FIXED_SQL = f"""
WITH {_DOCS_SQL}
SELECT page_id, CAST(s // 800 AS INTEGER) AS chunk_no, url, substring(text, CAST(s + 1 AS BIGINT), 1000) AS chunk
FROM docs, generate_series(0, greatest(length(text) - 201, 0), 800) AS g(s)
WHERE length(text) > 0
"""


def recursive_chunks(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Recursive chunks of each document (documents are already spread over
    the cluster by ``documents``)."""
    return text.recursive_chunks(docs, "text", ["page_id", "url"], size, overlap).select("page_id", "chunk_no", "url", "chunk")


def chunk_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of at most 1,000 characters with up to 200 of overlap,
    preferring paragraph, line and word breaks."""
    return recursive_chunks(documents(_pages(spark, data_dir)))


def question_vectors(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", "question", embed.term_weights(F.col("question")).alias("weights"))


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stand-in embedder for questions and recursive page chunks."""
    q = questions_of(spark, data_dir).select(
        F.lit("question").alias("kind"),
        F.col("question_id").alias("id"),
        F.lit(None).cast("int").alias("chunk_no"),
        F.col("question").alias("text"),
    )
    c = chunk_recursive(spark, data_dir).select(
        F.lit("chunk").alias("kind"), F.col("page_id").alias("id"), "chunk_no", F.col("chunk").alias("text")
    )
    return embed.add_embedding(q.unionByName(c), "text").drop("text")


def store_vector_table(chunks: DataFrame, path: str) -> None:
    """Write chunks with their integer term weights and unit embedding."""
    out = embed.add_embedding(chunks, "chunk", weights="weights")
    with rows_at_once(chunks.sparkSession, STORE_ROWS):
        out.select("page_id", "chunk_no", "url", "chunk", "embedding", "weights").write.parquet(path)


def vector_table(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    path = new_run_dir(spark, job) + "/vectors"
    store_vector_table(chunk_recursive(spark, data_dir), path)
    return spark.read.parquet(path)


def build_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every recursive chunk with its ids, metadata and embedding."""
    return vector_table(spark, data_dir, "build_vector_table").select("page_id", "chunk_no", "url", "chunk", "embedding")


def scan_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored chunk ids, texts and metadata, without vectors."""
    return vector_table(spark, data_dir, "scan_vector_table").select("page_id", "chunk_no", "url", "chunk")


def _hits(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    vectors = vector_table(spark, data_dir, job)
    hits = retrieval.knn_join(question_vectors(questions_of(spark, data_dir)), vectors, TOP_K)
    return hits, vectors


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four nearest stored chunks of every question."""
    return _hits(spark, data_dir, "knn_join")[0]


def approx_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximately the four nearest stored chunks of every question:
    each question meets only the chunks that stand out in one of its components."""
    vectors = vector_table(spark, data_dir, "approx_knn_join")
    return ann.approx_knn_join(question_vectors(questions_of(spark, data_dir)), vectors, TOP_K)


def _contexts(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    hits, vectors = _hits(spark, data_dir, job)
    with_text = hits.join(vectors.select("page_id", "chunk_no", "chunk"), ["page_id", "chunk_no"])
    return retrieval.format_context(with_text)


def format_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's retrieved chunks, in rank order, as one context."""
    return _contexts(spark, data_dir, "format_context")


def render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answering prompt of every question that has a context."""
    ctx = _contexts(spark, data_dir, "render_prompt")
    q = questions_of(spark, data_dir)
    return ctx.join(q, "question_id").select("question_id", retrieval.render_prompt(F.col("context"), F.col("question")).alias("prompt"))


def answer(questions: DataFrame, contexts: DataFrame) -> DataFrame:
    """Every question with its context and answer; without a context it has an
    error instead."""
    joined = questions.join(contexts, "question_id", "left")
    return joined.select(
        "question_id",
        "question",
        "context",
        F.when(F.col("context").isNotNull(), retrieval.best_line_answer(F.col("context"), F.col("question"))).alias("answer"),
        F.when(F.col("context").isNull(), F.lit("no context")).alias("error"),
    )


def _answers(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return answer(questions_of(spark, data_dir), _contexts(spark, data_dir, job))


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question from its context with the stand-in generator."""
    return _answers(spark, data_dir, "generate_answers")


def page_question_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages to answers in one job: clean and chunk the pages, embed chunks
    and questions, retrieve the nearest chunks, build the context and the
    prompt, and generate the answer."""
    ans = _answers(spark, data_dir, "page_question_answering")
    return ans.select(
        "question_id",
        "question",
        "context",
        F.when(F.col("context").isNotNull(), retrieval.render_prompt(F.col("context"), F.col("question"))).alias("prompt"),
        "answer",
        "error",
    )


# ------------------------------------------------------------------- graph

def _extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.extract_graph(documents(_pages(spark, data_dir)))


def extract_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person nodes and REPORTS_TO relationships of every page."""
    return _extracted(spark, data_dir)


_NAME_SQL = r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)+"
_REL_SQL = rf"({_NAME_SQL}) reports to ({_NAME_SQL})\."

_EXTRACT_SQL = rf"""
rel AS (
  SELECT page_id, regexp_extract_all(text, '{_REL_SQL}', 1) AS s, regexp_extract_all(text, '{_REL_SQL}', 2) AS d FROM docs),
rels AS (SELECT page_id, unnest(s) AS src, unnest(d) AS dst FROM rel)"""

EXTRACT_GRAPH_SQL = f"""
WITH {_DOCS_SQL},
rel AS (
  SELECT page_id, regexp_extract_all(text, '{_REL_SQL}', 1) AS s, regexp_extract_all(text, '{_REL_SQL}', 2) AS d FROM docs)
SELECT page_id,
       list_transform(list_distinct_ordered, lambda n: {{'id': n, 'type': 'Person'}}) AS nodes,
       list_transform(range(1, len(s) + 1), lambda i: {{'src': s[i], 'type': 'REPORTS_TO', 'dst': d[i]}}) AS relationships
FROM (SELECT *, list_filter(flat, lambda x, i: list_position(flat, x) = i) AS list_distinct_ordered
      FROM (SELECT *, flatten(list_transform(range(1, len(s) + 1), lambda i: [s[i], d[i]])) AS flat FROM rel))
"""


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct extracted nodes per page."""
    return graph.graph_nodes(_extracted(spark, data_dir))


GRAPH_NODES_SQL = f"""
WITH {_DOCS_SQL}, {_EXTRACT_SQL}
SELECT DISTINCT page_id, id, 'Person' AS type FROM (SELECT page_id, src AS id FROM rels UNION ALL SELECT page_id, dst FROM rels)
"""


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct extracted relationships per page."""
    return graph.graph_edges(_extracted(spark, data_dir))


GRAPH_EDGES_SQL = f"""
WITH {_DOCS_SQL}, {_EXTRACT_SQL}
SELECT DISTINCT page_id, src, 'REPORTS_TO' AS type, dst FROM rels
"""


def store_graph(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Extract once, store the extractions, then the node and edge tables."""
    run = new_run_dir(spark, job)
    _extracted(spark, data_dir).write.parquet(f"{run}/extractions")
    ex = spark.read.parquet(f"{run}/extractions")
    graph.upsert_nodes(ex).write.parquet(f"{run}/nodes")
    graph.upsert_edges(ex).write.parquet(f"{run}/edges")
    return spark.read.parquet(f"{run}/nodes"), spark.read.parquet(f"{run}/edges")


def graph_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all extracted nodes and relationship endpoints into the stored
    node set, each node carrying the shared base label; store the edges too."""
    return store_graph(spark, data_dir, "graph_upsert")[0]


GRAPH_UPSERT_SQL = f"""
WITH {_DOCS_SQL}, {_EXTRACT_SQL}
SELECT DISTINCT id, ['Person', '__Entity__'] AS labels FROM (SELECT src AS id FROM rels UNION ALL SELECT dst FROM rels)
"""


def page_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated reporting graph of all pages: stores person nodes and
    REPORTS_TO edges and returns the edges."""
    return store_graph(spark, data_dir, "page_graph_build")[1].select("src", "type", "dst")


PAGE_GRAPH_BUILD_SQL = f"""
WITH {_DOCS_SQL}, {_EXTRACT_SQL}
SELECT DISTINCT src, 'REPORTS_TO' AS type, dst FROM rels
"""


def reporting_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone above each person in the reporting chain, with the number of
    steps up (shortest path)."""
    _, edges = store_graph(spark, data_dir, "reporting_chain_closure")
    return graph.reachability(edges)


REPORTING_CHAIN_CLOSURE_SQL = f"""
WITH RECURSIVE {_DOCS_SQL}, {_EXTRACT_SQL},
e AS (SELECT DISTINCT src, dst FROM rels),
walk(person, manager, depth) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.person, e.dst, w.depth + 1 FROM walk w JOIN e ON e.src = w.manager
  WHERE w.depth < (SELECT count(*) FROM e))
SELECT person, manager, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY person, manager
"""


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of the stored graph's people, ignoring direction."""
    nodes, edges = store_graph(spark, data_dir, "graph_components")
    return graph.connected_components(nodes, edges)


GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {_DOCS_SQL}, {_EXTRACT_SQL},
u AS (SELECT src AS a, dst AS b FROM rels UNION SELECT dst, src FROM rels UNION SELECT src, src FROM rels UNION SELECT dst, dst FROM rels),
reach(a, b) AS (SELECT a, b FROM u UNION SELECT r.a, u.b FROM reach r JOIN u ON u.a = r.b),
comp AS (SELECT a AS id, min(b) AS component FROM reach GROUP BY a)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
