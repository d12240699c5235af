"""Knowledge-graph tables from text: extraction, node and edge stores,
reporting chains and connected groups.

Extraction uses a pluggable batch extractor; the default finds
``<Name> reports to <Name>.`` with a regular expression, where a name is two
or more capitalised words (any script) separated by single spaces. Graph
algorithms are iterative joins: each round is one Spark job, and its result
is checkpointed so the lineage (and the recovery work after an executor is
lost) stays one round long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import storage_root

# A name: two or more capitalised words (any script) separated by single spaces.
NAME = r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)+"
RELATION = rf"({NAME}) reports to ({NAME})\."
# Node type, relationship type, and the label every stored node also carries.
PERSON = "Person"
REPORTS_TO = "REPORTS_TO"
BASE_LABEL = "__Entity__"


def extract_relations(text: Column) -> Column:
    """Array of ``(src, type, dst)`` for every match, left to right."""
    src = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(RELATION), 1)
    dst = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(RELATION), 2)
    return F.transform(
        F.arrays_zip(src.alias("s"), dst.alias("d")),
        lambda z: F.struct(z.getField("s").alias("src"), F.lit(REPORTS_TO).alias("type"), z.getField("d").alias("dst")),
    )


def nodes_of(relationships: Column) -> Column:
    """Each name once, in order of first appearance, as ``(id, type)``."""
    names = F.array_distinct(F.flatten(F.transform(relationships, lambda r: F.array(r.getField("src"), r.getField("dst")))))
    return F.transform(names, lambda n: F.struct(n.alias("id"), F.lit(PERSON).alias("type")))


def extract_graph(docs: DataFrame, text: str = "text", doc_id: str = "page_id") -> DataFrame:
    """``(doc_id, nodes, relationships)`` per document with the pattern extractor."""
    rel = extract_relations(F.col(text))
    return docs.select(doc_id, nodes_of(rel).alias("nodes"), rel.alias("relationships"))


def _flat(extracted: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Rows of an array-of-structs column. The outer form keeps Catalyst from
    inferring a non-empty filter and pushing the whole extraction below an
    earlier repartition (into the scan task)."""
    fields = ["id", "type"] if column == "nodes" else ["src", "type", "dst"]
    return extracted.select(*keep, F.inline_outer(column)).where(F.col(fields[0]).isNotNull())


def graph_nodes(extracted: DataFrame, doc_id: str = "page_id") -> DataFrame:
    return _flat(extracted, "nodes", [doc_id]).distinct()


def graph_edges(extracted: DataFrame, doc_id: str = "page_id") -> DataFrame:
    return _flat(extracted, "relationships", [doc_id]).distinct()


def upsert_nodes(extracted: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge extracted nodes and every relationship endpoint into the node
    set ``(id, labels)``; labels are the sorted distinct types plus the shared
    base label. Loading the same extractions again changes nothing."""
    typed = _flat(extracted, "nodes", []).select("id", "type")
    ends = _flat(extracted, "relationships", []).select(
        F.explode(F.array(F.col("src"), F.col("dst"))).alias("id"), F.lit(None).cast("string").alias("type")
    )
    allnodes = typed.unionByName(ends)
    if stored is not None:
        allnodes = allnodes.unionByName(stored.select("id", F.explode("labels").alias("type")))
    return allnodes.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.array_sort(F.array_union(F.collect_set("type"), F.array(F.lit(BASE_LABEL)))).alias("labels")
    )


def upsert_edges(extracted: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge relationships into the edge set ``(src, type, dst)``, one row per
    distinct edge."""
    edges = _flat(extracted, "relationships", []).select("src", "type", "dst")
    if stored is not None:
        edges = edges.unionByName(stored.select("src", "type", "dst"))
    return edges.distinct()


def reachability(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (person, manager) pair with manager reachable from person along
    edges, and the length of the shortest path (``depth``, 1 for an edge).
    A person on a cycle reaches itself at its shortest cycle length.

    Breadth-first: round d joins the pairs found in round d-1 with the edges
    and keeps the pairs not seen before, so each pair is found at its
    shortest depth.
    """
    storage_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).where(
        F.col("_s").isNotNull() & F.col("_d").isNotNull()
    ).distinct().checkpoint()
    closure = frontier = e.select(F.col("_s").alias("person"), F.col("_d").alias("manager"), F.lit(1).alias("depth"))
    depth = 1
    while True:
        depth += 1
        step = (
            frontier.join(e, frontier["manager"] == e["_s"])
            .select("person", F.col("_d").alias("manager"))
            .distinct()
            .join(closure.select("person", "manager"), ["person", "manager"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if step.isEmpty():
            break
        closure = closure.unionByName(step)  # every round stores only its own pairs
        frontier = step
    return closure


def connected_components(nodes: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected groups of an undirected graph: ``(id, component, size)``
    where component is the smallest id in the group.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label; it stops when no label changes.
    """
    storage_root(nodes.sparkSession)
    und = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
        .checkpoint()
    )
    ids = nodes.select("id").unionByName(und.select(F.col("a").alias("id"))).distinct()
    label = ids.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        nb = und.join(label, und["b"] == label["id"]).groupBy(F.col("a").alias("id")).agg(F.min("label").alias("nl"))
        mixed = label.join(nb, "id", "left").select("id", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"))
        jump = mixed.alias("m").join(mixed.alias("p"), F.col("m.label") == F.col("p.id"), "left").select(
            F.col("m.id").alias("id"), F.least(F.col("m.label"), F.coalesce(F.col("p.label"), F.col("m.label"))).alias("label")
        ).checkpoint()
        changed = jump.join(label.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old"))
        label = jump
        if changed.isEmpty():
            break
    sizes = label.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return label.join(sizes, "label").select("id", F.col("label").alias("component"), "size")


# Two words in a row from each place where a word begins; a name's first two
# words are among them wherever the name occurs.
_WORD_PAIRS = r"(?<!\p{L})(?=(\p{L}+ \p{L}+))"


def named_people(texts: DataFrame, nodes: DataFrame, key: str, text: str) -> DataFrame:
    """The nodes that each text names: distinct ``(key, id)``.

    A node is named where its id stands in the text with no letter before or
    after it. Ids have two words or more. Texts and ids meet on two words, so a
    text is compared only with ids that begin like something in it.
    """
    pairs = texts.select(key, text, F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PAIRS), 1))).alias("_pair"))
    names = nodes.select("id", F.regexp_extract("id", r"^\p{L}+ \p{L}+", 0).alias("_pair"))
    whole = F.concat(F.lit(r"(?<!\p{L})\Q"), "id", F.lit(r"\E(?!\p{L})"))
    return pairs.join(names, "_pair").where(F.regexp_like(text, whole)).select(key, "id").distinct()


def facts_about(people: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Per ``key`` of ``people`` the sentences of all edges at a named person,
    joined by line ends as ``context``: first those about whom the person
    reports to, then the others."""
    fact = F.concat("src", F.lit(" reports to "), "dst", F.lit(".")).alias("fact")
    ends = [
        people.join(edges.select("src", "dst"), F.col("id") == F.col(end)).select(key, fact, F.lit(last).alias("last"))
        for end, last in (("src", False), ("dst", True))
    ]
    once = ends[0].unionByName(ends[1]).groupBy(key, "fact").agg(F.min("last").alias("last"))
    ordered = F.sort_array(F.collect_list(F.struct("last", "fact")))
    return once.groupBy(key).agg(F.array_join(F.transform(ordered, lambda f: f["fact"]), "\n").alias("context"))
