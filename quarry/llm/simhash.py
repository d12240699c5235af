"""Near-duplicate texts by SimHash and vantage-point trees.

A fingerprint of 64 bits stands for a text; near copies differ in few bits. To
find all pairs within a distance, the fingerprints are spread over the leaves
of vantage-point trees: each node has a reference pattern, and a fingerprint
goes to the inner or the outer branch by its distance from it. By the triangle
inequality a partner within ``r`` bits is at most ``r`` closer or farther, so a
fingerprint only has to look into both branches near the boundary.

Two fingerprints that differ in at most 3 bits differ in at most 1 bit in one
of their halves. There is a tree for each half, searched with that smaller
radius, which leaves far fewer fingerprints near a boundary than one tree over
all 64 bits would. Pairs found are then checked with all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import utf8
from quarry.llm.rows import ROW, numbered
from quarry.operators.graph import connected_components
from quarry.session import storage_root

SEED = 42
# A tree is as deep as it takes for its leaves to hold about this many fingerprints.
LEAF_ROWS = 512
# Of one leaf, this many fingerprints at most are searched for in one group of rows.
GROUP_ROWS = 20_000


def simhash(text: bytes, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's shingles."""
    words = text.lower().split()  # of bytes: A to Z, and the six ASCII white spaces
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([simhash(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(ROW), batch.column("key"), pa.array(prints)], [ROW, "key", "fingerprint"])


def vantage_points(nodes: np.ndarray, half: int) -> np.ndarray:
    """The 32-bit reference patterns of tree nodes, made from their numbers, so
    that every task has the same tree without being sent one."""
    x = (nodes.astype(np.uint64) * np.uint64(2) + np.uint64(half + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(32)).astype(np.uint32)


def leaves(prints: np.ndarray, half: int, depth: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leaves that may hold a partner within ``radius`` bits, as row
    numbers, leaves, and whether the leaf is the fingerprint's own."""
    side = (prints >> np.uint64(32 * half)).astype(np.uint32)
    rows, nodes, home = np.arange(len(prints)), np.ones(len(prints), np.int64), np.ones(len(prints), bool)
    for _ in range(depth):
        distance = np.bitwise_count(side[rows] ^ vantage_points(nodes, half)).astype(np.int64)
        within = distance < 16  # about half of all patterns
        inner, outer = distance - radius < 16, distance + radius >= 16
        rows = np.concatenate((rows[inner], rows[outer]))
        home = np.concatenate(((home & within)[inner], (home & ~within)[outer]))
        nodes = np.concatenate((2 * nodes[inner], 2 * nodes[outer] + 1))
    return rows, nodes, home


def _spread(batches: Iterator[pa.RecordBatch], depth: int, radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            prints = batch.column("fingerprint").slice(at, 2000).to_numpy().view(np.uint64)
            for half in (0, 1):
                rows, nodes, home = leaves(prints, half, depth, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(2 * nodes + half), pa.array(prints[rows].view(np.int64)), pa.array(home)], ["leaf", "fingerprint", "home"]
                )


def link_forest(stored: np.ndarray, asked: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints into groups as all pairs of
    ``asked`` and ``stored`` within ``max_bits`` do, but fewer: one at most for
    each fingerprint."""
    every = np.unique(np.concatenate((stored, asked)))
    root = np.arange(len(every))
    at_stored, links = np.searchsorted(every, stored), []
    step = max(1, (1 << 20) // max(1, len(stored)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for begin in range(0, len(asked), step):
        block = asked[begin : begin + step]
        i, j = np.nonzero(np.bitwise_count(block[:, None] ^ stored[None, :]) <= max_bits)
        while (root != root[root]).any():
            root = root[root]
        pairs = np.stack((root[np.searchsorted(every, block[i])], root[at_stored[j]]), 1)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        for a, b in pairs.tolist():
            a, b = top(a), top(b)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(every[a]), int(every[b])))
    return links


def _search(leaf: pa.Table, max_bits: int) -> pa.Table:
    prints = leaf.column("fingerprint").to_numpy().view(np.uint64)
    asks = leaf.column("asks").to_numpy(zero_copy_only=False)
    home = leaf.column("home").to_numpy(zero_copy_only=False)
    links = np.array(link_forest(prints[home], prints[asks], max_bits), np.uint64).reshape(-1, 2).view(np.int64)
    return pa.table({"src": links[:, 0], "dst": links[:, 1]})


def near_links(prints: DataFrame, count: int, max_bits: int = 3) -> DataFrame:
    """Links ``(src, dst)`` between the distinct values of ``fingerprint``
    that connect the same ones as all pairs within ``max_bits`` bits would.

    Every fingerprint is stored in one leaf of each tree and asks in all leaves
    the triangle bound leaves open. A crowded leaf is searched by several
    groups of rows, each with a share of those that ask.
    """
    depth = max(0, int(count / LEAF_ROWS).bit_length())
    spread = prints.select("fingerprint").mapInArrow(
        lambda b: _spread(b, depth, max_bits // 2), "leaf long, fingerprint long, home boolean"
    )
    crowds = spread.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("parts")).where("parts > 1").checkpoint()
    parts = F.coalesce(F.col("parts"), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    dealt = (
        spread.join(crowds, "leaf", "left")
        .withColumn("part", F.explode(F.when(F.col("home"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own))))
        .withColumn("asks", F.col("part") == own)
    )
    return (
        dealt.select("leaf", "part", "fingerprint", "home", "asks")
        .groupBy("leaf", "part")
        .applyInArrow(lambda t: _search(t, max_bits), "src long, dst long")
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Groups of texts whose fingerprints are linked by steps of ``max_bits`` bits.

    One row per input row: its number (see ``rows.numbered``), ``key``,
    ``fingerprint`` (16 hex digits), ``component_id`` (the smallest key in its
    group) and ``kept`` (true for one row of each group, one with that key).
    Words are what white space separates, with A to Z in lower case. A text
    without words (NULL too) has fingerprint zero and is linked like any other.
    NULL keys come after all others. Extra columns are ignored.

    Texts with the same fingerprint are one point of the search, so many copies
    of a text cost no more than one.
    """
    spark = docs.sparkSession
    storage_root(spark)
    source = numbered(docs).select(ROW, F.col(key).alias("key"), utf8(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    prints = source.mapInArrow(
        lambda b: _fingerprints(b, shingle_words), f"{ROW} string, key {kind}, fingerprint long"
    ).checkpoint()
    first = F.min(F.struct(F.col("key").isNull().alias("last"), "key", ROW)).alias("first")
    points = prints.groupBy("fingerprint").agg(first).checkpoint()
    links = near_links(points, points.count(), max_bits).checkpoint()
    groups = connected_components(links.select(F.col("src").alias("id")), links).select(
        F.col("id").alias("fingerprint"), "component"
    )
    member = points.join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    best = member.groupBy("component").agg(F.min("first").alias("best"))
    named = member.join(best, "component").select("fingerprint", "best").checkpoint()
    return prints.join(named, "fingerprint").select(
        ROW,
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("best.key").alias("component_id"),
        (F.col(ROW) == F.col(f"best.{ROW}")).alias("kept"),
    )
