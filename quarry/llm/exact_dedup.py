"""Exact deduplication by polynomial fingerprints, proved byte by byte.

The fingerprint of a text is a polynomial in its bytes modulo a few primes.
Chunks of a text are hashed on their own, and the hash of the whole follows
from theirs: each is multiplied by the base to the power of the number of bytes
behind it, and the products are added. Texts with equal fingerprints are then
compared chunk by chunk, so a collision can never merge two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import utf8
from quarry.llm.rows import ROW, numbered
from quarry.session import storage_root

# (prime modulus, base). A fingerprint takes two of them; it takes one more
# each time that texts with equal fingerprints turn out to differ.
FIELDS = ((2147483647, 1103515245), (2147483629, 1566083941), (2147483587, 69069069), (2147483579, 1812433253), (2147483563, 1664525001))

# Bytes hashed and compared at a time.
CHUNK_BYTES = 1 << 16

# Bits of the map of shared fingerprints: 8 MB, whatever their number.
MAP_BITS = 1 << 26


@lru_cache(maxsize=16)
def _powers(prime: int, base: int) -> np.ndarray:
    """base ** (CHUNK_BYTES - 1), ..., base, 1 modulo prime."""
    out = np.ones(1, np.uint64)
    while len(out) < CHUNK_BYTES:  # doubling: the powers so far, shifted by their number
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)))
    return out[:CHUNK_BYTES][::-1].copy()


def chunk_hash(chunk: bytes, prime: int, base: int) -> int:
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    return int(np.dot(values, _powers(prime, base)[CHUNK_BYTES - len(values) :])) % prime


def fingerprint(text: bytes, fields: tuple[tuple[int, int], ...]) -> list[int]:
    """The hashes of a text from those of its chunks."""
    out = []
    for prime, base in fields:
        total = 0
        for at in range(0, len(text), CHUNK_BYTES):
            chunk = text[at : at + CHUNK_BYTES]
            behind = len(text) - at - len(chunk)
            total += chunk_hash(chunk, prime, base) * pow(base, behind, prime)
        out.append(total % prime)
    return out


def _prints(batches: Iterator[pa.RecordBatch], fields: tuple[tuple[int, int], ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, hashes, digests = [], [], []
        for value in batch.column("text"):
            text = value.as_py().lower()  # of bytes: A to Z only
            lengths.append(len(text))
            hashes.append(fingerprint(text, fields))
            digests.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(ROW), batch.column("key"), pa.array(lengths, pa.int64()), pa.array(hashes, pa.list_(pa.int64())), pa.array(digests, pa.string())],
            [ROW, "key", "bytes", "hashes", "text_sha256"],
        )


def shared_map(groups: DataFrame) -> Broadcast:
    """A bit for the first hash of each group of two texts or more. Hashes can
    fall on the same bit, so some texts of their own are marked too."""
    place = F.col("hashes")[0].bitwiseAND(F.lit(MAP_BITS - 1)) + 1  # Spark numbers bits from 1, and its maps too
    parts = groups.where("group_size > 1").groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for part, some in parts.collect():  # 2,048 parts of 4 KB at most
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    return groups.sparkSession.sparkContext.broadcast(bits)


def _chunks(batches: Iterator[pa.RecordBatch], fields: tuple[tuple[int, int], ...], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """The chunks of all texts whose fingerprint another text may have."""
    for batch in batches:
        for value in batch.column("text"):
            text = value.as_py().lower()
            starts, hashes = range(0, len(text), CHUNK_BYTES), fingerprint(text, fields)
            at = hashes[0] & MAP_BITS - 1
            if starts and shared.value[at >> 3] >> (at & 7) & 1:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([len(text)] * len(starts), pa.int64()),
                        pa.array([hashes] * len(starts), pa.list_(pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array([text[start : start + CHUNK_BYTES] for start in starts], pa.binary()),
                    ],
                    ["bytes", "hashes", "at", "chunk"],
                )


def find_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", fields: tuple[tuple[int, int], ...] = FIELDS, take: int = 2
) -> DataFrame:
    """Which rows have equal texts, and which of them stays.

    Texts are equal when their bytes are, after lower-casing A to Z. Returns
    one row per input row: its number (see ``rows.numbered``), ``key``,
    ``keep_id`` (the largest key of its group), ``group_size``, ``kept`` (true
    for one row of each group, also if the largest key is repeated) and
    ``text_sha256``. NULL and empty texts are one group; NULL keys lose to any
    other. Extra columns are ignored, and an empty table gives an empty result.

    All chunks of a group are equal if the smallest and the largest are. Both
    are found first inside the tasks that read the texts, so a text with very
    many copies is no bottleneck; it reaches the shuffle once from each task.
    Texts whose fingerprint no other has are not compared and stay out of it.
    """
    storage_root(docs.sparkSession)
    source = numbered(docs).select(ROW, F.col(key).alias("key"), utf8(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    used = fields[:take]
    prints = source.mapInArrow(
        lambda b: _prints(b, used), f"{ROW} string, key {kind}, bytes long, hashes array<long>, text_sha256 string"
    ).checkpoint()
    groups = (
        prints.groupBy("bytes", "hashes")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("key", ROW)).alias("best"))
        .checkpoint()
    )
    shared = shared_map(groups)
    differing = (
        source.select("text")
        .mapInArrow(lambda b: _chunks(b, used, shared), "bytes long, hashes array<long>, at long, chunk binary")
        .groupBy("bytes", "hashes", "at")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where(F.col("low") != F.col("high"))
    )
    if not differing.isEmpty():
        if take == len(fields):
            raise ValueError("texts that differ have equal fingerprints in every field; give more fields")
        return find_duplicates(docs, key, text, fields, take + 1)
    same_print = reduce(lambda a, b: a & b, [F.col(f"p.{c}") == F.col(f"g.{c}") for c in ("bytes", "hashes")])
    return (
        prints.alias("p")
        .join(groups.alias("g"), same_print)
        .select(
            f"p.{ROW}",
            F.col("p.key").alias(key),
            F.col("g.best.key").alias("keep_id"),
            "g.group_size",
            (F.col(f"p.{ROW}") == F.col(f"g.best.{ROW}")).alias("kept"),
            "p.text_sha256",
        )
    )
