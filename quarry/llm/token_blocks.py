"""Token ids in compact binary files that can be read from any place.

A file is a row of blocks of at most ``BLOCK`` numbers, packed by patched frame
of reference: the smallest number of a block is subtracted from all, the rest
is packed with as many bits as most of them need, and the few that need more
are listed as exceptions. First come the ids of all documents, end to end, then
the number of ids and the key of each document, and last an index: where every
block starts, and how many ids lie before each block of documents. Every part
ends with a line feed, as Spark's text writer, which writes the files, ends its
rows. A task that fails leaves no file behind, because Spark commits them.
"""

from __future__ import annotations

import os
import string
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.arrow import byte_table, byte_views, read_range, slices, utf8, words_of

BLOCK = 4096

# The share of a block's numbers, in percent, that must fit without exception.
PERCENTILE = 95

# Of a block: smallest number, count, exceptions, bits of a number, bytes of an exception.
_HEAD = "<qHHBB"

# At the end of a file: its place among all files, ids, documents, documents without key, bytes of the index.
_FOOT = "<5q"

# Bytes of text that are encoded at a time.
SLICE_BYTES = 4 << 20

_WHITE, _MARKS = byte_table(b" \t\n\v\f\r"), byte_table(b".,;:!?")
_LETTERS = byte_table(string.ascii_letters.encode())
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def pack_block(numbers: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """At most ``BLOCK`` 64-bit integers as one block."""
    low = int(numbers.min())
    above = numbers.astype(np.int64).view(np.uint64) - np.int64(low).view(np.uint64)  # modulo 2 ** 64
    size = 4 if int(above.max()) < 1 << 32 else 8
    usual = np.partition(above, at := min(len(above) - 1, int(len(above) * percentile / 100)))[at]
    width = int(usual).bit_length()
    odd = np.flatnonzero(above >> np.uint64(width)) if width < 64 else np.empty(0, np.int64)
    bits = np.unpackbits(above.astype(f"<u{size}").view(np.uint8).reshape(-1, size), axis=1, bitorder="little")[:, :width]
    return b"".join(
        (
            struct.pack(_HEAD, low, len(numbers), len(odd), width, size),
            np.packbits(bits, bitorder="little").tobytes(),
            odd.astype("<u2").tobytes(),
            above[odd].astype(f"<u{size}").tobytes(),
        )
    )


def unpack_block(data: bytes) -> np.ndarray:
    """The numbers of one block; what follows it in ``data`` is ignored."""
    low, count, exceptions, width, size = struct.unpack_from(_HEAD, data)
    start = struct.calcsize(_HEAD)
    at = start + (count * width + 7) // 8
    packed = np.frombuffer(data, np.uint8, at - start, start)
    bits = np.zeros((count, 8 * size), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    above = np.packbits(bits, axis=1, bitorder="little").view(f"<u{size}").reshape(count).astype(np.uint64)
    odd = np.frombuffer(data, "<u2", exceptions, at)
    above[odd] = np.frombuffer(data, f"<u{size}", exceptions, at + 2 * exceptions)
    return (above + np.int64(low).view(np.uint64)).view(np.int64)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """A tokenizer, and the ids of words that this worker has met, also in
    earlier tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are text
    return tokenizer, {}


# When a worker has met more words, it forgets them.
KNOWN_WORDS = 1 << 19


def _encode(batch: pa.RecordBatch, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a batch, end to end, and the number of each.

    The tokenizer lowers letters, drops white space and never joins a letter
    with a punctuation mark behind it. So the ids of a text are those of its
    words, and a word that was met before needs no encoding.
    """
    values, offsets = byte_views(batch.column("text"))
    values = _LOWER[values]
    marks = _MARKS[values]
    marks[1:] &= _LETTERS[values[:-1]]
    words, begins = words_of(values, offsets, _WHITE, marks)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    tokenizer, known = _tokenizer(path)
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [w for w in distinct if w not in known]
    found = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
    known.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, found, strict=True))
    ids = [*[known[w] for w in distinct], array("I", [end_id]).tobytes()]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    # The end of a text is one more word behind its own.
    ends = np.searchsorted(begins, offsets[1:])
    order = np.insert(coded.indices.to_numpy(zero_copy_only=False), ends, len(distinct))
    lengths = sizes[order]
    behind = np.cumsum(lengths)
    at = np.arange(int(behind[-1])) + np.repeat((np.cumsum(sizes) - sizes)[order] - behind + lengths, lengths)
    return flat[at], np.diff(behind[ends + np.arange(batch.num_rows)], prepend=0)


def _file(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The parts of one file, from the documents of one task in their order."""
    waiting, sizes, keys, starts, at, without_key = np.empty(0, np.uint32), [], [], [], 0, 0

    def part(blocks: list[bytes]) -> pa.RecordBatch:
        nonlocal at
        starts.extend(at + np.cumsum([0, *map(len, blocks[:-1])]))
        data = b"".join(blocks)
        at += len(data) + 1  # the line feed
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["part"])

    def packed(numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(numbers), BLOCK * 256):
            some = numbers[first : first + BLOCK * 256]
            yield part([pack_block(some[i : i + BLOCK]) for i in range(0, len(some), BLOCK)])

    for batch in batches:
        for some in slices(batch, "text", SLICE_BYTES):
            ids, counts = _encode(some, path, end_id)
            waiting = np.concatenate((waiting, ids))
            whole = len(waiting) // BLOCK * BLOCK
            yield from packed(waiting[:whole])
            waiting = waiting[whole:]
            sizes.append(counts)
            without_key += some.column("key").null_count
            keys.append(some.column("key").fill_null(0).to_numpy())
    if sizes:
        yield from packed(waiting)
        total, counts = int(np.concatenate(sizes).sum()), np.concatenate(sizes)
        yield from packed(counts)
        yield from packed(np.concatenate(keys))
        before = np.concatenate(([0], np.cumsum(counts)))[:-1:BLOCK]
        index = np.concatenate((starts, before)).astype("<i8").tobytes()
        foot = struct.pack(_FOOT, TaskContext.get().partitionId(), total, len(counts), without_key, len(index))
        yield part([index + foot])


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, to files under
    ``path``, in ascending order of ``key`` (a whole number; NULLs come first).

    ``tokenizer_path`` is a file of the ``tokenizers`` library whose tokenizer
    drops white space. NULL and empty texts are ``end_id`` alone. Rows with the
    same key are ordered by a checksum of their text, which also spreads a key
    with very many rows over several files. Extra columns are ignored; an empty
    table gives no ids.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), utf8(text).alias("text"))
    order = ("key", F.xxhash64("text"))
    parts = source.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda b: _file(b, tokenizer_path, end_id), "part binary")
    parts.select(F.col("part").cast("string")).write.option("encoding", "ISO-8859-1").option("maxRecordsPerFile", 0).text(path)


class TokenFile:
    """One file, of which only what is asked for is read."""

    def __init__(self, path: str, size: int):
        self.path = path
        tail = struct.calcsize(_FOOT)
        foot = read_range(path, size - tail - 1, tail)
        self.place, self.ids, self.documents, self.without_key, index_bytes = struct.unpack(_FOOT, foot)
        self.end = size - tail - 1 - index_bytes  # of the blocks
        index = np.frombuffer(read_range(path, self.end, index_bytes), "<i8")
        self.id_blocks, self.document_blocks = -(-self.ids // BLOCK), -(-self.documents // BLOCK)
        self.starts, self.ids_before = np.split(index, [len(index) - self.document_blocks])

    def _blocks(self, first: int, last: int) -> np.ndarray:
        """The numbers of the blocks from ``first`` up to ``last``, without it."""
        start = int(self.starts[first])
        stop = int(self.starts[last]) if last < len(self.starts) else self.end
        data = memoryview(read_range(self.path, start, stop - start))
        return np.concatenate([unpack_block(data[int(s) - start :]) for s in self.starts[first:last]])

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from the one at ``start``, whatever document they are in."""
        count = min(count, self.ids - start)
        if count <= 0:
            return np.empty(0, np.int64)
        first = start // BLOCK
        return self._blocks(first, -(-(start + count) // BLOCK))[start - first * BLOCK :][:count]

    def sizes_and_keys(self, block: int) -> tuple[np.ndarray, list[int | None]]:
        """The number of ids and the key of each document in a block of them."""
        at = self.id_blocks + block
        keys = self._blocks(at + self.document_blocks, at + self.document_blocks + 1).tolist()
        missing = max(0, min(self.without_key - block * BLOCK, len(keys)))
        return self._blocks(at, at + 1), [None] * missing + keys[missing:]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["file"], row["size"])
            yield pa.RecordBatch.from_pylist([{**row, "place": file.place, "ids": file.ids, "blocks": file.document_blocks}])


# Ids that are returned in one batch, as far as documents allow.
BATCH_IDS = 4 << 20


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["file"], row["size"])
            sizes, keys = file.sizes_and_keys(row["block"])
            ends = np.cumsum(sizes)
            before, at = int(file.ids_before[row["block"]]), 0
            while at < len(sizes):
                skipped = int(ends[at] - sizes[at])
                stop = max(at + 1, int(np.searchsorted(ends, skipped + BATCH_IDS, side="right")))
                ids = file.read(before + skipped, int(ends[stop - 1]) - skipped).astype("<u4").tobytes()
                cuts = (np.concatenate(([skipped], ends[at:stop])) - skipped) * 4
                starts = row["before"] + before + ends[at:stop] - sizes[at:stop]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[at:stop], pa.int64()),
                        pa.array(starts),
                        pa.array(sizes[at:stop]),
                        pa.array([ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                    ],
                    ["key", "start", "n_tokens", "ids"],
                )
                at = stop


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents in the files under ``path``: ``key``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers), with the end id. The storage must be one that Arrow reads.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 1").select(F.col("path").alias("file"), F.col("length").alias("size"))
    indexed = files.mapInArrow(_index, "file string, size long, place long, ids long, blocks long")
    # One row a file, so one task can add them up.
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = indexed.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    blocks = placed.select("file", "size", "before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    # These rows are few and small but mean much to read: without a number, Spark would put them into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.repartition(tasks, "file", "block")
        .mapInArrow(_documents, "key long, start long, n_tokens long, ids binary")
        .withColumnRenamed("key", key)
    )
