"""Byte-level BPE encoding and decoding with one global shuffle of words.

A corpus repeats its words, so merging byte pairs text by text does the same
work again and again. Here the texts are cut into pre-tokens, each block of
texts sends every word it holds once to the task that owns the word, the word
is encoded there, and its ids return to the block, where they are put back at
the positions of the word. What a block sends to one owner is a single row.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import binary_array, byte_views, slices, utf8

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Texts are split and given word codes in blocks of about this many bytes, so
# that the memory of a task does not depend on the number of texts.
BLOCK_BYTES = 8 << 20
_SPLIT_BYTES = 2 << 20


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token, rank), without special tokens."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    import regex

    classes = np.zeros(0x110000, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, points):
            classes[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    classes[0xD800:0xE000] = _OTHER
    return classes


def pretoken_offsets(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the matches of ``PATTERN`` begin in the UTF-8 texts that lie one
    after the other in ``values``, and how many each text has.

    The matches cover every character, so their beginnings describe them. A
    match begins where the class of character changes; one space belongs to the
    run after it, the last of several white spaces stands alone, and an
    apostrophe takes the letters of a contraction with it.
    """
    points = np.frombuffer(values.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
    at = np.concatenate(([0], np.cumsum(width)))
    n = len(points)
    texts = np.searchsorted(at, offsets)  # the first character of each text
    if not n:
        return np.empty(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    first = np.zeros(n + 1, bool)
    first[texts] = True
    kind = _classes()[points]
    begins = first[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    joined = np.zeros(n, bool)  # a run whose match begins at the white space before it
    after_space = begins[1:] & ~first[1:n] & (kind[:-1] == _SPACE)
    joined[1:] = after_space & (points[:-1] == 0x20)
    start = begins & ~joined
    start[:-1] |= after_space
    quotes = np.flatnonzero(start & (points == 0x27))
    if len(quotes):
        ends = texts[np.searchsorted(texts, quotes, side="right")]
        for quote, end in zip(quotes.tolist(), ends.tolist(), strict=True):
            near = "".join(map(chr, points[quote : min(quote + 3, end)].tolist()))
            for form in _CONTRACTIONS:
                if near.startswith(form):
                    start[quote + 1 : quote + len(form)] = False
                    if quote + len(form) < end:
                        start[quote + len(form)] = True
    found = np.flatnonzero(start)
    return at[found], np.diff(np.searchsorted(found, texts))


def _word_codes(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a block, frequent ones first, the code of each
    pre-token (its word's number) and the number of pre-tokens of each text."""
    begins, counts, done = [], [], 0
    for part in slices(batch, "text", _SPLIT_BYTES):
        values, offsets = byte_views(part.column("text"))
        found, count = pretoken_offsets(values, offsets)
        begins.append(found + done)
        counts.append(count)
        done += len(values)
    values, _ = byte_views(batch.column("text"))
    cut = np.concatenate([*begins, [done]])
    coded = binary_array(values, cut).dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes, minlength=len(coded.dictionary)), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    return coded.dictionary.take(pa.array(order)), rank[codes], np.concatenate(counts)


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers in little space: their high bytes, side by side, are zero."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Blocks of texts with their name: a number and a checksum. A second read
    of the same input gives the same blocks; the checksum proves it."""
    number = TaskContext.get().partitionId() << 12
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            if part.num_rows:
                yield number << 24 | zlib.crc32(byte_views(part.column("text"))[0]) >> 8, part
                number += 1


def _words(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block, one row for each owner of words."""
    for block, part in _blocks(batches):
        words = _word_codes(part)[0].to_pylist()
        owner = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % owners
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(owners + 1))
        rows = []
        for number in range(owners):
            codes = order[cuts[number] : cuts[number + 1]]
            some = [words[i] for i in codes.tolist()]
            if some:
                sizes = np.fromiter(map(len, some), np.int64, len(some))
                rows.append((number, _packed(np.diff(codes, prepend=0)), _packed(sizes), zstandard.compress(b"".join(some), 1)))
        if rows:
            owner_column, *columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(rows), pa.int64()), pa.array(owner_column, pa.int32()), *[pa.array(c, pa.binary()) for c in columns]],
                ["block", "owner", "codes", "sizes", "words"],
            )


def _coded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, part in _blocks(batches):
        _, codes, counts = _word_codes(part)
        ends = np.cumsum(counts).tolist()
        packed = [_packed(codes[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * part.num_rows, pa.int64()), part.column("key"), pa.array(packed, pa.binary())], ["block", "key", "codes"]
        )


def _encode_words(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """The ids of each word; a word that many blocks hold is encoded once."""
    encoding, known = load_encoding(ranks_path), {}
    for batch in batches:
        sizes, ids = [], []
        for word_sizes, words in zip(batch.column("sizes").to_pylist(), batch.column("words").to_pylist(), strict=True):
            text, at, found = zstandard.decompress(words), 0, []
            for size in _unpacked(word_sizes).tolist():
                word, at = text[at : at + size], at + size
                if word not in known:
                    known[word] = encoding.encode_ordinary(word.decode("utf-8", "replace"))
                found.append(known[word])
            sizes.append(_packed(np.fromiter(map(len, found), np.int64, len(found))))
            ids.append(_packed(np.fromiter(chain.from_iterable(found), np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("block"), batch.column("codes"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())],
            ["block", "codes", "sizes", "ids"],
        )


def _reassemble(words: pa.Table, texts: pa.Table) -> pa.Table:
    """Put the ids of a block's words at the positions of its pre-tokens."""
    none = [np.empty(0, np.int64)]
    codes = np.concatenate([*none, *[np.cumsum(_unpacked(x).astype(np.int32)) for x in words.column("codes").to_pylist()]])
    sizes = np.concatenate([*none, *map(_unpacked, words.column("sizes").to_pylist())])
    ids = np.concatenate([np.empty(0, "<u4"), *map(_unpacked, words.column("ids").to_pylist())])
    order = np.argsort(codes)
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    out = []
    for packed in texts.column("codes").to_pylist():
        text = _unpacked(packed)
        if len(text) and text.max() >= len(sizes):
            raise RuntimeError("the texts changed between two reads; write them to a table first")
        size = sizes[text]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        out.append(ids[np.arange(total) + np.repeat(starts[text] - ends + size, size)].tobytes())
    return pa.table({"key": texts.column("key"), "ids": pa.array(out, pa.binary())})


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``(key, ids)``, the ids as little-endian
    unsigned 32-bit integers in one binary value.

    One row per input row, repeated rows and NULL keys included. A NULL or
    empty text has no ids. Other columns are ignored. ``docs`` is read twice
    and must give its rows in the same order each time, as a table in files
    does; a mismatch stops the job. A word goes once from each block to the
    task that encodes it, so even the most frequent word is a small share of
    the shuffle. ``ranks_path`` must be readable on the executors.
    """
    source = docs.select(F.col(key).alias("key"), utf8(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    owners = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = (
        source.mapInArrow(lambda b: _words(b, owners), "block long, owner int, codes binary, sizes binary, words binary")
        .repartition("owner")
        .mapInArrow(lambda b: _encode_words(b, ranks_path), "block long, codes binary, sizes binary, ids binary")
    )
    texts = source.mapInArrow(_coded_texts, f"block long, key {kind}, codes binary")
    return (
        ids.groupBy("block")
        .cogroup(texts.groupBy("block"))
        .applyInArrow(_reassemble, f"key {kind}, ids binary")
        .withColumnRenamed("key", key)
    )


def _decode(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks_path)
    table = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):  # a few texts at a time, as ids and bytes are both in memory
            part = batch.slice(at, 500)
            texts = [b"".join(map(table.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in part.column("ids")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for: each id is looked up
    in the table of token bytes, whose size is that of the vocabulary."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(lambda b: _decode(b, ranks_path), f"{schema}, decoded binary")
