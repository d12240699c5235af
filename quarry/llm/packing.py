"""Packing token sequences by minimum bin slack.

Texts longer than a window fill whole windows; what is left of each text has to
share. For every shared window the longest remaining piece is taken first, and
a subset-sum over the lengths of the others, kept as a bit set of reachable
sums, finds the pieces that come closest to filling it.

The work stays inside the task that reads the texts. A task has thousands of
windows, so packing them together with those of other tasks would save almost
nothing and would shuffle every token.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import utf8
from quarry.llm.byte_bpe import load_encoding

# Tokens of shared pieces that a task gathers before it packs them.
GATHER_TOKENS = 2 << 20


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest
    to ``room`` without passing it. ``counts`` has what there is."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reach))
        left, some = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... pieces at a time make up every number
            some = min(some, left)
            reach |= (reach << (length * some)) & mask
            left -= some
            some *= 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        number = 0
        while not before >> total & 1:
            total -= length
            number += 1
        if number:
            taken[length] = number
    return taken


def plan_windows(counts: dict[int, int], window: int, slack: int = 0) -> list[tuple[int, dict[int, int]]]:
    """Fillings ``(times, {length: pieces})`` that leave ``slack`` at most.
    Pieces that no such filling takes stay out."""
    left, plan = Counter({n: c for n, c in counts.items() if c}), []
    for longest in sorted(left, reverse=True):
        while left[longest]:
            left[longest] -= 1
            fill = Counter(closest_fill(+left, window - longest))
            left[longest] += 1
            fill[longest] += 1
            if window - sum(n * c for n, c in fill.items()) > slack:
                break
            times = min(left[n] // c for n, c in fill.items())
            for n, c in fill.items():
                left[n] -= times * c
            plan.append((times, dict(fill)))
    return plan


def _cut(pieces: list[tuple], window: int, last: bool) -> Iterator[list[tuple]]:
    """Cut pieces laid end to end into full windows, and at the end of a task
    the rest into sequences whose lengths are powers of two, so nothing is
    padded. What does not fill a window is returned as a last, open list."""
    left = sum(len(ids) for *_, ids in pieces)
    if not left:  # all pieces are in full windows already
        yield []
        return
    room = window if left >= window or not last else 1 << (left.bit_length() - 1)
    full: list[tuple] = []
    for key, total, start, ids in pieces:
        while len(ids):
            part, ids = ids[:room], ids[room:]
            full.append((key, total, start, part))
            start, room, left = start + len(part), room - len(part), left - len(part)
            if not room:
                yield full
                full = []
                room = window if left >= window or not last else 1 << (left.bit_length() - 1) if left else window
    yield full


def _pack(batches: Iterator[pa.RecordBatch], ranks_path: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks_path)
    sequence = TaskContext.get().partitionId() << 33
    names = ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    key_type = None

    def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
        nonlocal sequence
        out = []
        for pieces in sequences:
            offset = 0
            for key, total, start, ids in pieces:
                out.append((key, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1
        types = [key_type, *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)

    def shared(pieces: list[tuple], last: bool) -> tuple[list[list[tuple]], list[tuple]]:
        by_length = defaultdict(list)
        for piece in pieces:
            by_length[len(piece[3])].append(piece)
        made = []
        for times, fill in plan_windows({n: len(x) for n, x in by_length.items()}, window):
            made += [[by_length[n].pop() for n, c in fill.items() for _ in range(c)] for _ in range(times)]
        rest = [x for n in sorted(by_length, reverse=True) for x in by_length[n]]
        if last or sum(len(x[3]) for x in rest) > GATHER_TOKENS // 2:  # these lengths never fill a window: cut them
            *cut, rest = _cut(rest, window, last)
            made += cut
        return made, rest

    waiting, gathered = [], 0
    for batch in batches:
        key_type = batch.schema.field("key").type
        ready, tokens = [], 0
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
            ids = np.array([*encoding.encode_ordinary(text.as_py().decode("utf-8", "replace")), end_id], "<u4")
            whole = len(ids) // window * window
            ready += [[(key, len(ids), at, ids[at : at + window])] for at in range(0, whole, window)]
            if whole < len(ids):
                waiting.append((key, len(ids), whole, ids[whole:]))
                gathered += len(ids) - whole
            tokens += whole
            if gathered >= GATHER_TOKENS:
                made, waiting = shared(waiting, last=False)
                ready += made
                tokens += gathered
                gathered = sum(len(x[3]) for x in waiting)
            if tokens >= GATHER_TOKENS:
                yield rows(ready)
                ready, tokens = [], 0
        if ready:
            yield rows(ready)
    if waiting:
        yield rows(shared(waiting, last=True)[0])


def pack(docs: DataFrame, ranks_path: str, window: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the tokens of all texts into sequences of ``window`` tokens.

    A text is its ids and ``end_id``; NULL and empty texts are that id alone.
    One row per piece of a text: ``key``, ``start`` (ids of the text before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in
    the sequence) and ``ids`` (little-endian unsigned 32-bit integers). Every
    id is in one piece. All sequences are full but for a few at the end of each
    task, whose lengths are powers of two. Extra columns are ignored.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    source = docs.select(F.col(key).alias("key"), utf8(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return source.mapInArrow(lambda b: _pack(b, ranks_path, window, end_id), schema).withColumnRenamed("key", key)
