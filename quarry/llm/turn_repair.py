"""Repair of the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by one or
more exchanges of a user and an assistant turn. Turns can be kept, given
another role, deleted, and inserted without text. Which edits are cheapest is
found by a depth-first branch and bound over the turns of each conversation.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Costs of the edits, and of a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# The role that may follow each role (by initial; "" is the start), besides a
# system turn at the start. A conversation may end at the start or after "a".
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

# What a turn can suffer from; only the first that applies counts.
SOUND, CUT, REPEATED, BLANK = range(4)
FAULTS = {SOUND: None, CUT: "truncated", REPEATED: "duplicate", BLANK: "blank"}

_WHITE = r"\x20\x09-\x0D"


def _edits(role: str, fault: int, last: str) -> Iterator[tuple[str, int, str]]:
    """How a turn can be dealt with after a turn of role ``last``: the edit,
    its cost and the role that is last then."""
    yield "D", DELETE, last
    if fault <= CUT:
        wanted, extra = NEXT[last], TRUNCATED * (fault == CUT)
        if role == wanted or (role == "s" and not last):
            yield "K", extra, role
        if role != wanted:
            yield "R", REROLE + extra, wanted


def suffix_bounds(roles: str, faults: Iterable[int]) -> list[dict[str, int]]:
    """For every turn and every last role, a cost that the turns from there on
    can't be repaired below. The rule for the end is left out, so the bounds
    may be lower than what is needed."""
    bounds = [dict.fromkeys(NEXT, 0)]
    for role, fault in zip(reversed(roles), reversed(list(faults)), strict=True):
        after = bounds[-1]
        here = {last: min(cost + after[new] for _, cost, new in _edits(role, fault, last)) for last in NEXT}
        for _ in range(2):  # a turn, or one of each role, can be inserted first
            here = {last: min(cost, INSERT + here[NEXT[last]]) for last, cost in here.items()}
        bounds.append(here)
    return bounds[::-1]


class _Step:
    """A node of the search: the edits so far, as a list linked backwards."""

    __slots__ = ("before", "cost", "edit", "last", "size", "turn")

    def __init__(self, before: _Step | None, edit: str, cost: int, turn: int, last: str):
        self.before, self.edit, self.cost, self.turn, self.last = before, edit, cost, turn, last
        self.size = before.size + 1 if before else 0


def _earlier(a: _Step, b: _Step) -> bool:
    """Whether the edits of ``a`` come before those of ``b`` in ASCII order.
    Neither may be the beginning of the other, which equal costs rule out."""
    while a.size > b.size:
        a = a.before
    while b.size > a.size:
        b = b.before
    less = False
    while a is not b:
        if a.edit != b.edit:
            less = a.edit < b.edit
        a, b = a.before, b.before
    return less


def cheapest_edits(roles: str, faults: Iterable[int]) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the edits that reach it
    as initials (Keep, Rerole, Delete, Insert); of several, the first in ASCII
    order. ``roles`` has the initial of each turn's role."""
    faults = list(faults)
    bounds, end = suffix_bounds(roles, faults), len(roles)
    best: _Step | None = None
    tables: list[dict[str, _Step]] = [{} for _ in range(end + 1)]  # the best way to each node
    stack = [_Step(None, "", 0, 0, "")]
    while stack:
        step = stack.pop()
        if best and step.cost + bounds[step.turn][step.last] > best.cost:
            continue
        known = tables[step.turn].get(step.last)
        if known and (known.cost < step.cost or (known.cost == step.cost and not _earlier(step, known))):
            continue
        tables[step.turn][step.last] = step
        if step.turn == end and step.last in ("", "a"):
            if not best or step.cost < best.cost or _earlier(step, best):
                best = step
        next_steps = [_Step(step, "I", step.cost + INSERT, step.turn, NEXT[step.last])]
        if step.turn < end:
            next_steps += [
                _Step(step, edit, step.cost + cost, step.turn + 1, last)
                for edit, cost, last in _edits(roles[step.turn], faults[step.turn], step.last)
            ]
        # The most promising step is put on the stack last and taken first.
        stack += sorted(next_steps, key=lambda s: (s.cost + bounds[s.turn][s.last], s.edit), reverse=True)
    letters, step = [], best
    while step.before:
        letters.append(step.edit)
        step = step.before
    return best.cost, "".join(reversed(letters))


EDITS = "place long, edit string, cost long, fault string, illegal boolean, turn long, role string, content binary"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation; its turns come together and in order.
    Of a turn only a few numbers are held until its conversation ends."""
    names = ["conv", *[c.split()[0] for c in EDITS.split(", ")]]
    conv, conv_type = None, None
    roles: list[str] = []
    faults, turns, contents, seen = bytearray(), [], [], set()

    def planned() -> Iterator[pa.RecordBatch]:
        cost, audit = cheapest_edits("".join(r[:1] or " " for r in roles), faults)
        at, last, out = 0, "", []
        for place, edit in enumerate(audit):
            if edit == "I":
                last = NEXT[last]
                out.append((conv, place, edit, INSERT, None, False, None, ROLES[last], None))
                continue
            role, fault = roles[at], faults[at]
            spent = DELETE if edit == "D" else REROLE * (edit == "R") + TRUNCATED * (fault == CUT)
            illegal = at > 0 and roles[at - 1][:1] + role[:1] not in ("su", "ua", "au")
            if edit != "D":
                last = NEXT[last] if edit == "R" else role[:1]
                role = ROLES[last] if edit == "R" else role
            out.append((conv, place, edit, spent, FAULTS[fault], illegal, turns[at], role, contents[at]))
            at += 1
        types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
        for start in range(0, len(out), 10_000):
            columns = zip(*out[start : start + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        conv_type = batch.schema.field("conv").type
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if roles and row[0] != conv:
                yield from planned()
                roles, faults, turns, contents, seen = [], bytearray(), [], [], set()
            conv, turn, role, content, blank, cut = row
            faults.append(BLANK if blank else REPEATED if content in seen else CUT if cut else SOUND)
            seen.add(content)
            roles.append(role)
            turns.append(turn)
            contents.append(content)
    if roles:
        yield from planned()


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that repair every conversation, one row each.

    ``conv_id``; ``place`` in the conversation's list of edits, from 0;
    ``edit`` (K, R, D or I); ``cost``; the turn's ``fault`` before (blank,
    duplicate, truncated or NULL) and whether its role can't follow the one
    before (``illegal``); ``turn``; and ``role`` and ``text`` after the edit.
    The rows that are not deleted are the repaired conversation. Inserted turns
    have no number and an empty text, deleted ones no text.

    Turns are in the order of their number (NULLs first), then role and text.
    A NULL role or text is one space. Rows without ``conv_id`` are one
    conversation. An empty table has no edits; extra columns are ignored.
    Texts stay in Spark: a task holds only the roles, faults and checksums of
    one conversation's turns, some hundred bytes for each.
    """
    said = turns.select(
        F.col(conv_id).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).withColumn("content", F.unhex(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)))
    kind = said.schema["conv"].dataType.simpleString()
    ordered = (
        said.repartition("conv")
        .sortWithinPartitions("conv", "turn", "role", "text")
        .select(
            "conv",
            "turn",
            "role",
            "content",
            (~F.col("text").rlike(rf"[^{_WHITE}]")).alias("blank"),
            F.col("text").rlike(rf"[^.!?{_WHITE}][{_WHITE}]*\z").alias("cut"),
        )
    )
    edits = ordered.mapInArrow(_plan, f"conv {kind}, {EDITS}")
    texts = said.groupBy(F.col("conv").alias("of"), F.col("content").alias("same")).agg(F.first("text").alias("text"))
    kept = _same("conv", "of") & (F.col("content") == F.col("same")) & (F.col("edit") != "D")
    return edits.join(texts, kept, "left").select(
        F.col("conv").alias(conv_id),
        "place",
        "edit",
        "cost",
        "fault",
        "illegal",
        "turn",
        "role",
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, open_, kinds = None, False, None

    def report() -> pa.RecordBatch:
        numbers = [counts[name] for name in COUNTS]
        return pa.RecordBatch.from_arrays(
            [pa.array([conv], kinds), *[pa.array([n], pa.int64()) for n in numbers], pa.array([audit.tobytes().decode()]), pa.array([digest.hexdigest()])],
            ["conv", *COUNTS, "audit", "repaired_sha256"],
        )

    for batch in batches:
        kinds = batch.schema.field("conv").type
        for key, edit, cost, fault, illegal, turn, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if not open_ or key != conv:
                if open_:
                    yield report()
                conv, open_, last, between = key, True, None, b""
                counts, audit, digest = dict.fromkeys(COUNTS, 0), array("B"), hashlib.sha256()
            counts["cost"] += cost
            counts["illegal"] += illegal
            audit.append(ord(edit))
            if fault:
                counts[fault] += 1
            if turn is not None:
                counts["gaps"] += max(turn - last - 1, 0) if last is not None else 0
                last = turn
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
    if open_:
        yield report()


def report_repairs(edits: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_turns``: how many turn numbers are
    missing (``gaps``), how many turns were ``blank``, ``duplicate``,
    ``truncated`` or in an ``illegal`` place, the ``cost``, all edits in order
    (``audit``) and the checksum of what the conversation says now."""
    kind = edits.schema[conv_id].dataType.simpleString()
    ordered = (
        edits.select(F.col(conv_id).alias("conv"), "place", "edit", "cost", "fault", "illegal", "turn", "role", "text")
        .repartition("conv")
        .sortWithinPartitions("conv", "place")
        .drop("place")
    )
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return ordered.mapInArrow(_reports, f"conv {kind}, {counts}, audit string, repaired_sha256 string").withColumnRenamed("conv", conv_id)
