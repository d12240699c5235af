"""Finding secrets with one deterministic automaton for all rules.

Each rule is a lead (such as ``password:``) and a run of value characters. The
rules are compiled together: subset construction turns them into one automaton,
states that behave alike are merged, and the transitions become an array. One
pass over the bytes then tells where a match of any rule ends; the automaton of
the reversed rule, run back from there, tells where it begins.

To look up many bytes at once, the pass works on slices of the texts side by
side. A slice starts as if nothing came before it; where the slice in front
ended in another state, its beginning is done again until both runs agree.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.arrow import utf8

# Texts are scanned about this many bytes at a time.
SCAN_BYTES = 4 << 20

# Patterns: ("set", bytes) | ("seq", parts) | ("any", choices) | ("maybe", p) | ("more", p) for one or more.
Pattern = tuple


def chars(text: str) -> Pattern:
    return ("set", frozenset(text.encode()))


def word(text: str, either_case: bool = False) -> Pattern:
    return ("seq", [chars(c.lower() + c.upper() if either_case else c) for c in text])


@dataclass(frozen=True)
class Rule:
    """``lead`` and then ``least`` or more characters of ``run``, as many as there are."""

    kind: str
    lead: Pattern
    run: str
    least: int


_ALNUM = string.ascii_letters + string.digits
_SPACES = ("maybe", ("more", chars(" ")))
_QUOTE = ("maybe", chars("\"'"))
_KEY = ("seq", [word("api", True), ("maybe", chars("_")), word("key", True)])
_NAMES = ("any", [*(word(w, True) for w in ("password", "passwd", "secret", "token")), _KEY])
_BASE64 = ("more", chars(_ALNUM + "_-"))

RULES = (
    Rule("assign", ("seq", [_NAMES, _QUOTE, _SPACES, chars(":="), _SPACES, _QUOTE]), _ALNUM + "+/_.=-", 6),
    Rule("access", word("AKIA"), string.ascii_uppercase + string.digits, 16),
    Rule("hex", ("seq", []), string.digits + "abcdef", 24),
    # Access tokens of code hosts, and signed web tokens.
    Rule("host", ("seq", [word("gh"), chars("pousr"), chars("_")]), _ALNUM, 36),
    Rule("web", ("seq", [word("eyJ"), _BASE64, chars("."), word("eyJ"), _BASE64, chars(".")]), _ALNUM + "_-", 16),
)


def _reversed(pattern: Pattern) -> Pattern:
    kind, x = pattern
    if kind == "seq":
        return (kind, [_reversed(p) for p in reversed(x)])
    if kind == "any":
        return (kind, [_reversed(p) for p in x])
    return pattern if kind == "set" else (kind, _reversed(x))


@dataclass(frozen=True)
class Automaton:
    """``moves[256 * state + byte]`` is the next state and ``found[state]`` the
    set of patterns (as bits) of which a match ends there. The first state is 0."""

    moves: np.ndarray
    found: np.ndarray

    @property
    def dead(self) -> int:
        """Where a byte that no pattern has leads: without a new beginning, the end."""
        return int(self.moves[0xFF])


def compile_patterns(patterns: Iterable[Pattern], anywhere: bool) -> Automaton:
    """The smallest automaton for all patterns; ``anywhere``: a match may begin
    at any byte, not only at the first."""
    steps: list[tuple[frozenset, int] | None] = []
    free: list[list[int]] = []
    accepts: dict[int, int] = {}

    def new(step: tuple[frozenset, int] | None = None, to: Iterable[int] = ()) -> int:
        steps.append(step)
        free.append(list(to))
        return len(steps) - 1

    def build(pattern: Pattern, end: int) -> int:
        kind, x = pattern
        if kind == "set":
            return new((x, end))
        if kind == "seq":
            for part in reversed(x):
                end = build(part, end)
            return end
        if kind == "any":
            return new(to=[build(p, end) for p in x])
        if kind == "maybe":
            return new(to=[build(x, end), end])
        again = new()  # "more"
        begin = build(x, again)
        free[again] += [begin, end]
        return begin

    begins = []
    for bit, pattern in enumerate(patterns):
        accepts[end := new()] = 1 << bit
        begins.append(build(pattern, end))

    @lru_cache(maxsize=None)
    def closure(states: frozenset) -> frozenset:
        seen, todo = set(), list(states)
        while todo:
            if (s := todo.pop()) not in seen:
                seen.add(s)
                todo += free[s]
        return frozenset(s for s in seen if steps[s] or s in accepts)

    # Bytes that every step treats alike share a column until the end.
    alike: dict[tuple, list[int]] = {}
    for byte in range(256):
        alike.setdefault(tuple(i for i, s in enumerate(steps) if s and byte in s[0]), []).append(byte)
    first = closure(frozenset(begins))
    numbers, todo, table = {first: 0}, [first], []
    for states in todo:
        row = []
        for movers in alike:
            to = frozenset(steps[s][1] for s in states.intersection(movers))
            to = closure(to | frozenset(begins) if anywhere else to)
            if to not in numbers:
                numbers[to] = len(todo)
                todo.append(to)
            row.append(numbers[to])
        table.append(row)
    moves = np.array(table)
    found = np.array([sum({accepts[s] for s in states if s in accepts}) for states in todo])
    # Merge states until those in a class agree on what is found and on the classes they lead to.
    group = np.unique(found, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack((group, group[moves])), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    names, one = np.unique(group, return_index=True)
    order = np.argsort(names != group[0], kind="stable")  # the first state becomes 0
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    full = np.empty((len(order), 256), np.uint16)
    for column, members in enumerate(alike.values()):
        full[:, members] = place[group[moves[one[order], column]]][:, None]
    return Automaton(full.ravel(), found[one[order]])


def run_over(automaton: Automaton, text: np.ndarray, width: int = 1024) -> np.ndarray:
    """The state after each byte of ``text``."""
    lanes = -(-len(text) // width)
    padded = np.full(lanes * width, 0xFF, np.uint8)
    padded[: len(text)] = text
    columns = np.ascontiguousarray(padded.reshape(lanes, width).T)
    states = np.empty((width, lanes), np.uint16)
    state = np.zeros(lanes, np.uint16)
    for i in range(width):
        state = states[i] = automaton.moves[state.astype(np.int64) * 256 + columns[i]]
    assumed = np.zeros(lanes, np.uint16)
    while True:
        entered = np.concatenate((np.zeros(1, np.uint16), states[-1, :-1]))
        again = np.flatnonzero(entered != assumed)
        if not len(again):
            return states.T.ravel()[: len(text)]
        assumed, state = entered, entered[again]
        for i in range(width):
            state = automaton.moves[state.astype(np.int64) * 256 + columns[i, again]]
            differs = state != states[i, again]
            if not differs.any():
                break
            again, state = again[differs], state[differs]
            states[i, again] = state


def _longest(automaton: Automaton, text: bytes) -> int:
    """The length of the longest match at the beginning of ``text``."""
    state, best, dead = 0, 0, automaton.dead
    for i, byte in enumerate(text):
        state = int(automaton.moves[256 * state + byte])
        if automaton.found[state]:
            best = i + 1
        elif state == dead:
            break
    return best


class Scanner:
    """The compiled rules. A rule without a lead would report every short run,
    so its least length is part of the automaton; elsewhere it is checked on
    the few matches found, as a match that is too short still uses up its text."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        patterns = []
        for rule in rules:
            least = 1 if rule.lead[1] else rule.least
            patterns.append(("seq", [rule.lead, *[chars(rule.run)] * (least - 1), ("more", chars(rule.run))]))
        self.all = compile_patterns(patterns, anywhere=True)
        self.back = [compile_patterns([_reversed(p)], anywhere=False) for p in patterns]
        self.lead = [compile_patterns([r.lead], anywhere=False) for r in rules]

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """For each text the matches ``(kind, start, end)`` in code points, by
        start and then in the order of the rules."""
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        line = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)  # a byte that UTF-8 never has parts the texts
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        found = self.all.found[run_over(self.all, line)] if len(line) else np.zeros(0, np.int64)
        for number, rule in enumerate(self.rules):
            here = (found >> number & 1).astype(bool)
            ends = np.flatnonzero(here & ~np.append(here[1:], False)) + 1
            used = 0
            for end, doc in zip(ends.tolist(), (np.searchsorted(begins, ends, side="right") - 1).tolist(), strict=True):
                begin = int(begins[doc])
                text = texts[doc]
                before = text[max(used - begin, 0) : end - begin]
                size = _longest(self.back[number], before[::-1])
                if size:
                    used = end
                    value = size - _longest(self.lead[number], before[len(before) - size :])
                    if value >= rule.least:
                        out[doc].append((end - begin - size, number, end - begin))
        return [self._points(text, spans) if spans else [] for text, spans in zip(texts, out, strict=True)]

    def _points(self, text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
        points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
        return [(self.rules[n].kind, int(points[a]), int(points[b])) for a, n, b in sorted(spans)]


def _scanned(batches: Iterator[pa.Array]) -> Iterator[tuple[list[bytes], list[list[tuple[str, int, int]]]]]:
    scanner = Scanner()
    for texts in batches:
        values = texts.to_pylist()
        found, at = [], 0
        while at < len(values):  # a few MB of texts at a time
            end, size = at, 0
            while end < len(values) and (end == at or size + len(values[end]) <= SCAN_BYTES):
                size += len(values[end])
                end += 1
            found += scanner.spans(values[at:end])
            at = end
        yield values, found


def secret_spans(text: str = "text") -> Column:
    """The secrets of a whole text as an array of ``(kind, start, end)``, in
    code points, the end exclusive, by start. NULL and empty texts have none.
    Matches of one kind do not overlap; those of different kinds may."""

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for _, found in _scanned(batches):
            yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], kind)

    return find(utf8(text))


def redacted(text: str = "text") -> Column:
    """The text with a mark such as ``[redacted hex]`` in place of every secret;
    overlapping ones get the mark of the first. NULL becomes empty."""

    @F.arrow_udf("string")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values, found in _scanned(batches):
            out = []
            for value, spans in zip(values, found, strict=True):
                whole, done, parts = value.decode("utf-8", "replace"), 0, []
                for kind, start, end in spans:
                    if start >= done:
                        parts += [whole[done:start], f"[redacted {kind}]"]
                    done = max(done, end)
                out.append("".join([*parts, whole[done:]]))
            yield pa.array(out, pa.string())

    return replace(utf8(text))
