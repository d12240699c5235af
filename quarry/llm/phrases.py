"""Phrases whose words meet more often than chance, found best first.

A phrase scores ``1000 * a * n / (l * r)``: it occurs ``a`` times among ``n``
words, and the two parts it is cut into ``l`` and ``r`` times. Every part of a
phrase is at least as frequent as the phrase, so no phrase that begins with a
word scores above ``1000 * n / f(word)``. Phrases are therefore grown from the
words with the highest bound, until each language has enough phrases that score
above the bound of all words that are left.

Texts are read anew for each step; what has to be remembered between steps are
counts of frequent phrases. Tasks know which phrases are frequent from bit maps
of a fixed size. These can let a rare phrase pass, never stop a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import byte_table, byte_views, slices, utf8, words_of
from quarry.session import storage_root

LONGEST = 5

# Bits of a bit map: 8 MB, whatever the number of phrases.
BITS = 1 << 26

# Bytes of text that are counted at a time.
SLICE_BYTES = 4 << 20

_BREAKS = byte_table(b".,;:!?\n\v\f\r")
_WHITE = byte_table(b" \t.,;:!?\n\v\f\r")
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(marks: np.ndarray) -> np.ndarray:
    marks = (marks ^ (marks >> np.uint64(32))) * _FACTOR
    return marks ^ (marks >> np.uint64(29))


def _word_marks(words: pa.Array, lang: str) -> np.ndarray:
    """A 64-bit hash of each word of a language."""
    values, offsets = byte_views(words)
    place = np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))
    mixed = _mix((values.astype(np.uint64) + np.uint64(1)) * _FACTOR + place.astype(np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)))
    start = (int.from_bytes(lang.encode()[-8:], "little") + len(lang)) * int(_FACTOR) % (1 << 64)
    return _mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.uint64(start))


def _has(bits: Broadcast, marks: np.ndarray) -> np.ndarray:
    at = marks & np.uint64(BITS - 1)
    return (bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


class Pieces:
    """The words of some texts of one language: which word stands where, and
    how many words follow each in its piece. ``marks(k)`` are the hashes of the
    ``k`` words from each place on."""

    def __init__(self, texts: pa.Array, lang: str):
        values, offsets = byte_views(texts)
        values = _LOWER[values]
        words, begins = words_of(values, offsets, _WHITE)
        coded = words.dictionary_encode()
        self.words, self.codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        piece = np.cumsum(_BREAKS[values])[begins] + np.searchsorted(offsets, begins, side="right")
        ends = np.flatnonzero(np.diff(piece, append=-1)) + 1
        self.left = ends[np.searchsorted(ends, np.arange(len(piece)), side="right")] - np.arange(len(piece))
        self._marks = [_word_marks(self.words, lang)[self.codes]]

    def marks(self, k: int) -> np.ndarray:
        while len(self._marks) < k:
            last, ahead = self._marks[-1], len(self._marks)
            following = np.concatenate((self._marks[0][ahead:], np.zeros(min(ahead, len(last)), np.uint64)))
            self._marks.append(_mix(last * _FACTOR + following))
        return self._marks[k - 1]

    def runs(self, k: int, chosen: np.ndarray) -> np.ndarray:
        """The places of ``k`` chosen words in a row in one piece."""
        fits = self.left >= k
        for ahead in range(k):
            fits[: max(len(fits) - ahead, 0)] &= chosen[ahead:]
        return fits

    def counted(self, k: int, places: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The different phrases of ``k`` words at ``places``, and how often
        they are there. The phrase of no words stands before every word."""
        if not k:
            return pa.array([b""], pa.binary()), np.array([len(places)])
        group = self.codes[places]
        for ahead in range(1, k):
            _, group = np.unique(group * len(self.words) + self.codes[places + ahead], return_inverse=True)
        _, first, count = np.unique(group, return_index=True, return_counts=True)
        parts = [self.words.take(pa.array(self.codes[places[first] + ahead])) for ahead in range(k)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if k > 1 else parts[0]
        return phrases.cast(pa.binary()), count


# For a length, which places begin a phrase that is to be counted. It may
# depend on the words of the phrase, not on what is around them.
Choice = Callable[[Pieces, int], np.ndarray]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Pieces]]:
    for batch in batches:
        for lang in batch.column("lang").unique():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            for some in slices(own, "text", SLICE_BYTES) if own.num_rows else []:
                yield lang.as_py(), Pieces(some.column("text"), lang.as_py())


def _count(batches: Iterator[pa.RecordBatch], lengths: range, choose: Choice) -> Iterator[pa.RecordBatch]:
    for lang, pieces in _by_language(batches):
        for k in lengths:
            places = np.flatnonzero(choose(pieces, k))
            if len(places):
                found, count = pieces.counted(k, places)
                columns = [pa.array([lang] * len(found)), pa.array(np.full(len(found), k, np.int32)), found, pa.array(count.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "k", "phrase", "f"])


def count_phrases(texts: DataFrame, lengths: range, choose: Choice) -> DataFrame:
    """How often each chosen phrase occurs: ``lang``, ``k`` (its number of
    words), ``phrase`` (words with one space between) and ``f``."""
    found = texts.mapInArrow(lambda b: _count(b, lengths, choose), "lang string, k int, phrase binary, f long")
    return found.groupBy("lang", "k", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f"))


def _bit_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, pieces in _by_language(batches):
        starts = np.flatnonzero(np.diff(pieces.left, prepend=0) >= 0)  # each text is one phrase
        for k in np.unique(pieces.left[starts]).tolist():
            marks = pieces.marks(k)[starts[pieces.left[starts] == k]]
            yield pa.RecordBatch.from_arrays([pa.array((marks & np.uint64(BITS - 1)).astype(np.int64))], ["at"])


def bit_map(phrases: DataFrame) -> Broadcast:
    """A bit for the hash of each phrase, of ``BITS`` bits, sent to all tasks."""
    places = phrases.select("lang", utf8("phrase").alias("text")).mapInArrow(_bit_places, "at long")
    # Spark numbers bits from 1, and the maps that it makes of them too.
    parts = places.groupBy(F.bitmap_bucket_number(F.col("at") + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("at") + 1)).alias("bits")
    )
    out = np.zeros(BITS // 8, np.uint8)
    for part, bits in parts.collect():
        out[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(out)


def _part(first: Column | int, last: Column | int) -> Column:
    """The words of ``phrase`` from number ``first`` to ``last``, from 1."""
    words = F.split("phrase", " ")
    return F.array_join(F.slice(words, F.lit(first), F.lit(last) - F.lit(first) + 1), " ")


def score_phrases(phrases: DataFrame, counts: DataFrame, words: DataFrame) -> DataFrame:
    """The score of each phrase at its worst cut, and the counts of both parts.
    A second part that is not in ``counts`` is taken to be as rare as it can
    be, which gives the highest score that is possible."""
    cuts = phrases.select("lang", "k", "phrase", "f", F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": _part(1, F.col("cut")), "right": _part(F.col("cut") + 1, F.col("k"))})
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    joined = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"], "left").join(words, "lang")
    score = F.expr("(cast(f as decimal(19, 0)) * cast(1000 * n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    worst = F.min(F.struct("score", "cut", "l", "r")).alias("worst")
    scored = joined.withColumn("r", F.coalesce("r", "f")).withColumn("score", score)
    return scored.groupBy("lang", "k", "phrase", "f", "n").agg(worst).select("lang", "k", "phrase", "f", "n", "worst.l", "worst.r", "worst.score")


def _ranked(scored: DataFrame) -> DataFrame:
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best))


def _distinct(counts: DataFrame) -> DataFrame:
    """A phrase that was counted in several steps has the same count in all."""
    return counts.groupBy("lang", "k", "phrase").agg(F.max("f").alias("f"))


def _outermost(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Without phrases that a longer one holds each time they occur. If there
    is such a longer phrase, there is one with a single word more."""
    inside = F.explode(F.array(_part(1, F.col("k") - 1), _part(2, F.col("k")))).alias("phrase")
    held = counts.where("k > 2").select("lang", inside, "f").distinct()
    return scored.join(held, ["lang", "phrase", "f"], "left_anti")


def _grow(pieces: Pieces, k: int, frequent: Broadcast, begun: Broadcast) -> np.ndarray:
    """Phrases of frequent words that begin with a word or pair in ``begun``."""
    return pieces.runs(k, _has(frequent, pieces.marks(1))) & _has(begun, pieces.marks(min(k - 1, 2)))


def _around(pieces: Pieces, k: int, inner: Broadcast, ends: Broadcast) -> np.ndarray:
    """Phrases that are in ``ends``, and those in ``inner`` with one word before."""
    wanted = _has(ends, pieces.marks(k))
    if k > 2:
        wanted[:-1] |= _has(inner, pieces.marks(k - 1))[1:]
    return wanted & (pieces.left >= k)


# The first step takes words that are up to so many times as frequent as a
# phrase has to be, and each later step more frequent ones by the second number.
FIRST_STEP, NEXT_STEP = 64, 4096


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 100, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two to five words of each language: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Only A to Z are lowered. Phrases do not cross punctuation or line ends and
    occur ``least`` times at least. A phrase inside a longer one that is as
    frequent is left out. Of equal scores, the more frequent phrase comes
    first, then the one whose bytes do. Rows without a language are ``und``;
    NULL and empty texts have no words. Extra columns are ignored, and an empty
    table gives no phrases.
    """
    spark = docs.sparkSession
    storage_root(spark)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), utf8(text).alias("text"))

    def counted(lengths: range, choose: Choice) -> DataFrame:
        return count_phrases(texts, lengths, choose).where((F.col("f") >= least) | (F.col("k") == 0))

    counts = counted(range(2), lambda pieces, k: pieces.left >= 1).checkpoint()
    frequent = bit_map(counts.where("k = 1"))
    # All phrases of a language that score ``goal`` or more are found in a step;
    # those that reach ``done`` were found before.
    limits = counts.where("k = 0").select(
        "lang", F.col("f").alias("n"), F.expr(f"1000 * f div {FIRST_STEP * least}").alias("goal"), F.lit(None).cast("long").alias("done")
    )
    totals = limits.select("lang", "n").checkpoint()
    while True:
        limits = limits.checkpoint()
        bound = F.expr("1000 * n div f")
        new = (bound >= F.col("goal")) & (F.col("done").isNull() | (bound < F.col("done")))
        opened = bit_map(counts.where("k = 1").join(limits, "lang").where(new))
        pairs = counted(range(2, 3), partial(_grow, frequent=frequent, begun=opened)).checkpoint()
        grown = counted(range(3, LONGEST + 1), partial(_grow, frequent=frequent, begun=bit_map(pairs)))
        counts = _distinct(counts.unionByName(pairs).unionByName(grown)).checkpoint()

        goals = limits.select("lang", "goal")
        if not limits.where("goal > 0").isEmpty():  # else all phrases are counted by now
            scored = score_phrases(counts.where("k > 1"), counts, totals).join(goals, "lang")
            likely = scored.where("goal > 0 and score >= goal").select("lang", "k", "phrase").checkpoint()
            starts = F.sequence(F.lit(2), F.col("k") - 1)
            ends = likely.where("k > 2").select("lang", F.explode(F.transform(starts, lambda i: _part(i, F.col("k")))).alias("phrase"))
            inner = bit_map(likely.where(F.col("k") < LONGEST))
            around = counted(range(2, LONGEST + 1), partial(_around, inner=inner, ends=bit_map(ends)))
            counts = _distinct(counts.unionByName(around)).checkpoint()

        scored = score_phrases(counts.where("k > 1"), counts, totals).join(goals, "lang").where("score >= goal")
        found = _ranked(_outermost(scored, counts)).where(F.col("rank") <= top).checkpoint()
        enough = found.where(F.col("rank") == top).select("lang", F.lit(True).alias("enough"))
        settled = F.col("enough") | (F.col("goal") == 0)
        limits = limits.join(enough, "lang", "left").select(
            "lang", "n", F.when(settled, F.col("goal")).otherwise(F.expr(f"goal div {NEXT_STEP}")).alias("goal"), F.col("goal").alias("done")
        )
        if limits.where("goal < done").isEmpty():
            return found.select(F.col("lang").alias(lang), F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
