"""Keyword, fused and graph search against plain Python versions."""

import math
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from quarry.functions.text import TOKEN_PATTERN
from quarry.operators import graph


def words(text):
    import regex

    return regex.findall(TOKEN_PATTERN, (text or "").lower())


def bm25(items, questions, k):
    """``k`` best items of each question, from all of them."""
    counts = {key: Counter(words(text)) for key, text in items}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    holding = Counter(w for c in counts.values() for w in c)
    out = {}
    for question, text in questions:
        scores = []
        for key, found in counts.items():
            shared = sorted(set(words(text)) & found.keys())
            score = 0.0
            for w in shared:
                rarity = math.log(1 + (len(counts) - holding[w] + 0.5) / (holding[w] + 0.5))
                length = 1.2 * (0.25 + 0.75 * sum(found.values()) / mean)
                score += rarity * 2.2 * found[w] / (found[w] + length)
            if shared:
                scores.append((-round(score, 9), key, score))
        for rank, (_, key, score) in enumerate(sorted(scores)[:k], 1):
            out[question, rank] = (key, pytest.approx(score, abs=1e-8))
    return out


def test_names_in_texts(spark):
    # Made up for the test.
    texts = [(1, "Is Ann Lee or Ann Leeson above Ann Lee Park?"), (2, "xAnn Lee, Ann  Lee"), (3, None), (4, "(Ann Lee)"), (5, "Éva Ann Lee Park")]
    nodes = [("Ann Lee",), ("Ann Lee Park",), ("Éva Ann",), ("Lee Park",)]
    found = graph.named_people(spark.createDataFrame(texts, "k int, t string"), spark.createDataFrame(nodes, "id string"), "k", "t")
    expected = {(1, n) for n in ("Ann Lee", "Ann Lee Park", "Lee Park")} | {(4, "Ann Lee")} | {(5, n[0]) for n in nodes}
    assert {tuple(r) for r in found.collect()} == expected
