"""Phrases against a version that counts all of them."""

import os
import re
from collections import Counter

import duckdb
import pytest

from quarry.llm.phrases import mine_phrases
from tests.conftest import data_dir

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def every_phrase(rows, top, least):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    held = {(g[0], *part) for g, a in counts.items() if a >= least for part in (g[1:-1], g[2:]) if counts[(g[0], *part)] == a}
    out = []
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least and (lang, *words) not in held:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
            out.append((lang, -score, -a, " ".join(words).encode(), *cuts[k], total[lang]))
    ranks, found = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            found.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return found


@pytest.mark.parametrize("top, least", [(1, 3), (20, 3), (150, 5), (2000, 20)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_are_those_of_a_full_count(spark, folder, top, least, monkeypatch):
    monkeypatch.setattr("quarry.llm.phrases.FIRST_STEP", 4)  # small tables need more than one step then
    monkeypatch.setattr("quarry.llm.phrases.NEXT_STEP", 8)
    path = os.path.join(data_dir(folder), "documents.parquet")
    rows = duckdb.sql(f"select lang, text from '{path}'").fetchall()
    found = mine_phrases(spark.read.parquet(path), top, least).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == every_phrase(rows, top, least)


def test_odd_texts(spark):
    # Made up for the test.
    rows = [
        (None, "New York, new york\tNEW YORK. York new"),
        ("und", "new york"),
        ("en", "so so so so " * 30_000),
        ("en", None),
        ("en", ""),
        ("fr", " . ,\n"),
        ("fr", "É é\x0bÉ é \x00 É é"),
        ("", "a b a b"),
    ]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string")
    found = mine_phrases(docs, 10, 2).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == every_phrase(rows, 10, 2)


def test_no_texts(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
