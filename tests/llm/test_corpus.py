"""The corpus jobs and operators against plain Python versions of the same
definitions, on small tables and on odd rows made up here."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe,
    chat_format,
    exact_dedup,
    jobs,
    packing,
    page_text,
    passage_quality,
    quality_rules,
    rows,
    secret_scan,
    simhash,
    token_counts,
)
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, kept string, m long"
SCHEMA_COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]
# Made up for the test: NULLs, repeats, empty and long texts, odd characters.
ODD_TEXTS = [
    (5, "It's  the\n\n dogs' ball, they'll\tsay\r\n ok   12² \U0001f600!", "en", "a", 1, "x", "y", 1),
    (5, "It's  the\n\n dogs' ball, they'll\tsay\r\n ok   12² \U0001f600!", "en", "a", 1, "x", "y", 1),
    (7, "IT'S  the\n\n dogs' ball, they'll\tsay\r\n ok   12² \U0001f600!", None, None, None, None, None, None),
    (8, "Été", "fr", "a", 3, None, None, None),
    (9, "été", "fr", "a", 3, None, None, None),
    (None, "no key", None, "b", None, None, None, None),
    (10, None, "en", "a", None, None, None, None),
    (11, "", "en", "a", 0, None, None, None),
    (12, " \n\t ", "en", "a", 4, None, None, None),
    (13, "word " * 40_000, "en", "b", 200_000, None, None, None),
    (14, "password: hunter22 and token=ab", "en", "b", 31, None, None, None),
]


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    spark.createDataFrame(ODD_TEXTS, SCHEMA).write.parquet(path)
    return os.path.dirname(path)


@pytest.fixture(scope="module")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return os.path.dirname(path)


@pytest.fixture(params=["odd_docs", "sf0.001", "odd"])
def folder(request):
    return request.getfixturevalue("odd_docs") if request.param == "odd_docs" else data_dir(request.param)


def documents(folder):
    path = os.path.join(folder, "documents.parquet")
    path = f"{path}/*.parquet" if os.path.isdir(path) else path
    return [(i, t or "") for i, t in duckdb.sql(f"select doc_id, text from '{path}'").fetchall()]


def test_encoding_equals_the_public_encoder(spark, folder):
    encoding = byte_bpe.load_encoding(jobs.ranks_file())
    expected = Counter()
    for key, text in documents(folder):
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected[key, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, jobs.encode_documents(spark, folder).collect())) == expected


def test_splitting_equals_the_pattern():
    import regex

    pattern, rng = regex.compile(byte_bpe.PATTERN), random.Random(1)
    parts = ["'", "s", "re", "ll", "ve", " ", "  ", "\n", "\t", "1", "²", "é", "!", "　", "\x1c", "\U0001f600", "A"]
    for _ in range(2000):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(rng.randint(0, 4))]
        data = [t.encode() for t in texts]
        values = np.frombuffer(b"".join(data), np.uint8)
        begins, counts = byte_bpe.pretoken_offsets(values, np.cumsum([0, *map(len, data)]))
        cuts = [*begins.tolist(), len(values)]
        assert [values[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:])] == [w for t in texts for w in pattern.findall(t)]
        assert counts.tolist() == [len(pattern.findall(t)) for t in texts]


def test_token_files_are_counted_across_blocks(spark, tmp_path):
    rng, expected = random.Random(2), Counter()
    os.mkdir(tmp_path / "tokens")
    for number in range(4):
        sizes = [rng.choice([0, 0, 1, 3, 40]) for _ in range(60)]
        ids = [i for n in sizes for i in [*rng.choices(range(9), k=n), 9]]
        if number == 1:  # no separator at the end
            ids, sizes = [*ids, 1, 2], [*sizes, 2]
        if number == 2:
            ids, sizes = [], []
        path = tmp_path / "tokens" / f"{number}.bin"
        path.write_bytes(np.array(ids, "<u2").tobytes())
        start = 0
        for place, size in enumerate(sizes):
            expected[f"{number}.bin", place, start, size] += 1
            start += size + 1
    found = token_counts.count_tokens(spark, str(tmp_path / "tokens"), separator=9, block_tokens=7).collect()
    assert Counter((os.path.basename(r.file), r.document, r.start, r.n_tokens) for r in found) == expected


def test_page_text(spark, tmp_path):
    frame = "<nav><a>Home</a></nav><div>Site slogan</div>"
    pages = [
        (1, "http://a.org/x/1", f"<html><title>t</title>{frame}<article><h1>One &amp; <b>t</b>wo</h1><p>Body\n text<div class='ad'>buy</div><section id=comments>nice</section></article>", 1),
        (2, "http://a.org/x/2?q=1", f"{frame}<div>Only here</div><script>var a = '</p>';</script><form>Name</form>", 1),
        (3, "http://a.org/x/3", f"{frame}<div>And this</div>", 1),
        (4, None, None, None),
        (4, "http://b.org/", "", None),
        (None, "http://c.org/", "plain &lt;text&gt;", None),
    ]  # made up for the test
    path = str(tmp_path / "pages.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string, text long").write.parquet(path)
    found = {(r.page_id, r.url): (r.text, r.n_chars) for r in jobs.extract_pages(spark, str(tmp_path)).collect()}
    texts = ["One & two Body text", "Only here", "And this", "", "", "plain <text>"]
    assert found == {(key, url): (text, len(text)) for (key, url, *_), text in zip(pages, texts)}


@pytest.mark.parametrize("bits", [1 << 26, 8])
def test_shared_lines_are_a_longest_common_subsequence(monkeypatch, bits):
    monkeypatch.setattr(page_text, "TABLE_BITS", bits)
    rng = random.Random(4)
    for _ in range(2000):
        a, b = rng.choices(range(4), k=rng.randint(0, 9)), rng.choices(range(5), k=rng.randint(0, 9))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found, rest = sorted(page_text.shared_lines(a, b)), iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in found)


def test_template_lines_in_small_memory():
    """A page of 200,000 lines beside one that shares a third of them."""
    rng = random.Random(6)
    own = list(range(200_000))
    shared = sorted(rng.sample(own, 60_000))
    tracemalloc.start()
    found = page_text.template_lines(own, [[x for y in shared for x in (y, -y - 1)]], 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == shared and peak < 200e6


def test_lines_of_a_site_go_and_copies_lose_nothing(spark, tmp_path):
    """Pages without any markup of their parts, made up for the test."""

    def page(*lines):
        return "".join(f"<div>{line}</div>" for line in ("Welcome to our site", *lines, "All rights reserved"))

    story = [f"Line {i} of a story" for i in range(9)]
    pages = {f"http://a.org/{i}": page(*[f"Text {i} {j}" for j in range(4)]) for i in range(1, 6)}
    pages |= {"http://a.org/31": page(*story), "http://a.org/32": page(*story[:-1], "Another end"), "http://a.org/33": page(*story)}
    article = "<article><p>{}</p><p>Share this story</p><p>{}</p></article>"
    pages |= {f"http://b.org/{i}": article.format(f"First {i}</p><p>Second {i}", "Common words" if i < 3 else f"Third {i}") for i in range(6)}
    spark.createDataFrame(list(pages.items()), "url string, html string").write.parquet(str(tmp_path / "pages"))
    found = {r.key: r.text for r in page_text.extract_text(spark.read.parquet(str(tmp_path / "pages")).withColumn("key", F.col("url")), "key").collect()}
    expected = {f"http://a.org/{i}": " ".join(f"Text {i} {j}" for j in range(4)) for i in range(1, 6)}
    expected |= {f"http://a.org/3{i}": " ".join(story) for i in (1, 3)} | {"http://a.org/32": " ".join(story[:-1]) + " Another end"}
    for i in range(6):  # only the two in the middle have five pages near them
        expected[f"http://b.org/{i}"] = f"First {i} Second {i} " + "Share this story " * (i not in (2, 3)) + ("Common words" if i < 3 else f"Third {i}")
    assert found == expected


def test_articles_are_found_without_their_element(spark, tmp_path):
    """All pages give the same text when a plain block takes the place of the article element."""
    pages = spark.read.parquet(f"{data_dir('sf0.1')}/pages.parquet")
    pages.withColumn("html", F.regexp_replace("html", "(</?)article", "$1div")).write.parquet(str(tmp_path / "pages"))
    plain = page_text.extract_text(spark.read.parquet(str(tmp_path / "pages")))
    assert page_text.extract_text(pages).exceptAll(plain).isEmpty()


def test_every_page_gets_the_text_of_its_article(spark):
    folder = data_dir("sf0.001")
    pages = dict(duckdb.sql(f"select page_id, html from '{folder}/pages.parquet'").fetchall())
    for row in jobs.extract_pages(spark, folder).collect():
        body = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        import html

        assert row.text == " ".join(html.unescape(re.sub(r"</?(?:p|h1|br)>", "\n", body).replace("<b>", "")).split())


def test_quality_scores_on_held_out_texts(spark):
    folder = data_dir("sf0.1")
    labels = dict(duckdb.sql(f"select doc_id, quality from '{folder}/labels.parquet'").fetchall())
    rows = jobs.score_documents(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for r in rows)
    held = [(labels[r.doc_id], r.score, r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = [s for q, s, _ in held if q], [s for q, s, _ in held if not q]
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([q == p for q, _, p in held]) > 0.95


def test_quality_fit_takes_whole_texts_up_to_a_size(spark, monkeypatch):
    """The long text counts with all its passages; the size bounds the number of texts."""
    seen = []
    monkeypatch.setattr(passage_quality, "fit_passages", lambda bags, labels: seen.append((len(labels), max(map(len, bags)))))
    docs = spark.createDataFrame([(i, f"words {i:02} " * (10_000 if i == 0 else 9)) for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    passage_quality.fit(docs, labels)
    passage_quality.fit(docs.where("doc_id > 0"), labels, most_bytes=1)
    assert seen == [(20, -(-90_000 // passage_quality.PASSAGE_BYTES)), (1, 1)]


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = passage_quality.fit_passages([rng.random((3, passage_quality.FEATURES))], np.array([1.0]), epochs=1)
    model.weights = {k: np.asarray(v, np.float64) for k, v in model.weights.items()}
    x, begins, labels = rng.random((7, passage_quality.FEATURES)), np.array([0, 2, 7]), np.array([1.0, 0.0])

    def loss():
        p = model.forward(x, begins)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(x, begins, labels).items():
        place = tuple(n // 2 for n in np.shape(gradient))
        steps = []
        for step in (1e-5, -2e-5):
            model.weights[name][place] += step
            steps.append(loss())
        model.weights[name][place] += 1e-5
        assert np.isclose((steps[0] - steps[1]) / 2e-5, np.asarray(gradient)[place], rtol=1e-3, atol=1e-8), name


def test_quality_scores_for_odd_rows(spark, odd_docs):
    docs = spark.read.parquet(f"{odd_docs}/documents.parquet")
    labels = spark.createDataFrame([(5, 1), (8, 0), (None, 1), (9, None)], "doc_id long, quality int")
    scores = passage_quality.score(docs, passage_quality.fit(docs, labels)).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scores)


def text_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_measures(spark, folder):
    expected = Counter()
    for key, text in documents(folder):
        m = text_measures(text)
        expected[key, *m, m[0] < 20 or 100 * m[4] > 30 * m[0]] += 1
    rows = jobs.judge_documents(spark, folder).collect()
    assert Counter(tuple(r)[:-1] for r in rows) == expected
    assert not any(r.kept and r.base_failed for r in rows)


def test_quality_limits_follow_the_group(spark, monkeypatch):
    """Texts with a fifth of symbols are normal in one source and not in another."""
    monkeypatch.setattr(quality_rules, "LEAST_TEXTS", 5)
    plain, code = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i}" + "#" * (i % 5 == 0) for i in range(40))
    rows = [(i, code if i % 10 == 0 or i >= 40 else plain, None, "prose" if i < 40 else "code") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    measured = docs.withColumn("m", quality_rules.measures("text"))
    kept = {r.doc_id for r in quality_rules.judge(measured, quality_rules.limits(measured)).where("kept").collect()}
    assert kept == {i for i, text, _, source in rows if source == "code" or text == plain}


def test_quality_limits_equal_exact_quantiles(spark):
    """Two sources of one language, with the settings in use: half a mark a
    word is usual in one and not in the other, and so are longer words. Limits
    are compared with quantiles of all values, each weighted as a text counts."""
    rng = np.random.default_rng(3)
    n = {"prose": 3000, "code": 1500}
    drawn = {s: np.stack((rng.poisson(m, k), rng.normal(c, 15, k).astype(int), rng.integers(80, d, k)), 1) for (s, k), m, c, d in zip(n.items(), (15, 50), (500, 560), (95, 100))}
    fields = "n_words: long, word_chars: long, n_marks: long, n_distinct: long, n_repeat_words: long"
    rows = [(s, (100, int(c), int(m), int(d), 0)) for s, values in drawn.items() for m, c, d in values]
    measured = spark.createDataFrame([("en", *r) for r in rows], f"lang string, source string, m struct<{fields}>")
    limits = quality_rules.limits(measured)
    found = {r.source: r.limits for r in limits.collect()}

    def shares(values):
        counts = values[:, :2].astype(float)
        return np.column_stack((np.maximum(counts - 2 * np.sqrt(counts), 0) / 100, np.log(100) / np.log(values[:, 2]) - 1))

    x, every = {s: shares(v) for s, v in drawn.items()}, sum(n.values())
    for i, name in enumerate(("marks", "word_length", "sameness")):
        whole = np.concatenate([v[:, i] for v in x.values()])
        exact = {}
        for s in n:
            values = np.concatenate((x[s][:, i], whole))
            weights = np.concatenate((np.ones(n[s]), np.full(every, quality_rules.LEAST_TEXTS / every)))
            order = np.argsort(values)
            upto = np.cumsum(weights[order])
            low, mid = (values[order][np.searchsorted(upto, q * upto[-1])] for q in (0.25, 0.5))
            exact[s] = mid, mid - low
        usual = np.median([width for _, width in exact.values()])
        for s, (mid, width) in exact.items():
            limit = mid + quality_rules.WIDTH * max(width, usual, quality_rules.LEAST_WIDTH[name])
            # Each of the two quantiles in the width is off by half a bucket at most.
            assert abs(found[s][name] - limit) <= mid * 0.0051 * (1 + 2 * quality_rules.WIDTH) + 1e-3, (name, s)
    assert found["code"]["marks"] > 1.2 * found["prose"]["marks"]
    between = int(50 * (found["code"]["marks"] + found["prose"]["marks"])) + 20
    new = spark.createDataFrame([("en", s, (100, 500, between, 90, 0)) for s in n], measured.schema)
    assert {r.source: r.kept for r in quality_rules.judge(new, limits).collect()} == {"prose": False, "code": True}


def test_quality_limits_survive_a_source_full_of_copies(spark):
    """Half of a source is one text; its other texts are judged like those elsewhere."""
    rng = np.random.default_rng(8)
    fields = "n_words: long, word_chars: long, n_marks: long, n_distinct: long, n_repeat_words: long"
    rows = [(s, (100, int(c), 15, 90, 0)) for s in ("web", "news", "books", "wiki") for c in rng.normal(500, 15, 1000)]
    rows += [("web", (100, 470, 12, 95, 0))] * 1500
    measured = spark.createDataFrame([("en", *r) for r in rows], f"lang string, source string, m struct<{fields}>")
    assert quality_rules.judge(measured, quality_rules.limits(measured)).where("not kept").isEmpty()


def test_good_documents_pass_the_adaptive_limits(spark):
    """On labelled documents that have enough words and do not repeat themselves."""
    folder = data_dir("sf0.1")
    labels = dict(duckdb.sql(f"select doc_id, quality from '{folder}/labels.parquet'").fetchall())
    judged = [(labels[r.doc_id], r.kept) for r in jobs.judge_documents(spark, folder).where("not base_failed").collect() if r.doc_id in labels]
    found = Counter(judged)
    assert found[1, False] <= 2 and found[0, True] <= 2 and found[1, True] > 3000 and found[0, False] > 250


def test_small_groups_count_by_their_size(spark):
    """Sources with longer words than their language: the more texts, the more theirs count."""
    lengths = [("plain", 400 + i % 200) for i in range(5000)]
    lengths += [(str(n), 700 + 200 * i // n) for n in (50, 100, 150) for i in range(n)]
    fields = "n_words: long, word_chars: long, n_marks: long, n_distinct: long"
    rows = [("en", source, (100, chars, 0, 100)) for source, chars in lengths]
    measured = spark.createDataFrame(rows, f"lang string, source string, m struct<{fields}>")
    found = {r.source: r.limits["word_length"] for r in quality_rules.limits(measured).collect()}
    assert found["plain"] < found["50"] < found["100"] < found["150"]


def test_texts_that_stutter_are_rejected(spark):
    """Every word five times in a row has no repeated window of 8 words."""
    plain = " ".join(f"word{i}" for i in range(40))
    rows = [(i, plain, "en", "web") for i in range(30)]
    rows += [(30, " ".join(f"word{i // 5}" for i in range(40)), "en", "web"), (31, plain + " word39 very very good", "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = {r.doc_id: (r.m.n_words - r.m.n_distinct, r.m.n_repeat_words, r.kept) for r in quality_rules.judge_texts(docs).collect()}
    assert judged[30] == (32, 0, False) and judged[31] == (2, 0, True) and judged[0] == (0, 0, True)


def test_row_numbers_hold_when_files_are_split_anew(spark, tmp_path):
    """As when executors join or are lost between two reads of a table."""
    path = str(tmp_path / "documents")
    spark.range(20_000).repartition(3).write.option("parquet.block.size", 4096).parquet(path)
    docs, size = spark.read.parquet(path), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "20k")
        odd, parts = rows.numbered(docs).where("id % 2 = 1").localCheckpoint(), docs.rdd.getNumPartitions()
        spark.conf.set(size, "128m")
        docs = spark.read.parquet(path)
        assert docs.rdd.getNumPartitions() < parts
        assert sorted(r.id for r in rows.without(docs, odd).collect()) == list(range(0, 20_000, 2))
    finally:
        spark.conf.set(size, before)


def test_a_column_named_like_row_numbers_stays(spark, tmp_path):
    spark.range(9).withColumn(rows.ROW, F.col("id") * 2).write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    left = rows.without(docs, rows.numbered(docs).where("id < 7"))
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == [(7, 14), (8, 16)]


def test_rows_without_lasting_numbers_are_not_dropped_by_number(spark):
    docs = spark.range(10).unionAll(spark.range(10))
    assert rows.numbered(docs).select(rows.ROW).distinct().count() == 20
    with pytest.raises(ValueError, match="Parquet"):
        rows.without(docs, rows.numbered(docs))


def lowered(text):
    return text.encode().lower()


def test_exact_duplicates(spark, folder):
    groups = defaultdict(list)
    for key, text in documents(folder):
        groups[lowered(text)].append(key)
    expected = Counter(
        (key, max((k for k in keys if k is not None), default=None), len(keys), hashlib.sha256(text).hexdigest())
        for text, keys in groups.items()
        for key in keys
    )
    rows = jobs.exact_duplicates(spark, folder).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    kept = [r for r in rows if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(hashlib.sha256(t).hexdigest() for t in groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_texts_with_equal_fingerprints_stay_apart(spark, odd_docs):
    """Tiny moduli make most fingerprints collide; the comparison notices."""
    docs = spark.read.parquet(f"{odd_docs}/documents.parquet")
    fields = ((3, 2), (5, 2), *exact_dedup.FIELDS)
    weak = exact_dedup.find_duplicates(docs, fields=fields, take=1).select("doc_id", "keep_id", "group_size", "kept").collect()
    strong = exact_dedup.find_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert Counter(weak) == Counter(strong)


def test_only_texts_with_a_shared_fingerprint_are_compared(spark):
    texts = [f"Text {i}".encode() * (i + 1) for i in range(500)]
    groups = [([exact_dedup.fingerprint(t.lower(), exact_dedup.FIELDS[:2])], 1 + (i % 50 == 0)) for i, t in enumerate(texts)]
    groups = spark.createDataFrame([(h[0], n) for h, n in groups], "hashes array<long>, group_size long")
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
    chunks = list(exact_dedup._chunks([batch], exact_dedup.FIELDS[:2], exact_dedup.shared_map(groups)))
    assert [c for b in chunks for c in b.column("chunk").to_pylist()] == [t.lower() for t in texts[::50]]


def test_fingerprints_combine_from_chunks():
    text = random.Random(5).randbytes(3 * exact_dedup.CHUNK_BYTES + 17)
    for prime, base in exact_dedup.FIELDS:
        whole = 0
        for byte in text:
            whole = (whole * base + byte) % prime
        assert exact_dedup.fingerprint(text, ((prime, base),)) == [whole]


def test_chat_examples_read_back(spark):
    turns = [
        (1, 0, "system", "be </s> kind", 1),
        (1, 1, "user", "[INST] a \\ [\\INST] <\\\\/s>", 1),
        (1, 2, "assistant", "<s>ok</s>\n", 1),
        (1, 3, "user", "more", 1),
        (1, 4, "assistant", "[/INST]", 1),
        (1, 5, "user", None, 1),
        (2, 0, None, "only\nthis", 1),
        (2, 0, "od\\n\nd", "", 1),
        (None, 3, "assistant", "x" * 100_000, None),
        (3, None, "assistant", "alone", None),
    ]  # made up for the test
    examples = chat_format.expand_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, example long"))
    rows = examples.collect()
    assert sorted((r.conv_id or 0, r.reply) for r in rows) == [(0, 0), (1, 2), (1, 4), (1, 5), (2, 1), (3, 0)]
    for r in rows:  # only the template has control strings
        marks = re.findall(r"</?s>|\[/?INST\]", r.example)
        assert len(marks) == 2 * (r.reply + 1)
    talks = defaultdict(list)
    for conv, turn, role, text, _ in sorted(turns, key=lambda t: (t[0] or 0, t[1] or 0, t[2] or "", t[3] or "")):
        talks[conv].append((role or "", text or ""))
    for r in chat_format.read_back(examples).collect():
        assert [tuple(t) for t in r.turns] == talks[r.conv_id]
        assert r.loss == "".join(text for role, text in talks[r.conv_id] if role == "assistant")
        assert r.formatted_chars == sum(len(e.example) for e in rows if e.conv_id == r.conv_id)


def brute_simhash(text, size):
    words = [w.lower() for w in lowered(text).split()]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(max(1, len(words) - size + 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints, bits):
    """The smallest member of each fingerprint's group, by comparing all pairs."""
    prints = sorted(set(prints))
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= bits:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {p: top(p) for p in prints}


def test_near_duplicates(spark, folder):
    docs = [(key, brute_simhash(text, 3)) for key, text in documents(folder)]
    group = groups_of([p for _, p in docs], 3)
    smallest = {}
    for key, p in docs:
        if key is not None:
            smallest[group[p]] = min(key, smallest.get(group[p], key))
    expected = Counter((key, f"{p:016x}", smallest.get(group[p])) for key, p in docs)
    assert Counter(map(tuple, jobs.near_duplicates(spark, folder).collect())) == expected


def test_trees_find_all_links(spark, monkeypatch):
    """Deep trees and split leaves, on chains of fingerprints three bits apart."""
    monkeypatch.setattr(simhash, "LEAF_ROWS", 8)
    monkeypatch.setattr(simhash, "GROUP_ROWS", 5)
    rng, prints = random.Random(6), set()
    for _ in range(150):
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            prints.add(p)
            for bit in rng.sample(range(64), 3):
                p ^= 1 << bit
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), len(prints)).collect()
    mask = (1 << 64) - 1
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        x, y = sorted((top(a & mask), top(b & mask)))
        root[y] = x
    assert {p: top(p) for p in prints} == groups_of(prints, 3)


def test_packing(spark, folder):
    encoding = byte_bpe.load_encoding(jobs.ranks_file())
    texts = defaultdict(Counter)
    for key, text in documents(folder):
        texts[key][np.array([*encoding.encode_ordinary(text), 1], "<u4").tobytes()] += 1
    rows = packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), jobs.ranks_file()).collect()
    sequences, pieces = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id][r.start].append(bytes(r.ids))
    sizes = []
    for placed in sequences.values():
        size = 0
        for offset, length in sorted(placed):
            assert offset == size
            size += length
        sizes.append(size)
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes)
    assert sum(sizes) == sum(len(ids) // 4 * n for c in texts.values() for ids, n in c.items())
    for key, wanted in texts.items():
        if wanted.total() == 1:
            assert b"".join(part for _, parts in sorted(pieces[key].items()) for part in parts) == next(iter(wanted))


@pytest.mark.parametrize("texts", [[""] * 2048, ["a" * 5000, *[""] * 4096]])
def test_packing_when_nothing_is_left_over(spark, texts):
    """The pieces of a task may fill their windows exactly."""
    encoding = byte_bpe.load_encoding(jobs.ranks_file())
    sizes = [len(encoding.encode_ordinary(t)) + 1 for t in texts]
    texts = texts + [""] * (-sum(sizes) % 2048)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    filled = Counter()
    for r in packing.pack(docs, jobs.ranks_file()).collect():
        filled[r.sequence_id] += r.length
    assert set(filled.values()) == {2048} and filled.total() == sum(sizes) + len(texts) - len(sizes)


def test_closest_fill_is_the_best():
    rng = random.Random(7)
    for _ in range(300):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(0, 5))}
        room = rng.randint(0, 60)
        taken = packing.closest_fill(counts, room)
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        assert all(c <= counts[n] for n, c in taken.items())
        assert sum(n * c for n, c in taken.items()) == max(s for s in sums if s <= room)


ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_secrets(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(jobs.BASE_KINDS[kind], start, end) for start, kind, end in sorted(found)]


def test_secrets_in_random_texts():
    scanner, rng = secret_scan.Scanner(), random.Random(8)
    parts = ["password", "Secret", "token", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "deadbeef", "0123", "AKIA", "ABCDEFGH", "é", "\n", "-", "pas", "\U0001f600", "."]
    for _ in range(1500):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(rng.randint(0, 6))]
        for text, spans in zip(texts, scanner.spans([t.encode() for t in texts])):
            assert [s for s in spans if s[0] in jobs.BASE_KINDS] == base_secrets(text)


def test_secrets_in_documents(spark, folder):
    expected = Counter()
    for key, text in documents(folder):
        spans = base_secrets(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        counts = Counter(k for k, *_ in spans)
        expected[key, *(counts[k] for k in jobs.BASE_KINDS), hashlib.sha256(listed.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in jobs.scan_documents(spark, folder).collect()) == expected


def test_redacting(spark):
    # Credentials made up for the test.
    rows = [("a password=hunter22 b",), ("token: deadbeefdeadbeefdeadbeef!",), ("gh" + "p_" + "a1" * 18,), (None,)]
    found = spark.createDataFrame(rows, "text string").select(secret_scan.redacted("text").alias("t")).collect()
    assert [r.t for r in found] == ["a [redacted assign] b", "[redacted assign]!", "[redacted host]", ""]


@pytest.mark.parametrize(
    "job", [jobs.encode_documents, jobs.judge_documents, jobs.exact_duplicates, jobs.near_duplicates, jobs.pack_documents, jobs.scan_documents]
)
def test_an_empty_table_gives_an_empty_result(spark, no_docs, job):
    assert job(spark, no_docs).count() == 0


def test_pipeline(spark, tmp_path):
    import corpus_pipeline

    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number < 4:
            assert docs.columns == columns
            seen.append({r.doc_id: r.text for r in docs.collect()})
    good, single, distinct, clean = seen
    assert len(single) == len({lowered(t) for t in good.values()})
    assert single.keys() >= distinct.keys() == clean.keys()
    assert not any(base_secrets(t) for t in clean.values())
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == clean.keys()
    assert Counter(good[k] == t for k, t in single.items()) == {True: len(single)}


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_pipeline_takes_odd_and_empty_tables(spark, tmp_path, request, name):
    import corpus_pipeline

    folder = request.getfixturevalue(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        kept.append(spark.read.parquet(str(tmp_path / str(number))).select("doc_id").distinct().count())
    # Distinct ids, NULL too: all texts are too short or repeat themselves, eight differ, two of them have no words.
    assert kept == ([0, 8, 7, 10, 10] if name == "odd_docs" else [0] * 5)


def test_other_operators_take_empty_tables(spark, no_docs, tmp_path):
    docs = spark.read.parquet(f"{no_docs}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages"))
    assert page_text.extract_text(spark.read.parquet(str(tmp_path / "pages"))).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert passage_quality.score(docs, passage_quality.fit(docs, labels)).isEmpty()
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.read_back(chat_format.expand_replies(turns)).isEmpty()
    (tmp_path / "tokens").mkdir()
    assert token_counts.count_tokens(spark, str(tmp_path / "tokens"), separator=9).isEmpty()
