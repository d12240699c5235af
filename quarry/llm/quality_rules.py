"""Quality rules whose limits follow the corpus, with DataFrame functions only.

What is normal differs between languages and sources: German words are longer,
a code forum has more marks. So there are no fixed limits on the measures of a
text. Their distribution in each language and source is kept as a quantile
sketch, and a text is rejected when a measure lies far above the usual values
of its group. How far is told by the sketch too: by how much usual texts differ.

All three measures vary among good texts, so their sketches have a width:
marks (what is neither letter, digit nor white space) a word, the length of
words, and how much the words repeat each other.

A sketch counts values in buckets that grow by a constant factor. Sketches
merge by adding counts, so a group can lean on its language while it is small,
and the result does not depend on the order or the number of partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.rows import ROW, numbered
from quarry.session import storage_root

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8

# A value may lie this many times as far above the median as the lower quartile
# lies below it.
WIDTH = 9.0
# The least such distance, for corpora whose texts are all alike. Texts that
# were written one by one differ more.
LEAST_WIDTH = {"marks": 0.005, "word_length": 0.05, "sameness": 0.003}

# Sketch: the first bucket ends at SMALLEST, each next one is GROWTH times as
# wide; a quantile is off by at most half that factor.
SMALLEST, GROWTH = 0.001, 1.01
# Every sketch has at least this weight: that of a language counts for so many
# texts in each of its sources, and that of all texts in each language. The more
# texts a group has of its own, the less the others matter.
LEAST_TEXTS = 200


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Words that lie in a window of 8 words found twice or more in the text.

    Windows are compared by 64-bit hash. Those with an equal neighbour in hash
    order are repeated; each covers the words that the one before it left.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(order: Column) -> Column:
        def equal(x: Column, k: Column) -> Column:
            return F.coalesce(F.get(order, k)["h"] == x["h"], F.lit(False))

        again = F.filter(order, lambda x, k: equal(x, k - 1) | equal(x, k + 1))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["i"])),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")),
        )["n"]

    def count(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(order, covered)).otherwise(F.lit(0).cast("long"))

    return F.when(F.size(words) > WINDOW, _let(windows, count)).otherwise(F.lit(0).cast("long"))


def measures(text: str = "text") -> Column:
    """Counts of a whole text as one struct: n_words, word_chars (code points
    in words), n_symbols, n_marks (neither letter, digit nor white space),
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    and n_distinct (different words). NULL counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    symbols = F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", ""))
    marks = F.length(F.regexp_replace(whole, r"[\p{L}\p{N}\x20\x09-\x0D]+", ""))
    spaces = F.length(F.regexp_replace(whole, r"[^\x20\x09-\x0D]+", ""))
    return _let(
        F.struct(words.alias("words"), lines.alias("lines")),
        lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            (F.length(whole) - spaces).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            marks.cast("long").alias("n_marks"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            _let(x["words"], _repeated).alias("n_repeat_words"),
            F.size(F.array_distinct(x["words"])).cast("long").alias("n_distinct"),
        ),
    )


def _shares(m: str) -> dict[str, Column]:
    """What is compared with the limits. Short texts vary more by chance, so two
    standard deviations of a count are taken off it before it is shared out.
    Sameness is 0 where no word comes twice and hardly depends on the length."""
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1))

    def surely(count: str) -> Column:
        return F.greatest(F.col(f"{m}.{count}") - 2 * F.sqrt(f"{m}.{count}"), F.lit(0.0)) / words

    def log(count: str) -> Column:
        return F.log(F.greatest(F.col(f"{m}.{count}"), F.lit(2)))

    return {"marks": surely("n_marks"), "word_length": surely("word_chars"), "sameness": log("n_words") / log("n_distinct") - 1}


def limits(measured: DataFrame, m: str = "m", lang: str = "lang", source: str = "source") -> DataFrame:
    """The highest usual value of each measure, for every language and source
    in ``measured``: ``(lang, source, limits)``. NULL is a group of its own."""
    bucket = {
        name: F.when(v <= SMALLEST, 0).otherwise(F.ceil(F.log(v / SMALLEST) / F.log(F.lit(GROWTH)))).cast("int")
        for name, v in _shares(m).items()
    }
    sketch = (
        measured.select(
            F.col(lang).alias("lang"),
            F.col(source).alias("source"),
            F.explode(F.array(*[F.struct(F.lit(k).alias("name"), b.alias("bucket")) for k, b in bucket.items()])).alias("x"),
        )
        .groupBy("lang", "source", "x")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sketch = sketch.select("lang", "source", "x.name", "x.bucket", "n")
    in_language = sketch.groupBy("lang", "name", "bucket").agg(F.sum("n").alias("n"))
    overall = in_language.groupBy("name", "bucket").agg(F.sum("n").alias("n"))

    def listed(counts: DataFrame, *group: str) -> DataFrame:
        """One row per group and measure: its total and its sketch as a list."""
        return counts.groupBy(*group, "name").agg(
            F.sum("n").alias("total"), F.collect_list(F.struct("bucket", F.col("n").cast("double").alias("n"))).alias("counts")
        )

    def weighted(counts: Column, total: Column) -> Column:
        """A sketch that counts for LEAST_TEXTS texts."""
        return F.transform(counts, lambda x: F.struct(x["bucket"].alias("bucket"), (x["n"] * LEAST_TEXTS / total).alias("n")))

    def quantile(q: float) -> Column:
        def step(s: Column, x: Column) -> Column:
            found = F.when(s["upto"] < q * F.col("total"), x["bucket"]).otherwise(s["bucket"])
            return F.struct((s["upto"] + x["n"]).alias("upto"), found.alias("bucket"))

        bucket = F.aggregate("counts", F.struct(F.lit(0.0).alias("upto"), F.lit(0).alias("bucket")), step)["bucket"]
        return F.when(bucket > 0, SMALLEST * F.pow(F.lit(GROWTH), bucket - 0.5)).otherwise(0.0)

    # A sketch that counts for LEAST_TEXTS texts.
    weighted = F.transform("counts", lambda x: F.struct(x["bucket"].alias("bucket"), (x["n"] * LEAST_TEXTS / F.col("total")).alias("n")))

    def leaning(counts: DataFrame) -> DataFrame:
        """Add the sketch ``base`` to that of each group."""
        return counts.withColumn("counts", F.concat("counts", "base")).withColumn("total", F.col("total") + LEAST_TEXTS)

    everything = listed(overall).select("name", weighted.alias("base"))
    languages = leaning(listed(in_language, "lang").join(F.broadcast(everything), "name")).select(  # one row per measure
        F.col("lang").alias("_l"), F.col("name").alias("_n"), weighted.alias("base")
    )
    middle = (
        leaning(listed(sketch, "lang", "source").join(languages, F.col("lang").eqNullSafe(F.col("_l")) & (F.col("name") == F.col("_n"))))
        .withColumn("counts", F.array_sort("counts"))
        .select("lang", "source", "name", quantile(0.5).alias("mid"), (quantile(0.5) - quantile(0.25)).alias("width"))
    )
    # A source full of copies of one text has no width of its own: it takes the
    # usual one of the sources in its language.
    usual = F.median("width").over(Window.partitionBy("lang", "name"))
    least = F.create_map(*[F.lit(x) for pair in LEAST_WIDTH.items() for x in pair])
    return (
        middle.withColumn("limit", F.col("mid") + WIDTH * F.greatest("width", usual, least[F.col("name")]))
        .groupBy("lang", "source")
        .agg(F.map_from_entries(F.collect_list(F.struct("name", "limit"))).alias("limits"))
    )


def judge(measured: DataFrame, found: DataFrame, m: str = "m", lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` (fewer than 20 words, or over 30% of them repeated)
    and ``kept`` (not failed, and no measure above the limit of its group).

    Each group has one row of limits, so the join adds no rows; its key is the
    group, and adaptive execution splits a very large one."""
    x = found.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), F.col("limits").alias("_limits"))
    failed = (F.col(f"{m}.n_words") < 20) | (100 * F.col(f"{m}.n_repeat_words") > 30 * F.col(f"{m}.n_words"))
    usual = reduce(lambda a, b: a & b, [v <= F.col("_limits")[k] for k, v in _shares(m).items()])
    return (
        measured.join(x, F.col(lang).eqNullSafe(F.col("_l")) & F.col(source).eqNullSafe(F.col("_s")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(usual, F.lit(True)))
        .drop("_l", "_s", "_limits")
    )


def judge_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Measure every whole text, learn the limits of its group from all of
    them, and judge it: its number (see ``rows.numbered``), ``key``, ``m`` (see
    ``measures``), ``base_failed`` and ``kept``, one row per input row.

    The measures are small and are written once, so that the texts are not
    gone through again for the judgement. Extra columns are ignored."""
    storage_root(docs.sparkSession)
    columns = [F.col(c).alias(name) for c, name in ((key, "key"), (lang, "lang"), (source, "source"))]
    measured = numbered(docs).select(ROW, *columns, measures(text).alias("m")).checkpoint()
    return judge(measured, limits(measured)).select(ROW, F.col("key").alias(key), "m", "base_failed", "kept")
