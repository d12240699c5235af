"""Named corpus jobs: each applies one operator to its whole table and returns
what a reviewer of the corpus needs to check the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe,
    exact_dedup,
    packing,
    page_text,
    passage_quality,
    phrases,
    quality_rules,
    secret_scan,
    simhash,
    token_blocks,
)
from quarry.session import new_run_dir
from quarry.sources.tables import read_table


def ranks_file(folder: str | None = None) -> str:
    """The byte-level BPE ranks in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    ranks = ranks_file()
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_text.extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document. A quarter of all ids, by checksum,
    is held out from learning, to measure the scores on."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))  # a NULL id has no label
    model = passage_quality.fit(docs, labels.where(~held_out))
    return passage_quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it passes the quality rules."""
    judged = quality_rules.judge_texts(read_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"m.{c}" for c in counts], "base_failed", "kept")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of those with the same text stays."""
    found = exact_dedup.find_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near copies."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), ranks_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


BASE_KINDS = ("assign", "access", "hex")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: str, only: tuple[str, ...] | None = None) -> Column:
    some = F.filter(spans, lambda s: s["kind"].isin(*only)) if only else F.col(spans)
    return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: how many of the common kinds, and where."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))
    return found.select(
        "doc_id",
        *[_count("found", k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed("found", BASE_KINDS), 256).alias("base_sha256"),
        _listed("found").alias("spans"),
    )


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to compact files and read them back."""
    path = new_run_dir(spark, "token_blocks")
    word_tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_blocks.write_tokens(read_table(spark, data_dir, "documents"), path, word_tokenizer)
    return token_blocks.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words meet more often than chance."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))
