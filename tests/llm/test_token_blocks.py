"""Token files: the codec, what is read back, and reading from any place."""

import glob
import os
import zlib

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import jobs, token_blocks
from quarry.llm.token_blocks import BLOCK, TokenFile, pack_block, read_tokens, unpack_block, write_tokens
from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(documents):
    """Documents as (key, text) by key: key, start, number and checksum of ids."""
    tokenizer, start, out = Tokenizer.from_file(TOKENIZER), 0, []
    tokenizer.encode_special_tokens = True
    for key, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


@given(st.lists(st.one_of(st.integers(0, 60_000), st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=300), st.sampled_from([0, 50, 95, 100]))
@settings(max_examples=300, deadline=None)
def test_blocks_round_trip(numbers, percentile):
    numbers = np.array(numbers, np.int64)
    assert (unpack_block(pack_block(numbers, percentile) + b"more") == numbers).all()


def test_rare_large_numbers_do_not_widen_a_block():
    numbers = np.arange(BLOCK) % 16
    numbers[::100] = 1 << 40
    assert len(pack_block(numbers)) < BLOCK  # 4 bits each, and 41 exceptions


def test_stored_documents(spark):
    for folder in (data_dir("sf0.001"), data_dir("odd")):
        rows = duckdb.sql(f"select doc_id, text from '{os.path.join(folder, 'documents.parquet')}' order by doc_id nulls first").fetchall()
        found = jobs.store_tokens(spark, folder).orderBy("start").collect()
        if len({k for k, _ in rows}) == len(rows):
            assert [tuple(r) for r in found] == expected(rows)
        else:  # documents with one key can be in any order
            assert sorted((r.doc_id, r.ids_crc32) for r in found) == sorted((k, c) for k, _, _, c in expected(rows))


# Made up for the test: words that the tokenizer could treat differently on their own.
ODD = ["", None, "It's Σ ΑΣ!", "é ́x", "<|endoftext|> a.b,c", "a b\x1c\x85c \x00", "ÉTÉ... 12²", "\U0001f600 한", "x" * 30_000, "so so " * 40_000]


def test_odd_texts_and_keys(spark, tmp_path):
    rows = [(None, "no key", 1, 1), *[(i - 5, t, 1, 1) for i, t in enumerate(ODD)]]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, ids long, part long"), str(tmp_path / "t"), TOKENIZER)
    found = read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in found] == expected([r[:2] for r in rows])
    whole = np.concatenate([np.frombuffer(r.ids, "<u4") for r in found])
    files = [TokenFile("file://" + f, os.path.getsize(f)) for f in glob.glob(str(tmp_path / "t" / "part-*")) if os.path.getsize(f)]
    files.sort(key=lambda f: f.place)
    before = 0
    for file in files:
        for start in (0, 1, BLOCK - 1, BLOCK, file.ids - 1, file.ids):
            part = whole[before : before + file.ids][start : start + 5000]
            assert (file.read(start, 5000) == part).all() and len(file.read(start, 5000)) == len(part)
        before += file.ids
    assert before == len(whole)


def test_one_key_with_most_rows_is_spread(spark, tmp_path):
    rows = [(7, f"text {i}") for i in range(4000)] + [(i, "other") for i in range(1000)]
    path = str(tmp_path / "t")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), path, TOKENIZER)
    found = read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted(k for k, _ in rows)
    assert found[-1].start + found[-1].n_tokens == sum(r.n_tokens for r in found)


def test_no_documents(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), TOKENIZER)
    assert read_tokens(spark, str(tmp_path / "t")).count() == 0


def test_words_are_forgotten_when_there_are_many(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_blocks, "KNOWN_WORDS", 2)
    texts = ["a b c d", "b e f", "a"]
    for text in texts:
        batch = pa.RecordBatch.from_arrays([pa.array([text.encode()], pa.binary())], ["text"])
        ids, _ = token_blocks._encode(batch, TOKENIZER, 1)
        assert ids.tolist() == [*Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids, 1]
