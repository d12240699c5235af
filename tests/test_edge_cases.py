"""Odd inputs that jobs must get right: references, vault texts, partition
values, earlier records and late requests. All rows are made up for the tests."""

import base64
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import crypto, text
from quarry.operators.ann import approx_knn_join
from quarry.plans import accounts
from quarry.sources import vault
from quarry.sources.partitioned import append_partitioned, scan_partitioned


def test_any_numeric_reference_decodes(spark):
    page = "<p>&#55296;|&#9999999;|&#00000065;|&#x0000000041;|&#XD800;|&#99999999999999999999;|&#128512;|&#000;</p>"
    got = spark.createDataFrame([(page,)], "html string").select(text.visible_text(F.col("html"))).first()[0]
    assert got == "�|�|A|A|�|�|\U0001f600|\x00"


def test_each_reference_is_decoded_once(spark):
    pages = {"&#38;#66;": "&#66;", "&#38;#66; &#66;": "&#66; B", "&#38;#x41;": "&#x41;", "&amp;lt; &lt;": "&lt; <", "&amp;amp;": "&amp;", "&no; &": "&no; &"}
    found = spark.createDataFrame([(p,) for p in pages], "html string").select("html", text.decode_entities(F.col("html")).alias("text"))
    assert {r.html: r.text for r in found.collect()} == pages


def test_only_a_whole_json_document_is_a_vault(spark):
    good = '{"salt": "YQ==", "accounts": []}'
    rows = [(good,), (f" {good}\n",), (f"{good} more",), (f"{good}{good}",), (f"{good},{good}",), (good.replace('"', "'"),), (good[:-1],), (None,)]
    account = '{"salt": "YQ==", "accounts": [{"issuer": "a", "account_name": null, "encrypted_secret": "YQ=="}]}'
    rows += [(f"{good}] junk",), (f"{good}}} junk",), (account.replace('"YQ==", "acc', '5, "acc'),), (account.replace('"a"', "7"),), (account,)]
    parsed = spark.createDataFrame(rows, "body string").select(vault.parse_vault(F.col("body")).isNotNull().alias("ok"))
    assert [r.ok for r in parsed.collect()] == [True, True] + [False] * 10 + [True]


def test_written_vaults_always_have_both_keys(spark):
    accounts_ = "array(struct('i' as issuer, 'n' as account_name, cast(null as binary) as encrypted_secret))"
    doc = vault.vault_document(F.lit(None).cast("binary"), F.expr(accounts_))
    assert spark.range(1).select(doc).first()[0] == '{"salt":null,"accounts":[{"issuer":"i","account_name":"n","encrypted_secret":null}]}'


def test_strict_decryption_fails_on_text_that_is_not_base64(spark):
    value = crypto.from_base64_strict(F.col("secret"))
    frame = spark.createDataFrame([("not base64!",)], "secret string")
    assert frame.select(crypto.decrypt(value, crypto.owner_key(F.lit(1)))).first()[0] is None
    with pytest.raises(Exception, match="not base64"):
        frame.select(crypto.decrypt(value, crypto.owner_key(F.lit(1)), strict=True)).collect()


def test_a_changed_secret_is_no_new_account(spark, tmp_path):
    def body(*secrets):
        listed = ", ".join(f'{{"issuer": "i", "account_name": "{n}", "encrypted_secret": "{s}"}}' for n, s in secrets)
        return f'{{"salt": "YQ==", "accounts": [{listed}]}}'

    good = base64.b64encode(b"secret").decode()
    day = dt.datetime(2026, 1, 1)
    files = [
        (1, 1, day, body(("a", "broken!"), ("b", good), ("c", "broken!"))),
        (2, 1, day + dt.timedelta(days=1), body(("a", good), ("c", "still broken!"), ("d", good))),
    ]
    spark.createDataFrame(files, "file_id long, owner_id long, written_at timestamp, body string").write.parquet(f"{tmp_path}/vault_files.parquet")
    row = accounts.vault_rotation_audit(spark, str(tmp_path)).first()
    assert (row.added, row.removed, row.changed) == (1, 1, 1)


def test_partitions_tell_empty_text_from_null(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, "a/b=c"), (4, "__HIVE_DEFAULT_PARTITION__"), (5, " A ")]
    append_partitioned(spark.createDataFrame(rows, "id long, species string"), str(tmp_path / "t"), ["species"])
    read = scan_partitioned(spark, str(tmp_path / "t"), "id long, species string")
    assert sorted(map(tuple, read.collect())) == rows
    for number, species in rows:
        one = scan_partitioned(spark, str(tmp_path / "t"), "id long, species string", {"species": species})
        assert [r.id for r in one.collect()] == [number]
    assert len([d for d in os.listdir(tmp_path / "t") if d.startswith("species_folder=")]) == len(rows)


def test_a_question_without_words_meets_each_chunk_once(spark):
    chunks = [(i, 0, [i + 1, 1, 0]) for i in range(6)] + [(9, 0, [0, 0, 0])]
    questions = [(1, [0, 0, 0]), (2, [1, 1, 0])]
    hits = approx_knn_join(
        spark.createDataFrame(questions, "question_id long, weights array<int>"),
        spark.createDataFrame(chunks, "page_id long, chunk_no int, weights array<int>"),
    ).collect()
    for question in (1, 2):
        found = [(r.page_id, r.chunk_no) for r in hits if r.question_id == question]
        assert len(found) == len(set(found)) == 4


def test_a_request_almost_six_hours_late_gets_its_code(spark, tmp_path):
    from quarry.streaming.codes import run_code_stream

    schema = "owner_id long, account_key string, ts timestamp"
    noon = dt.datetime(2026, 1, 1, 12, 0, 29)
    folder = str(tmp_path / "in")
    for number, ts in enumerate([noon, noon + dt.timedelta(seconds=1), noon - dt.timedelta(hours=5, minutes=59, seconds=55)]):
        spark.createDataFrame([(1, f"a{number}", ts)], schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        known = spark.createDataFrame([], "owner_id long, account_key string, pads struct<ipad:binary,opad:binary>")
        codes = run_code_stream(spark, stream, known, str(tmp_path / "out"))
    assert {r.account_key for r in codes.collect()} == {"a0", "a1", "a2"}
