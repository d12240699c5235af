import datetime

import pytest
from pyspark.sql import functions as F

from quarry.functions import crypto
from quarry.plans import accounts as ac
from quarry.sources import vault
from tests.oracle import assert_matches_sql, duck

CASES = [
    (ac.parse_account_uris, ac.PARSE_ACCOUNT_URIS_SQL),
    (ac.vault_read_accounts, ac.VAULT_READ_ACCOUNTS_SQL),
    (ac.duplicate_account_keys, ac.DUPLICATE_ACCOUNT_KEYS_SQL),
    (ac.totp_codes, ac.TOTP_CODES_SQL),
    (ac.code_requests_per_hour, ac.CODE_REQUESTS_PER_HOUR_SQL),
    (ac.vault_rotation_audit, ac.VAULT_ROTATION_AUDIT_SQL),
    (ac.code_request_bursts, ac.CODE_REQUEST_BURSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_uri_fixture(spark):
    uris = [
        ("otpauth://totp/Acme:ada?secret=AAAA&issuer=Other", "Other", "Acme:ada", None),
        ("otpauth://totp/Acme%20Co:a+b?secret=AAAA", "Acme Co", "Acme Co:a+b", None),
        ("otpauth://hotp/ada?secret=AAAA&digits=8", "Unknown", "ada", None),
        ("otpauth://totp/ada?issuer=Acme", None, None, "missing_secret"),
        ("https://totp/ada?secret=AAAA", None, None, "invalid_uri"),
        ("otpauth://totp/a%zzb?secret=AAAA", None, None, "invalid_uri"),
    ]
    df = spark.createDataFrame([(i, 1, u) for i, (u, *_) in enumerate(uris)], "uri_id long, owner_id long, uri string")
    got = {r.uri_id: (r.issuer, r.account_name, r.reason) for r in ac.parsed_uris(df).collect()}
    assert got == {i: (iss, name, reason) for i, (_, iss, name, reason) in enumerate(uris)}


def test_totp_rfc_vectors(spark):
    df = spark.createDataFrame([(59,), (1111111109,), (1234567890,), (2000000000,)], "e long").withColumn("ts", F.timestamp_seconds("e"))
    pads = crypto.hmac_pads(crypto.base32_decode(F.lit("GEZDGNBVGY3TQOJQGEZDGNBVGY3TQOJQ")))
    got = [(r.code, r.left) for r in df.select(crypto.totp(pads, F.col("ts")).alias("code"), crypto.seconds_left(F.col("ts")).alias("left")).collect()]
    assert got == [("287082", 1), ("081804", 1), ("005924", 30), ("279037", 10)]


def test_aes_known_answer_and_failures(spark):
    zero = "00" * 32
    # 12 zero bytes of nonce, then ciphertext and tag of 16 zero bytes under an all-zero key.
    value = "00" * 12 + "CEA7403D4D606B6E074EC5D3BAF39D18" + "D0D1C8A799996BF0265B98B5D48AB919"
    row = spark.range(1).select(
        crypto.decrypt(F.unhex(F.lit(value)), F.unhex(F.lit(zero))).alias("ok"),
        crypto.decrypt(F.unhex(F.lit(value)), F.unhex(F.lit("11" * 32))).alias("wrong_key"),
        crypto.decrypt(F.unhex(F.lit("00")), F.unhex(F.lit(zero))).alias("short"),
    ).first()
    assert bytes(row.ok) == bytes(16) and row.wrong_key is None and row.short is None


def test_encrypt_laws(spark, sf):
    enc = ac.encrypt_column(spark, sf)
    plain = ac.parsed_uris(ac._uris(spark, sf)).where(F.col("reason").isNull()).select("uri_id", "secret")
    j = enc.join(plain, "uri_id").select(
        "secret",
        F.length("encrypted_secret").alias("n"),
        crypto.decrypt(F.col("encrypted_secret"), crypto.owner_key(F.col("owner_id"))).cast("string").alias("back"),
    ).collect()
    assert j and all(r.back == r.secret and r.n == len(r.secret.encode()) + 28 for r in j)
    first = [bytes(r.encrypted_secret) for r in enc.orderBy("uri_id").limit(3).collect()]
    second = [bytes(r.encrypted_secret) for r in ac.encrypt_column(spark, sf).orderBy("uri_id").limit(3).collect()]
    assert first != second


def test_enrollment_then_vault_round_trip(spark, sf):
    stored = ac.account_enrollment_run(spark, sf)
    plain = ac.parsed_uris(ac._uris(spark, sf)).where(F.col("reason").isNull())
    assert stored.count() == plain.count()
    back = stored.select(crypto.decrypt(F.col("encrypted_secret"), crypto.owner_key(F.col("owner_id"))).isNotNull().alias("ok"))
    assert back.where(~F.col("ok")).count() == 0
    pos = stored.groupBy("owner_id").agg(F.max("position").alias("m"), F.count(F.lit(1)).alias("n")).where(F.col("m") != F.col("n") - 1)
    assert pos.count() == 0


def test_decrypt_and_integrity(spark, sf):
    dec = ac.decrypt_column(spark, sf)
    rows = dec.collect()
    assert rows and sum(r.ok for r in rows) >= 0.9 * len(rows)
    assert all((r.secret is not None) == r.ok for r in rows)
    rep = ac.vault_integrity_report(spark, sf).collect()
    assert all(r.accounts == r.decrypted + r.failed for r in rep)


def test_write_nested_json_round_trip(spark, sf):
    docs = ac.write_nested_json(spark, sf)
    back = docs.select("owner_id", "n_accounts", vault.parse_vault(F.col("doc")).alias("d"))
    assert back.where(F.col("d").isNull() | (F.size("d.accounts") != F.col("n_accounts"))).count() == 0
    rows, _ = vault.vault_accounts(vault.latest_vaults(ac._vault_files(spark, sf)).select("file_id", "owner_id", "body"))
    again, _ = vault.vault_accounts(docs.select(F.col("owner_id").alias("file_id"), "owner_id", F.col("doc").alias("body")))
    cols = ["owner_id", "position", "issuer", "account_name", "encrypted_secret", "salt"]
    assert sorted(map(tuple, rows.select(cols).collect())) == sorted(map(tuple, again.select(cols).collect()))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approx_within_bounds(spark, name):
    from tests.conftest import data_dir

    d = data_dir(name)
    con = duck(d)
    exact = dict(con.execute("SELECT CAST(ts AS DATE), count(DISTINCT (owner_id, account_key)) FROM code_requests GROUP BY 1").fetchall())
    got = {r.day: r.accounts for r in ac.approx_active_accounts_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert (got[day] == n) if n <= 100 else abs(got[day] - n) <= 0.05 * n
    total = con.execute("SELECT count(*) FROM code_requests").fetchone()[0]
    true = dict(con.execute("SELECT account_key, count(*) FROM code_requests GROUP BY 1").fetchall())
    top = {r.account_key: r.requests for r in ac.approx_top_accounts(spark, d).collect()}
    assert len(top) == min(20, len(true))
    assert all(abs(top[k] - true[k]) <= 0.01 * total for k in top)
    assert all(k in top for k, n in true.items() if n > 0.02 * total)


def test_strict_decrypt_fails_the_job(spark):
    # A made-up value too short to hold a nonce and a tag.
    df = spark.createDataFrame([(1, bytes(5))], "owner_id long, v binary")
    assert df.select(crypto.decrypt(F.col("v"), crypto.owner_key(F.col("owner_id")))).first()[0] is None
    with pytest.raises(Exception):
        df.select(crypto.decrypt(F.col("v"), crypto.owner_key(F.col("owner_id")), strict=True)).collect()


def test_vault_files_round_trip(spark, sf):
    import glob
    import os

    docs = ac.write_nested_json(spark, sf)
    root = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    written = sorted(glob.glob(os.path.join(root, "quarry", "write_nested_json", "*", "vaults")), key=os.path.getmtime)[-1]
    # A made-up torn document beside the real ones.
    bad_dir = os.path.join(written, "owner_id=-1")
    os.makedirs(bad_dir, exist_ok=True)
    with open(os.path.join(bad_dir, "part-torn.txt"), "w") as fh:
        fh.write('{"salt": "AAAA", "accounts": [{"issuer": "x"')
    back = vault.read_vault_files(spark, written)
    assert back.where(F.col("doc").isNull()).count() == 1
    n = back.where(F.col("doc").isNotNull()).select(F.size("doc.accounts").alias("n")).groupBy().sum("n").first()[0]
    assert n == docs.groupBy().sum("n_accounts").first()[0]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_integrity_counts_agree_with_decryption(spark, name):
    from tests.conftest import data_dir

    d = data_dir(name)
    report = {r.owner_id: r for r in ac.vault_integrity_report(spark, d).collect()}
    latest = vault.latest_vaults(ac._vault_files(spark, d)).select("file_id", "owner_id")
    dec = ac.decrypt_column(spark, d).join(latest, ["file_id", "owner_id"])
    ok = {}
    for r in dec.collect():
        n = ok.setdefault(r.owner_id, [0, 0])
        n[0] += 1
        n[1] += r.ok
    for owner, r in report.items():
        total, good = ok.get(owner, [0, 0])
        assert (r.accounts, r.decrypted) == (total, good) or not r.parsed
        assert r.accounts == r.decrypted + r.failed


def _python_totp(secret: str, epoch: int):
    import base64
    import hashlib
    import hmac
    import struct

    s = secret.strip().upper()
    s += "=" * (-len(s) % 8)
    try:
        key = base64.b32decode(s)
    except Exception:
        return None
    h = hmac.new(key, struct.pack(">Q", epoch // 30), hashlib.sha1).digest()
    o = h[-1] & 0x0F
    return f"{(struct.unpack('>I', h[o:o + 4])[0] & 0x7FFFFFFF) % 1000000:06d}"


def test_totp_codes_equal_python_hmac(spark, sf):
    import datetime as dt

    parsed = ac.parsed_uris(ac._uris(spark, sf)).where(F.col("reason").isNull()).collect()
    latest = {}
    for r in parsed:
        k = (r.owner_id, r.account_key)
        if k not in latest or (r.added_at, r.uri_id) > latest[k][0]:
            latest[k] = ((r.added_at, r.uri_id), r.secret)
    reqs = {r.request_id: r for r in ac._requests(spark, sf).collect()}
    got = ac.totp_codes(spark, sf).collect()
    assert len(got) == len(reqs)
    checked = 0
    for r in got:
        q = reqs[r.request_id]
        epoch = int(q.ts.replace(tzinfo=dt.timezone.utc).timestamp())
        acct = latest.get((q.owner_id, q.account_key))
        want = _python_totp(acct[1], epoch) if acct else None
        assert r.code == want and r.seconds_left == 30 - epoch % 30
        checked += want is not None
    assert checked > 0


@pytest.mark.parametrize("name", ["sf", "odd"])
def test_vaults_move_whole_or_not_at_all(spark, name, request):
    folder = request.getfixturevalue(name)
    report = {r.owner_id: r for r in ac.vault_integrity_report(spark, folder).collect()}
    rows, _ = vault.vault_accounts(vault.latest_vaults(ac._vault_files(spark, folder)).select("file_id", "owner_id", "body"))
    old_key, new_key = crypto.owner_key(F.col("owner_id")), crypto.owner_key(F.col("owner_id"), "vault-rekey")
    secret = F.col("encrypted_secret")
    columns = ["owner_id", "position", "issuer", "account_name", F.length(secret).alias("bytes")]
    before = rows.select(*columns, crypto.decrypt(secret, old_key).alias("secret")).collect()
    moved = ac.vault_rekey_run(spark, folder)
    after = moved.select(*columns, crypto.decrypt(secret, new_key).alias("secret")).collect()
    assert sorted(map(repr, after)) == sorted(repr(r) for r in before if not report[r.owner_id].failed)
    assert any(r.failed for r in report.values()) and after
    assert moved.where(crypto.decrypt(secret, old_key).isNotNull()).count() == 0


def test_which_vaults_do_not_move(spark, tmp_path):
    # Made-up vaults: one whole, one with a bad secret, one torn.
    def sealed(owner):
        return F.base64(crypto.encrypt(F.lit("made up"), crypto.owner_key(F.lit(owner))))

    good = {o: spark.range(1).select(sealed(o)).first()[0] for o in (1, 2)}
    account = '{{"issuer": "i", "account_name": "n", "encrypted_secret": "{}"}}'.format
    bodies = {1: [good[1], good[1]], 2: [good[2], good[1]], 3: None, 4: []}
    rows = [(o, o, '{"salt": "YQ==", "accounts": [' + ", ".join(map(account, s)) + "]}" if s is not None else '{"salt"') for o, s in bodies.items()]
    files = spark.createDataFrame(rows, "file_id long, owner_id long, body string").withColumn("written_at", F.lit("2026-01-01").cast("timestamp"))
    files.write.parquet(f"{tmp_path}/vault_files.parquet")
    assert sorted((r.owner_id, r.position) for r in ac.vault_rekey_run(spark, str(tmp_path)).collect()) == [(1, 0), (1, 1)]


def test_bursts_over_hours(spark, tmp_path):
    at = lambda second: datetime.datetime(2026, 1, 1, 10, 59, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=second)
    # Made up for the test: a burst over the full hour with a copied request, and one apart from it.
    rows = [(1, at(35), 1, "a", "x"), (2, at(50), 1, "a", "y"), (2, at(50), 1, "a", "y"), (3, at(70), 1, "a", "x"), (4, at(101), 1, "a", "x"), (5, at(70), 2, "a", "z")]
    spark.createDataFrame(rows, "request_id long, ts timestamp, owner_id long, account_key string, device string").write.parquet(f"{tmp_path}/code_requests.parquet")
    found = ac.code_request_bursts(spark, str(tmp_path))
    assert sorted((r.owner_id, r.requests, r.devices, r.codes) for r in found.collect()) == [(1, 1, 1, 1), (1, 3, 2, 2), (2, 1, 1, 1)]
    # Requests are dealt out once, and then the bursts of each hour.
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange") == 2
