"""Jobs over authenticator accounts: scanned URIs, encrypted vault
documents and code requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import crypto
from quarry.functions.uris import parse_otpauth
from quarry.operators.latest import latest_per_key
from quarry.operators.sequences import bucketed_scan, hour_bucket
from quarry.operators.sketches import approx_distinct_per_group, heavy_hitters
from quarry.session import new_run_dir
from quarry.sources import vault
from quarry.sources.tables import read_table


def _uris(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_uris")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_requests")


def _vault_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vault_files")


def parsed_uris(uris: DataFrame) -> DataFrame:
    p = parse_otpauth(F.col("uri"))
    return uris.select(
        "uri_id",
        "owner_id",
        *[c for c in ("added_at",) if c in uris.columns],
        p.getField("issuer").alias("issuer"),
        p.getField("account_name").alias("account_name"),
        p.getField("secret").alias("secret"),
        p.getField("account_key").alias("account_key"),
        p.getField("reason").alias("reason"),
    )


def parse_account_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issuer, account name, secret and account key of every scanned URI,
    with the reason for each rejected row."""
    return parsed_uris(_uris(spark, data_dir)).drop("added_at")


# Parsing in SQL: same rules as quarry.functions.uris.
_PARSE_SQL = r"""
p0 AS (
  SELECT uri_id, owner_id, added_at, uri,
         regexp_extract(uri, '^([A-Za-z][A-Za-z0-9+.\-]*):(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$', 1) AS scheme,
         regexp_extract(uri, '^([A-Za-z][A-Za-z0-9+.\-]*):(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$', 4) AS path,
         regexp_extract(uri, '^([A-Za-z][A-Za-z0-9+.\-]*):(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$', 6) AS query,
         coalesce(regexp_matches(uri, '^([A-Za-z][A-Za-z0-9+.\-]*):(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$')
                  AND NOT regexp_matches(uri, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)|[\x00-\x1f\x7f]'), false) AS parsable
  FROM account_uris),
p1 AS (
  SELECT *, regexp_replace(url_decode(path), '^/', '') AS name,
         url_decode(replace(regexp_extract(query, '(?:^|&)secret=([^&]*)', 1), '+', ' ')) AS sec,
         url_decode(replace(regexp_extract(query, '(?:^|&)issuer=([^&]*)', 1), '+', ' ')) AS iss
  FROM p0),
p2 AS (
  SELECT *, CASE WHEN NOT parsable OR lower(scheme) <> 'otpauth' THEN 'invalid_uri'
                 WHEN coalesce(sec, '') = '' THEN 'missing_secret' END AS reason,
         CASE WHEN coalesce(iss, '') <> '' THEN iss WHEN contains(name, ':') THEN split_part(name, ':', 1) ELSE 'Unknown' END AS issuer0
  FROM p1),
parsed AS (
  SELECT uri_id, owner_id, added_at,
         CASE WHEN reason IS NULL THEN issuer0 END AS issuer,
         CASE WHEN reason IS NULL THEN name END AS account_name,
         CASE WHEN reason IS NULL THEN sec END AS secret,
         CASE WHEN reason IS NULL THEN issuer0 || ':' || name END AS account_key,
         reason
  FROM p2)"""

PARSE_ACCOUNT_URIS_SQL = f"""
WITH {_PARSE_SQL}
SELECT uri_id, owner_id, issuer, account_name, secret, account_key, reason FROM parsed
"""


def encrypt_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt the secret of every accepted URI with its owner's key; other
    columns stay in clear."""
    accepted = parsed_uris(_uris(spark, data_dir)).where(F.col("reason").isNull())
    return accepted.select(
        "uri_id", "owner_id", "account_key", crypto.encrypt(F.col("secret"), crypto.owner_key(F.col("owner_id"))).alias("encrypted_secret")
    )


def vault_read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored account of every vault file (old snapshots too), and a
    report of the files that do not parse."""
    rows, bad = vault.vault_accounts(_vault_files(spark, data_dir))
    bad.write.parquet(new_run_dir(spark, "vault_read_accounts") + "/unparsable")
    return rows


_VAULT_SQL = r"""
vf AS (SELECT *, CASE WHEN json_valid(body) THEN try(from_json(body, '{"salt":"VARCHAR","accounts":[{"issuer":"VARCHAR","account_name":"VARCHAR","encrypted_secret":"VARCHAR"}]}')) END AS doc
       FROM vault_files),
ok AS (SELECT * FROM vf WHERE doc.salt IS NOT NULL AND doc.accounts IS NOT NULL),
acc AS (
  SELECT file_id, owner_id, CAST(i - 1 AS INTEGER) AS position,
         CASE WHEN regexp_full_match(doc.salt, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') THEN from_base64(doc.salt) END AS salt,
         doc.accounts[i].issuer AS issuer, doc.accounts[i].account_name AS account_name,
         CASE WHEN regexp_full_match(doc.accounts[i].encrypted_secret, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              THEN from_base64(doc.accounts[i].encrypted_secret) END AS encrypted_secret
  FROM ok, range(1, len(doc.accounts) + 1) AS r(i)),
latest AS (SELECT * FROM vault_files QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY written_at DESC, file_id DESC) = 1)"""

VAULT_READ_ACCOUNTS_SQL = f"""
WITH {_VAULT_SQL}
SELECT file_id, owner_id, position, salt, issuer, account_name, encrypted_secret FROM acc
"""


def decrypt_column(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Decrypt and authenticate every stored secret with its owner's key;
    failures give a NULL secret and ok false (or fail the job when
    ``strict``)."""
    rows, _ = vault.vault_accounts(_vault_files(spark, data_dir))
    plain = crypto.decrypt(F.col("encrypted_secret"), crypto.owner_key(F.col("owner_id")), strict)
    out = rows.select("file_id", "position", "owner_id", plain.cast("string").alias("secret"))
    return out.withColumn("ok", F.col("secret").isNotNull())


def write_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's latest vault nested back into one JSON document (salt and
    accounts in stored order, binary values as base64), one file per owner."""
    latest = vault.latest_vaults(_vault_files(spark, data_dir))
    doc = vault.parse_vault(F.col("body"))
    accounts = F.transform(
        doc.getField("accounts"),
        lambda a: F.struct(
            a.getField("issuer").alias("issuer"),
            a.getField("account_name").alias("account_name"),
            crypto.from_base64_strict(a.getField("encrypted_secret")).alias("encrypted_secret"),
        ),
    )
    docs = latest.where(doc.isNotNull()).select(
        "owner_id",
        F.size(doc.getField("accounts")).alias("n_accounts"),
        vault.vault_document(crypto.from_base64_strict(doc.getField("salt")), accounts).alias("doc"),
    )
    path = new_run_dir(spark, "write_nested_json") + "/vaults"
    vault.write_documents(docs, path)
    return docs


def duplicate_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account keys listed more than once in an owner's latest vault, with
    the number of copies and the winning (last) position."""
    latest = vault.latest_vaults(_vault_files(spark, data_dir))
    rows, _ = vault.vault_accounts(latest.select("file_id", "owner_id", "body"))
    keyed = rows.withColumn("account_key", F.concat(F.col("issuer"), F.lit(":"), F.col("account_name")))
    return (
        keyed.groupBy("owner_id", "account_key")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("position").alias("winning_position"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_ACCOUNT_KEYS_SQL = f"""
WITH {_VAULT_SQL}
SELECT a.owner_id, a.issuer || ':' || a.account_name AS account_key, count(*) AS copies, max(a.position) AS winning_position
FROM acc a JOIN latest l ON a.file_id = l.file_id
GROUP BY ALL HAVING count(*) >= 2
"""


def vault_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, its latest vault: does it parse, how many accounts it
    lists, how many decrypt and fail, and how many snapshots the owner has."""
    latest = vault.latest_vaults(_vault_files(spark, data_dir))
    doc = vault.parse_vault(F.col("body"))
    key = crypto.owner_key(F.col("owner_id"))
    accounts = F.coalesce(doc.getField("accounts"), F.array())
    decrypted = F.size(
        F.filter(accounts, lambda a: crypto.decrypt(crypto.from_base64_strict(a.getField("encrypted_secret")), key).isNotNull())
    )
    n = F.size(accounts).cast("long")
    return latest.select(
        "owner_id",
        doc.isNotNull().alias("parsed"),
        n.alias("accounts"),
        decrypted.cast("long").alias("decrypted"),
        (n - decrypted).cast("long").alias("failed"),
        "snapshots",
    )


# ---------------------------------------------------------------- codes

def _distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _requests(spark, data_dir).select("request_id", "ts", "owner_id", "account_key").dropDuplicates(["request_id"])


def _codes(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join requests to accounts ``(owner_id, account_key, pads)`` and compute
    each request's code. Spark broadcasts the accounts if their bytes allow
    it; otherwise adaptive execution splits a hot account."""
    joined = requests.join(accounts, ["owner_id", "account_key"], "left")
    return joined.select(
        "request_id",
        "owner_id",
        "account_key",
        crypto.totp(F.col("pads"), F.col("ts")).alias("code"),
        crypto.seconds_left(F.col("ts")).alias("seconds_left"),
    )


def scanned_accounts(uris: DataFrame) -> DataFrame:
    """Accepted scanned accounts, the latest scan per (owner, account key),
    with the HMAC pads of their decoded secret (NULL if not base32)."""
    ok = parsed_uris(uris).where(F.col("reason").isNull())
    latest = latest_per_key(ok, ["owner_id", "account_key"], ["added_at", "uri_id"], ["secret"])
    key = crypto.base32_decode(F.col("secret"))
    return latest.select("owner_id", "account_key", F.when(key.isNotNull(), crypto.hmac_pads(key)).alias("pads"))


def totp_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct code request with the code its scanned account had at
    that time and the seconds left."""
    return _codes(_distinct_requests(spark, data_dir), scanned_accounts(_uris(spark, data_dir)))


_TOTP_SQL = r"""
b32 AS (
  SELECT *, upper(trim(secret)) AS t FROM accounts),
b32a AS (
  SELECT *, t || repeat('=', CAST((8 - length(t) % 8) % 8 AS INTEGER)) AS padded FROM b32),
b32b AS (
  SELECT *, regexp_replace(padded, '=+$', '') AS d FROM b32a),
b32c AS (
  SELECT *, regexp_full_match(padded, '[A-Z2-7]*=*') AND length(padded) - length(d) < 7 AND length(d) % 8 IN (0, 2, 4, 5, 7) AS valid,
         array_to_string(list_transform(string_split(d, ''), lambda c: lpad(bin(strpos('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', c) - 1), 5, '0')), '') AS bits
  FROM b32b),
keys AS (
  SELECT owner_id, account_key,
         CASE WHEN valid THEN unhex(array_to_string(list_transform(range(CAST(floor(length(d) * 5 / 8) AS BIGINT)),
                lambda i: lpad(to_hex(CAST(('0b' || substr(bits, CAST(i * 8 + 1 AS BIGINT), 8)) AS INTEGER)), 2, '0')), '')) END AS k
  FROM b32c),
pads AS (
  SELECT owner_id, account_key, k,
         rpad(hex(CASE WHEN octet_length(k) > 64 THEN unhex(sha1(k)) ELSE k END), 128, '0') AS kh
  FROM keys),
pads2 AS (
  SELECT owner_id, account_key, k,
         unhex(array_to_string(list_transform(range(64), lambda i: lpad(to_hex(xor(CAST(('0x' || substr(kh, CAST(2 * i + 1 AS BIGINT), 2)) AS INTEGER), 54)), 2, '0')), '')) AS ipad,
         unhex(array_to_string(list_transform(range(64), lambda i: lpad(to_hex(xor(CAST(('0x' || substr(kh, CAST(2 * i + 1 AS BIGINT), 2)) AS INTEGER), 92)), 2, '0')), '')) AS opad
  FROM pads),
codes AS (
  SELECT r.request_id, r.owner_id, r.account_key, p.k, p.ipad, p.opad,
         unhex(lpad(to_hex(CAST(floor(epoch(r.ts) / 30) AS BIGINT)), 16, '0')) AS msg,
         CAST(30 - CAST(floor(epoch(r.ts)) AS BIGINT) % 30 AS INTEGER) AS seconds_left
  FROM reqs r LEFT JOIN pads2 p ON p.owner_id = r.owner_id AND p.account_key = r.account_key),
codes2 AS (
  SELECT *, sha1(opad || unhex(sha1(ipad || msg))) AS h FROM codes),
codes3 AS (
  SELECT *, CAST(('0x' || substr(h, 40, 1)) AS INTEGER) AS off FROM codes2)
SELECT request_id, owner_id, account_key,
       CASE WHEN k IS NOT NULL THEN lpad(CAST((CAST(('0x' || substr(h, off * 2 + 1, 8)) AS BIGINT) & 2147483647) % 1000000 AS VARCHAR), 6, '0') END AS code,
       seconds_left
FROM codes3"""

TOTP_CODES_SQL = f"""
WITH {_PARSE_SQL},
accounts AS (SELECT * FROM parsed WHERE reason IS NULL
             QUALIFY row_number() OVER (PARTITION BY owner_id, account_key ORDER BY added_at DESC, uri_id DESC) = 1),
reqs AS (SELECT request_id, any_value(ts) AS ts, any_value(owner_id) AS owner_id, any_value(account_key) AS account_key
         FROM code_requests GROUP BY request_id),
{_TOTP_SQL}
"""


def vault_accounts_with_pads(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accounts of each owner's latest vault, decrypted, with HMAC pads:
    ``(accounts, unparsable owners, failed accounts)``. A key listed twice
    keeps its later entry."""
    latest = vault.latest_vaults(files)
    rows, bad = vault.vault_accounts(latest.select("file_id", "owner_id", "body"))
    plain = crypto.decrypt(F.col("encrypted_secret"), crypto.owner_key(F.col("owner_id"))).cast("string")
    dec = rows.select(
        "owner_id",
        "position",
        F.concat(F.col("issuer"), F.lit(":"), F.col("account_name")).alias("account_key"),
        plain.alias("secret"),
    )
    failed = dec.where(F.col("secret").isNull())
    last = latest_per_key(dec, ["owner_id", "account_key"], ["position"], ["secret"])
    key = crypto.base32_decode(F.col("secret"))
    accounts = last.select("owner_id", "account_key", F.when(key.isNotNull(), crypto.hmac_pads(key)).alias("pads"))
    return accounts, bad, failed


def vault_code_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open each owner's latest vault, decrypt its secrets and give every
    code request the code its account had at that time. Owners whose vault
    does not parse and accounts that fail to decrypt are reported."""
    accounts, bad, failed = vault_accounts_with_pads(_vault_files(spark, data_dir))
    run = new_run_dir(spark, "vault_code_run")
    bad.write.parquet(f"{run}/unparsable_owners")
    failed.select("owner_id", "position", "account_key").write.parquet(f"{run}/failed_accounts")
    return _codes(_distinct_requests(spark, data_dir), accounts)


def account_enrollment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every scanned URI, report the rejected ones, encrypt accepted
    secrets with the owner's key and write one vault document per owner
    (fresh 16-byte salt, accounts in scan order). Returns the stored
    accounts with their position in the owner's vault.

    Positions come from the bucketed scan (day buckets of ``added_at``), so
    an owner with very many scans is not numbered in one task."""
    parsed = parsed_uris(_uris(spark, data_dir))
    run = new_run_dir(spark, "account_enrollment_run")
    parsed.where(F.col("reason").isNotNull()).select("uri_id", "owner_id", "reason").write.parquet(
        f"{run}/rejected"
    )
    ok = parsed.where(F.col("reason").isNull()).withColumn(
        "_b", F.floor(F.unix_seconds("added_at") / F.lit(86400)).cast("long")
    )
    numbered = bucketed_scan(ok, ["owner_id"], "_b", ["added_at", "uri_id"], None, "count", "position", inclusive=False)
    stored = numbered.select(
        "owner_id",
        F.col("position").cast("int").alias("position"),
        "issuer",
        "account_name",
        crypto.encrypt(F.col("secret"), crypto.owner_key(F.col("owner_id"))).alias("encrypted_secret"),
    )
    stored.write.parquet(f"{run}/accounts")
    accounts = spark.read.parquet(f"{run}/accounts")
    salt = crypto.fresh_salt()
    docs = accounts.groupBy("owner_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "issuer", "account_name", "encrypted_secret"))).alias("_a")
    ).select(
        "owner_id",
        vault.vault_document(
            salt, F.transform("_a", lambda a: F.struct(a["issuer"].alias("issuer"), a["account_name"].alias("account_name"), a["encrypted_secret"].alias("encrypted_secret")))
        ).alias("doc"),
    )
    vault.write_documents(docs, f"{run}/vaults")
    return accounts


# ------------------------------------------------------------ request stats

def code_requests_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests and owners per account key and UTC hour."""
    r = _requests(spark, data_dir)
    return r.groupBy("account_key", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count_distinct("request_id").alias("requests"), F.count_distinct("owner_id").alias("owners")
    )


CODE_REQUESTS_PER_HOUR_SQL = """
SELECT account_key, date_trunc('hour', ts) AS hour, count(DISTINCT request_id) AS requests, count(DISTINCT owner_id) AS owners
FROM code_requests GROUP BY ALL
"""


def approx_active_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (owner, account) pairs asking for codes per UTC
    day, from mergeable HyperLogLog sketches (exact for small days)."""
    r = _requests(spark, data_dir)
    pair = F.concat_ws("\u0000", F.col("owner_id").cast("string"), F.col("account_key"))
    return approx_distinct_per_group(r.select(F.to_date("ts").alias("day"), pair.alias("pair")), ["day"], "pair", "accounts")


def approx_top_accounts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` account keys with the most requests (repeats included),
    from Spark's sketch of frequent items."""
    return heavy_hitters(_requests(spark, data_dir).select("account_key"), "account_key", k, "requests")


def vault_rotation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vault file that has an earlier snapshot of the same owner:
    how many accounts were added, removed or changed (a different stored
    secret) since that previous snapshot. A listed key keeps its last entry;
    a snapshot that does not parse counts as holding no accounts.

    The previous snapshot of each file comes from the bucketed scan (day
    buckets), so an owner with very many snapshots is not one task; the
    comparison is a join on (file, account key)."""
    files = _vault_files(spark, data_dir).select("file_id", "owner_id", "written_at", "body")
    stamped = files.select("file_id", "owner_id", "written_at").withColumn(
        "_b", F.floor(F.unix_seconds("written_at") / F.lit(86400)).cast("long")
    )
    prev = bucketed_scan(stamped, ["owner_id"], "_b", ["written_at", "file_id"], "file_id", "last", "prev_file_id", inclusive=False)
    pairs = prev.where(F.col("prev_file_id").isNotNull()).select("owner_id", "file_id", "prev_file_id")
    rows, bad = vault.vault_accounts(files)
    keyed = rows.select("file_id", "position", F.concat(F.col("issuer"), F.lit(":"), F.col("account_name")).alias("account_key"), "encrypted_secret")
    accts = latest_per_key(keyed, ["file_id", "account_key"], ["position"], ["encrypted_secret"]).drop("position")
    accts = accts.select("file_id", "account_key", F.struct("encrypted_secret").alias("stored"))  # never NULL: the account is listed
    cur = accts.join(pairs.select("file_id"), "file_id", "left_semi").withColumnRenamed("stored", "_now")
    before = accts.join(pairs.select(F.col("prev_file_id").alias("_pf"), "file_id").withColumnRenamed("file_id", "_f"), F.col("file_id") == F.col("_pf"))
    before = before.select(F.col("_f").alias("file_id"), "account_key", F.col("stored").alias("_was"))
    both = cur.join(before, ["file_id", "account_key"], "full_outer")
    counts = both.groupBy("file_id").agg(
        F.count(F.when(F.col("_was").isNull() & F.col("_now").isNotNull(), 1)).alias("added"),
        F.count(F.when(F.col("_now").isNull() & F.col("_was").isNotNull(), 1)).alias("removed"),
        F.count(F.when(F.col("_now").isNotNull() & F.col("_was").isNotNull() & ~F.col("_now").eqNullSafe(F.col("_was")), 1)).alias("changed"),
    )
    out = pairs.join(counts, "file_id", "left")
    return out.select(
        "owner_id", "file_id", "prev_file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "changed")],
    )


VAULT_ROTATION_AUDIT_SQL = f"""
WITH {_VAULT_SQL},
pairs AS (SELECT owner_id, file_id, lag(file_id) OVER (PARTITION BY owner_id ORDER BY written_at, file_id) AS prev_file_id FROM vault_files),
keyed AS (SELECT file_id, issuer || ':' || account_name AS account_key, arg_max({{'ct': encrypted_secret}}, position) AS ct
          FROM acc GROUP BY ALL),
cmp AS (
  SELECT p.owner_id, p.file_id, p.prev_file_id, n.ct AS now_ct, w.ct AS was_ct
  FROM pairs p JOIN keyed n ON n.file_id = p.file_id
  LEFT JOIN keyed w ON w.file_id = p.prev_file_id AND w.account_key = n.account_key
  WHERE p.prev_file_id IS NOT NULL
  UNION ALL
  SELECT p.owner_id, p.file_id, p.prev_file_id, NULL, w.ct
  FROM pairs p JOIN keyed w ON w.file_id = p.prev_file_id
  WHERE p.prev_file_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM keyed n WHERE n.file_id = p.file_id AND n.account_key = w.account_key))
SELECT p.owner_id, p.file_id, p.prev_file_id,
       count(*) FILTER (WHERE c.was_ct IS NULL AND c.now_ct IS NOT NULL) AS added,
       count(*) FILTER (WHERE c.now_ct IS NULL AND c.was_ct IS NOT NULL) AS removed,
       count(*) FILTER (WHERE c.now_ct IS NOT NULL AND c.was_ct IS NOT NULL AND c.now_ct IS DISTINCT FROM c.was_ct) AS changed
FROM pairs p LEFT JOIN cmp c ON c.file_id = p.file_id
WHERE p.prev_file_id IS NOT NULL
GROUP BY p.owner_id, p.file_id, p.prev_file_id
"""


def vault_rekey_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move every owner's latest vault to a new key, whole or not at all.

    A vault is one row here, so it is decrypted and encrypted again in one
    step. Stores a document with a fresh salt for each owner who moved, and a
    list of the others with the reason. Returns the accounts that moved."""
    latest = vault.latest_vaults(_vault_files(spark, data_dir))
    owner, doc = F.col("owner_id"), vault.parse_vault(F.col("body"))
    keys = crypto.owner_key(owner), crypto.owner_key(owner, "vault-rekey")

    def moved(a: Column) -> Column:
        secret = crypto.reencrypt(crypto.from_base64_strict(a["encrypted_secret"]), *keys)
        return F.struct(a["issuer"].alias("issuer"), a["account_name"].alias("account_name"), secret.alias("encrypted_secret"))

    run = new_run_dir(spark, "vault_rekey_run")
    # Stored before it is used: each evaluation would take another nonce.
    latest.select("owner_id", F.transform(doc["accounts"], moved).alias("accounts"), crypto.fresh_salt().alias("salt")).write.parquet(f"{run}/tried")
    tried = spark.read.parquet(f"{run}/tried")
    failed = F.exists("accounts", lambda a: a["encrypted_secret"].isNull())
    reason = F.when(F.col("accounts").isNull(), "the vault does not parse").when(failed, "a secret does not decrypt")
    tried.select("owner_id", reason.alias("reason")).where("reason IS NOT NULL").write.parquet(f"{run}/not_moved")
    whole = tried.where(reason.isNull())
    vault.write_documents(whole.select("owner_id", vault.vault_document(F.col("salt"), F.col("accounts")).alias("doc")), f"{run}/vaults")
    return whole.select("owner_id", F.posexplode("accounts").alias("position", "a")).select("owner_id", "position", "a.*")


def code_request_bursts(spark: SparkSession, data_dir: str, gap: int = crypto.PERIOD) -> DataFrame:
    """Requests of each account that follow one another within ``gap`` seconds,
    as one row: when, how many, and by how many devices for how many codes.

    Requests are dealt out once, by account and hour, and become one row for
    each burst within the hour. Only those rows are put together over hours, so
    even a very busy account has few of them."""
    account = ["owner_id", "account_key"]
    requests = _requests(spark, data_dir).select("request_id", "ts", *account, "device", hour_bucket("ts").alias("_b"))
    # Copies of a request have its account and time, so they are in the same task.
    once = requests.repartition(*account, "_b").dropDuplicates()
    hour, whole = Window.partitionBy(*account, "_b").orderBy("ts", "request_id"), Window.partitionBy(*account).orderBy("_first")

    def apart(start: str, before: str) -> Column:
        return F.col(before).isNull() | (F.unix_micros(start) - F.unix_micros(before) > gap * 1_000_000)

    def code(ts: str) -> Column:
        return F.floor(F.unix_seconds(ts) / crypto.PERIOD)

    rows = once.withColumn("_before", F.lag("ts").over(hour)).withColumn("_starts", apart("ts", "_before").cast("int"))
    # Hours begin with a new code, so the codes of a burst are the sum of those in its hours.
    new_code = F.when((F.col("_starts") == 1) | (code("ts") != code("_before")), 1).otherwise(0)
    parts = rows.select("*", F.sum("_starts").over(hour).alias("_part"), new_code.alias("_code")).groupBy(*account, "_b", "_part").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("_code").alias("codes"),
        F.collect_set("device").alias("_devices"),
    )
    joined = parts.withColumn("_before", F.lag("_last").over(whole)).withColumn("_burst", F.sum(apart("_first", "_before").cast("int")).over(whole))
    # One row for each device; only the first one of a part counts its requests.
    each = joined.select(*account, "_burst", "_first", "_last", "requests", "codes", F.posexplode_outer("_devices").alias("_at", "device"))
    first = F.coalesce(F.col("_at"), F.lit(0)) == 0
    return each.groupBy(*account, "_burst").agg(
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.sum(F.when(first, F.col("requests")).otherwise(0)).alias("requests"),
        F.count_distinct("device").alias("devices"),
        F.sum(F.when(first, F.col("codes")).otherwise(0)).alias("codes"),
    ).drop("_burst")


CODE_REQUEST_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, owner_id, account_key, device FROM code_requests),
s AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER k) > 30000000, true)::INT AS starts FROM r
      WINDOW k AS (PARTITION BY owner_id, account_key ORDER BY ts, request_id)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY owner_id, account_key ORDER BY ts, request_id) AS burst FROM s)
SELECT owner_id, account_key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests, count(DISTINCT device) AS devices,
       count(DISTINCT epoch_us(ts) // 30000000) AS codes
FROM b GROUP BY owner_id, account_key, burst
"""
