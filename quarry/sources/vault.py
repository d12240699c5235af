"""Vault documents: one JSON document per owner,
``{"salt": base64, "accounts": [{"issuer", "account_name", "encrypted_secret": base64}]}``.

Documents are parsed and re-serialised with ``from_json``/``to_json`` on the
executors; no document passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.crypto import from_base64_strict
from quarry.operators.latest import latest_per_key

VAULT_SCHEMA = "salt string, accounts array<struct<issuer:string, account_name:string, encrypted_secret:string>>"


# The same shape with the type of each value still to be seen.
_TYPED_SCHEMA = VAULT_SCHEMA.replace("string", "variant")


def parse_vault(body: Column) -> Column:
    """The parsed document, or NULL when the body is not one JSON object with a
    salt and an accounts array, and nothing else. The salt has to be a string,
    the values of an account strings or null."""
    strict = {"allowSingleQuotes": "false"}
    doc, typed = F.from_json(body, VAULT_SCHEMA, strict), F.from_json(body, _TYPED_SCHEMA, strict)
    # Text after the document makes either the array or the object around it invalid.
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"body":'), body, F.lit("}"))
    ).isNotNull()

    def text_or_null(value: Column) -> Column:
        return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")

    texts = F.forall(typed["accounts"], lambda a: text_or_null(a["issuer"]) & text_or_null(a["account_name"]) & text_or_null(a["encrypted_secret"]))
    ok = alone & doc["salt"].isNotNull() & doc["accounts"].isNotNull() & (F.schema_of_variant(typed["salt"]) == "STRING") & texts
    return F.when(ok, doc)


def read_vault_files(spark, path: str) -> DataFrame:
    """Read vault documents stored one per file (possibly spanning lines) as
    ``(file, doc, corrupt)``; a file that does not parse keeps its raw text in
    ``corrupt`` and a NULL ``doc``."""
    df = (
        spark.read.schema(VAULT_SCHEMA + ", _corrupt string")
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .json(path)
    )
    ok = F.col("_corrupt").isNull() & F.col("salt").isNotNull() & F.col("accounts").isNotNull()
    return df.select(
        F.input_file_name().alias("file"),
        F.when(ok, F.struct("salt", "accounts")).alias("doc"),
        F.col("_corrupt").alias("corrupt"),
    )


def latest_vaults(files: DataFrame) -> DataFrame:
    """Each owner's latest file (largest written_at, ties larger file_id),
    with the owner's number of files as ``snapshots``."""
    latest = latest_per_key(files, ["owner_id"], ["written_at", "file_id"], ["body"])
    counts = files.groupBy("owner_id").agg(F.count(F.lit(1)).alias("snapshots"))
    return latest.join(counts, "owner_id")


def vault_accounts(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per stored account of every parsable file
    ``(file_id, owner_id, position, salt, issuer, account_name,
    encrypted_secret)``, and the file ids that do not parse."""
    parsed = files.select("file_id", "owner_id", parse_vault(F.col("body")).alias("doc"))
    bad = parsed.where(F.col("doc").isNull()).select("file_id", "owner_id")
    rows = parsed.where(F.col("doc").isNotNull()).select(
        "file_id",
        "owner_id",
        from_base64_strict(F.col("doc.salt")).alias("salt"),
        F.posexplode("doc.accounts").alias("position", "a"),
    )
    return (
        rows.select(
            "file_id",
            "owner_id",
            F.col("position").cast("int").alias("position"),
            "salt",
            F.col("a.issuer").alias("issuer"),
            F.col("a.account_name").alias("account_name"),
            from_base64_strict(F.col("a.encrypted_secret")).alias("encrypted_secret"),
        ),
        bad,
    )


def vault_document(salt: Column, accounts: Column) -> Column:
    """JSON text ``{"salt", "accounts"}``; binary values become standard
    base64, missing ones null. ``accounts`` is an array of ``(issuer, account_name,
    encrypted_secret)`` structs in stored order."""
    return F.to_json(F.struct(salt.alias("salt"), accounts.alias("accounts")), {"ignoreNullFields": "false"})


def write_documents(docs: DataFrame, dest: str) -> None:
    """Write one JSON document file per owner (``dest/owner_id=<id>/``)."""
    docs.select("owner_id", F.col("doc").alias("value")).repartition("owner_id").write.partitionBy(
        "owner_id"
    ).text(dest)
