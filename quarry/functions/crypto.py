"""Secrets and one-time codes as JVM-side column expressions.

* Owner keys: SHA-256 of ``'vault-key:' + owner_id`` (32 bytes).
* AES-256-GCM values are a 12-byte nonce, the ciphertext and a 16-byte tag,
  with no associated data -- Spark's ``aes_encrypt(..., 'GCM')`` layout.
* Codes follow RFC 6238 (TOTP over RFC 4226 HOTP): HMAC-SHA1 of the
  30-second counter, dynamic truncation, six digits. HMAC is built from
  ``sha1``; the padded inner and outer keys depend only on the secret, so
  they are computed once per account, before any join with requests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PERIOD = 30
DIGITS = 6
IPAD = 0x36
OPAD = 0x5C
BLOCK = 64


def owner_key(owner_id: Column, purpose: str = "vault-key") -> Column:
    """The 32-byte AES key of an owner."""
    return F.unhex(F.sha2(F.concat(F.lit(f"{purpose}:"), owner_id.cast("string")), 256))


def fresh_salt() -> Column:
    """16 random bytes, others for each row."""
    return F.substring(F.unhex(F.sha2(F.concat(F.expr("uuid()"), F.expr("uuid()")), 256)), 1, 16)


def encrypt(plain: Column, key: Column) -> Column:
    """AES-256-GCM with a fresh random nonce per value."""
    return F.aes_encrypt(F.encode(plain, "UTF-8"), key, F.lit("GCM"))


def decrypt(value: Column, key: Column, strict: bool = False) -> Column:
    """Decrypt and authenticate; NULL on a wrong key, a short value or a bad
    tag, unless ``strict``, which fails the job instead. A value that was not
    valid base64 is NULL here, and so is a failure too."""
    if strict:
        value = F.coalesce(value, F.raise_error(F.lit("a stored secret is missing or not base64")).cast("binary"))
        return F.aes_decrypt(value, key, F.lit("GCM"))
    return F.try_aes_decrypt(value, key, F.lit("GCM"))


def reencrypt(value: Column, old_key: Column, new_key: Column) -> Column:
    """The same secret under another key, with a fresh nonce; NULL if the old
    key does not decrypt it."""
    return F.aes_encrypt(decrypt(value, old_key), new_key, F.lit("GCM"))


STD_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def from_base64_strict(text: Column) -> Column:
    """Standard padded base64 to bytes; NULL when the text is not valid."""
    return F.when(text.rlike(STD_BASE64), F.unbase64(text))


def base32_decode(secret: Column) -> Column:
    """RFC 4648 base32 (trimmed, upper-cased, padded with '=' to a multiple
    of 8) to bytes; NULL when the text is not valid base32.

    Lambdas here only read their own element, so the (shared) inputs are
    evaluated once per row.
    """
    t = F.upper(F.trim(secret))
    pad_len = (F.lit(8) - F.length(t) % 8) % 8
    padded = F.concat(t, F.repeat(F.lit("="), pad_len))
    data = F.regexp_replace(padded, "=+$", "")
    n_pad = F.length(padded) - F.length(data)
    valid = padded.rlike("^[A-Z2-7]*=*$") & (n_pad < 7) & (F.length(data) % 8).isin(0, 2, 4, 5, 7)
    bits = F.array_join(
        F.transform(
            F.regexp_extract_all(data, F.lit("[A-Z2-7]"), 0),
            lambda c: F.lpad(F.conv((F.instr(F.lit(BASE32_ALPHABET), c) - 1).cast("string"), 10, 2), 5, "0"),
        ),
        "",
    )
    whole_bytes = F.regexp_extract_all(bits, F.lit("[01]{8}"), 0)
    hexed = F.array_join(F.transform(whole_bytes, lambda b: F.lpad(F.conv(b, 2, 16), 2, "0")), "")
    return F.when(valid, F.unhex(hexed))


def _xor_key(key_bytes_hex: Column, pad: int) -> Column:
    """XOR every byte (given as an array of two-digit hex strings) with ``pad``."""
    return F.unhex(
        F.array_join(
            F.transform(
                key_bytes_hex,
                lambda b: F.lpad(F.hex(F.conv(b, 16, 10).cast("int").bitwiseXOR(F.lit(pad))), 2, "0"),
            ),
            "",
        )
    )


def hmac_pads(key: Column) -> Column:
    """``struct(ipad, opad)``: the HMAC-SHA1 inner and outer padded keys."""
    k = F.when(F.length(key) > BLOCK, F.unhex(F.sha1(key))).otherwise(key)
    key_hex = F.rpad(F.hex(k), BLOCK * 2, "0")
    key_bytes = F.regexp_extract_all(key_hex, F.lit("[0-9A-F]{2}"), 0)
    return F.struct(_xor_key(key_bytes, IPAD).alias("ipad"), _xor_key(key_bytes, OPAD).alias("opad"))


def totp_counter(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(PERIOD)).cast("long")


def hotp(pads: Column, counter: Column) -> Column:
    """Six-digit HOTP code for the given padded keys and counter."""
    msg = F.unhex(F.lpad(F.hex(counter), 16, "0"))
    inner = F.unhex(F.sha1(F.concat(pads.getField("ipad"), msg)))
    h = F.sha1(F.concat(pads.getField("opad"), inner))
    offset = F.conv(F.substring(h, 40, 1), 16, 10).cast("int")
    word = F.conv(F.substring(h, offset * 2 + 1, 8), 16, 10).cast("long").bitwiseAND(F.lit(0x7FFFFFFF))
    return F.when(pads.isNotNull(), F.lpad((word % 10**DIGITS).cast("string"), DIGITS, "0"))


def totp(pads: Column, ts: Column) -> Column:
    """Six-digit TOTP code at instant ``ts`` (30-second period)."""
    return hotp(pads, totp_counter(ts))


def seconds_left(ts: Column) -> Column:
    """Seconds until the code changes, from 1 to 30."""
    return (F.lit(PERIOD) - F.pmod(F.unix_seconds(ts), F.lit(PERIOD))).cast("int")
