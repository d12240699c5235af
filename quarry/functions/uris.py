"""Parsing ``otpauth://`` URIs with column expressions.

A URI is rejected as ``invalid_uri`` when it is NULL, does not parse
(including bad percent escapes and control characters) or its scheme is not
``otpauth`` (case-insensitive); then as ``missing_secret`` when the decoded
``secret`` query parameter is absent or empty. The host (totp or hotp) and
the digits, period and algorithm parameters are not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme ":" ["//" authority] path ["?" query] ["#" fragment]
URI_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*):(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$"
# A '%' not followed by two hex digits, or an ASCII control character.
BAD_URI_PATTERN = r"%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)|[\x00-\x1f\x7f]"


def _query_param(query: Column, name: str) -> Column:
    """First raw value of a query parameter ('' when absent)."""
    return F.regexp_extract(query, rf"(?:^|&){name}=([^&]*)", 1)


def parse_otpauth(uri: Column) -> Column:
    """A struct ``(issuer, account_name, secret, account_key, reason)``;
    rejected rows have NULL fields and a reason."""
    parsable = uri.isNotNull() & uri.rlike(URI_PATTERN) & ~uri.rlike(BAD_URI_PATTERN)
    scheme = F.lower(F.regexp_extract(uri, URI_PATTERN, 1))
    path = F.regexp_extract(uri, URI_PATTERN, 4)
    query = F.regexp_extract(uri, URI_PATTERN, 6)
    # In a path '+' is a literal plus; url_decode would turn it into a space.
    name = F.regexp_replace(F.try_url_decode(F.regexp_replace(path, r"\+", "%2B")), "^/", "")
    secret = F.try_url_decode(_query_param(query, "secret"))
    issuer_param = F.try_url_decode(_query_param(query, "issuer"))
    issuer = (
        F.when(F.coalesce(issuer_param, F.lit("")) != "", issuer_param)
        .when(name.contains(":"), F.substring_index(name, ":", 1))
        .otherwise(F.lit("Unknown"))
    )
    reason = (
        F.when(~F.coalesce(parsable, F.lit(False)) | name.isNull(), "invalid_uri")
        .when(scheme != "otpauth", "invalid_uri")
        .when(F.coalesce(secret, F.lit("")) == "", "missing_secret")
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, issuer).alias("issuer"),
        F.when(ok, name).alias("account_name"),
        F.when(ok, secret).alias("secret"),
        F.when(ok, F.concat(issuer, F.lit(":"), name)).alias("account_key"),
        reason.alias("reason"),
    )
