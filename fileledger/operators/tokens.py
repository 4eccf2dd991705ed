"""Auditing bearer tokens of the API log.

For each request the token is the Authorization header without its first seven
characters (which are not checked). Its verdict is the first that applies:

* ``malformed``      NULL or too short header, not three dot-separated parts,
                     or a header or claims part that is not base64url (padding
                     optional) of a JSON object;
* ``bad_alg``        ``alg`` is not HS256, HS384 or HS512;
* ``bad_signature``  the HMAC of the first two parts with the secret differs;
* ``expired``        now > exp;
* ``not_yet_valid``  now < iat or now < nbf;
* ``valid``.

``now`` is the request's own time in whole epoch seconds, so reruns agree.
Time claims must be JSON numbers (truncated to whole seconds); absent, zero or
non-numeric claims pass, and ``iss`` is not compared. Everything runs as
column expressions: decoding with ``try_to_binary``, JSON with variants and
the HMAC with ``sha2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileledger.functions.text import epoch_seconds, single_json
from fileledger.functions.tokens import HMAC_ALGORITHMS, b64url_decode, hmac_hex_by_alg, with_signing_key

SIGNED_STATUSES = ("expired", "not_yet_valid", "valid")

_NUMERIC_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _json_object(segment: Column) -> Column:
    """The variant of a base64url JSON object segment, or NULL.

    JSON text that parses and starts with ``{`` (after JSON white space) is an
    object; testing the text keeps the parse to one evaluation per row.
    """
    text = single_json(F.try_validate_utf8(b64url_decode(segment).cast("string")))
    # A variant has no repeated members; of those, the last one of each claim counts.
    claims = F.to_json(F.from_json(text, "alg variant, name variant, iat variant, exp variant, nbf variant"))
    return F.when(F.ltrim(text, F.lit(" \t\n\r")).startswith("{"),
                  F.coalesce(F.try_parse_json(text), F.try_parse_json(claims)))


def _numeric_claim(claims: Column, name: str) -> Column:
    member = F.variant_get(claims, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(member).rlike(_NUMERIC_TYPES),
        F.try_variant_get(claims, f"$.{name}", "double").try_cast("long"),
    )


def audit_tokens(requests: DataFrame, secret: str, *, header: str = "auth_header",
                 now: str = "ts") -> DataFrame:
    """Adds ``status``, ``name`` (signature holding only) and the numeric
    claims ``claim_iat`` and ``claim_exp`` to each row of ``requests``."""
    token = F.when(F.length(F.col(header)) >= 7, F.substr(F.col(header), F.lit(8)))
    parts = F.split(token, "\\.", -1)
    staged = (
        with_signing_key(requests, secret).withColumn("_parts", parts)
        .withColumn("_three", F.coalesce(F.size("_parts") == 3, F.lit(False)))
        .withColumn("_head", F.when(F.col("_three"), _json_object(F.get(F.col("_parts"), 0))))
        .withColumn("_claims", F.when(F.col("_three"), _json_object(F.get(F.col("_parts"), 1))))
        .withColumn("_alg", F.try_variant_get(F.col("_head"), "$.alg", "string"))
    )
    signing_input = F.encode(
        F.concat_ws(".", F.get(F.col("_parts"), 0), F.get(F.col("_parts"), 1)), "UTF-8"
    )
    given_sig = F.lower(F.hex(b64url_decode(F.get(F.col("_parts"), 2))))
    expected_sig = hmac_hex_by_alg(signing_input, F.col("_alg"))
    now_s = epoch_seconds(F.col(now))
    exp, iat, nbf = (_numeric_claim(F.col("_claims"), name) for name in ("exp", "iat", "nbf"))
    # A time of 0 stands for none.
    ends, starts, allowed = (F.nullif(claim, F.lit(0)) for claim in (exp, iat, nbf))
    malformed = F.col("_head").isNull() | F.col("_claims").isNull()
    status = (
        F.when(malformed, F.lit("malformed"))
        .when(~F.coalesce(F.col("_alg").isin(*HMAC_ALGORITHMS), F.lit(False)), F.lit("bad_alg"))
        .when(~F.coalesce(given_sig == expected_sig, F.lit(False)), F.lit("bad_signature"))
        .when(F.coalesce(now_s > ends, F.lit(False)), F.lit("expired"))
        .when(F.coalesce(now_s < starts, F.lit(False)) | F.coalesce(now_s < allowed, F.lit(False)),
              F.lit("not_yet_valid"))
        .otherwise(F.lit("valid"))
    )
    name_member = F.variant_get(F.col("_claims"), "$.name", "variant")
    name = F.when(
        F.schema_of_variant(name_member) == F.lit("STRING"),
        F.try_variant_get(F.col("_claims"), "$.name", "string"),
    )
    out = (
        staged.withColumn("status", status)
        .withColumn("name", F.when(F.col("status").isin(*SIGNED_STATUSES), name))
        .withColumn("claim_iat", iat)
        .withColumn("claim_exp", exp)
    )
    return out.drop("_signing_key", "_parts", "_three", "_head", "_claims", "_alg")
