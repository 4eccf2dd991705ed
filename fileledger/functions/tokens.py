"""Pieces of HMAC-signed bearer tokens (``header.claims.signature``).

There is no HMAC function in Spark SQL, so HMAC is written out from its
definition (RFC 2104) with ``sha2``:

    HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m))

The key-dependent pads are derived once on the driver from the secret parameter
and reach the rows through a scalar subquery, so that query plans and
event logs, which show literals, hold nothing of the key. Every row then costs two
``sha2`` calls inside whole-stage codegen.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash bits and block size in bytes of each accepted HMAC algorithm.
HMAC_ALGORITHMS = {"HS256": (256, 64), "HS384": (384, 128), "HS512": (512, 128)}

BASE64URL_PATTERN = "^[A-Za-z0-9_-]*={0,2}\\z"


def hmac_pads(secret: str, alg: str) -> tuple[bytes, bytes]:
    """Inner and outer padded keys of ``secret`` for ``alg``."""
    bits, block = HMAC_ALGORITHMS[alg]
    key = secret.encode("utf-8")
    if len(key) > block:
        key = hashlib.new(f"sha{bits}", key).digest()
    key = key.ljust(block, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def with_signing_key(df: DataFrame, secret: str) -> DataFrame:
    """Adds ``_signing_key``, the pads of ``secret`` by algorithm, for ``hmac_hex``."""
    if not secret:
        raise ValueError("a signing secret is required")
    pad = "struct<inner:binary,outer:binary>"
    key = df.sparkSession.createDataFrame(
        [(tuple(hmac_pads(secret, alg) for alg in HMAC_ALGORITHMS),)],
        f"_signing_key struct<{','.join(f'{alg}:{pad}' for alg in HMAC_ALGORITHMS)}>")
    return df.withColumn("_signing_key", key.scalar())


def hmac_hex(message: Column, alg: str) -> Column:
    """Lower-case hex HMAC of the binary ``message`` with the row's signing key."""
    bits, _ = HMAC_ALGORITHMS[alg]
    key = F.col("_signing_key")[alg]
    inner = F.unhex(F.sha2(F.concat(key["inner"], message), bits))
    return F.sha2(F.concat(key["outer"], inner), bits)


def hmac_hex_by_alg(message: Column, alg: Column) -> Column:
    """HMAC hex of ``message`` using the algorithm named by the ``alg`` column."""
    out = None
    for name in HMAC_ALGORITHMS:
        branch = hmac_hex(message, name)
        out = F.when(alg == name, branch) if out is None else out.when(alg == name, branch)
    return out


def is_b64url(segment: Column) -> Column:
    """True when ``segment`` is base64url text with at most two trailing ``=``.

    Needed before decoding because Spark's base64 decoder skips foreign
    characters instead of rejecting them.
    """
    return segment.rlike(BASE64URL_PATTERN)


def b64url_decode(segment: Column) -> Column:
    """Bytes of a base64url segment (padding optional), or NULL if it is not one."""
    return F.when(
        is_b64url(segment),
        F.try_to_binary(F.translate(segment, "-_", "+/"), F.lit("base64")),
    )


def b64url_encode(data: Column) -> Column:
    """Unpadded base64url text of binary ``data``."""
    text = F.regexp_replace(F.base64(data), "[\\r\\n=]", "")
    return F.translate(text, "+/", "-_")


def go_json_escape(text: Column) -> Column:
    """HTML-safe JSON escaping of ``<``, ``>``, ``&``, U+2028 and U+2029, as the
    token issuer encodes its claims, so that a token is rebuilt byte for byte."""
    for char, code in (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"),
                       ("\u2028", "\\u2028"), ("\u2029", "\\u2029")):
        text = F.replace(text, F.lit(char), F.lit(code))
    return text
