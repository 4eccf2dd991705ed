"""Listing requests: extract the requested user key from each JSON body.

A body is valid when it is a JSON object, with nothing after it, whose members named ``id``, in any letter
case, are strings or nulls, and the last string among them is not empty. That
string is the id, kept exactly as written.

Most bodies are resolved inside the JVM: ``try_parse_json`` gives a variant,
its member map gives the value and ``schema_of_variant`` its type. A variant
keeps no member order and rejects repeated member names, so the few bodies
where that matters (text that does not parse as a variant, or more than one
spelling of ``id``) go to a small vectorised Python parser that reads members
in text order. The two branches are unioned, so the common case never leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.functions.pyhelpers import body_id, parse_bodies
from fileledger.functions.text import single_json

__all__ = ["body_id", "parse_requests"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id``, ``id`` and ``is_valid`` for each row of ``requests``.

    Other columns of ``requests`` are carried along unchanged.
    """
    v = F.try_parse_json(single_json(F.col("body")))
    members = F.try_variant_get(v, "$", "map<string,variant>")
    with_map = requests.withColumn("_members", members).withColumn(
        "_id_keys", F.filter(F.map_keys(F.col("_members")), lambda k: F.lower(k) == "id")
    )
    resolvable = F.col("body").isNull() | (
        F.col("_members").isNotNull() & (F.size(F.col("_id_keys")) <= 1)
    ) | (v.isNotNull() & F.col("_members").isNull())

    value = F.element_at(F.col("_members"), F.get(F.col("_id_keys"), 0))
    text = F.try_variant_get(value, "$", "string")
    is_string = F.schema_of_variant(value) == F.lit("STRING")
    native_valid = F.coalesce(
        (F.size(F.col("_id_keys")) == 1) & is_string & (F.length(text) > 0), F.lit(False)
    )
    native = with_map.where(resolvable).withColumn("is_valid", native_valid).withColumn(
        "id", F.when(F.col("is_valid"), text)
    )
    parsed = parse_bodies(F.col("body"))
    fallback = with_map.where(~resolvable).withColumn("_parsed", parsed).withColumn(
        "id", F.col("_parsed.id")
    ).withColumn("is_valid", F.col("_parsed.is_valid")).drop("_parsed")
    cols = [c for c in requests.columns if c not in ("id", "is_valid")]
    out = [*cols, "id", "is_valid"]
    return native.select(*out).unionByName(fallback.select(*out))
