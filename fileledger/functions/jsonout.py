"""Public JSON records.

A record spec names each public member. Values are rendered as text: times
as RFC 3339 UTC, flags as ``true``/``false``, integers in decimal. Optional
values of an outbound record are objects ``{"String": text, "Valid": flag}``
that are always present; other members of such a record are left out when
their text is empty. Hidden columns never reach the JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fileledger.functions.text import bool_text, rfc3339
from fileledger.operators.records import RecordSpec


def as_text(col: Column, dtype: T.DataType) -> Column:
    """Renders a typed value as the text a client receives."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return rfc3339(col)
    if isinstance(dtype, T.BooleanType):
        return bool_text(col)
    return col.cast("string")


def wrap_nullable(text: Column, present: Column) -> Column:
    """An optional value as ``{"String": text or "", "Valid": present}``."""
    return F.struct(F.coalesce(text, F.lit("")).alias("String"), present.alias("Valid"))


def public_struct(spec: RecordSpec, types: dict[str, T.DataType]) -> Column:
    members = []
    for field in spec.public:
        text = as_text(F.col(field.name), types.get(field.name, T.StringType()))
        if field.optional_object:
            members.append(wrap_nullable(text, F.col(field.name).isNotNull()).alias(field.json))
        elif spec.omit_empty:
            members.append(F.nullif(text, F.lit("")).alias(field.json))
        else:
            members.append(text.alias(field.json))
    return F.struct(*members)


_TYPES = {
    "InboundFileId": T.LongType(), "OutboundFileId": T.LongType(),
    "ReceivedAt": T.TimestampNTZType(), "CreatedAt": T.TimestampNTZType(),
    "Attempt1At": T.TimestampNTZType(), "Attempt2At": T.TimestampNTZType(),
    "Attempt3At": T.TimestampNTZType(), "EscalatedAt": T.TimestampNTZType(),
    "Processed": T.BooleanType(), "Inactive": T.BooleanType(), "Escalated": T.BooleanType(),
    "Debug": T.BooleanType(), "DoNotSend": T.BooleanType(), "Posted": T.BooleanType(),
    "Ciphered": T.BooleanType(), "IsAdmin": T.BooleanType(),
}


def public_record(spec: RecordSpec) -> Column:
    """The public JSON text of a listing row of ``spec``."""
    return F.to_json(public_struct(spec, _TYPES))


def public_frame(rows: DataFrame, spec: RecordSpec, *keep: str) -> DataFrame:
    """The public members of ``spec`` as columns (for ``DataFrame.write.json``),
    after the columns named in ``keep``."""
    return rows.select(*keep, public_struct(spec, _TYPES).alias("_r")).select(*keep, "_r.*")


def public_view(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """The public members of ``spec`` under their JSON names, rendered as text;
    hidden columns are not selected."""
    return public_frame(df, spec)


def record_json(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """One JSON text per row (column ``record``) of ``spec``'s public members."""
    return df.select(public_record(spec).alias("record"))
