"""Record types of the listings and their field specs.

One spec per record type drives the projection of the listing columns, the
required-field check and the public JSON rendering, so the three can never
disagree about a column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str                 # column name in the listing
    json: str | None          # public JSON member name; None when hidden
    required: bool = True     # a NULL here makes the record incomplete
    optional_object: bool = False  # exported as {"String": ..., "Valid": ...}


@dataclass(frozen=True)
class RecordSpec:
    name: str
    fields: tuple[Field, ...]
    omit_empty: bool = False  # public members whose text is empty are left out

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def public(self) -> list[Field]:
        return [f for f in self.fields if f.json is not None]


INBOUND_FILE_COLUMNS = [
    "InboundFileKey", "InboundFileId", "UsKey", "UsCommonCode", "ThemKey", "ThemCommonCode",
    "Filename", "Plaintext", "Ciphertext", "ReceivedAt", "TransactionId", "Processed",
]

OUTBOUND_FILE_COLUMNS = [
    "OutboundFileKey", "OutboundFileId", "UsKey", "UsCommonCode", "ThemKey", "ThemCommonCode",
    "Filename", "Plaintext", "Ciphertext", "CreatedAt", "Attempt1At", "Attempt2At",
    "Attempt3At", "Receipt", "Result", "Escalated", "EscalatedAt", "Debug",
    "EmpowerOutgoingEdiFileKey", "DoNotSend", "LastLocation", "Ciphered", "Posted",
]

# Outbound columns that may be NULL in a complete record.
OUTBOUND_OPTIONAL = (
    "Ciphertext", "Attempt1At", "Attempt2At", "Attempt3At", "Receipt", "Result",
    "EscalatedAt", "EmpowerOutgoingEdiFileKey", "LastLocation",
)

# Inbound listing record: column and public JSON name, in output order.
# Every field is required; Ciphertext is hidden.
INBOUND = RecordSpec(
    "inbound",
    (
        Field("InboundFileKey", "file_key"),
        Field("UsKey", "user_key"),
        Field("UsCommonCode", "us_common_code"),
        Field("ThemKey", "them_key"),
        Field("ThemCommonCode", "them_common_code"),
        Field("Filename", "file_name"),
        Field("Plaintext", "file_plain_text"),
        Field("Ciphertext", None),
        Field("ReceivedAt", "file_received_at"),
        Field("TransactionId", "transaction_id"),
        Field("Processed", "processed"),
        Field("InboundFileId", "inbound_file_id"),
        Field("NaesbUserKey", "naesb_user_key"),
        Field("Inactive", "inactive"),
        Field("UsName", "us_name"),
        Field("ThemName", "ThemName"),
    ),
)

# Outbound listing record: column, public JSON name, required, optional object.
# Ciphertext and Ciphered are hidden; empty public texts are omitted.
OUTBOUND = RecordSpec(
    "outbound",
    (
        Field("OutboundFileKey", "outbound_file_key"),
        Field("NaesbUserKey", "naesb_user_key"),
        Field("UsKey", "us_key"),
        Field("UsCommonCode", "us_common_code"),
        Field("ThemKey", "them_key"),
        Field("ThemCommonCode", "them_common_code"),
        Field("Filename", "file_name"),
        Field("Plaintext", "file_plain_text"),
        Field("Ciphertext", None, required=False),
        Field("Attempt1At", "attempt_1_at", required=False, optional_object=True),
        Field("Attempt2At", "attempt_2_at", required=False, optional_object=True),
        Field("Attempt3At", "attempt_3_at", required=False, optional_object=True),
        Field("Receipt", "receipt", required=False, optional_object=True),
        Field("Result", "result", required=False, optional_object=True),
        Field("Escalated", "escalated"),
        Field("EscalatedAt", "escalated_at", required=False, optional_object=True),
        Field("Debug", "debug"),
        Field("CreatedAt", "created_at"),
        Field("EmpowerOutgoingEdiFileKey", "empower_outgoing_edi_file_key", required=False,
              optional_object=True),
        Field("DoNotSend", "do_not_send"),
        Field("LastLocation", "last_location", required=False, optional_object=True),
        Field("Ciphered", None),
        Field("Posted", "posted"),
        Field("OutboundFileId", "outbound_file_id"),
        Field("Inactive", "inactive"),
        Field("UsName", "us_name"),
        Field("ThemName", "ThemName"),
    ),
    omit_empty=True,
)

# Account record; the stored admin flag is never read.
USER = RecordSpec(
    "user",
    (
        Field("NaesbUserKey", "user_key"),
        Field("Name", "user_name"),
        Field("Email", "user_email"),
        Field("IsAdmin", "user_admin"),
    ),
)


def project(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Selects the columns of ``spec`` in its order."""
    return df.select(*spec.columns)


def missing_fields(columns: list[str]) -> Column:
    """Names of the given columns that are NULL, in the given order (may be empty)."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )


def any_missing(columns: list[str]) -> Column:
    """True when any of the given columns is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def check_required(df: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``missing``: the required columns that are NULL in each row."""
    return df.withColumn("missing", missing_fields(columns))


def project_inbound(joined: DataFrame) -> DataFrame:
    """The sixteen inbound listing columns, in order."""
    return project(joined, INBOUND)


def project_outbound(joined: DataFrame) -> DataFrame:
    """The 27 outbound listing columns, in order."""
    return project(joined, OUTBOUND)


def user_profile(users: DataFrame) -> DataFrame:
    """Key, name and email of each account, never the password; the stored admin
    flag is not read and grants nothing, so ``IsAdmin`` is false."""
    return users.select("NaesbUserKey", "Name", "Email", F.lit(False).alias("IsAdmin"))


def first_match(df: DataFrame, by: list[str], order_by: list[str]) -> DataFrame:
    """One row per ``by`` group: the first by ``order_by`` (ascending).

    Written as ``row_number() == 1``, which Spark plans with a group limit on
    each side of the shuffle, so a group with many rows sends one per task.
    """
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_first", rank).where(F.col("_first") == 1).drop("_first")
