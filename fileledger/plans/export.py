"""Redacted JSON export of listing requests.

Each distinct request on a listing route gets one outcome: ``bad_request``
for a body without a usable id, ``no_rows`` for an empty listing (keys not in
GUID form included), ``ok`` otherwise, with its row count and the number of
rows missing a required value. Outcomes come from per-organisation counts;
only the export itself touches the rows, which go out as JSON Lines under the
public field names, complete rows and incomplete rows to separate folders,
never with ciphertext.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.functions.jsonout import public_frame
from fileledger.operators.entitlements import spec_for
from fileledger.operators.records import any_missing
from fileledger.plans.base import ledger_job
from fileledger.plans.listings import batch_listing, route_requests, with_listing_counts


def export_outcomes(ledger, direction: str) -> DataFrame:
    requests = route_requests(ledger, direction)
    joined = with_listing_counts(ledger, requests, F.when(F.col("is_valid"), F.col("id")),
                                 F.lit(direction), ["request_id", "is_valid"])
    n_rows = F.col("n_rows")
    status = (F.when(~F.col("is_valid"), F.lit("bad_request"))
              .when(n_rows == 0, F.lit("no_rows")).otherwise(F.lit("ok")))
    ok = status == "ok"
    return joined.select(
        "request_id", status.alias("status"),
        F.when(ok, n_rows).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        F.when(ok, F.coalesce(F.col("n_rejected"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("n_rejected"))


@ledger_job
def listing_export(ledger, direction: str = "inbound") -> DataFrame:
    """One outcome per listing request of ``direction``: status, rows and rejects."""
    return export_outcomes(ledger, direction)


def write_listing_export(ledger, direction: str, path: str, rejects_path: str,
                         mode: str = "overwrite") -> DataFrame:
    """Writes accepted and rejected listing rows as redacted JSON Lines tagged
    with ``request_id``, and returns the per-request outcomes."""
    spec = spec_for(direction)
    rows = batch_listing(ledger, direction).withColumn("_rejected", any_missing(spec.required))
    public_frame(rows.where(~F.col("_rejected")), spec, "request_id").write.mode(mode).json(path)
    public_frame(rows.where(F.col("_rejected")), spec, "request_id").write.mode(mode).json(
        rejects_path)
    return export_outcomes(ledger, direction)


# SQL conditions, over files f, orgs o and partners p, that make a listing row
# incomplete (grant columns of an active grant are never NULL).
MISSING_SQL = {
    "inbound": " OR ".join([f"f.{c} IS NULL" for c in (
        "InboundFileKey", "InboundFileId", "UsKey", "UsCommonCode", "ThemKey", "ThemCommonCode",
        "Filename", "Plaintext", "Ciphertext", "ReceivedAt", "TransactionId", "Processed")]
        + ["o.Name IS NULL", "p.Name IS NULL"]),
    "outbound": " OR ".join([f"f.{c} IS NULL" for c in (
        "OutboundFileKey", "OutboundFileId", "UsKey", "UsCommonCode", "ThemKey", "ThemCommonCode",
        "Filename", "Plaintext", "CreatedAt", "Escalated", "Debug", "DoNotSend", "Ciphered",
        "Posted")] + ["o.Name IS NULL", "p.Name IS NULL"]),
}


def listing_export_sql(direction: str = "inbound") -> str:
    """Reference SQL of the per-request export outcomes of ``direction``."""
    from fileledger.plans.base import reference_sql, sql_literal
    from fileledger.plans.listings import ROUTES

    return reference_sql("listing_export", route=sql_literal(ROUTES[direction]),
                         files=f"{direction}_files", missing=MISSING_SQL[direction])
