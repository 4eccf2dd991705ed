"""Listings: the files a user may see, for one user or a whole request log.

The one-user listings are the core query of the ledger: files of every
organisation on which the user holds an active grant, with the organisation's
and partner's names. The key parameter becomes a literal filter that reaches
the Parquet scan of the grants, so the join starts from a handful of rows.

The batch listings answer every logged listing request in one pass. Requests
are narrowed to their users' active grants before the file table is touched;
the result equals the union of the one-user listing over the requests.

Row counts per request never need the rows themselves: a listing's size is
the sum, over the user's active grants, of the number of listable rows of the
grant's organisation, and that per-organisation count is one small
aggregation of the file table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.functions.jsonout import public_record
from fileledger.functions.keys import guid_text
from fileledger.operators.dedup import one_per_key
from fileledger.operators.entitlements import (
    active_grant_rows,
    active_grants as grants_of_user,
    dealt_by_org,
    join_orgs,
    join_partners,
    listing,
    requested_grants,
    spec_for,
)
from fileledger.operators.records import any_missing
from fileledger.operators.requests import parse_requests
from fileledger.plans.base import ledger_job

ROUTES = {"inbound": "/api/inboundfiles", "outbound": "/api/outboundfiles"}
FILE_KEYS = {"inbound": "InboundFileKey", "outbound": "OutboundFileKey"}


def files_of(ledger, direction: str) -> DataFrame:
    spec_for(direction)
    return ledger.inbound_files if direction == "inbound" else ledger.outbound_files


@ledger_job
def active_grants(ledger, user_key: str) -> DataFrame:
    """The active grant rows of one user; an invalid key gives no rows."""
    return grants_of_user(ledger.user_grants, user_key).select("NaesbUserKey", "UsKey", "Inactive")


def user_listing(ledger, direction: str, user_key: str) -> DataFrame:
    grants = grants_of_user(ledger.user_grants, user_key)
    return listing(files_of(ledger, direction), grants, ledger.us_orgs, ledger.them_partners,
                   direction)


@ledger_job
def inbound_listing(ledger, user_key: str) -> DataFrame:
    """Inbound files ``user_key`` may see, with organisation and partner names."""
    return user_listing(ledger, "inbound", user_key)


@ledger_job
def outbound_listing(ledger, user_key: str) -> DataFrame:
    """Outbound files ``user_key`` may see, with attempts, receipt and escalation."""
    return user_listing(ledger, "outbound", user_key)


@ledger_job
def request_parse(ledger) -> DataFrame:
    """One row per distinct request: the requested key and whether the body is valid."""
    requests = one_per_key(ledger.api_requests.select("request_id", "body"), "request_id")
    return parse_requests(requests).select("request_id", "id", "is_valid")


def route_requests(ledger, direction: str) -> DataFrame:
    """Distinct requests on the listing route of ``direction``, parsed.

    Copies of a request are identical, so bodies are parsed before copies are
    dropped: the parser's two branches stay plain scans, and one shuffle
    follows.
    """
    logged = ledger.api_requests.where(F.col("route") == F.lit(ROUTES[direction]))
    return one_per_key(parse_requests(logged.select("request_id", "body")), "request_id")


def batch_listing(ledger, direction: str) -> DataFrame:
    requests = route_requests(ledger, direction).where(F.col("is_valid"))
    grants = requested_grants(requests, ledger.user_grants)
    return listing(files_of(ledger, direction), grants, ledger.us_orgs, ledger.them_partners,
                   direction, extra=("request_id",), fan_out_last=True)


@ledger_job
def batch_inbound_listing(ledger) -> DataFrame:
    """Every logged inbound-listing request answered in one pass."""
    return batch_listing(ledger, "inbound")


@ledger_job
def batch_outbound_listing(ledger) -> DataFrame:
    """Every logged outbound-listing request answered in one pass."""
    return batch_listing(ledger, "outbound")


def org_listing_counts(ledger, direction: str) -> DataFrame:
    """Per organisation: listable rows of one grant, and how many are incomplete.

    ``n_rows`` counts the rows of files joined to the organisation and
    partner tables (repeats multiply); ``n_rejected`` those with a NULL in a
    required listing column. A user's listing size is the sum of ``n_rows``
    over its active grant rows.
    """
    spec = spec_for(direction)
    named = join_partners(join_orgs(files_of(ledger, direction), ledger.us_orgs),
                          ledger.them_partners)
    file_side = [c for c in spec.required if c not in ("NaesbUserKey", "Inactive")]
    return named.groupBy("UsKey").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(any_missing(file_side).cast("long")).alias("n_rejected"),
    )


def org_listing_counts_both(ledger) -> DataFrame:
    """``org_listing_counts`` of both directions, with a ``direction`` column."""
    return org_listing_counts(ledger, "inbound").withColumn("direction", F.lit("inbound")) \
        .unionByName(org_listing_counts(ledger, "outbound").withColumn("direction", F.lit("outbound")))


def user_listing_counts(ledger) -> DataFrame:
    """Per user key with active grants and direction: the rows of its listing,
    and how many of them are incomplete."""
    grants = active_grant_rows(ledger.user_grants).select("NaesbUserKey", "UsKey")
    return grants.join(org_listing_counts_both(ledger), on="UsKey").groupBy(
        "NaesbUserKey", "direction").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_rejected").alias("n_rejected"))


def with_listing_counts(ledger, requests: DataFrame, key: F.Column, direction: F.Column,
                        keep: list[str]) -> DataFrame:
    """One row per row of ``requests`` with ``n_rows`` and ``n_rejected`` of the
    listing of ``key`` (NULL: no listing) in ``direction``.

    Each user's listing is counted once and joined to its requests one to one.
    Keys compare upper-cased when they have the GUID form. Requests without a
    key join on their own id, which no user has, so they spread over all tasks.
    """
    counts = user_listing_counts(ledger).withColumnsRenamed(
        {"NaesbUserKey": "_user", "direction": "_direction"})
    tagged = requests.select(
        *keep, F.coalesce(guid_text(key), F.concat(F.lit("request "), F.col("request_id").cast("string")))
        .alias("_user"), direction.alias("_direction"))
    return tagged.join(counts, on=["_user", "_direction"], how="left").select(
        *keep, *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_rows", "n_rejected")))


def complete_rows(rows: DataFrame, direction: str) -> DataFrame:
    return rows.where(~any_missing(spec_for(direction).required))


@ledger_job
def inbound_public_records(ledger, user_key: str) -> DataFrame:
    """One user's complete inbound listing rows as public JSON records."""
    rows = complete_rows(user_listing(ledger, "inbound", user_key), "inbound")
    return rows.select(F.col("InboundFileKey").alias("file_key"),
                       public_record(spec_for("inbound")).alias("record"))


@ledger_job
def outbound_public_records(ledger, user_key: str) -> DataFrame:
    """One user's complete outbound listing rows as public JSON records."""
    rows = complete_rows(user_listing(ledger, "outbound", user_key), "outbound")
    return rows.select(F.col("OutboundFileKey").alias("file_key"),
                       public_record(spec_for("outbound")).alias("record"))


def user_grant_counts(ledger, direction: str) -> DataFrame:
    """Per user key with active grants: its listing size in ``direction``."""
    per_org = org_listing_counts(ledger, direction)
    return (
        active_grant_rows(ledger.user_grants).select("NaesbUserKey", "UsKey")
        .join(per_org, on="UsKey", how="inner")
        .groupBy("NaesbUserKey").agg(F.sum("n_rows").alias("n_rows"))
    )


@ledger_job
def user_visibility_counts(ledger) -> DataFrame:
    """For every account, the number of inbound and outbound listing rows."""
    inbound = user_grant_counts(ledger, "inbound").withColumnRenamed("n_rows", "inbound_rows")
    outbound = user_grant_counts(ledger, "outbound").withColumnRenamed("n_rows", "outbound_rows")
    users = ledger.ledger_users.select("NaesbUserKey")
    return (
        users.join(inbound, on="NaesbUserKey", how="left")
        .join(outbound, on="NaesbUserKey", how="left")
        .select("NaesbUserKey",
                F.coalesce("inbound_rows", F.lit(0)).cast("long").alias("inbound_rows"),
                F.coalesce("outbound_rows", F.lit(0)).cast("long").alias("outbound_rows"))
    )


def entitlement_paths(ledger, direction: str) -> DataFrame:
    """(NaesbUserKey, direction, file_key, n_paths) for one direction.

    Both sides are reduced before they meet: files to one row per (UsKey,
    file key) with the number of rows the key yields after the organisation
    and partner joins, grants to one row per (user, UsKey) with the number of
    active copies. n_paths is their product.
    """
    key = FILE_KEYS[direction]
    named = join_partners(join_orgs(files_of(ledger, direction), ledger.us_orgs),
                          ledger.them_partners)
    file_side = named.groupBy("UsKey", F.col(key).alias("file_key")).agg(
        F.count(F.lit(1)).alias("_file_rows"))
    grant_side = active_grant_rows(ledger.user_grants).groupBy("NaesbUserKey", "UsKey").agg(
        F.count(F.lit(1)).alias("_grant_rows"))
    return grant_side.join(dealt_by_org(file_side, "file_key"), on="UsKey", how="inner").select(
        "NaesbUserKey", F.lit(direction).alias("direction"), "file_key",
        (F.col("_grant_rows") * F.col("_file_rows")).alias("n_paths"),
    )


@ledger_job
def all_users_entitlements(ledger) -> DataFrame:
    """For every user key with grants, each visible file and its listing rows."""
    return entitlement_paths(ledger, "inbound").unionByName(entitlement_paths(ledger, "outbound"))


def write_entitlements(entitlements: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes entitlements as a Parquet table partitioned by direction."""
    entitlements.write.mode(mode).partitionBy("direction").parquet(path)
