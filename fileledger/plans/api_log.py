"""Jobs over the API request log: token audits, request replay and usage.

Every request is judged by its own bearer token with the request's time as
"now" (see ``fileledger.operators.tokens``), so reruns agree. Listing sizes
come from per-organisation counts, never from materialising the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.functions.keys import guid_text
from fileledger.functions.text import email_norm, epoch_seconds, from_epoch_seconds, truncate_to_hour
from fileledger.operators.credentials import match_credentials
from fileledger.operators.dedup import one_per_key
from fileledger.operators.entitlements import active_grant_rows
from fileledger.operators.requests import parse_requests
from fileledger.operators.sweeps import count_since, interval_events, open_counts
from fileledger.operators.tokens import SIGNED_STATUSES, audit_tokens
from fileledger.plans.accounts import SESSION_TTL, session_intervals, successful_logins
from fileledger.plans.base import ledger_job
from fileledger.plans.listings import (
    ROUTES, batch_listing, spec_for, with_listing_counts,
)
from fileledger.functions.jsonout import public_frame


def audited_requests(ledger, secret: str, *, parse: bool = False) -> DataFrame:
    """Distinct requests with their token ``status``, ``name`` and claims, and
    with ``parse`` also the requested ``id`` and ``is_valid``.

    Copies of a request are identical, so auditing and parsing before dropping
    copies gives the same results, and the body parser's branches stay plain
    scans. Copies are then dropped by key with a sort-based aggregation: the
    token expressions are large, and fusing them into a hash aggregation's
    generated code would exceed the JVM's method size limit and fall back to
    interpreted execution.
    """
    audited = audit_tokens(ledger.api_requests, secret)
    if parse:
        audited = parse_requests(audited)
    return audited.dropDuplicates(["request_id"])


def signed_requests(ledger, secret: str) -> DataFrame:
    """Distinct requests whose token signature holds."""
    return audited_requests(ledger, secret).where(F.col("status").isin(*SIGNED_STATUSES))


@ledger_job
def token_audit(ledger, secret: str) -> DataFrame:
    """Was each request's bearer token valid when it was used, and for whom."""
    return audited_requests(ledger, secret).select("request_id", "name", "status")


def _direction_of_route() -> F.Column:
    out = None
    for direction, route in ROUTES.items():
        cond = F.col("route") == F.lit(route)
        out = F.when(cond, F.lit(direction)) if out is None else out.when(cond, F.lit(direction))
    return out


def replayed_requests(ledger, secret: str) -> DataFrame:
    """Each distinct request with ts, route, token_status, outcome and n_rows."""
    parsed = audited_requests(ledger, secret, parse=True).withColumn(
        "direction", _direction_of_route())
    answerable = F.col("direction").isNotNull() & (F.col("status") == "valid") & F.col("is_valid")
    joined = with_listing_counts(
        ledger, parsed, F.when(answerable, F.col("id")), F.col("direction"),
        ["request_id", "ts", "route", "status", "is_valid", "id", "direction"])
    outcome = (
        F.when(F.col("direction").isNull(), F.lit("not_found"))
        .when(F.col("status") != F.lit("valid"), F.lit("unauthorized"))
        .when(~F.col("is_valid"), F.lit("bad_request"))
        .when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, F.lit("no_rows"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id", "ts", "route", F.col("status").alias("token_status"),
        outcome.alias("outcome"), "id",
        F.when(outcome == "ok", F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
    )


@ledger_job
def api_request_replay(ledger, secret: str) -> DataFrame:
    """The whole API log replayed: token check, then listing outcome and size."""
    return replayed_requests(ledger, secret).select(
        "request_id", "route", "token_status", "outcome", "n_rows")


def write_replayed_listings(ledger, secret: str, path: str, mode: str = "overwrite") -> None:
    """Writes the listing rows of every answered request as redacted JSON Lines
    tagged with ``request_id``, one folder per direction."""
    ok = replayed_requests(ledger, secret).where(F.col("outcome") == "ok")
    for direction, route in ROUTES.items():
        wanted = ok.where(F.col("route") == route).select("request_id")
        rows = batch_listing(ledger, direction).join(wanted, on="request_id", how="left_semi")
        public_frame(rows, spec_for(direction), "request_id").write.mode(mode).json(
            f"{path}/{direction}")


@ledger_job
def request_outcome_daily(ledger, secret: str) -> DataFrame:
    """Per day and route: how requests fared from token check to answered listing."""
    replay = replayed_requests(ledger, secret)

    def n(outcome):
        return F.sum((F.col("outcome") == outcome).cast("long")).alias(f"n_{outcome}")

    return replay.groupBy(F.to_date("ts").alias("day"), "route").agg(
        F.count(F.lit(1)).alias("n_requests"), n("not_found"), n("unauthorized"),
        n("bad_request"), n("no_rows"), n("ok"),
        F.sum("n_rows").cast("long").alias("n_listing_rows"))


def account_of_login_name(users: DataFrame) -> DataFrame:
    """Per normalised email: the account key a token name resolves to (smallest)."""
    return users.where(F.col("Email").isNotNull()).groupBy(
        email_norm(F.col("Email")).alias("_name_norm")).agg(
        F.min("NaesbUserKey").alias("token_user_key"))


@ledger_job
def cross_user_listing_audit(ledger, secret: str) -> DataFrame:
    """Authorised listing requests asking for another account's files."""
    parsed = audited_requests(ledger, secret, parse=True).withColumn(
        "direction", _direction_of_route())
    asked = parsed.where(F.col("direction").isNotNull() & (F.col("status") == "valid")
                         & F.col("is_valid")).withColumn("requested_key", guid_text(F.col("id"))) \
        .where(F.col("requested_key").isNotNull())
    resolved = asked.withColumn("_name_norm", email_norm(F.col("name"))).join(
        account_of_login_name(ledger.ledger_users), on="_name_norm", how="left")
    flagged = resolved.where(F.col("token_user_key").isNull()
                             | (F.col("token_user_key") != F.col("requested_key")))
    counted = with_listing_counts(ledger, flagged, F.col("id"), F.col("direction"),
                                  ["request_id", "name", "token_user_key", "requested_key"])
    return counted.select("request_id", F.col("name").alias("token_name"), "token_user_key",
                          "requested_key", "n_rows")


@ledger_job
def token_session_usage(ledger, secret: str) -> DataFrame:
    """Per issued token (name, iat): requests inside, before and after its window."""
    signed = signed_requests(ledger, secret)

    def n(status):
        return F.sum((F.col("status") == status).cast("long")).alias(f"n_{status}")

    return signed.groupBy("name", F.col("claim_iat").alias("iat")).agg(
        F.count(F.lit(1)).alias("n_requests"), n("valid"), n("expired"), n("not_yet_valid"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


@ledger_job
def api_rate_outliers(ledger, secret: str, threshold: int = 10) -> DataFrame:
    """Login names with at least ``threshold`` signed requests in one clock hour."""
    signed = signed_requests(ledger, secret).where(F.col("name").isNotNull())
    return signed.groupBy(email_norm(F.col("name")).alias("name_norm"),
                          truncate_to_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests")).where(F.col("n_requests") >= threshold)


@ledger_job
def heavy_hitter_tokens(ledger, secret: str, share: float = 0.01) -> DataFrame:
    """Login names behind at least ``share`` of the signed traffic.

    Counts are exact: a grouped count with map-side partial aggregation is as
    cheap as a sketch here, since a hot name collapses before the shuffle.
    """
    signed = signed_requests(ledger, secret).where(F.col("name").isNotNull())
    total = signed.agg(F.count(F.lit(1))).scalar()
    return signed.groupBy(email_norm(F.col("name")).alias("name_norm")).agg(
        F.count(F.lit(1)).alias("est_requests")).where(
        F.col("est_requests") >= F.lit(share) * total)


@ledger_job
def session_request_attribution(ledger, secret: str) -> DataFrame:
    """Each signed request with the login sessions whose validity covers it."""
    requests = signed_requests(ledger, secret).where(F.col("name").isNotNull()).select(
        "request_id", "name", email_norm(F.col("name")).alias("email_norm"),
        epoch_seconds(F.col("ts")).alias("t"))
    sessions = session_intervals(ledger).withColumn(
        "session", F.struct(F.col("iat"), F.col("attempt_id")))
    events = interval_events(sessions, "email_norm", F.col("iat"),
                             F.col("iat") + F.lit(SESSION_TTL + 1), "attempt_id", "session")
    events = events.withColumn("request_id", F.lit(None).cast("long")) \
        .withColumn("name", F.lit(None).cast("string"))
    queries = requests.select(
        "email_norm", "t", F.lit(0).alias("delta"), F.lit(True).alias("is_query"),
        F.lit(None).cast("long").alias("attempt_id"),
        F.lit(None).cast(sessions.schema["session"].dataType).alias("session"),
        "request_id", "name")
    counted = open_counts(events.unionByName(queries), "email_norm", "t", "delta", "is_query",
                          bucket_width=3600, last_of=("attempt_id", "session"))
    return counted.where("is_query").select(
        "request_id", "name", F.col("open_count").cast("long").alias("n_sessions"),
        F.when(F.col("open_count") > 0, F.col("last_value.attempt_id")).alias("session_id"))


@ledger_job
def session_first_use(ledger, secret: str) -> DataFrame:
    """Per login session that covered at least one signed request: how many
    requests it was the latest covering session for, and how long after the
    login the first of them came."""
    attributed = session_request_attribution.on(ledger, secret).where(
        F.col("session_id").isNotNull())
    requests = one_per_key(ledger.api_requests.select("request_id", "ts"), "request_id")
    logins = one_per_key(ledger.login_attempts.select("attempt_id", "ts"), "attempt_id") \
        .withColumnRenamed("ts", "login_ts")
    used = attributed.join(requests, on="request_id").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("ts").alias("first_request_at"))
    return used.join(logins, used.session_id == logins.attempt_id).select(
        "session_id", "login_ts", "first_request_at", "n_requests",
        (epoch_seconds(F.col("first_request_at")) - epoch_seconds(F.col("login_ts")))
        .alias("first_use_s"))


@ledger_job
def unused_grants(ledger, secret: str) -> DataFrame:
    """Least-privilege review: every distinct active grant (user, organisation) with
    the number of authorised listing requests its user made, whoever's files they
    asked for, and the latest one; ``unused`` grants belong to users who made none."""
    made = audited_requests(ledger, secret, parse=True).where(
        _direction_of_route().isNotNull() & (F.col("status") == "valid") & F.col("is_valid"))
    used = made.groupBy(email_norm(F.col("name")).alias("_name_norm")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.max("ts").alias("last_request_at")).join(
        account_of_login_name(ledger.ledger_users), on="_name_norm").select(
        F.col("token_user_key").alias("NaesbUserKey"), "n_requests", "last_request_at")
    grants = active_grant_rows(ledger.user_grants).select("NaesbUserKey", "UsKey").distinct()
    return grants.join(used, on="NaesbUserKey", how="left").select(
        "NaesbUserKey", "UsKey",
        F.coalesce(F.col("n_requests"), F.lit(0)).cast("long").alias("n_requests"),
        "last_request_at", F.col("n_requests").isNull().alias("unused"))


@ledger_job
def request_latency_by_route(ledger, secret: str) -> DataFrame:
    """Per route and login day, the time from a login to the first signed request
    of its session."""
    sessions = successful_logins(ledger.login_attempts, ledger.ledger_users).select(
        F.col("email").alias("name"), epoch_seconds(F.col("ts")).alias("claim_iat")).distinct()
    first = signed_requests(ledger, secret).where(epoch_seconds(F.col("ts")) >= F.col("claim_iat")).groupBy(
        "name", "claim_iat").agg(F.min(F.struct("ts", "request_id", "route")).alias("first"))
    latency = first.join(sessions, on=["name", "claim_iat"]).select(
        "first.route", F.to_date(from_epoch_seconds(F.col("claim_iat"))).alias("day"),
        (epoch_seconds(F.col("first.ts")) - F.col("claim_iat")).alias("latency"))
    return latency.groupBy("route", "day").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.median("latency").alias("median_s"),
        F.max("latency").alias("max_s"))


@ledger_job
def guessed_login_report(ledger, secret: str, min_failures: int = 3) -> DataFrame:
    """Successful logins after at least ``min_failures`` failed ones in a row, which may
    be guessed passwords, and what their session tokens were used for.

    Attempts belong together by email, whatever its case. Each row counts the failures since
    the email's previous success, the requests made with a valid token of the login, and the other accounts
    whose files these asked for.
    """
    checked = match_credentials(ledger.login_attempts, ledger.ledger_users).withColumn(
        "login", email_norm(F.col("email"))).where(F.length("login") > 0)
    runs = count_since(checked.select("attempt_id", "ts", "email", "login", "NaesbUserKey", "authenticated"),
                       "login", ["ts", "attempt_id"], "authenticated", F.col("ts").cast("date"))
    guessed = runs.where("authenticated").where(F.col("n_since") >= min_failures).select(
        "attempt_id", "ts", "NaesbUserKey", F.col("n_since").alias("n_failures"),
        F.col("email").alias("name"), epoch_seconds(F.col("ts")).alias("claim_iat"))
    used = audited_requests(ledger, secret, parse=True).where("status = 'valid'").select(
        "request_id", "name", "claim_iat", F.when(F.col("is_valid"), F.upper("id")).alias("asked"))
    usage = guessed.join(used, ["name", "claim_iat"]).groupBy("attempt_id").agg(
        F.count("*").alias("n_requests"),
        F.countDistinct(F.when(F.col("asked") != F.col("NaesbUserKey"), F.col("asked"))).alias("n_other_keys"))
    none = F.lit(0).cast("long")
    return guessed.join(usage, "attempt_id", "left").select(
        "attempt_id", "ts", "NaesbUserKey", "n_failures", F.coalesce("n_requests", none).alias("n_requests"),
        F.coalesce("n_other_keys", none).alias("n_other_keys"))
