"""Account jobs over the login log: checks, sessions, reviews and bursts.

A login attempt succeeds when its normalised email and exact password match
an account whose Name is set (see ``fileledger.operators.credentials``).
Every job here starts from that one match, computed as an equi-join against
the winning account of each credential pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.functions.text import email_norm, epoch_micros, epoch_seconds, from_epoch_seconds
from fileledger.functions.tokens import b64url_encode, go_json_escape, hmac_hex, with_signing_key
from fileledger.operators.credentials import match_credentials, successful_logins
from fileledger.operators.entitlements import active_grant_rows
from fileledger.operators.sweeps import interval_events, open_counts
from fileledger.plans.base import case_sensitive_job, ledger_job

SESSION_TTL = 3600
TOKEN_HEADER = '{"alg":"HS256","typ":"JWT"}'


@case_sensitive_job
def login_check(ledger) -> DataFrame:
    """Every distinct login attempt: succeeded or not, and the public profile.

    Both ``email`` (as submitted) and ``Email`` (the account's) are columns. Stored results are
    read with ``spark.sql.caseSensitive`` on, and temporary views belong to ``result.sparkSession``.
    """
    return match_credentials(ledger.login_attempts, ledger.ledger_users).select(
        "attempt_id", "ts", "email", "authenticated", "NaesbUserKey", "Name",
        F.col("AccountEmail").alias("Email"), "IsAdmin")


def claims_of(logins: DataFrame, issuer: str, ttl: int = SESSION_TTL) -> DataFrame:
    iat = epoch_seconds(F.col("ts"))
    return logins.select(
        "attempt_id", F.col("email").alias("name"), F.lit(issuer).alias("iss"),
        iat.alias("iat"), (iat + F.lit(ttl)).alias("exp"))


@ledger_job
def session_claims(ledger, issuer: str, ttl: int = SESSION_TTL) -> DataFrame:
    """The session-token claims each successful login would be issued."""
    if not issuer:
        raise ValueError("an issuer is required")
    return claims_of(successful_logins(ledger.login_attempts, ledger.ledger_users), issuer, ttl)


def signed_token(name, iat, exp, issuer: str):
    """The HS256 token of the claims {name, exp, iat, iss}, as issued at login, signed
    with the row's signing key."""
    claims = F.to_json(F.struct(name.alias("name"), exp.alias("exp"), iat.alias("iat"),
                                F.lit(issuer).alias("iss")))
    header = b64url_encode(F.lit(TOKEN_HEADER.encode("utf-8")))
    signing_input = F.concat(header, F.lit("."),
                             b64url_encode(F.encode(go_json_escape(claims), "UTF-8")))
    signature = b64url_encode(F.unhex(hmac_hex(F.encode(signing_input, "UTF-8"), "HS256")))
    return F.concat(signing_input, F.lit("."), signature)


@ledger_job
def login_responses(ledger, secret: str, issuer: str) -> DataFrame:
    """The response of the login route to each distinct attempt."""
    if not issuer:
        raise ValueError("an issuer is required")
    checked = with_signing_key(match_credentials(ledger.login_attempts, ledger.ledger_users), secret)
    ok = F.col("authenticated")
    iat = epoch_seconds(F.col("ts"))
    exp = iat + F.lit(SESSION_TTL)
    return checked.select(
        "attempt_id",
        F.when(ok, F.lit(200)).otherwise(F.lit(401)).alias("status"),
        F.col("NaesbUserKey").alias("user_key"),
        F.col("Name").alias("user_name"),
        F.col("AccountEmail").alias("user_email"),
        F.col("IsAdmin").alias("user_admin"),
        F.when(ok, iat).alias("iat"),
        F.when(ok, exp).alias("exp"),
        F.when(ok, signed_token(F.col("email"), iat, exp, issuer)).alias("token"),
    )


def login_response_json(responses: DataFrame) -> DataFrame:
    """One JSON body per attempt: token and user on success, else a failure."""
    user = F.struct(F.col("user_key"), F.col("user_name"), F.col("user_email"), F.col("user_admin"))
    body = F.when(F.col("status") == 200, F.to_json(F.struct(F.col("token"), user.alias("user")))) \
        .otherwise(F.to_json(F.struct(F.lit("unauthorized").alias("error"))))
    return responses.select("attempt_id", "status", body.alias("body"))


def write_login_responses(responses: DataFrame, path: str, mode: str = "overwrite") -> None:
    login_response_json(responses).write.mode(mode).json(path)


@ledger_job
def user_profiles(ledger) -> DataFrame:
    """The public profile of every account; the password is never selected."""
    return ledger.ledger_users.select("NaesbUserKey", "Name", "Email",
                                      F.lit(False).alias("IsAdmin"))


@ledger_job
def user_directory_export(ledger) -> DataFrame:
    """Account records under public names, flagging those missing Name or Email."""
    return ledger.ledger_users.select(
        F.col("NaesbUserKey").alias("user_key"), F.col("Name").alias("user_name"),
        F.col("Email").alias("user_email"), F.lit(False).alias("user_admin"),
        (F.col("Name").isNull() | F.col("Email").isNull()).alias("rejected"))


def write_user_directory(directory: DataFrame, path: str, rejects_path: str,
                         mode: str = "overwrite") -> None:
    """Writes complete account records as JSON Lines and the rest separately."""
    public = ["user_key", "user_name", "user_email", "user_admin"]
    directory.where(~F.col("rejected")).select(*public).write.mode(mode).json(path)
    directory.where(F.col("rejected")).select(*public).write.mode(mode).json(rejects_path)


@ledger_job
def shared_credentials_audit(ledger) -> DataFrame:
    """Login names held by several accounts, and which account their logins choose."""
    users = ledger.ledger_users.where(F.col("Email").isNotNull())
    return (
        users.groupBy(email_norm(F.col("Email")).alias("email_norm"))
        .agg(F.count(F.lit(1)).alias("n_accounts"),
             F.countDistinct("Password").alias("n_passwords"),
             F.min("NaesbUserKey").alias("winner_key"))
        .where(F.col("n_accounts") >= 2)
    )


@ledger_job
def failed_login_bursts(ledger, window_minutes: int = 10, threshold: int = 5) -> DataFrame:
    """Failed logins that are at least the ``threshold``-th failure of their
    email within ``window_minutes`` (the attempt itself and equal times included)."""
    checked = match_credentials(ledger.login_attempts, ledger.ledger_users)
    failed = checked.where(~F.col("authenticated") & (F.length(F.col("email")) > 0)).select(
        "attempt_id", "ts", email_norm(F.col("email")).alias("email_norm"),
        epoch_micros(F.col("ts")).alias("t"))
    width = window_minutes * 60 * 1_000_000
    events = interval_events(failed, "email_norm", F.col("t"), F.col("t") + F.lit(width))
    queries = failed.select("email_norm", "t", F.lit(0).alias("delta"),
                            F.lit(True).alias("is_query"), "attempt_id", "ts")
    events = events.withColumn("attempt_id", F.lit(None).cast("long")) \
        .withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    counted = open_counts(events.unionByName(queries), "email_norm", "t", "delta", "is_query",
                          bucket_width=86400 * 1_000_000)
    return counted.where(F.col("is_query") & (F.col("open_count") >= threshold)).select(
        "attempt_id", "email_norm", "ts", F.col("open_count").cast("long").alias("failures_in_window"))


def known_emails(users: DataFrame) -> DataFrame:
    return users.where(F.col("Email").isNotNull()).select(
        email_norm(F.col("Email")).alias("_email_norm")).distinct()


@ledger_job
def login_failure_rate_daily(ledger) -> DataFrame:
    """Per calendar day: attempts, successes, failures, unknown addresses, failure rate."""
    checked = match_credentials(ledger.login_attempts, ledger.ledger_users).withColumn(
        "_email_norm", email_norm(F.col("email")))
    known = known_emails(ledger.ledger_users).withColumn("_known", F.lit(True))
    tagged = checked.join(known, on="_email_norm", how="left")
    return tagged.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.sum(F.col("authenticated").cast("long")).alias("n_success"),
        F.sum((~F.col("authenticated")).cast("long")).alias("n_failed"),
        F.sum(F.col("_known").isNull().cast("long")).alias("n_unknown_email"),
    ).withColumn("failure_rate", F.col("n_failed") / F.col("n_attempts"))


def session_intervals(ledger) -> DataFrame:
    """Each successful login as a session: email_norm, attempt_id and iat."""
    return successful_logins(ledger.login_attempts, ledger.ledger_users).select(
        email_norm(F.col("email")).alias("email_norm"), "attempt_id",
        epoch_seconds(F.col("ts")).alias("iat"))


@ledger_job
def overlapping_sessions(ledger) -> DataFrame:
    """Per login name: the most sessions valid at one second, and the first such second."""
    sessions = session_intervals(ledger)
    events = interval_events(sessions, "email_norm", F.col("iat"),
                             F.col("iat") + F.lit(SESSION_TTL + 1))
    queries = sessions.select("email_norm", F.col("iat").alias("t"), F.lit(0).alias("delta"),
                              F.lit(True).alias("is_query"))
    counted = open_counts(events.unionByName(queries), "email_norm", "t", "delta", "is_query")
    peaks = counted.where("is_query").groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.max(F.struct(F.col("open_count"), (-F.col("t")).alias("neg_t"))).alias("_peak"))
    return peaks.select(
        "email_norm", "n_sessions",
        F.col("_peak.open_count").cast("long").alias("max_concurrent"),
        from_epoch_seconds(-F.col("_peak.neg_t")).alias("max_at"))


def login_activity(ledger) -> DataFrame:
    """Per chosen account: number of successful logins and the latest one."""
    return successful_logins(ledger.login_attempts, ledger.ledger_users).groupBy(
        "NaesbUserKey").agg(F.count(F.lit(1)).alias("n_logins"),
                            F.max("ts").alias("last_login_at"))


@ledger_job
def dormant_accounts(ledger, as_of=None, period_days: int = 90) -> DataFrame:
    """Accounts holding active grants without a successful login for ``period_days``.

    ``as_of`` defaults to the latest attempt time in the log.
    """
    as_of_col = (F.lit(as_of).cast("timestamp_ntz") if as_of is not None
                 else ledger.login_attempts.agg(F.max("ts")).scalar())
    orgs = active_grant_rows(ledger.user_grants).groupBy("NaesbUserKey").agg(
        F.countDistinct("UsKey").alias("n_active_orgs"))
    users = ledger.ledger_users.select("NaesbUserKey", "Email")
    cutoff = F.timestamp_add("DAY", F.lit(-period_days), as_of_col)
    return (
        users.join(orgs, on="NaesbUserKey", how="inner")
        .join(login_activity(ledger), on="NaesbUserKey", how="left")
        .where(F.col("last_login_at").isNull() | (F.col("last_login_at") < cutoff))
        .select("NaesbUserKey", "Email", "last_login_at", "n_active_orgs")
    )


@ledger_job
def access_review_report(ledger) -> DataFrame:
    """One review line per account: organisations active and inactive, the stored
    admin flag and login activity."""
    per_org = ledger.user_grants.groupBy("NaesbUserKey", "UsKey").agg(
        F.max(F.coalesce(F.col("Inactive") == F.lit(False), F.lit(False))).alias("_active"))
    per_user = per_org.groupBy("NaesbUserKey").agg(
        F.sum(F.col("_active").cast("long")).alias("n_active_orgs"),
        F.sum((~F.col("_active")).cast("long")).alias("n_inactive_orgs"))
    return (
        ledger.ledger_users.select("NaesbUserKey", F.col("IsAdmin").alias("stored_admin"))
        .join(per_user, on="NaesbUserKey", how="left")
        .join(login_activity(ledger), on="NaesbUserKey", how="left")
        .select("NaesbUserKey",
                F.coalesce("n_active_orgs", F.lit(0)).cast("long").alias("n_active_orgs"),
                F.coalesce("n_inactive_orgs", F.lit(0)).cast("long").alias("n_inactive_orgs"),
                "stored_admin",
                F.coalesce("n_logins", F.lit(0)).cast("long").alias("n_logins"),
                "last_login_at")
    )


@ledger_job
def daily_active_users_approx(ledger, relative_sd: float = 0.01) -> DataFrame:
    """Per day: exact attempt count and the approximate number of distinct accounts
    that logged in (HyperLogLog++ with relative error ``relative_sd``)."""
    checked = match_credentials(ledger.login_attempts, ledger.ledger_users)
    return checked.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.approx_count_distinct(F.when(F.col("authenticated"), F.col("NaesbUserKey")),
                                relative_sd).alias("approx_active"))
