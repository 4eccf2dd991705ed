"""A copy of the ledger's accounts, grants and logs without personal data.

Login names and account keys become pseudonyms: the HMAC of the original with a secret
salt. Equal originals have equal pseudonyms in all tables and all copies made with one
salt, so the tables still join; without the salt nobody can test a guess. Names,
passwords, tokens and request bodies are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileledger.functions.text import email_norm
from fileledger.functions.tokens import hmac_hex, with_signing_key
from fileledger.operators.credentials import match_credentials
from fileledger.plans.api_log import audited_requests
from fileledger.plans.base import ledger_job
from fileledger.sources.snapshots import commit_tables, read_current


def _pseudonym(kind: str, value: Column) -> Column:
    """The pseudonym of ``value`` (NULL stays NULL); values of different kinds never share one."""
    return hmac_hex(F.encode(F.concat(F.lit(f"{kind} "), value), "UTF-8"), "HS256")


def login_pseudonym(name: Column) -> Column:
    return _pseudonym("login", email_norm(name))


def key_pseudonym(key: Column) -> Column:
    return _pseudonym("key", F.upper(key))


def pseudonymised_tables(ledger, secret: str, salt: str) -> dict[str, DataFrame]:
    """The copied tables by name. ``secret`` signs the tokens of the request log."""
    users = ledger.ledger_users
    owners = users.where("Email IS NOT NULL").groupBy(email_norm(F.col("Email")).alias("_login")).agg(
        F.min(F.upper("NaesbUserKey")).alias("_owner"))
    requests = audited_requests(ledger, secret, parse=True).withColumn("_login", email_norm(F.col("name"))).join(
        owners, "_login", "left")
    return {
        "accounts": with_signing_key(users, salt).select(
            key_pseudonym(F.col("NaesbUserKey")).alias("account_key"),
            login_pseudonym(F.col("Email")).alias("login")),
        "grants": with_signing_key(ledger.user_grants, salt).select(
            key_pseudonym(F.col("NaesbUserKey")).alias("account_key"), "UsKey", "Inactive"),
        "login_attempts": with_signing_key(match_credentials(ledger.login_attempts, users), salt).select(
            "attempt_id", "ts", login_pseudonym(F.col("email")).alias("login"),
            key_pseudonym(F.col("NaesbUserKey")).alias("account_key"),
            F.col("authenticated").alias("succeeded")),
        "api_requests": with_signing_key(requests, salt).select(
            "request_id", "ts", "route", "status", login_pseudonym(F.col("name")).alias("login"),
            key_pseudonym(F.col("_owner")).alias("account_key"),
            key_pseudonym(F.when(F.col("is_valid"), F.col("id"))).alias("requested_key")),
    }


@ledger_job
def ledger_pseudonymised_copy(ledger, secret: str, salt: str, target: str) -> DataFrame:
    """Writes the copy to ``target``, all tables in one commit, and returns its request log.

    A request asks for the token holder's own files exactly if its ``requested_key``
    equals its ``account_key``.
    """
    tables = pseudonymised_tables(ledger, secret, salt)
    commit_tables(tables, target)
    return read_current(tables["api_requests"].sparkSession, f"{target}/api_requests")
