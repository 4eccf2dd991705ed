"""Matching login attempts against accounts.

An attempt matches an account when both emails are equal after lower-casing
and removing trailing spaces, and the passwords are equal exactly; a NULL or
empty email or password never matches. Among the matching accounts the one
with the smallest key wins, and an attempt whose winner has no Name fails.

The winner depends only on (normalised email, password), so it is computed
once per distinct credential pair on the account table. Each attempt then
joins at most one row: no per-attempt ranking, and a login name used by a
third of all attempts is still a plain equi-join that adaptive execution can
split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.functions.text import email_norm
from fileledger.operators.dedup import one_per_key


def credential_winners(users: DataFrame) -> DataFrame:
    """One row per (email_norm, Password): the account a matching login chooses."""
    usable = users.where(
        (F.length(email_norm(F.col("Email"))) > 0) & (F.length(F.col("Password")) > 0)
    )
    return (
        usable.groupBy(email_norm(F.col("Email")).alias("_email_norm"), F.col("Password").alias("_password"))
        .agg(F.min(F.struct("NaesbUserKey", "Name", "Email")).alias("_winner"))
        .select(
            "_email_norm", "_password",
            F.col("_winner.NaesbUserKey").alias("_win_key"),
            F.col("_winner.Name").alias("_win_name"),
            F.col("_winner.Email").alias("_win_email"),
        )
    )


def match_credentials(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct attempt with ``authenticated`` and the chosen account.

    Adds ``authenticated`` and, on success only, ``NaesbUserKey``, ``Name``,
    ``AccountEmail`` (the account's stored values) and ``IsAdmin`` (always
    false: the stored flag grants nothing). On failure those four are NULL.
    The attempt's own columns are kept; the password is dropped. The account's
    email gets its own name because Spark resolves ``email`` and ``Email`` as
    the same column.
    """
    distinct = one_per_key(attempts, "attempt_id")
    keyed = distinct.withColumn("_email_norm", email_norm(F.col("email"))).withColumn(
        "_password", F.col("password")
    )
    winners = credential_winners(users)
    joined = keyed.join(winners, on=["_email_norm", "_password"], how="left")
    ok = F.coalesce(
        (F.length(F.col("_email_norm")) > 0)
        & (F.length(F.col("_password")) > 0)
        & F.col("_win_key").isNotNull()
        & F.col("_win_name").isNotNull(),
        F.lit(False),
    )
    attempt_cols = [c for c in attempts.columns if c != "password"]
    return joined.withColumn("authenticated", ok).select(
        *attempt_cols,
        "authenticated",
        F.when(ok, F.col("_win_key")).alias("NaesbUserKey"),
        F.when(ok, F.col("_win_name")).alias("Name"),
        F.when(ok, F.col("_win_email")).alias("AccountEmail"),
        F.when(ok, F.lit(False)).alias("IsAdmin"),
    )


def successful_logins(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct successful attempts with the chosen account key."""
    return match_credentials(attempts, users).where(F.col("authenticated"))
