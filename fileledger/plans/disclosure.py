"""Who was shown which files, judged by the grants in force at each request.

A request shows all files of an organisation that exist by then, so it is kept as one
row per organisation. A file's first and last reader follow from the moments at which its organisation
was listed, and its readers are those whose latest request came after the file did: no
request is paired with a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.functions.keys import guid_text
from fileledger.functions.text import email_norm, epoch_micros
from fileledger.operators.asof import next_at_or_after
from fileledger.operators.entitlements import active_grant_rows
from fileledger.operators.sweeps import open_counts
from fileledger.plans.api_log import audited_requests
from fileledger.plans.base import ledger_job
from fileledger.plans.delivery import inbound_records, outbound_records
from fileledger.plans.listings import ROUTES

#: When the grants changed from the earlier kept state to today's.
GRANTS_CHANGED_AT = "2025-10-01 00:00:00"
DAY = 86400 * 1_000_000


def organisations_shown(ledger, secret: str, grants_changed_at: str = GRANTS_CHANGED_AT) -> DataFrame:
    """Each answered listing request with every organisation it showed files of:
    ``direction``, ``UsKey``, ``ts`` and ``reader`` (the token's name, as logins are compared).

    Requests before ``grants_changed_at`` are judged by the earlier grants.
    """
    direction = F.create_map(*(F.lit(x) for d, route in ROUTES.items() for x in (route, d)))[F.col("route")]
    asked = audited_requests(ledger, secret, parse=True).where("status = 'valid' AND is_valid").select(
        direction.alias("direction"), "ts", email_norm(F.col("name")).alias("reader"),
        guid_text(F.col("id")).alias("NaesbUserKey"),
        (F.col("ts") >= F.lit(grants_changed_at).cast("timestamp_ntz")).alias("today")).where("direction IS NOT NULL")
    grants = [active_grant_rows(table).select("NaesbUserKey", "UsKey", F.lit(today).alias("today")).distinct()
              for table, today in ((ledger.user_grants_before, False), (ledger.user_grants, True))]
    return asked.join(grants[0].union(grants[1]), ["NaesbUserKey", "today"]).select("direction", "UsKey", "ts", "reader")


def _files(ledger) -> DataFrame:
    """Every file of both directions: the organisation that shows it (NULL if its
    organisation or partner is not listed) and since when it exists."""
    inbound = inbound_records(ledger, "UsKey", "ThemKey", "ReceivedAt").select(
        F.lit("inbound"), "InboundFileKey", "UsKey", "ThemKey", "ReceivedAt")
    outbound = outbound_records(ledger, "UsKey", "ThemKey", "CreatedAt").select(
        F.lit("outbound"), "OutboundFileKey", "UsKey", "ThemKey", "CreatedAt")
    files = inbound.union(outbound).toDF("direction", "file_key", "UsKey", "ThemKey", "since")
    listed = [table.select(key, F.lit(True).alias(f"{key}_listed")).distinct()
              for table, key in ((ledger.us_orgs, "UsKey"), (ledger.them_partners, "ThemKey"))]
    return files.join(listed[0], "UsKey", "left").join(listed[1], "ThemKey", "left").select(
        "direction", "file_key", "since", F.when(
            F.col("UsKey_listed") & F.col("ThemKey_listed"), F.concat_ws(" ", "direction", "UsKey")).alias("shelf"))


@ledger_job
def file_disclosure_report(ledger, secret: str, grants_changed_at: str = GRANTS_CHANGED_AT) -> DataFrame:
    """For every file, how many readers were shown it, and the first and last time."""
    shown = organisations_shown(ledger, secret, grants_changed_at).select(
        F.concat_ws(" ", "direction", "UsKey").alias("shelf"), "ts", "reader")
    last_seen = shown.where("reader IS NOT NULL").groupBy("shelf", "reader").agg(F.max("ts").alias("ts"))
    # Readers whose latest request came before the file did never saw it.
    events = last_seen.select("shelf", epoch_micros(F.col("ts")).alias("t"), F.lit(1).alias("delta"),
                              F.lit(False).alias("is_file"))
    files = _files(ledger)
    asked = files.select("*", (epoch_micros(F.col("since")) - 1).alias("t"), F.lit(0).alias("delta"),
                         F.lit(True).alias("is_file"))
    counted = open_counts(events.unionByName(asked, allowMissingColumns=True), "shelf", "t", "delta", "is_file",
                          bucket_width=7 * DAY).where("is_file")
    ends = shown.groupBy("shelf").agg(F.max("ts").alias("last")).join(
        last_seen.groupBy("shelf").agg(F.count("*").alias("readers")), "shelf", "left")
    found = next_at_or_after(
        counted.select("direction", "file_key", "since", "shelf", "open_count"), shown.select("shelf", "ts").distinct(),
        ["shelf"], "since", "ts", "ts", "ts", bucket_width=7 * DAY, time_value=epoch_micros)
    return found.join(ends, "shelf", "left").select(
        "direction", "file_key",
        F.coalesce(F.col("readers") - F.col("open_count"), F.lit(0)).cast("long").alias("n_readers"),
        F.col("next_time").alias("first_shown_at"),
        F.when(F.col("last") >= F.col("since"), F.col("last")).alias("last_shown_at"))


@ledger_job
def file_readers(ledger, secret: str, direction: str, file_key: str,
                 grants_changed_at: str = GRANTS_CHANGED_AT) -> DataFrame:
    """The readers who were shown one file, each with the first time."""
    file = _files(ledger).where((F.col("direction") == direction) & (F.col("file_key") == file_key))
    shown = organisations_shown(ledger, secret, grants_changed_at).where(F.col("direction") == direction).select(
        F.concat_ws(" ", "direction", "UsKey").alias("shelf"), "ts", "reader")
    return shown.join(file, "shelf").where("ts >= since AND reader IS NOT NULL").groupBy("reader").agg(
        F.min("ts").alias("first_shown_at"))
