"""File volume reports: daily counts and bytes, rolling windows, top partners,
the organisation-partner matrix, roll-ups, quiet periods and anomalies.

A file is one distinct key of either file table: inbound files are timed by
ReceivedAt, outbound files by CreatedAt. Per-day series are aggregated
before any window runs over them, so windows see one row per partner-day,
however many files a busy partner sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fileledger.functions.text import epoch_micros, seconds_between, utf8_length
from fileledger.operators.dedup import one_per_key
from fileledger.operators.sweeps import previous_time
from fileledger.plans.base import ledger_job


def exchanged_files(ledger, with_bytes: bool = False) -> DataFrame:
    """direction, file_key, UsKey, ThemKey and at (the file's time), and on
    request the payload's bytes, for which alone payloads are read."""
    parts = []
    for direction, key, at in (("inbound", "InboundFileKey", "ReceivedAt"),
                               ("outbound", "OutboundFileKey", "CreatedAt")):
        size = [utf8_length(F.col("Plaintext")).alias("bytes")] if with_bytes else []
        parts.append(one_per_key(ledger.table(f"{direction}_files").select(
            F.lit(direction).alias("direction"), F.col(key).alias("file_key"),
            "UsKey", "ThemKey", F.col(at).alias("at"), *size), "file_key"))
    return parts[0].unionByName(parts[1])


def inbound_by_partner(ledger) -> DataFrame:
    return one_per_key(ledger.inbound_files.select("InboundFileKey", "ThemKey", "ReceivedAt"),
                       "InboundFileKey")


@ledger_job
def daily_file_volume(ledger) -> DataFrame:
    """Files and payload bytes per direction, organisation, partner and day."""
    return exchanged_files(ledger, with_bytes=True).groupBy(
        "direction", "UsKey", "ThemKey", F.to_date("at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("payload_bytes"))


@ledger_job
def partner_volume_rolling(ledger, days: int = 7) -> DataFrame:
    """Inbound files per partner and active day, and over the trailing ``days``."""
    daily = inbound_by_partner(ledger).groupBy(
        "ThemKey", F.to_date("ReceivedAt").alias("day")).agg(F.count(F.lit(1)).alias("n_files"))
    trailing = Window.partitionBy("ThemKey").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("n_files_7d", F.sum("n_files").over(trailing))


@ledger_job
def top_partners_per_org(ledger, k: int = 5) -> DataFrame:
    """Each listed organisation's ``k`` busiest partners over both directions."""
    files = exchanged_files(ledger).where(F.col("ThemKey").isNotNull())
    orgs = ledger.us_orgs.select("UsKey").distinct()
    counts = files.groupBy("UsKey", "ThemKey").agg(F.count(F.lit(1)).alias("n_files")) \
        .join(orgs, on="UsKey", how="left_semi")
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("UsKey").orderBy(F.desc("n_files"), F.asc("ThemKey"))))
    return ranked.where(F.col("rank") <= k).select("UsKey", "rank", "ThemKey", "n_files")


@ledger_job
def exchange_matrix(ledger) -> DataFrame:
    """Files per organisation-partner pair in each direction, and the activity span."""
    return exchanged_files(ledger).groupBy("UsKey", "ThemKey").agg(
        F.sum((F.col("direction") == "inbound").cast("long")).alias("n_inbound"),
        F.sum((F.col("direction") == "outbound").cast("long")).alias("n_outbound"),
        F.min("at").alias("first_at"), F.max("at").alias("last_at"))


@ledger_job
def volume_rollup_cube(ledger) -> DataFrame:
    """File counts rolled up from (direction, organisation, month) to the grand total."""
    files = exchanged_files(ledger).withColumn("month", F.trunc("at", "month"))
    rolled = files.rollup("direction", "UsKey", "month").agg(
        F.count(F.lit(1)).alias("n_files"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "direction", "UsKey", "month", "n_files")


@ledger_job
def partner_quiet_periods(ledger, gap_hours: float = 72) -> DataFrame:
    """Stretches longer than ``gap_hours`` without an inbound file from a partner."""
    files = inbound_by_partner(ledger).where(F.col("ThemKey").isNotNull())
    times = previous_time(files.select("ThemKey", "ReceivedAt"), "ThemKey", "ReceivedAt",
                          bucket_width=30 * 86400 * 1_000_000, time_value=epoch_micros)
    gaps = times.where(F.col("prev_time").isNotNull()).select(
        "ThemKey", F.col("prev_time").alias("gap_start"), F.col("ReceivedAt").alias("gap_end"),
        (seconds_between(F.col("prev_time"), F.col("ReceivedAt")) / 3600.0).alias("gap_hours_actual"))
    limit_micros = int(round(gap_hours * 3600 * 1_000_000))
    return gaps.where(epoch_micros(F.col("gap_end")) - epoch_micros(F.col("gap_start"))
                      > F.lit(limit_micros))


@ledger_job
def partner_volume_anomalies(ledger, baseline_days: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Partner-days whose inbound count departs by ``z_limit`` standard deviations
    from the previous ``baseline_days`` days (zero days included)."""
    daily = inbound_by_partner(ledger).where(F.col("ThemKey").isNotNull()).groupBy(
        "ThemKey", F.to_date("ReceivedAt").alias("day")).agg(F.count(F.lit(1)).alias("n_files"))
    span = daily.groupBy("ThemKey").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = span.select("ThemKey", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = calendar.join(daily, on=["ThemKey", "day"], how="left").withColumn(
        "n_files", F.coalesce("n_files", F.lit(0)).cast("long"))
    before = Window.partitionBy("ThemKey").orderBy("day").rowsBetween(-baseline_days, -1)
    stats = filled.withColumn("_n_before", F.count(F.lit(1)).over(before)) \
        .withColumn("baseline_mean", F.avg("n_files").over(before)) \
        .withColumn("baseline_std", F.stddev_pop("n_files").over(before))
    scored = stats.where((F.col("_n_before") == baseline_days) & (F.col("baseline_std") > 0)) \
        .withColumn("z", (F.col("n_files") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where(F.abs("z") >= z_limit).select(
        "ThemKey", "day", "n_files", "baseline_mean", "baseline_std", "z")


@ledger_job
def payload_size_profile(ledger) -> DataFrame:
    """Payload size profile per direction and partner."""
    return exchanged_files(ledger, with_bytes=True).groupBy("direction", "ThemKey").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum((F.col("bytes") == 0).cast("long")).alias("n_empty"),
        F.min("bytes").alias("min_bytes"), F.max("bytes").alias("max_bytes"),
        F.avg("bytes").alias("avg_bytes"))
