"""Approximate summaries and samples.

Quantiles use Spark's Greenwald-Khanna ``percentile_approx``, distinct
counts HyperLogLog++ (``approx_count_distinct``); both merge partial
sketches per task, so a hot group costs one sketch, not one task of rows.
The per-partner sample ranks files by a seeded hash and keeps the first k:
Spark limits each group to k rows on the map side before the shuffle, so a
partner with a third of all files ships k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fileledger.functions.text import seconds_between
from fileledger.operators.dedup import one_per_key
from fileledger.plans.base import ledger_job


@ledger_job
def delivery_latency_quantiles(ledger, accuracy: int = 10000) -> DataFrame:
    """Per partner: approximate median, 90th and 99th percentile of the wait from
    creation to the first send attempt, in seconds."""
    files = one_per_key(ledger.outbound_files.select("OutboundFileKey", "ThemKey", "CreatedAt",
                                                     "Attempt1At"), "OutboundFileKey")
    waits = files.where(F.col("ThemKey").isNotNull() & F.col("CreatedAt").isNotNull()
                        & F.col("Attempt1At").isNotNull()).select(
        "ThemKey", seconds_between(F.col("CreatedAt"), F.col("Attempt1At")).alias("wait"))
    q = F.percentile_approx("wait", [0.5, 0.9, 0.99], accuracy)
    return waits.groupBy("ThemKey").agg(F.count(F.lit(1)).alias("n_files"), q.alias("_q")).select(
        "ThemKey", "n_files", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


@ledger_job
def distinct_partners_per_org_approx(ledger, relative_sd: float = 0.01) -> DataFrame:
    """Approximate number of distinct partners each organisation exchanged files with."""
    pairs = ledger.inbound_files.select("UsKey", "ThemKey").unionByName(
        ledger.outbound_files.select("UsKey", "ThemKey")).where(
        F.col("UsKey").isNotNull() & F.col("ThemKey").isNotNull())
    return pairs.groupBy("UsKey").agg(
        F.approx_count_distinct("ThemKey", relative_sd).alias("approx_partners"))


@ledger_job
def stratified_file_sample(ledger, k: int = 10, seed: int = 0) -> DataFrame:
    """A uniform random sample of up to ``k`` inbound files per partner.

    Each file's rank within its partner is a hash of (seed, file key), so every
    subset of size min(k, n) is equally likely and the same seed gives the same
    sample.
    """
    files = one_per_key(ledger.inbound_files.select("InboundFileKey", "ThemKey", "ReceivedAt"),
                        "InboundFileKey").where(F.col("ThemKey").isNotNull())
    order = Window.partitionBy("ThemKey").orderBy(
        F.xxhash64(F.lit(seed), F.col("InboundFileKey")), F.col("InboundFileKey"))
    return files.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k) \
        .select("ThemKey", "InboundFileKey", "ReceivedAt")
