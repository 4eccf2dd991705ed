"""Loading and merging the ledger: a checked snapshot load and keyed upserts.

The load reads each table with its fixed schema (failing on a missing column
or a changed type), drops exact copies, sets aside rows that lack a required
value and writes the rest as a new snapshot version.

The upserts merge a file feed into a table keyed by file key. The winner of
a key is the row with the latest state, found by one grouped ``max`` over a
struct that leads with the ordering time: an associative reduction with a
map-side partial step, so merging twice changes nothing, merging in halves
equals merging at once, and a key with many versions is reduced before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileledger.operators.records import (
    INBOUND_FILE_COLUMNS, OUTBOUND_FILE_COLUMNS, OUTBOUND_OPTIONAL, any_missing,
)
from fileledger.plans.base import ledger_job
from fileledger.sources.schemas import LEDGER_TABLES, SCHEMAS
from fileledger.sources.snapshots import (
    SnapshotConflict, commit_tables, commit_version, current_version, read_version,
)

# Columns that must hold a value for a row to enter the snapshot.
REQUIRED = {
    "ledger_users": ["NaesbUserKey", "Name", "Email"],
    "user_grants": ["NaesbUserKey", "UsKey", "Inactive"],
    "us_orgs": ["UsKey", "Name"],
    "them_partners": ["ThemKey", "Name"],
    "inbound_files": list(INBOUND_FILE_COLUMNS),
    "outbound_files": [c for c in OUTBOUND_FILE_COLUMNS if c not in OUTBOUND_OPTIONAL],
    "login_attempts": ["attempt_id", "ts"],
    "api_requests": ["request_id", "ts", "route"],
}

# Columns never written to a rejects output.
SECRET_COLUMNS = {"Password", "password", "Ciphertext"}


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows. Copies share their record key, so the shuffle that
    brings them together is unavoidable; the map-side partial step of the
    aggregation drops copies that meet in one task before it."""
    return df.distinct()


def table_stats(ledger, name: str) -> DataFrame:
    df = ledger.table(name)
    n_read = df.agg(F.count(F.lit(1))).scalar()
    # Rows are told apart by a digest, so payloads are read but never shuffled.
    values = F.to_json(F.array(*(F.col(c).cast("string") for c in df.columns)))
    checked = df.select(F.sha2(values, 256).alias("row"), any_missing(REQUIRED[name]).alias("missing")) \
        .distinct().agg(F.count(F.lit(1)).alias("n_distinct"),
                        F.sum(F.col("missing").cast("long")).alias("n_missing"))
    return checked.select(
        F.lit(name).alias("table_name"), n_read.alias("n_read"), "n_distinct",
        F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
        (F.col("n_distinct") - F.coalesce("n_missing", F.lit(0))).cast("long").alias("n_written"))


@ledger_job
def ledger_snapshot_load(ledger) -> DataFrame:
    """Per ledger table: rows read, distinct rows, rows missing a required value
    and rows a snapshot load writes."""
    out = None
    for name in LEDGER_TABLES:
        part = table_stats(ledger, name)
        out = part if out is None else out.unionByName(part)
    return out


def write_ledger_snapshot(ledger, snapshot_root: str, rejects_root: str) -> int:
    """Writes the distinct complete rows of every table as one new snapshot version
    and returns its number. The incomplete rows go, without secrets, to the rejects first.
    Readers see the tables of the earlier version until all new ones are complete."""
    complete, rejects = {}, {}
    for name in LEDGER_TABLES:
        flagged = distinct_rows(ledger.table(name)).withColumn("_missing", any_missing(REQUIRED[name]))
        complete[name] = flagged.where(~F.col("_missing")).drop("_missing")
        rejects[name] = flagged.where(F.col("_missing")).drop("_missing", *SECRET_COLUMNS)
    commit_tables(rejects, rejects_root)
    return commit_tables(complete, snapshot_root)


def latest_per_key(rows: DataFrame, key: str, order: Column, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (ties open)."""
    others = [c for c in columns if c != key]
    best = F.max(F.struct(order.alias("_order"), *[F.col(c) for c in others])).alias("_best")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in others]) \
        .select(*columns)


def inbound_order() -> Column:
    return F.col("ReceivedAt")


def outbound_order() -> Column:
    return F.coalesce("Attempt3At", "Attempt2At", "Attempt1At", "CreatedAt")


def merge_inbound(target: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Inbound target after merging ``feed``: new keys inserted, changed keys
    replaced by their latest received version."""
    rows = feed if target is None else target.unionByName(feed)
    return latest_per_key(rows, "InboundFileKey", inbound_order(), INBOUND_FILE_COLUMNS)


def merge_outbound(target: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Outbound target after merging ``feed``, keeping each file's most advanced state."""
    rows = feed if target is None else target.unionByName(feed)
    return latest_per_key(rows, "OutboundFileKey", outbound_order(), OUTBOUND_FILE_COLUMNS)


@ledger_job
def inbound_snapshot_upsert(ledger) -> DataFrame:
    """The keyed inbound table after merging the whole feed into an empty target."""
    return merge_inbound(None, ledger.inbound_files)


@ledger_job
def outbound_snapshot_upsert(ledger) -> DataFrame:
    """The keyed outbound table after merging the whole feed into an empty target."""
    return merge_outbound(None, ledger.outbound_files)


def upsert_into(root: str, feed: DataFrame, direction: str, attempts: int = 5) -> int:
    """Merges ``feed`` into the persistent keyed table at ``root`` and commits a
    new version; returns its number. A rerun after a stop recomputes the same
    merge from the last committed version, and so does a writer that finds that
    another one has committed meanwhile, up to ``attempts`` times."""
    spark = feed.sparkSession
    merge = merge_inbound if direction == "inbound" else merge_outbound
    for attempt in range(1, attempts + 1):
        version = current_version(spark, root)
        target = None if version is None else read_version(spark, root, version, SCHEMAS[f"{direction}_files"])
        try:
            return commit_version(merge(target, feed), root, after=version or 0)
        except SnapshotConflict:
            if attempt == attempts:
                raise
