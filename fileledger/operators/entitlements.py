"""Who may see which file: active grants and the listing joins.

A listing pairs each file with every active grant on the file's organisation
and adds the organisation's and partner's names. All joins are inner
equi-joins on exact keys with bag semantics: a repeated file, grant,
organisation or partner row repeats the output rows, and a file whose
organisation or partner is NULL or unlisted is absent.

Join strategy is left to Spark: the organisation and partner tables are tiny
and are broadcast by Spark's size check (``autoBroadcastJoinThreshold``); one
user's grants are broadcast the same way after the key filter reaches the scan.
When a side is large, the plan falls back to a sort-merge join, and adaptive
execution splits a hot organisation's partition (skew join) instead of sending
it to one task. A batch of requests divides a hot organisation itself
(``join_in_cells``), since its rows are many only after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileledger.functions.keys import canonical_key, guid_text
from fileledger.operators.records import INBOUND, OUTBOUND, RecordSpec

# Sizes of the cells in which files meet requests, on average. File rows are the wider
# ones and are copied for each cell of requests, so a cell has fewer files than requests.
FILES_IN_CELL = 128
REQUESTS_IN_CELL = 2048


def is_active(inactive: Column) -> Column:
    """A grant is active only when its flag is false; NULL is not active.

    Written as an equality so that it reaches the Parquet scan as a pushed
    filter; a NULL flag compares to NULL and the row is dropped.
    """
    return inactive == F.lit(False)


def active_grant_rows(grants: DataFrame) -> DataFrame:
    """All grant rows that are active, repeats kept."""
    return grants.where(is_active(F.col("Inactive")))


def active_grants(grants: DataFrame, user_key: str | None) -> DataFrame:
    """The active grant rows of one user.

    ``user_key`` is accepted in any letter case when it has the GUID form and
    is then compared upper-cased. A missing or malformed key selects no rows,
    never all rows. The key becomes a literal so that the equality reaches the
    Parquet scan as a pushed filter.
    """
    key = canonical_key(user_key)
    if key is None:
        return grants.where(F.lit(False))
    return grants.where((F.col("NaesbUserKey") == F.lit(key)) & is_active(F.col("Inactive")))


def join_grants(files: DataFrame, grants: DataFrame) -> DataFrame:
    """Pairs each file with the grants on its organisation (inner join on UsKey)."""
    return files.join(grants, on="UsKey", how="inner")


def dealt_by_org(files: DataFrame, file_key: str) -> DataFrame:
    """The files in ranges of organisations, as many as the session has shuffle partitions.

    For joins that pair every file with all users of its organisation. What a task
    writes then names the users of few organisations, so a Parquet dictionary holds
    them all; with files of all organisations mixed, every row would store its user's
    key in full. A large organisation is divided by ``file_key``.
    """
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartitionByRange(parts, "UsKey", file_key)


def join_in_cells(files: DataFrame, grants: DataFrame, file_key: str) -> DataFrame:
    """``join_grants`` for many files and many grants on one organisation.

    The result has a row for each file and grant of an organisation, so a large one may
    have most of all rows. Its files and its grants are therefore divided into parts, and
    each pair of parts is a cell that is joined by itself. Cells are of bounded size
    and are dealt over all shuffle partitions, whose number is fixed: Spark would merge
    them by the size of their input, which says nothing about the rows they give.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def parts(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("UsKey").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    cells = F.broadcast(parts(files, FILES_IN_CELL, "_file_parts").join(
        parts(grants, REQUESTS_IN_CELL, "_grant_parts"), on="UsKey"))

    def placed(rows: DataFrame, keys: list[str], own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*keys), F.col(f"{own}_parts")).cast("int")
        return rows.join(cells, on="UsKey").select(
            *rows.columns, part.alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"),
        ).repartition(tasks, *cell)

    cell = ["UsKey", "_file_part", "_grant_part"]
    return placed(dealt_by_org(files, file_key), [file_key], "_file", "_grant").join(
        placed(grants, grants.columns, "_grant", "_file"), on=cell).drop(*cell[1:])


def join_orgs(files: DataFrame, orgs: DataFrame) -> DataFrame:
    """Adds ``UsName``; files of NULL or unlisted organisations drop out."""
    return files.join(orgs.select("UsKey", F.col("Name").alias("UsName")), on="UsKey", how="inner")


def join_partners(files: DataFrame, partners: DataFrame) -> DataFrame:
    """Adds ``ThemName``; files of NULL or unlisted partners drop out."""
    return files.join(
        partners.select("ThemKey", F.col("Name").alias("ThemName")), on="ThemKey", how="inner"
    )


def spec_for(direction: str) -> RecordSpec:
    if direction == "inbound":
        return INBOUND
    if direction == "outbound":
        return OUTBOUND
    raise ValueError(f"direction must be inbound or outbound, not {direction!r}")


def listing(files: DataFrame, grants: DataFrame, orgs: DataFrame, partners: DataFrame,
            direction: str, extra: tuple[str, ...] = (), fan_out_last: bool = False) -> DataFrame:
    """The listing rows of ``files`` seen through ``grants`` (already narrowed).

    ``extra`` names grant-side columns carried to the output in front of the
    listing columns (for example ``request_id``).

    With one user's grants the grant join is the selective one and runs first.
    When many grants share an organisation (a batch of requests), the grant
    join multiplies rows, so ``fan_out_last`` adds the names to each file row
    first and multiplies the wide rows in the last join, cell by cell. The files are
    dealt out before it, since a few tasks may have read them all.
    """
    spec = spec_for(direction)
    grant_cols = ["UsKey", "NaesbUserKey", "Inactive", *extra]
    narrowed = grants.select(*grant_cols)
    if fan_out_last:
        named = join_partners(join_orgs(files, orgs), partners)
        joined = join_in_cells(named, narrowed, spec.columns[0])
    else:
        joined = join_partners(join_orgs(join_grants(files, narrowed), orgs), partners)
    return joined.select(*extra, *spec.columns)


def requested_grants(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Active grants of each request's user: ``request_id`` plus the grant columns.

    ``requests`` holds ``request_id`` and ``id`` (the requested key as sent);
    any other columns are carried along.
    A key is compared upper-cased only when it has the GUID form; other keys
    match nothing. The requests are narrowed to their users first, so the
    large file table is only ever joined with grants somebody asked for.
    """
    carried = [c for c in requests.columns if c not in ("request_id", "id")]
    keyed = requests.select("request_id", guid_text(F.col("id")).alias("NaesbUserKey"),
                            *carried).where(F.col("NaesbUserKey").isNotNull())
    return keyed.join(active_grant_rows(grants), on="NaesbUserKey", how="inner")
