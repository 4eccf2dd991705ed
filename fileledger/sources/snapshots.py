"""Versioned Parquet snapshots that a stop or a second writer cannot damage.

A snapshot folder holds one table, or several that are committed together. Each
version's data goes to folders of its own, under names never used before. Once
they are complete, a small record in ``_versions`` says which folder each table
has in that version. The highest version recorded is the current one. Nothing is
ever overwritten or deleted, so a writer stopped at any point leaves the committed
versions as they were, and readers always see all tables of one version.

A record takes its number by a rename that fails where the number is taken, so of
two writers only one gets it. That holds where renames are atomic, as on HDFS; on
object stores let one writer commit at a time.

A table of a snapshot of several is read and written at ``<snapshot>/<table>``.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The name of the table in a snapshot of a single one.
SINGLE = ""


class SnapshotConflict(RuntimeError):
    """Another writer committed a version after the one that this data was made from."""


def _records(spark: SparkSession, root: str) -> dict[int, dict[str, str]]:
    """The folder of each table, by committed version."""
    try:
        rows = spark.read.option("recursiveFileLookup", True).text(f"{root}/_versions").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {record["version"]: record["tables"] for record in (json.loads(row[0]) for row in rows)}


def _located(spark: SparkSession, root: str) -> tuple[str, str, dict[int, dict[str, str]]]:
    """The snapshot that holds the table at ``root``, the table's name there, and the
    versions that have it."""
    root = root.rstrip("/")
    own = _records(spark, root)
    parent, _, name = root.rpartition("/")
    if not own and parent.strip("/") and not parent.endswith((":", "/")):
        shared = {version: tables for version, tables in _records(spark, parent).items() if name in tables}
        if shared:
            return parent, name, shared
    return root, SINGLE, own


def current_version(spark: SparkSession, root: str) -> int | None:
    """The number of the latest committed version of the snapshot, or None."""
    return max(_located(spark, root)[2], default=None)


def current_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every table in the latest committed version (none: empty)."""
    versions = _records(spark, root)
    return {name: f"{root}/{folder}" for name, folder in versions[max(versions)].items()} if versions else {}


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    """A committed version of the table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    snapshot, name, versions = _located(spark, root)
    return reader.parquet(f"{snapshot}/{versions[version][name]}")


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version of the table, or None when there is none."""
    version = current_version(spark, root)
    return None if version is None else read_version(spark, root, version, schema)


def _recorded(spark: SparkSession, root: str, version: int, tables: dict[str, str]) -> bool:
    """Records a version; False if another writer has taken its number."""
    pending = f"{root}/_pending/{uuid.uuid4().hex}"
    record = json.dumps({"version": version, "tables": tables})
    spark.range(1).select(F.lit(record)).write.text(pending)
    jvm = spark._jvm
    hadoop = jvm.org.apache.hadoop.fs
    source, folder = hadoop.Path(pending), hadoop.Path(f"{root}/_versions")
    files = hadoop.FileContext.getFileContext(
        source.getFileSystem(spark._jsc.hadoopConfiguration()).getUri(), spark._jsc.hadoopConfiguration())
    files.mkdir(folder, None, True)
    keep_existing = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(source, hadoop.Path(folder, f"v{version}"), keep_existing)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def commit_tables(tables: dict[str, DataFrame], root: str, *, after: int | None = None,
                  partition_by: list[str] | None = None) -> int:
    """Writes the tables and commits them together as a new version of ``root``,
    which keeps its other tables. Returns the version's number.

    ``after`` is the version that the data was made from (0: none). If another has been
    committed since, the commit fails with ``SnapshotConflict``.
    """
    spark = next(iter(tables.values())).sparkSession
    run = uuid.uuid4().hex
    written = {name: f"{name or 'data'}-{run}" for name in tables}
    for name, df in tables.items():
        df.write.option("compression", "zstd").partitionBy(*partition_by or ()).parquet(f"{root}/{written[name]}")
    while True:
        versions = _records(spark, root)
        latest = max(versions, default=0)
        if after is not None and latest != after:
            raise SnapshotConflict(f"{root} is at version {latest}, the data was made from version {after}")
        if _recorded(spark, root, latest + 1, versions.get(latest, {}) | written):
            return latest + 1


def commit_version(df: DataFrame, root: str, *, after: int | None = None,
                   partition_by: list[str] | None = None) -> int:
    """Writes ``df`` as a new version of the table at ``root`` and returns its number.
    ``after`` is as for ``commit_tables``."""
    snapshot, name, _ = _located(df.sparkSession, root)
    return commit_tables({name: df}, snapshot, after=after, partition_by=partition_by)
