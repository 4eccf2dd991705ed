"""Readers for the ledger tables.

``read_table`` reads one table with its fixed schema. For Parquet the schema is
checked against the footers of all files first, so a missing column or a changed type
fails fast instead of silently reading NULLs; nothing is ever inferred.
Column pruning and filter pushdown are left to Catalyst: a job that selects
two columns reads only those two from the files.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePath

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fileledger.sources.schemas import SCHEMAS


#: Files whose footers are read at the same time from here. The footers of tables
#: with more files are read by the executors.
FOOTERS_AT_ONCE = 16

#: Tables of the database that holds the ledger.
DATABASE_TABLES = ("ledger_users", "user_grants", "us_orgs", "them_partners", "inbound_files",
                   "outbound_files")


class SchemaMismatch(ValueError):
    """A source table lacks a column of its fixed schema or has another type."""


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` under the folder ``source`` (``<name>.parquet``)."""
    return str(PurePath(source) / f"{name}.parquet")


def _check_schema(found, name: str) -> None:
    expected = SCHEMAS[name]
    have = {f.name: f.dataType for f in found.fields}
    for field in expected.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: expected {field.dataType.simpleString()}, "
                f"found {have[field.name].simpleString()}"
            )


def _footer_schemas(files: DataFrame) -> DataFrame:
    """The different schemas among Parquet files (``path``), as JSON."""

    def read(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem
        from pyspark.sql.pandas.types import from_arrow_schema

        for batch in batches:
            found = set()
            for uri in batch.column(0).to_pylist():
                store, path = FileSystem.from_uri(uri)
                found.add(from_arrow_schema(pq.read_schema(path, filesystem=store), prefer_timestamp_ntz=True).json())
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], names=["schema"])

    return files.mapInArrow(read, "schema string").distinct()


def _schemas(spark: SparkSession, files: list[str]) -> list[StructType]:
    """The schemas in the footers of ``files``."""
    if len(files) > FOOTERS_AT_ONCE:
        tasks = min(len(files) // FOOTERS_AT_ONCE, 50 * spark.sparkContext.defaultParallelism)
        listed = spark.createDataFrame([(file,) for file in files], "path string").repartition(tasks)
        try:
            return [StructType.fromJson(json.loads(row.schema)) for row in _footer_schemas(listed).collect()]
        except PySparkException:
            pass  # A store that only Spark's own readers open, or a broken file, which these report.
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return list(pool.map(lambda file: spark.read.parquet(file).schema, files))


def read_table(spark: SparkSession, source: str, name: str, *, check: bool = True) -> DataFrame:
    """Read ledger table ``name`` from the Parquet folder ``source``.

    The schema of every file is compared with the fixed schema on each read: a
    file that lacks a column would otherwise give NULLs there. This costs one
    look at each file's footer, by the executors in one job if the files are many.
    The data is always read with the fixed schema,
    never an inferred one, so columns come in the fixed order and extra columns
    in the files are never read.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown ledger table {name!r}")
    path = table_path(source, name)
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    if check:
        for found in _schemas(spark, table.inputFiles()):
            _check_schema(found, name)
    return table


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    *,
    dbtable: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ledger table ``name`` over JDBC and cast it to the fixed schema.

    Large file tables should be split on their numeric id column
    (``partition_column``) so that the read runs as parallel range scans.
    Filters on the result are pushed into the database's WHERE clause.
    """
    # Without the option, times would pass through the session's and the JVM's zone.
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or name)
              .option("preferTimestampNTZ", True))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    raw = reader.load()
    names = {c.lower(): c for c in raw.columns}
    cols = []
    for field in SCHEMAS[name].fields:
        found = names.get(field.name.lower())
        if found is None:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        have = raw.schema[found].dataType
        if isinstance(have, StringType) != isinstance(field.dataType, StringType):
            raise SchemaMismatch(f"{name}.{field.name}: expected {field.dataType.simpleString()}, "
                                 f"found {have.simpleString()}")
        cols.append(F.col(found).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


class Ledger:
    """The ledger tables of one Parquet source, read lazily on first use.

    Attribute access (``ledger.inbound_files``) reads and checks the table the
    first time and returns the same DataFrame afterwards, so a job that uses two
    tables pays for two footer checks, not eight.
    """

    def __init__(self, spark: SparkSession, source: str, *, check: bool = True):
        self.spark = spark
        self.source = source
        self._check = check
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession | None = None, **frames: DataFrame) -> "Ledger":
        """A ledger over DataFrames already in hand (for example built in memory)."""
        unknown = set(frames) - set(SCHEMAS)
        if unknown:
            raise KeyError(f"unknown ledger tables {sorted(unknown)}")
        spark = spark or next(iter(frames.values())).sparkSession
        ledger = cls(spark, "", check=False)
        ledger._tables.update(frames)
        return ledger

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if not self.source:
                raise KeyError(f"table {name} was not given")
            self._tables[name] = read_table(self.spark, self.source, name, check=self._check)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_ledger(spark: SparkSession, source: str, *, check: bool = True) -> Ledger:
    """The ledger tables under the Parquet folder ``source``."""
    return Ledger(spark, source, check=check)


def load_ledger_database(spark: SparkSession, url: str, *, properties: dict | None = None,
                         table_names: Mapping[str, str] | None = None,
                         partitioning: Mapping[str, dict] | None = None) -> Ledger:
    """The six ledger tables of the database at a JDBC ``url``, for use by any job.

    ``table_names`` gives a table's name in the database where it differs, and
    ``partitioning`` the range options of :func:`read_jdbc_table` for tables to be
    read in parallel pieces. A missing column or a column that does not have the
    expected type fails the call.
    """
    return Ledger.of(spark, **{
        name: read_jdbc_table(spark, url, name, dbtable=(table_names or {}).get(name),
                              properties=properties, **(partitioning or {}).get(name, {}))
        for name in DATABASE_TABLES})
