"""A word index over the payloads of all files, and searches that respect the grants.

The index is a snapshot folder that grows by portions. Each call of ``index_files`` adds
the files that no earlier portion holds, as two tables committed together: the files, and
one row for each file and word. The words are stored in order, so a search reads only the
parts of a portion that can hold its words.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fileledger.plans.base import ledger_job
from fileledger.plans.listings import inbound_listing, outbound_listing
from fileledger.sources.snapshots import commit_tables, current_tables, current_version

#: Letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"

FILES = "direction string, file_key string"
WORDS = f"{FILES}, word string, n_occurrences long"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, lower-cased one by one: how a letter is lower-cased
    can depend on its neighbours, and only those of its own word count."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def word_totals(text: Column) -> Column:
    """Each different word of ``text`` with the number of times it occurs, ``n``."""
    def starts(words):
        return F.filter(F.transform(words, lambda word, i: F.when((i == 0) | (word != F.get(words, i - 1)), i)),
                        lambda i: i.isNotNull())

    def totals(found):
        words, first = found["words"], found["starts"]
        return F.transform(first, lambda start, i: F.struct(
            F.get(words, start).alias("word"),
            (F.coalesce(F.get(first, i + 1), F.size(words)) - start).cast("long").alias("n")))

    # Arrays of one element, so that the words are looked for and sorted once.
    ordered = F.array(F.sort_array(words_of(text)))
    return F.flatten(F.transform(F.transform(ordered, lambda words: F.struct(
        words.alias("words"), starts(words).alias("starts"))), totals))


def _portions(spark: SparkSession, index: str, kind: str, schema: str) -> DataFrame:
    folders = [folder for name, folder in current_tables(spark, index).items() if name.startswith(kind)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def file_words(rows: DataFrame) -> DataFrame:
    """One row for each file and word of ``rows``, in the order of the words.

    Words are counted within each row, so each word of a file is shuffled once, into its
    place in the order. Copies of a file's row are identical and meet there.
    """
    found = rows.select("direction", "file_key", F.inline(word_totals(F.col("Plaintext"))))
    return found.repartitionByRange("word", "file_key").groupBy("direction", "file_key", "word").agg(
        F.when(F.col("file_key").isNull(), F.sum("n")).otherwise(F.max("n")).alias("n_occurrences")
    ).sortWithinPartitions("word")


def index_files(ledger, index: str) -> None:
    """Adds the files that ``index`` doesn't hold yet.

    If another writer adds files meanwhile, this fails with ``SnapshotConflict`` and can be
    called again: no file is ever indexed twice.
    """
    spark = ledger.inbound_files.sparkSession
    version = current_version(spark, index) or 0
    rows = ledger.inbound_files.select(
        F.lit("inbound").alias("direction"), F.col("InboundFileKey").alias("file_key"), "Plaintext").union(
        ledger.outbound_files.select(F.lit("outbound"), "OutboundFileKey", "Plaintext"))
    if version:
        rows = rows.join(_portions(spark, index, "files", FILES), ["direction", "file_key"], "left_anti")
    run = uuid.uuid4().hex
    commit_tables({
        f"files-{run}": rows.select("direction", "file_key").distinct(),
        f"words-{run}": file_words(rows),
    }, index, after=version)


def word_counts(spark: SparkSession, index: str) -> DataFrame:
    """Every word with the number of files of each direction that hold it, and how often it occurs."""
    return _portions(spark, index, "words", WORDS).groupBy("word").agg(
        F.count_if(F.col("direction") == "inbound").alias("n_inbound"),
        F.count_if(F.col("direction") == "outbound").alias("n_outbound"),
        F.sum("n_occurrences").alias("n_occurrences"))


def files_with_words(spark: SparkSession, index: str, text: str) -> DataFrame:
    """``direction`` and ``file_key`` of the files that hold every word of ``text``
    (none if it has no word)."""
    words = set(spark.range(1).select(words_of(F.lit(text))).first()[0])
    found = _portions(spark, index, "words", WORDS).where(F.col("word").isin(*words))
    return found.groupBy("direction", "file_key").agg(F.count("*").alias("n")).where(
        F.col("n") == len(words)).drop("n")


@ledger_job
def search_files(ledger, index: str, text: str, user_key: str) -> DataFrame:
    """The files with every word of ``text`` that the user's own listings hold."""
    listed = inbound_listing.on(ledger, user_key=user_key).select(
        F.lit("inbound").alias("direction"), F.col("InboundFileKey").alias("file_key")).union(
        outbound_listing.on(ledger, user_key=user_key).select(F.lit("outbound"), "OutboundFileKey"))
    spark = ledger.inbound_files.sparkSession
    return files_with_words(spark, index, text).join(listed, ["direction", "file_key"], "left_semi")


@ledger_job
def payload_search_index(ledger, index: str) -> DataFrame:
    """Brings ``index`` up to date with the ledger's files and returns its word counts."""
    index_files(ledger, index)
    return word_counts(ledger.inbound_files.sparkSession, index)
