"""Exact duplicates by content hash, with the bytes compared inside each hash.

Texts are grouped by their 128-bit content hash and, within it, by their
bytes, so texts that merely collide stay apart. Copies collapse in every task
before the shuffle: a text that holds a third of all rows arrives as one row
per task. Each document then finds its group by two short digests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileledger.llm.common import text_of


def exact_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           keep: str = "smallest",
                           content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The group of equal texts of every document.

    Of each group the row with the ``smallest`` (or ``largest``) id stays.
    Returns one row per input row: ``id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Null texts count as empty texts and are
    copies of each other. A null id stays only where no row of the group has an
    id. Rows that repeat both the id and the text of the row that stays are
    marked as kept too; :func:`drop_exact_duplicates` returns one of them.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    rows = rows.withColumn("hash", content_hash("text"))
    groups = rows.groupBy("hash", "text").agg(
        chosen("id").alias("keep_id"), F.count("*").alias("group_size")).select(
        "hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    members = rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """One whole row of ``docs`` for each distinct text, with all its columns.

    The row with the smallest (or largest) id stays; rows that tie are told
    apart by a hash of their other columns, and equal rows are one.
    """
    chosen = {"smallest": F.min_by, "largest": F.max_by}[keep]
    columns = [F.col(f"`{name}`") for name in docs.columns]
    order = F.struct(F.col(id_column).isNull() if keep == "smallest" else F.col(id_column).isNotNull(),
                     F.col(id_column), F.xxhash64(*columns))
    text = text_of(text_column)
    return docs.groupBy(F.md5(text).alias("_hash"), text.alias("_text")).agg(
        chosen(F.struct(*columns), order).alias("_row")).select("_row.*")
