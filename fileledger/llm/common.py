"""Helpers shared by the text operators: shared storage and Arrow batches."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fileledger.session import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that no other run uses, in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, with
    no lineage to recompute when an executor is lost."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def text_of(column: str) -> Column:
    """The text column as a string, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


#: The id of rows without one: after all others.
LAST = 2 ** 63 - 1


def told_apart(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``digest`` and ``text`` of every row. The digest tells the texts that
    share an id apart; it is 0 for ids that occur once."""
    rows = docs.select(F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(LAST)).alias("id"),
                       text_of(text_column).alias("text"))
    shared = stored(rows.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("shared")),
                    "shared-ids")
    return rows.join(shared, "id", "left").select(
        "id", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0)).alias("digest"), "text")


def process_store() -> dict:
    """A dictionary that lives as long as the Python worker, so that what one
    task has loaded serves the next one."""
    name = "_text_operator_store"
    return vars(sys.modules.setdefault(name, types.ModuleType(name)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and each row's
    boundaries in them, without copying."""
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds.astype(np.int64) - bounds[0]


def each_start(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the runs that begin at ``first``."""
    total = np.cumsum(count)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(first - total + count, count)


def pieces_of(batches: Iterator[pa.RecordBatch], column: int,
              limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each has about ``limit`` bytes in ``column`` (a
    longer row stands alone), which bounds the memory of array operations."""
    for batch in batches:
        if not len(batch):
            continue
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(batch))
            yield batch.slice(first, last - first)
            first = last


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cuts sorted batches into tables that each hold all rows of one or more
    whole values of ``keys``: rows of a key that spans batches stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        same = np.ones(len(batch) - 1, bool)
        for key in keys:
            values = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
            same &= values[1:] == values[:-1]
        breaks = np.flatnonzero(~same)
        continues = held and all(
            held[-1].column(i)[len(held[-1]) - 1] == batch.column(i)[0]
            for i in (batch.schema.get_field_index(key) for key in keys))
        if held and not continues:
            yield pa.Table.from_batches(held)
            held = []
        if len(breaks):
            cut = int(breaks[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def same_rows(batches: Iterator[pa.RecordBatch], schema: pa.Schema,
              make: Callable[[pa.RecordBatch], list]) -> Iterator[pa.RecordBatch]:
    """One output batch with ``schema`` for each input batch."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays(make(batch), schema=schema)
