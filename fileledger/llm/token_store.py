"""Token ids in files that give direct access to any token.

Ids are stored as directly addressable codes. Each id is split into 8-bit
chunks, the lowest first. Level 1 holds the lowest chunk of every id, with a
bitmap that tells which ids go on; level 2 the next chunk of those, and so on.
A directory of counts makes the rank of a bit cheap, so a token is found from
its position with one look-up per level, and nothing around it is decoded.

A store is a Parquet table with one row per segment of whole documents, in
ascending order of document ids: ``part`` and ``segment`` give the order,
``ids`` and ``counts`` the documents and their numbers of tokens, ``codes`` the
levels. The table isn't compressed, since that would undo direct access.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fileledger.llm.common import pieces_of, text_of
from fileledger.llm.tokens import ENCODED_BYTES, encoder

#: Tokens after which a segment ends with its current document.
SEGMENT_TOKENS = 1 << 17
#: Bits between two entries of a rank directory.
RANK_BITS = 512


def encode_ids(ids: np.ndarray) -> bytes:
    """The levels of an array of unsigned ids, one after the other. Each has its
    length, its chunks, its bitmap and the bitmap's rank directory."""
    parts, rest = [], ids.astype(np.uint32)
    while len(rest) or not parts:
        more = rest > 255
        padded = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS, bool)
        padded[:len(rest)] = more
        in_block = padded.reshape(-1, RANK_BITS).sum(axis=1)
        ranks = (np.cumsum(in_block) - in_block).astype("<u4")
        parts += [struct.pack("<Q", len(rest)), rest.astype(np.uint8).tobytes(),
                  np.packbits(padded, bitorder="little").tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8
    return b"".join(parts)


class TokenCodes:
    """The ids of one segment, read from its bytes where they lie."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while at < len(data):
            count = struct.unpack_from("<Q", data, at)[0]
            blocks = -(-count // RANK_BITS)
            at += 8
            chunks = np.frombuffer(data, np.uint8, count, at)
            bits = np.frombuffer(data, np.uint8, blocks * RANK_BITS // 8, at + count)
            ranks = np.frombuffer(data, "<u4", blocks, at + count + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += count + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[at]) << 8 * level
            if not bits[at >> 3] >> (at & 7) & 1:
                break
            first = at // RANK_BITS * RANK_BITS // 8
            before = int.from_bytes(bits[first:(at >> 3) + 1].tobytes(), "little")
            at = int(ranks[at // RANK_BITS]) + (
                before & (1 << at % RANK_BITS) - 1).bit_count()
        return value

    def all(self) -> np.ndarray:
        """All ids of the segment."""
        values = np.empty(0, np.uint32)
        for level in reversed(range(len(self.levels))):
            chunks, bits, _ = self.levels[level]
            here = chunks.astype(np.uint32)
            here[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= values << 8
            values = here
        return values


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes all texts, each followed by ``end_id``, and writes them to ``path``.

    Null texts are empty. Rows without an id come first; rows that share an id
    stay next to each other.
    """

    def encode(batches):
        part, number, held = TaskContext.get().partitionId(), 0, []
        to_ids, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()

        def segment():
            ids = np.frombuffer(b"".join(tokens for _, tokens in held), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([[i for i, _ in held]], pa.list_(pa.int64())),
                 pa.array([[len(tokens) // 4 for _, tokens in held]], pa.list_(pa.int64())),
                 pa.array([encode_ids(ids)], pa.binary())],
                names=["part", "segment", "ids", "counts", "codes"])

        size = 0
        for batch in pieces_of(batches, 1, ENCODED_BYTES):
            for doc_id, tokens in zip(batch.column(0).to_pylist(), to_ids(batch.column(1))):
                held.append((doc_id, tokens + end))
                size += len(tokens) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    number, held, size = number + 1, [], 0
        if held:
            yield segment()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode, "part int, segment int, ids array<long>, counts array<long>, codes binary")
     .write.option("compression", "none").option("parquet.enable.dictionary", "false")
     .option("parquet.block.size", 32 << 20).parquet(path))


def segment_starts(store: DataFrame) -> DataFrame:
    """The number of tokens before each segment. The sums over parts and those
    within a part are apart, so no task sees all segments."""
    sizes = store.select("part", "segment", F.aggregate(
        "counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))

    def before(window):
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("size").over(earlier), F.lit(0))

    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", before(Window.orderBy("part")).alias("part_start"))
    within = sizes.withColumn("within", before(Window.partitionBy("part").orderBy("segment")))
    return within.join(parts, "part").select(
        "part", "segment", "size", (F.col("part_start") + F.col("within")).alias("start"))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store, as read back from it: ``id``, ``start`` (the
    tokens of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, sums = TokenCodes(row["codes"]).all().astype("<u4"), []
                starts = np.cumsum([0, *row["counts"]])
                for at, stop in zip(starts[:-1], starts[1:]):
                    sums.append(zlib.crc32(ids[at:stop].tobytes()))
                count = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * count, pa.int32()),
                     pa.array([row["segment"]] * count, pa.int32()), pa.array(row["ids"], pa.int64()),
                     pa.array(starts[:-1], pa.int64()), pa.array(row["counts"], pa.int64()),
                     pa.array(sums, pa.int64())],
                    names=["part", "segment", "id", "within", "n_tokens", "ids_crc32"])

    store = spark.read.parquet(path)
    return store.mapInArrow(
        read, "part int, segment int, id long, within long, n_tokens long, ids_crc32 long").join(
        segment_starts(store), ["part", "segment"]).select(
        "id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The id at one position of the whole store; only its segment is read."""
    store = spark.read.parquet(path)
    found = segment_starts(store).where(
        (F.col("start") <= position) & (F.col("start") + F.col("size") > position)).first()
    if found is None:
        raise IndexError(position)
    codes = store.where((F.col("part") == found["part"]) & (F.col("segment") == found["segment"]))
    return TokenCodes(bytes(codes.select("codes").first()["codes"]))[position - found["start"]]
