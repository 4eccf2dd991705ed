"""Packing documents into fixed-length sequences by hierarchical best fit.

Documents longer than a sequence are cut; their full pieces are sequences of
their own. All other pieces are packed by best fit within each task. Bins that
are nearly full leave as sequences; the rest go on as items of their own to
the next round, where fewer tasks each see open bins of many former ones.
Rounds end when one task has held all open bins or a round no longer saves
any. A bin travels with its pieces (a sequence has at most as many as tokens),
so no round looks back at earlier ones.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.llm.common import pieces_of, stored, text_of
from fileledger.llm.tokens import ENCODED_BYTES, encoder

#: Share of a sequence from which a bin counts as nearly full.
NEARLY_FULL = 0.998
#: Bins that one task packs at a time, which bounds its memory.
TASK_BINS = 200_000

PIECE = "id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut at ``length``.

    A null text is empty, and so a piece with the end id alone.
    """

    def cut(batches):
        encode = encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in pieces_of(batches, 1, ENCODED_BYTES):
            out = {name: [] for name in ("at", "piece", "start", "length", "crc")}
            for at, ids in enumerate(encode(batch.column(1))):
                ids += end
                for piece, first in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[first:first + 4 * length]
                    for name, value in zip(out, (at, piece, first // 4, len(part) // 4, zlib.crc32(part))):
                        out[name].append(value)
            at = pa.array(out["at"], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array(out["piece"], pa.int32()),
                 *(pa.array(out[name], pa.int64()) for name in ("start", "length", "crc"))],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column).cast("long").alias("id"),
                       text_of(text_column).alias("text")).mapInArrow(cut, PIECE)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, the largest item first, each into the fullest bin
    that still holds it."""
    bins = np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has room r
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, count
            count += 1
        bins[item] = target
        left = room - size
        if left:
            open_bins[left].append(target)
            rooms |= 1 << left
    return bins


def _packed(bins: DataFrame, length: int) -> DataFrame:
    """One round: the bins (``fill``, ``members``) of each task merged by best fit."""

    def merge(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= TASK_BINS:
                yield from merged(held)
                held, rows = [], 0
        if rows:
            yield from merged(held)

    def merged(held):
        table = pa.Table.from_batches(held)
        fill = table["fill"].to_numpy()
        target = best_fit(fill, length)
        order = np.argsort(target, kind="stable")
        fill = fill[order]
        edges = np.flatnonzero(np.diff(target[order], prepend=-1))
        before = np.cumsum(fill) - fill  # of all bins, then of those in the same target
        shift = before - np.repeat(before[edges], np.diff(np.append(edges, len(order))))
        members = pa.concat_arrays(table["members"].chunks).take(pa.array(order))
        counts = np.diff(members.offsets.to_numpy())
        fields = {f.name: c for f, c in zip(members.type.value_type, members.flatten().flatten())}
        fields["offset"] = pa.array(fields["offset"].to_numpy() + np.repeat(shift, counts))
        bounds = np.append((np.cumsum(counts) - counts)[edges], counts.sum())
        merged_members = pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([*fields.values()], [*fields]))
        yield from pa.Table.from_arrays(
            [pa.array(np.add.reduceat(fill, edges)), merged_members],
            names=["fill", "members"]).to_batches(max_chunksize=2000)

    return bins.mapInArrow(merge, bins.schema)


def packed_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Adds to each piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``length`` (1 to the sequence length) among its columns and
    should be stored, since it is read more than once. The numbers of sequences
    are arbitrary; offsets have no gaps.
    """
    member = F.struct(*(F.col(f"`{name}`") for name in pieces.columns),
                      F.lit(0).cast("long").alias("offset"))
    single = pieces.select(F.col("length").alias("fill"), F.array(member).alias("members"))
    sequences = single.where(F.col("fill") >= length)
    bins = single.where(F.col("fill") < length)
    nearly_full = F.col("fill") >= NEARLY_FULL * length
    # Each task gets as many pieces as it can pack at a time, for a close fit.
    before, tasks = None, -(-bins.count() // TASK_BINS)
    bins = bins.repartition(max(tasks, 1))
    while True:
        bins = stored(_packed(bins, length), "bins")
        sequences = sequences.union(bins.where(nearly_full))
        bins = bins.where(~nearly_full)
        count = bins.count()
        if tasks <= 1 or count == 0 or before and count > 0.999 * before:
            break
        before, tasks = count, -(-count // TASK_BINS)
        bins = bins.repartition(tasks)
    return sequences.union(bins).select(
        F.monotonically_increasing_id().alias("sequence_id"), "members").select(
        "sequence_id", F.inline("members")).select(*pieces.columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 4096,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Packs all documents into as few sequences of ``length`` tokens as it can.

    Returns one row per piece: ``id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Each
    row of ``docs`` is packed, those that repeat an id or have none as well.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, end_id, length, id_column, text_column), "pieces")
    return packed_pieces(pieces, length)
