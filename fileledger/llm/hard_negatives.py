"""Hard negatives: rows of other labels that score close to an anchor's positives.

Scores are exact integer inner products. Rows are dealt into shards; every shard
meets all anchors in blocks, and each block of scores is one matrix product by
Strassen's recursion on 64-bit integers. A shard returns only the best rows of each
anchor, and the best of all shards are the best of these.

The anchors pass twice: first each finds its positives, whose scores then bound
the window in which its negatives lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileledger.llm.common import stored

#: Components of all vectors in one shard, about.
SHARD_VALUES = 1 << 19
#: Anchors multiplied with a shard at a time.
ANCHORS = 256
#: A side of a matrix from which it is no longer halved.
SMALL = 32


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices by Strassen's seven products.

    Sides are padded with zeros to even lengths. Sums that pass 64 bits on the
    way wrap around and come back, so only the result has to fit.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= SMALL:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(rows, 2) for rows in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(rows, 2) for rows in np.vsplit(b, 2))
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    whole = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return whole[:m, :n]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors as rows of a matrix, shorter ones with zeros behind."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def _meetings(rows: DataFrame, anchors: DataFrame, shards: int, width: int, schema: str, find) -> DataFrame:
    """Calls ``find`` with each shard's ids, labels and rows and each block of
    anchors (with their scores); it returns columns of ``schema``."""
    more = [name for name in anchors.columns if name not in rows.columns]
    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("anchor"), "*")
    asked = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                           F.lit(True).alias("anchor"), "*")

    out_schema = pa.schema([(name, pa.int64()) for name in schema.replace(" long", "").split(", ")])

    def meet(batches):
        current, held, known = None, [], None
        for batch in batches:
            shard, anchor = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            edges = np.flatnonzero((np.diff(shard) != 0) | (anchor[1:] != anchor[:-1])) + 1
            for first, last in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
                if first == last:
                    continue
                if shard[first] != current:
                    current, held, known = shard[first], [], None
                if not anchor[first]:
                    held.append(batch.slice(first, last - first))
                elif held:
                    if known is None:
                        table = pa.Table.from_batches(held).combine_chunks()
                        order = np.argsort(table["id"].to_numpy())
                        known = [table[name].to_numpy()[order] for name in ("id", "label")]
                        known.append(_matrix(table["vector"].chunk(0), width)[order].T)
                    for start in range(first, last, ANCHORS):
                        block = batch.slice(start, min(ANCHORS, last - start))
                        scores = product(_matrix(block.column(4), width), known[2])
                        yield from pa.Table.from_arrays(find(block, scores, *known[:2]), schema=out_schema).to_batches()

    dealt = own.unionByName(asked, allowMissingColumns=True).select("shard", "anchor", *rows.columns, *more)
    return dealt.repartition(shards, "shard").sortWithinPartitions("shard", "anchor").mapInArrow(meet, schema)


def _best(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """The ``count`` best rows of each key, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256, id_column: str = "vec_id",
                   label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and positive.

    Components become ``floor(scale * x)``; a score is the inner product with the
    anchor. Higher scores come first, then smaller ids. The positives of an anchor
    (rows for which ``anchors`` is true) are the first ``positives`` other rows of its
    label. Its negatives score between the two percentages ``window`` of the positive's
    score. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector, or with a null or non-finite component,
    take no part; of rows that share an id, the smallest by label and vector does. The
    components of a shorter vector that are missing count as zeros.
    """
    vector = F.col(f"`{vector_column}`")
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    rows = stored(
        vectors.where(usable).select(
            F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"),
            whole.alias("vector"), anchors.alias("asks"))
        .where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(
            F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*"), "vectors")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    shards = max(1, -(-count * width // SHARD_VALUES))
    asking = rows.where("asks").drop("asks")
    rows = rows.drop("asks")

    def alike(block, scores, ids, labels):
        own, label = (block.column(i).to_numpy() for i in (2, 3))
        out = []
        for anchor, mine, line in zip(own.tolist(), label, scores):
            same = np.flatnonzero((labels == mine) & (ids != anchor))
            best = same[np.argsort(-line[same], kind="stable")[:positives]]
            out.append((np.full(len(best), anchor), ids[best], line[best]))
        return [pa.array(np.concatenate(column)) for column in zip(*out)]

    near = _best(_meetings(rows, asking, shards, width, "anchor_id long, other long, score long", alike),
                 positives, "anchor_id")
    near = stored(asking.join(near.groupBy("anchor_id").agg(
        F.collect_list("other").alias("positives"), F.collect_list("score").alias("limits")).withColumnRenamed(
        "anchor_id", "id"), "id"), "positives")

    low, high = window

    def unlike(block, scores, ids, labels):
        own, label = (block.column(i).to_numpy() for i in (2, 3))
        out = []
        for row, (anchor, mine, line) in enumerate(zip(own.tolist(), label, scores)):
            rest = np.flatnonzero(labels != mine)
            rest = rest[np.argsort(-line[rest], kind="stable")]
            falling = -100 * line[rest]
            for positive, limit in zip(block.column(5)[row].as_py(), block.column(6)[row].as_py()):
                first = np.searchsorted(falling, -high * limit)
                last = min(np.searchsorted(falling, -low * limit, side="right"), first + negatives)
                best = rest[first:last]
                out.append([np.full(len(best), value) for value in (anchor, positive, limit)] + [ids[best], line[best]])
        return [pa.array(np.concatenate(column)) for column in zip(*out)]

    found = _meetings(rows, near, shards, width,
                      "anchor_id long, positive_id long, positive_score long, other long, score long", unlike)
    return _best(found, negatives, "anchor_id", "positive_id", "positive_score").select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
