"""Near-duplicate documents by MinHash.

1. Each text becomes its set of distinct word shingles and a signature: the
   smallest value of the set under each of many universal hash functions.
   Texts with equal sets are one set from here on.
2. Bands of the signature put similar sets into common buckets. Each set is
   first compared with one member of each of its buckets only.
3. A pair whose signatures agree well enough is confirmed on the full sets.
4. Confirmed links give components, by alternating large and small stars.
5. Only sets that share a bucket and still lie in different components are
   compared further: with the most similar such member first, then with all.
   A bucket of many near copies so yields links to one member, not all pairs.

With 32 bands of 4 values, a pair of exactly 75% similarity shares a bucket
with probability 0.999995.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.llm.common import pieces_of, runs_of, stored, text_bytes, text_of
from fileledger.llm.components import star_components
from fileledger.llm.shingles import mixed, shingle_sets

BANDS = 32
BAND_ROWS = 4
#: Standard deviations by which a signature may underrate a similarity.
SLACK = 4.5
#: Members of a bucket compared in one task; larger buckets are cut in blocks.
BLOCK = 2000


def hash_factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``count`` universal hash functions."""
    numbers = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (numbers[:count] | np.uint64(1))[:, None], numbers[count:, None]


def signature(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each function, set by set in blocks."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for first in range(0, len(shingles), 4096):
        block = shingles[None, first:first + 4096] * factors
        block += offsets
        np.minimum(least, block.min(axis=1), out=least)
    return least


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, digest of the set, bucket keys and signature."""

    def sign(batches):
        factors, offsets = hash_factors(BANDS * BAND_ROWS)
        weights = mixed(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        bands = np.arange(BANDS, dtype=np.uint64)
        for batch in pieces_of(batches, 1):
            sizes, digests, keys, signs = [], [], [], []
            for found in shingle_sets(*text_bytes(batch.column(1)), words):
                sizes.append(len(found))
                if not len(found):
                    digests.append(None), keys.append(None), signs.append(None)
                    continue
                least = signature(found, factors, offsets)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                joined = (mixed(least).reshape(BANDS, BAND_ROWS) * weights).sum(1, dtype=np.uint64)
                keys.append(mixed(joined + bands).view(np.int64))
                signs.append((mixed(least) & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(signs, pa.binary())],
                names=["id", "size", "digest", "keys", "sign"])

    return docs.mapInArrow(sign, "id long, size long, digest binary, keys array<long>, sign binary")


def _floor(similarity: float) -> float:
    """The share of equal signature bytes that a linked pair has at least."""
    count = BANDS * BAND_ROWS
    least = similarity - SLACK * (similarity * (1 - similarity) / count) ** 0.5
    return least + (1 - least) / 256


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sizes and signatures allow the similarity."""
    floor = _floor(similarity)

    def compare(batches):
        for batch in batches:
            signs = [np.frombuffer(text_bytes(batch.column(i))[0], np.uint8).reshape(len(batch), -1)
                     for i in (2, 3)] if len(batch) else [np.empty((0, 1))] * 2
            yield batch.select([0, 1]).filter(pa.array((signs[0] == signs[1]).mean(axis=1) >= floor))

    of = sets.select("id", "size", "sign")
    return (pairs.join(of.toDF("one", "one_size", "one_sign"), "one")
            .join(of.toDF("other", "other_size", "other_sign"), "other")
            .where((F.col("one_size") >= similarity * F.col("other_size") - 1e-6)
                   & (F.col("other_size") >= similarity * F.col("one_size") - 1e-6))
            .select("one", "other", "one_sign", "other_sign")
            .mapInArrow(compare, "one long, other long"))


def _linked(one: np.ndarray, other: np.ndarray, share: Fraction) -> bool:
    """Whether two shingle sets have at least the similarity ``share``."""
    both = np.sort(np.concatenate([one, other]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common * share.denominator >= share.numerator * (len(both) - common)


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    ends = pairs.select("one").union(pairs.select("other")).distinct().toDF("id")
    return stored(docs.join(ends, "id"), "paired-texts")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets have the similarity."""
    share = Fraction(str(similarity))

    def compare(batches):
        centre, known = None, None
        for batch in pieces_of(batches, 2):
            keep = []
            for row, found in enumerate(shingle_sets(*text_bytes(batch.column(2)), words)):
                text = batch.column(3)[row]
                if known is None or text != centre:
                    centre = text
                    known = shingle_sets(*text_bytes(batch.column(3).slice(row, 1)), words)[0]
                keep.append(_linked(found, known, share))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.toDF("one", "one_text"), "one")
            .join(texts.toDF("other", "other_text"), "other")
            .select("one", "other", "one_text", "other_text")
            .mapInArrow(compare, "one long, other long"))


GROUP = ["key", "low_block", "high_block"]


def _bucket_rows(buckets: DataFrame, sets: DataFrame, components: DataFrame, *more: str) -> DataFrame:
    """The members of all buckets that still hold several components, with their
    sizes, signatures and the columns ``more`` of ``sets``. Buckets above the block size are dealt out as pairs of blocks.
    Buckets of two have been compared already."""
    labelled = buckets.where("members > 2").join(
        components.toDF("id", "component"), "id", "left").select(
        "key", "band", "id", "members", F.coalesce("component", "id").alias("label"))
    several = labelled.groupBy("key").agg(
        F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    blocks = F.ceil(F.col("members") / BLOCK)
    return (labelled.join(several.select("key"), "key")
            .join(sets.select("id", "size", "sign", *more), "id")
            .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("low_block", F.least("block", "with"))
            .withColumn("high_block", F.greatest("block", "with"))
            .drop("with", "members"))


def _by_bucket(rows: DataFrame, compare) -> DataFrame:
    """Calls ``compare`` with the columns of each bucket as arrays; it returns
    pairs of row numbers, which become pairs of ids."""

    def work(batches):
        for table in runs_of(batches, GROUP):
            columns = {name: table[name].to_numpy() for name in table.column_names}
            columns["sign"] = np.frombuffer(b"".join(columns["sign"]), np.uint8).reshape(len(table), -1)
            edge = np.logical_or.reduce([np.diff(columns[name]) != 0 for name in GROUP])
            bounds = [0, *(np.flatnonzero(edge) + 1).tolist(), len(table)]
            found = []
            for first, last in zip(bounds[:-1], bounds[1:]):
                group = {k: v[first:last] for k, v in columns.items()}
                found += [(group["id"][i], group["id"][j]) for i, j in compare(group)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([max(p) for p in found], pa.int64()),
                 pa.array([min(p) for p in found], pa.int64())], names=["one", "other"])

    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(
        work, "one long, other long").distinct()


def _similar_rows(group: dict[str, np.ndarray], row: int, fit: np.ndarray, similarity: float,
                  floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows among ``fit`` that sizes and signatures allow to be linked with
    ``row``, and which parts of the signatures are equal."""
    sizes = group["size"]
    if group["low_block"][0] != group["high_block"][0]:
        fit = fit & (group["block"] != group["block"][row])
    near = np.flatnonzero(fit & (sizes >= similarity * sizes[row] - 1e-6)
                          & (sizes[row] >= similarity * sizes - 1e-6))
    equal = group["sign"][near] == group["sign"][row]
    alike = equal.mean(axis=1) >= floor
    return near[alike], equal[alike]


def _nearest(rows: DataFrame, similarity: float) -> DataFrame:
    """Each set with the most similar member of another component per bucket."""
    floor = _floor(similarity)

    def compare(group):
        for row, label in enumerate(group["label"]):
            near, equal = _similar_rows(group, row, group["label"] != label, similarity, floor)
            if len(near):
                yield row, near[equal.sum(axis=1).argmax()]

    return _by_bucket(rows, compare)


def _remaining_links(rows: DataFrame, words: int, similarity: float) -> DataFrame:
    """All links between members of different components of a bucket, compared
    on the full sets within the task: only links leave it, and no more of them
    than join the components. A pair is compared in its first common bucket,
    which the bucket keys of both (``keys``) tell."""
    floor, share = _floor(similarity), Fraction(str(similarity))

    def compare(group):
        labels, keys = group["label"].copy(), np.stack(group["keys"])
        sets = {}

        def shingles(row):
            if row not in sets:
                sets[row] = shingle_sets(*text_bytes(pa.array([group["text"][row]])), words)[0]
            return sets[row]

        for row in range(len(labels)):
            later = np.arange(len(labels)) > row
            near, _ = _similar_rows(group, row, later & (labels != labels[row]), similarity, floor)
            first = (keys[near] == keys[row]).argmax(axis=1)
            for other in near[first == group["band"][row]].tolist():
                if labels[other] != labels[row] and _linked(shingles(row), shingles(other), share):
                    labels[labels == labels[other]] = labels[row]
                    yield row, other

    return _by_bucket(rows, compare)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = 5, similarity: float = 0.75) -> DataFrame:
    """The group of near duplicates of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    distinct shingles of ``words`` words is at least ``similarity``; a group is
    what links connect. Returns one row per input row: ``id``, ``n_shingles``,
    ``component`` (the smallest id of the group) and ``kept`` (whether the row
    has that id). Null texts count as empty; texts without words are linked
    with nothing. Rows that share an id are judged each by its own text. Rows
    without an id are left out of the comparison and kept, with no component.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    signed = stored(_signatures(rows, words), "signatures")
    sets = (signed.where("size > 0 AND id IS NOT NULL").groupBy("digest")
            .agg(F.min_by(F.struct("id", "size", "keys", "sign"), "id").alias("set"))
            .select("digest", "set.*"))
    bands = sets.select("id", F.posexplode("keys").alias("band", "key")).distinct()
    crowded = bands.groupBy("key").agg(F.count("*").alias("members"), F.min("id").alias("centre"))
    buckets = stored(bands.join(crowded.where("members > 1"), "key"), "buckets")
    texts = rows.where("id IS NOT NULL")

    pairs = buckets.where("id > centre").select(
        F.col("id").alias("one"), F.col("centre").alias("other")).distinct()
    pairs = stored(_alike(pairs, sets, similarity), "pairs")
    links = stored(_confirmed(pairs, _texts_of(pairs, texts), words, similarity), "links")

    components = star_components(links)
    pairs = stored(_nearest(_bucket_rows(buckets, sets, components), similarity), "pairs")
    if not pairs.isEmpty():
        open_texts = _texts_of(pairs, texts)
        # Links join the components found so far.
        components = star_components(components.union(stored(
            _confirmed(pairs, open_texts, words, similarity), "links")))
        rest = _bucket_rows(buckets, sets, components, "keys").join(open_texts, "id")
        components = star_components(components.union(stored(
            _remaining_links(rest, words, similarity), "links")))

    labels = sets.select("digest", F.col("id").alias("vertex")).join(
        components, "vertex", "left").select(
        "digest", F.coalesce("component", "vertex").alias("label"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("label", "id"))
    return signed.select("id", "size", "digest").join(labels, "digest", "left").select(
        "id", F.col("size").alias("n_shingles"), component.alias("component"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         words: int = 5, similarity: float = 0.75) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate with a
    smaller id in their group. Rows of one id stay or go together; rows without
    an id stay."""
    groups = near_duplicate_groups(docs, id_column, text_column, words, similarity)
    dropped = groups.groupBy("id").agg(F.max("kept").alias("kept")).where(~F.col("kept"))
    return docs.join(dropped, docs[f"`{id_column}`"] == dropped["id"], "left_anti")
