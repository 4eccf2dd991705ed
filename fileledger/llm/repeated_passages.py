"""Passages that repeat, found by suffix arrays per shard and a merge of shards.

A byte is repeated when a string of ``length`` bytes covers it that also starts
at an earlier place. Where such strings start is found in two steps:

1. Texts are read in shards of a few megabytes. Every start of a string is
   given the smallest hash among the short grams inside the string. Equal
   strings have equal smallest grams, so only starts whose gram occurs twice
   in the shard enter its suffix array. It is refined by doubling, as Larsson
   and Sadakane do, until suffixes are told apart by ``length`` bytes; all but
   the first of those that still share a prefix are repeated. A passage that
   most documents have so leaves each shard once.
2. Starts that are first in their shard are merged across shards: those whose
   gram occurs in several shards meet in one task with their texts, and each is
   looked up by binary search among the first places of all strings there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fileledger.llm.common import LAST, each_start, pieces_of, runs_of, stored, text_bytes, told_apart
from fileledger.llm.shingles import mixed, powers

#: Bytes of the grams that lead equal strings to each other.
GRAM = 24
#: Bytes of text in one suffix array, about.
SHARD_BYTES = 4 << 20


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` bytes."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    up, down = powers(len(data))
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * down[:len(data) - length + 1])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def start_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring starts that have the same smallest gram: that gram,
    the first start and the number of starts of each run. Also returns the gram of
    every place that is the smallest in some string, sorted: a text may repeat
    itself within a run, and then its gram occurs there several times."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return np.empty(0, np.uint64), none, none, np.empty(0, np.uint64)
    grams, width = window_hashes(data, GRAM), length - GRAM + 1
    least = sliding_least(grams, width)
    # A gram is the smallest of some string if it equals the greatest of the
    # minima around it (complements turn the greatest into the least).
    around = ~sliding_least(~np.pad(least, width - 1), width)
    chosen = np.sort(grams[grams == around])
    inside = np.zeros(len(data) + 1, np.int32)
    whole = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][whole], 1)
    np.add.at(inside, bounds[1:][whole] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:len(least)]))
    if not len(starts):
        return np.empty(0, np.uint64), none, none, chosen
    least = least[starts]
    edge = np.flatnonzero(np.concatenate(
        [[True], (least[1:] != least[:-1]) | (np.diff(starts) != 1)]))
    return least[edge], starts[edge], np.diff(np.append(edge, len(starts))), chosen


def equal_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Classes of the suffixes at ``starts`` that share their first ``length`` bytes.

    Suffixes are sorted by 8 bytes first. Then the class of a suffix and that of
    the one ``depth`` bytes further on give classes for twice the depth. Only
    suffixes that still share a class are sorted again.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    _, classes, sizes = np.unique(words, return_inverse=True, return_counts=True)
    depth, used = 8, len(sizes)
    shared = np.flatnonzero(sizes[classes] > 1)
    while depth < length and len(shared):
        step = min(depth, length - depth)
        after = np.minimum(shared + step, len(data) - 1)
        pairs = classes[shared].astype(np.uint64) << np.uint64(32) | classes[after].astype(np.uint64)
        _, finer, sizes = np.unique(pairs, return_inverse=True, return_counts=True)
        classes = classes.copy()
        classes[shared] = finer + used
        used += len(sizes)
        shared = shared[sizes[finer] > 1]
        depth += step
    return classes[starts]


def later_ones(classes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which starts come after another one of their class."""
    order = np.lexsort((starts, ids, classes))
    classes, ids, starts = classes[order], ids[order], starts[order]
    firsts = np.flatnonzero(np.concatenate([[True], classes[1:] != classes[:-1]])) if len(order) else order
    first = np.repeat(firsts, np.diff(np.append(firsts, len(order))))
    later = np.empty(len(order), bool)
    later[order] = (ids != ids[first]) | (starts != starts[first])
    return later


def _runs(values: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of successive numbers begin, also within equal ``same``, and
    their lengths."""
    breaks = np.diff(values) != 1
    for other in same:
        breaks |= other[1:] != other[:-1]
    edge = np.flatnonzero(np.concatenate([[True], breaks])) if len(values) else np.empty(0, np.int64)
    return edge, np.diff(np.append(edge, len(values)))


RUN = "gram long, id long, digest long, first long, count long"


def _shards(docs: DataFrame, length: int) -> DataFrame:
    """Runs of starts of every text: repeated ones without a gram, and those
    that are first in their shard with it."""

    def find(batches):
        for batch in pieces_of(batches, 2, SHARD_BYTES):
            data, bounds = text_bytes(batch.column(2))
            ids, digests = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            grams, first, count, places = start_runs(data, bounds, length)
            again = np.searchsorted(places, grams, "right") - np.searchsorted(places, grams) > 1
            starts = each_start(first, count)
            grams = np.repeat(grams, count)
            repeated = np.zeros(len(starts), bool)
            chosen = np.flatnonzero(np.repeat(again, count))
            if len(chosen):
                # The chosen starts with the texts behind them, moved together.
                edge, sizes = _runs(starts[chosen])
                from_, to = starts[chosen][edge], np.cumsum(sizes + length - 1)
                moved = data[each_start(from_, sizes + length - 1)]
                places = each_start(to - sizes - length + 1, sizes)
                owner = np.searchsorted(bounds, starts[chosen], side="right") - 1
                repeated[chosen] = later_ones(equal_prefixes(moved, places, length), ids[owner],
                                              starts[chosen] - bounds[owner])
            grams[repeated] = 0
            edge, sizes = _runs(starts, grams, repeated)
            owner = np.searchsorted(bounds, starts[edge], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[edge].view(np.int64), mask=repeated[edge]), pa.array(ids[owner]),
                 pa.array(digests[owner]), pa.array(starts[edge] - bounds[owner]), pa.array(sizes)],
                names=["gram", "id", "digest", "first", "count"])

    return docs.mapInArrow(find, RUN)


def _across_shards(passages: DataFrame, length: int) -> DataFrame:
    """The repeated starts among runs that come with their texts, by gram."""

    def merge(batches):
        for table in runs_of(batches, ["gram"]):
            data, bounds = text_bytes(pa.concat_arrays(table["passage"].chunks))
            ids, digests, first, count = (table[n].to_numpy() for n in ("id", "digest", "first", "count"))
            row = np.repeat(np.arange(len(ids)), count)
            starts = each_start(first, count)
            strings = window_hashes(data, length)[each_start(bounds[:-1], count)]
            # The first place of every string, to be looked up by binary search.
            order = np.lexsort((starts, ids[row], strings))
            known, at = np.unique(strings[order], return_index=True)
            earliest = order[at][np.searchsorted(known, strings)]
            later = np.flatnonzero((ids[row] != ids[row[earliest]]) | (starts != starts[earliest]))
            edge, sizes = _runs(starts[later], row[later])
            owner = row[later][edge]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner]), pa.array(digests[owner]), pa.array(starts[later][edge]),
                 pa.array(sizes)], names=["id", "digest", "first", "count"])

    return passages.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        merge, "id long, digest long, first long, count long")


def _passages(texts: DataFrame, length: int) -> DataFrame:
    """Cuts out the text behind each run of starts in ``open``."""

    def cut(batches):
        for batch in batches:
            for ids, digest, text, runs in zip(*(batch.column(i) for i in range(4))):
                if not runs.as_py():
                    continue
                grams, first, count = (runs.values.field(n) for n in ("gram", "first", "count"))
                data = text.as_buffer().to_pybytes()
                parts = [data[a:a + n + length - 1] for a, n in zip(first.to_pylist(), count.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [grams, pa.array([ids.as_py()] * len(parts), pa.int64()),
                     pa.array([digest.as_py()] * len(parts), pa.int64()), first, count,
                     pa.array(parts, pa.binary())],
                    names=["gram", "id", "digest", "first", "count", "passage"])

    return texts.select("id", "digest", "text", "open").mapInArrow(cut, RUN + ", passage binary")


def without_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """What remains of every text when repeated bytes are removed.

    A byte goes when a string of ``length`` bytes covers it that also starts
    earlier: in a text with a smaller id, or earlier in its own. Returns one row
    per input row: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept_sha256``. Null texts are empty; rows without an id come
    after all others, and rows that repeat both id and text do not count as
    copies of each other.
    """
    rows = told_apart(docs, id_column, text_column)
    runs = stored(_shards(rows, length), "start-runs")

    # A gram of one run only has no equal in another shard.
    by_gram = Window.partitionBy("gram").orderBy("id", "first")
    still_open = runs.where("gram IS NOT NULL").withColumn(
        "met", F.lag("id").over(by_gram).isNotNull() | F.lead("id").over(by_gram).isNotNull()).where("met")
    found = still_open.drop("met").union(runs.where("gram IS NULL")).groupBy("id", "digest").agg(
        F.collect_list(F.when(F.col("gram").isNotNull(), F.struct("gram", "first", "count"))).alias("open"),
        F.collect_list(F.when(F.col("gram").isNull(), F.struct("first", "count"))).alias("repeated"))
    texts = stored(rows.join(found, ["id", "digest"]), "texts")
    more = _across_shards(_passages(texts, length), length).groupBy("id", "digest").agg(
        F.collect_list(F.struct("first", "count")).alias("more"))

    def remove(batches):
        for batch in pieces_of(batches, 2):
            out = []
            for text, *lists in zip(*(batch.column(i) for i in (2, 3, 4))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                for starts in lists:
                    if starts.is_valid and len(starts.values):
                        first, count = (starts.values.field(n).to_numpy() for n in ("first", "count"))
                        np.add.at(steps, first, 1)
                        np.add.at(steps, first + count + length - 1, -1)
                gone = np.cumsum(steps) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
                out.append((int(gone.sum()), spans, hashlib.sha256(data[~gone[:-1]].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(column) for column in zip(*out))],
                names=["id", "digest", "n_removed", "n_spans", "kept"])

    changed = texts.select("id", "digest", "text", "repeated").join(more, ["id", "digest"], "left").mapInArrow(
        remove, "id long, digest long, n_removed long, n_spans long, kept string").distinct()
    whole = rows.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2("text", 256).alias("sha256"))
    return whole.join(changed, ["id", "digest"], "left").select(
        F.when(F.col("id") != LAST, F.col("id")).alias("id"), "n_bytes",
        *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_removed", "n_spans")),
        F.coalesce("kept", "sha256").alias("kept_sha256"))
