"""Passages of words that occur more than once, found by phrase automata.

A word is repeated when a window of ``length`` words covers it that starts at
another place as well, in any text. Such windows are found in three steps:

1. Each window is given the least hash among the short word grams inside it.
   Equal windows have equal least grams, so windows whose gram occurs once are
   done. The others become segments: neighbouring windows with the same gram.
2. Segments of different wording meet by their gram in one shard. There the
   windows that recur are confirmed, joined into phrases and compiled into an
   Aho-Corasick automaton whose letters are whole words. All segments of the
   shard stream through it, which locates every occurrence of the phrases.
3. What was located in a segment holds wherever its wording occurs.

A gram with very many wordings (words inside a passage that a large share of all
texts has, each within other text) is not held in one task: its windows are dealt
out by a hash of the whole window.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.llm.common import LAST, pieces_of, runs_of, stored, text_bytes, told_apart
from fileledger.llm.shingles import mixed, powers, word_hashes

#: Words of the grams that lead equal windows to each other.
GRAM = 8
#: Different words that one automaton can tell apart: it has a character for each.
LETTERS = 1_100_000
#: Segments of a key that are never too many for a task.
BUSY = 1_000
#: Segments that one automaton serves, about.
SEGMENTS = 10_000

SEGMENT = "gram long, wording long, id long, digest long, first long, count long"
NAMES = ["gram", "wording", "id", "digest", "first", "count"]


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first least of each ``width`` neighbouring values stands."""
    at, span = np.arange(len(values)), 1

    def lesser(one, other):
        return np.where(values[one] <= values[other], one, other)

    while 2 * span <= width:
        at = lesser(at[:-span], at[span:])
        span *= 2
    return lesser(at[:len(at) - (width - span)], at[width - span:])


def span_hashes(words: np.ndarray, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """A hash of each run of ``size`` words, whatever comes before it."""
    up, down = powers(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mixed((sums[first + size] - sums[first]) * down[first] + np.asarray(size, np.uint64))


def _batch(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns],
        names=names)


def _segments(texts: DataFrame, length: int) -> DataFrame:
    """All windows of every text, as runs of neighbours with the same least gram."""

    def find(batches):
        for batch in pieces_of(batches, 2):
            words, limits = word_hashes(*text_bytes(batch.column(2)), fold_case=False)
            if len(words) < length:
                continue
            grams = span_hashes(words, np.arange(len(words) - GRAM + 1), GRAM)
            least = first_least(grams, length - GRAM + 1)
            # Windows do not go past the end of their text.
            steps = np.zeros(len(words) + 1, np.int32)
            whole = np.diff(limits) >= length
            np.add.at(steps, limits[:-1][whole], 1)
            np.add.at(steps, limits[1:][whole] - length + 1, -1)
            starts = np.flatnonzero(np.cumsum(steps)[:len(least)])
            if not len(starts):
                continue
            least = least[starts]
            edge = np.flatnonzero(np.concatenate([[True], (np.diff(least) != 0) | (np.diff(starts) != 1)]))
            first, count = starts[edge], np.diff(np.append(edge, len(starts)))
            owner = np.searchsorted(limits, first, side="right") - 1
            yield _batch(NAMES, grams[least[edge]], span_hashes(words, first, count + length - 1),
                         batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)),
                         first - limits[owner], count)

    return texts.mapInArrow(find, SEGMENT)


def _single_windows(texts: DataFrame, length: int) -> DataFrame:
    """The windows of the segments in ``runs``, each as a segment of its own whose
    gram is the whole window."""

    def find(batches):
        for batch in pieces_of(batches, 2):
            words, limits = word_hashes(*text_bytes(batch.column(2)), fold_case=False)
            runs = batch.column(3)
            owner = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
            first, count = (runs.flatten().field(n).to_numpy() for n in ("first", "count"))
            owner, total = np.repeat(owner, count), np.cumsum(count)
            first = np.arange(total[-1]) + np.repeat(first - total + count, count)
            windows = span_hashes(words, limits[owner] + first, length)
            yield _batch(NAMES, windows, windows, batch.column(0).take(pa.array(owner)),
                         batch.column(1).take(pa.array(owner)), first, np.ones(len(first), np.int64))

    return texts.mapInArrow(find, SEGMENT)


def _met(segments: DataFrame, facts: DataFrame, keys: list[str], places: DataFrame) -> DataFrame:
    """``segments`` joined with ``facts`` by ``keys``; ``places`` has the ``count`` of each key.

    A key with over a thousandth of all segments would fill one task. There are fewer
    than a thousand such keys, so their facts are broadcast and their segments stay where they are.
    """
    busy = places.where(F.col("count") > F.lit(max(segments.count() // 1000, BUSY))).select(*keys)
    busy = F.broadcast(stored(busy, "busy-keys"))
    return segments.join(F.broadcast(facts.join(busy, keys, "left_semi")), keys).union(
        segments.join(busy, keys, "left_anti").join(facts.join(busy, keys, "left_anti"), keys))


def _repeated(segments: DataFrame) -> DataFrame:
    """The segments whose gram occurs more than once."""
    grams = stored(segments.groupBy("gram").count().where("count > 1"), "grams")
    return stored(_met(segments, grams.select("gram"), ["gram"], grams), "repeated-segments")


def _wordings(segments: DataFrame) -> DataFrame:
    """Each wording of a gram once, with the ``count`` of its places and one of them."""
    return segments.groupBy("gram", "wording").agg(
        F.count("*").alias("count"), F.min(F.struct("id", "digest", "first", "count")).alias("place"))


def _listed(runs: DataFrame, *names: str) -> DataFrame:
    return runs.groupBy("id", "digest").agg(F.collect_list(F.struct(*names)).alias("runs"))


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """The words of each segment in ``runs``, joined by single spaces."""

    def cut(batches):
        for batch in pieces_of(batches, 2):
            runs = batch.column(3)
            found = iter(zip(*(runs.flatten().field(n).to_pylist() for n in ("first", "count"))))
            passages = []
            for text, size in zip(batch.column(2), np.diff(runs.offsets.to_numpy()).tolist()):
                words = text.as_buffer().to_pybytes().split()
                for first, count in (next(found) for _ in range(size)):
                    passages.append(b" ".join(words[first:first + count + length - 1]))
            yield _batch(["gram", "wording", "again", "passage"], *(
                runs.flatten().field(n) for n in ("gram", "wording", "again")), pa.array(passages, pa.binary()))

    return texts.mapInArrow(cut, "gram long, wording long, again boolean, passage binary")


def located(passages: pa.Array, again: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``passages`` that recur among them, or in a passage that
    occurs ``again``: as the passage, the first window and the number of windows."""
    lists = pc.split_pattern(passages, b" ")
    limits = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    # Every distinct word is a letter. 0 parts the passages; surrogates are no letters.
    letters = lists.flatten().dictionary_encode().indices.to_numpy().astype(np.uint32) + 1
    letters[letters >= 0xD800] += 0x800
    windows = np.diff(limits) - length + 1
    total = np.cumsum(windows)
    owner = np.repeat(np.arange(len(windows)), windows)
    starts = np.arange(total[-1]) + np.repeat(limits[:-1] - total + windows, windows)
    _, kind = np.unique(span_hashes(mixed(letters.astype(np.uint64)), starts, length), return_inverse=True)
    recurs = np.bincount(kind, 1.0 + again[owner])[kind] > 1
    starts, owner = starts[recurs], owner[recurs]
    if not len(starts):
        return (np.empty(0, np.int64),) * 3
    edge = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(owner) != 0)]))
    sizes = np.diff(np.append(edge, len(starts))) + length - 1

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    text = letters.tobytes().decode("utf-32-le")
    for first, size in zip(starts[edge].tolist(), sizes.tolist()):
        automaton.add_word(text[first:first + size])
    automaton.make_automaton()
    parted = np.insert(letters, limits[1:-1], 0)
    ends, sizes = (np.array(column, np.int64) for column in zip(*automaton.iter(parted.tobytes().decode("utf-32-le"))))
    steps = np.zeros(len(parted) + 1, np.int64)
    np.add.at(steps, ends - sizes + 1, 1)
    np.add.at(steps, ends - length + 2, -1)
    starts = np.flatnonzero(np.cumsum(steps))
    begins = limits[:-1] + np.arange(len(windows))
    owner = np.searchsorted(begins, starts, side="right") - 1
    edge = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(owner) != 0)]))
    return owner[edge], (starts - begins[owner])[edge], np.diff(np.append(edge, len(starts)))


def _located(passages: DataFrame, length: int) -> DataFrame:
    """The recurring windows of every wording, from the first one on."""

    def find(batches):
        for table in runs_of(batches, ["gram"]):
            table = table.combine_chunks()
            grams = table["gram"].to_numpy()
            edges = np.append(np.flatnonzero(np.diff(grams, prepend=~grams[0])), len(grams))
            first = 0
            while first < len(grams):
                # Whole grams, as many as one automaton takes.
                last = int(edges[max(np.searchsorted(edges, first + SEGMENTS, side="right") - 1,
                                     np.searchsorted(edges, first, side="right"))])
                part = table.slice(first, last - first).combine_chunks()
                owner, start, count = located(
                    part["passage"].chunk(0), part["again"].to_numpy().astype(float), length)
                yield _batch(["gram", "wording", "start", "windows"], part["gram"].to_numpy()[owner],
                             part["wording"].to_numpy()[owner], start, count)
                first = last

    return passages.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        find, "gram long, wording long, start long, windows long")


def without_repeated_phrases(docs: DataFrame, length: int = 35, id_column: str = "doc_id",
                             text_column: str = "text", crowded: int | None = None) -> DataFrame:
    """What remains of every text without the words that occur elsewhere as well.

    Words are runs of characters other than ASCII white space. A word goes when a
    window of ``length`` words covers it that also starts at any other place. Returns one row per
    input row: ``id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the words
    that stay, joined by single spaces). Null texts have no words. Every row counts, also
    those that repeat an id or a whole row, or have no id: equal rows remove each other's words.
    A gram with more than ``crowded`` wordings is dealt out; by default these are as many as
    one automaton has letters for.
    """
    # Beside the gram itself, a wording has at most so many words.
    crowded = crowded or LETTERS // (2 * max(length - GRAM, 1))
    texts = told_apart(docs, id_column, text_column)
    segments = _repeated(stored(_segments(texts, length), "segments"))
    wordings = stored(_wordings(segments), "wordings")
    hot = stored(wordings.groupBy("gram").count().where(F.col("count") > crowded).select("gram"), "crowded-grams")
    if not hot.isEmpty():
        runs = _listed(segments.join(hot, "gram", "left_semi"), "first", "count")
        single = _repeated(stored(_single_windows(texts.join(runs, ["id", "digest"]), length), "windows"))
        segments = segments.join(hot, "gram", "left_anti").union(single)
        wordings = wordings.join(hot, "gram", "left_anti").union(_wordings(single))

    shown = _listed(wordings.select("gram", "wording", (F.col("count") > 1).alias("again"), "place.*"), "gram", "wording", "again", "first", "count")
    passages = _cut(texts.join(shown, ["id", "digest"]), length)
    found = stored(_located(passages, length), "located")
    repeated = _listed(_met(segments, found, ["gram", "wording"], wordings).select(
        "id", "digest", (F.col("first") + F.col("start")).alias("first"), F.col("windows").alias("count")),
        "first", "count")

    def remove(batches):
        for batch in pieces_of(batches, 1):
            out = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                words = text.as_buffer().to_pybytes().split()
                kept = words
                if runs.is_valid:
                    first, count = (runs.values.field(n).to_numpy() for n in ("first", "count"))
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, first, 1)
                    np.add.at(steps, first + count + length - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
                out.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column) for column in zip(*out))],
                                             names=["id", "n_words", "n_removed", "kept_sha256"])

    return texts.join(repeated, ["id", "digest"], "left").select("id", "text", "runs").mapInArrow(
        remove, "id long, n_words long, n_removed long, kept_sha256 string").withColumn(
        "id", F.when(F.col("id") != LAST, F.col("id")))
