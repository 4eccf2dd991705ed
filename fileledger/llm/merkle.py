"""Document fingerprints as Merkle trees over sentences, paragraphs and sections.

A text is cut at sentence ends, line ends and blank lines. A leaf is the hash
of a sentence, and every node above hashes its children, so equal roots mean
equal texts, and two trees differ only along the branches that lead to an
edit. Fingerprints are strings and can be compared without the texts.

    root:section=paragraph=leaf leaf;paragraph=leaf|section=...

A long sentence is cut further at spaces that the words before them choose, so
cuts after an edit fall into place again.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.llm.common import pieces_of, text_of

SECTION = re.compile(r"(?<=\n)(?=\n)(?<!\n\n)")
PARAGRAPH = re.compile(r"(?<=\n)(?!\n)")
SENTENCE = re.compile(r"(?<=[.!?] )")
#: Characters from which a sentence is cut further, after words that end in one
#: of a few letters, and which sentence parts have at least.
LONG_SENTENCE = 60
WORD_CUT = re.compile(r".{12,}?[^bcdfghijklmpqruvwxyz] |.+", re.DOTALL)


def _digest(data: str, size: int = 8) -> str:
    return hashlib.blake2b(data.encode("utf-8", "surrogatepass"), digest_size=size).hexdigest()


def _leaves(paragraph: str) -> list[str]:
    found = []
    for sentence in SENTENCE.split(paragraph):
        if len(sentence) > LONG_SENTENCE:
            found += [_digest(part, 4) for part in WORD_CUT.findall(sentence)]
        elif sentence:
            found.append(_digest(sentence, 4))
    return found


def _node(children: str) -> str:
    return f"{_digest(children)}={children}"


def fingerprint(text: str) -> str:
    """The tree of a text in one string. The root covers the whole text."""
    sections = []
    for section in SECTION.split(text):
        leaves = [_leaves(paragraph) for paragraph in PARAGRAPH.split(section)]
        if paragraphs := [_node(" ".join(found)) for found in leaves if found]:
            sections.append(_node(";".join(paragraphs)))
    return f"{_digest(text, 16)}:{'|'.join(sections)}"


def _without_common(one: list[str], other: list[str]) -> list[list[str]]:
    """What either list has more of than the other."""
    counts = Counter(one), Counter(other)
    return [list((counts[i] - counts[1 - i]).elements()) for i in (0, 1)]


def differing_leaves(one: str, other: str) -> list[list[str]]:
    """The leaves that only one of two fingerprints has, found by going down the
    branches whose hashes differ."""
    if one == other:
        return [[], []]
    sides = [print_.partition(":")[2].split("|") for print_ in (one, other)]
    for separator in (";", " "):
        sides = [[child for node in side for child in node.partition("=")[2].split(separator) if child]
                 for side in _without_common(*sides)]
    return _without_common(*sides)


def likeness(one: str, other: str) -> float:
    """The share of two fingerprints' leaves that they have in common."""
    if one == other:
        return 1.0
    # Every leaf but the first of a paragraph follows a space, the first a paragraph's hash.
    leaves = sum(p.count(" ") + p.count("=") - (p.count("|") + 1) for p in (one, other) if "=" in p)
    return 1 - sum(map(len, differing_leaves(one, other))) / leaves if leaves else 0.0


def beside_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``id`` and ``text`` with ``next_text``, that of the next
    document in descending order of ids; after the last comes the first.

    Documents are dealt out by ranges of ids, one text a time. The first
    document of a range also goes to the range before, where it follows the
    last one. Rows without an id come last; rows that share one, in any order.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    order = F.coalesce("id", F.lit(-2 ** 63))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges + 1)]
    # Percentiles are computed in doubles, which hold no long id exactly: they only cut the
    # ranges, whose bounds are the largest ids found in them.
    found = rows.agg(F.percentile_approx(order, steps, max(10_000, 10 * ranges))).first()[0]
    cuts = np.unique(np.array(found or (), np.int64))

    def largest(batches):
        for batch in batches:
            ids = np.sort(batch.column(0).to_numpy())
            at, again = np.unique(np.searchsorted(cuts, ids)[::-1], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(ids[::-1][again])], names=["bucket", "id"])

    bounds = rows.select(order.alias("id")).mapInArrow(largest, "bucket long, id long").groupBy("bucket").agg(
        F.max("id"))
    firsts = np.array(sorted(r[1] for r in bounds.collect()), np.int64)

    def deal(batches):
        """Range k holds the ids from ``firsts[k]`` down to just above ``firsts[k - 1]``."""
        for batch in batches:
            ids = batch.column(0).fill_null(-2 ** 63).to_numpy()
            at = np.searchsorted(firsts, ids)
            extra = np.flatnonzero(firsts[at] == ids)
            again = batch.take(pa.array(extra))
            yield from (pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(np.full(len(part), last)),
                                                    *part.columns], names=["bucket", "last", "id", "text"])
                        for part, bucket, last in (
                            (batch, at, False), (again, (at[extra] + 1) % len(firsts), True)))

    def join(batches):
        held = None
        for batch in pieces_of(batches, 3):
            ids, texts, following = [], [], []
            for last, doc_id, text in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if held:
                    for into, value in zip((ids, texts, following), (*held, text)):
                        into.append(value)
                held = None if last else (doc_id, text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(following, pa.string())],
                names=["id", "text", "next_text"])

    return (rows.mapInArrow(deal, "bucket long, last boolean, id long, text string")
            .repartition(ranges, "bucket").sortWithinPartitions("bucket", "last", F.desc("id"))
            .mapInArrow(join, "id long, text string, next_text string"))


def edited(text: str, following: str) -> str:
    """A text whose second half is replaced by the beginning of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprints(pairs: DataFrame) -> DataFrame:
    """Fingerprints of texts, of their edited forms and of the texts beside them.

    ``pairs`` has ``id``, ``text`` and ``next_text``. The edited form of a text
    ends in a piece of the other one. Returns ``id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next``, the
    likeness to the edited form's and to the other text's fingerprint. Empty
    texts are like each other and nothing else.
    """
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches):
        for batch in pieces_of(batches, 1):
            rows, known = [], ("", fingerprint(""))
            for doc_id, text, following in zip(*(column.to_pylist() for column in batch.columns)):
                own = known[1] if known[0] == text else fingerprint(text)
                known = following, fingerprint(following)
                changed = edited(text, following)
                changed_print = fingerprint(changed)
                rows.append((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own,
                             changed_print, likeness(own, changed_print), likeness(own, known[1])))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
                list(zip(names, [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2))))

    return pairs.mapInArrow(compare, "id long, n_chars long, edited_sha256 string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double")
