"""Toxicity by a weighted pattern grammar over clauses.

A lexicon turns each word of a clause into a class: insult, threat, target
(a person addressed or spoken of), negation, report ("said", "wrote") or
other. A chain of transducers then marks insults and threats that are aimed at
a target, negated, or reported from someone else. A clause counts by the words
that matched and the marks they got, so one word weighs differently in "you
are an idiot" and "nobody called him an idiot".

The insults of the lexicon are words and word beginnings that labelled
documents show to be typical of toxic texts, and labelled documents also say
how much each mark weighs. Both are learned from a bounded sample.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fileledger.llm.common import pieces_of, stored, text_of
from fileledger.llm.near_duplicates import near_duplicate_groups
from fileledger.llm.transducers import Transducer, composed, within

#: Labelled documents that a model is learned from, at most.
TRAINING_ROWS = 12_000

TARGETS = """you your yours yourself u he she they him her them his their people
du dich dir dein deine ihr euch sie er ihn tu toi te ton ta vous votre il elle ils
tú ti usted ustedes tu él ella ellos""".split()
NEGATIONS = """not no never nobody nothing neither isn't aren't wasn't don't doesn't
nicht kein keine keinen nie niemand ne pas jamais aucun nunca jamás nadie ningún""".split()
REPORTS = """said says say wrote writes called calls quoted claimed reported according
sagte schrieb nannte dit écrit appelé selon dijo escribió llamó según""".split()
THREATS = """kill killing hurt strangle stab shoot murder destroy
töte umbringen erschieße tuerai mataré""".split()

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;:\n]+")
BEGINNINGS = (3, 4, 5, 6, 7)
THREAT_WEIGHT = 3.0
#: Share of the texts with a typical word that must be toxic.
PURE = 0.9
MARKS = ("plain", "aimed", "negated", "reported")
#: The constant and the weights of the marks before any label is seen.
PRIOR = np.array([-2.0, 1.0, 1.5, 0.3, 0.3])


def grammar() -> Transducer:
    """The transducers for target, negation and report, composed into one."""
    harmful = ("insult", "threat")
    marks = {mark: {name: (mark, 0.0) for name in (*harmful, *others)} for mark, others in (
        ("aimed", ()), ("negated", ("aimed",)), ("reported", ("aimed", "negated")))}
    symbols = ["insult", "threat", "target", "negation", "report", "other"]
    aimed = within("target", 4, marks["aimed"])
    negated = within("negation", 4, marks["negated"])
    reported = within("report", 8, marks["reported"])
    return composed(composed(aimed, negated, symbols), reported, symbols)


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings, and of the marks they can get."""

    words: dict[str, float]
    beginnings: dict[str, float]
    marks: np.ndarray

    def classes(self) -> dict[str, str]:
        known = dict.fromkeys(THREATS, "threat")
        for name, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)):
            known |= dict.fromkeys(words, name)
        return known


def evidence(model: ToxicityModel):
    """A function of a text that sums its matched clauses by mark."""
    import ahocorasick

    finder = ahocorasick.Automaton()
    for word in {*model.words, *model.beginnings, *THREATS}:
        finder.add_word(word, word)
    finder.make_automaton()
    known, machine = model.classes(), grammar()

    def weight(word):
        return max(model.words.get(word, 0.0), *(
            model.beginnings.get(word[:n], 0.0) for n in BEGINNINGS))

    def of_text(text: str) -> np.ndarray:
        sums = np.zeros(len(MARKS))
        text = text.lower()
        if next(finder.iter(text), None) is None:
            return sums
        for clause in CLAUSE.split(text):
            if next(finder.iter(clause), None) is None:
                continue
            words = WORD.findall(clause)
            weights = [weight(word) for word in words]
            symbols = ["insult" if w else known.get(word, "other") for w, word in zip(weights, words)]
            for symbol, was, w in zip(machine.run(symbols)[0], symbols, weights):
                if was in ("insult", "threat"):
                    mark = MARKS.index(symbol) if symbol in MARKS else 0
                    sums[mark] += w or THREAT_WEIGHT
        return np.log1p(sums)

    return of_text


def _lexicon(counts: list, toxic: int, clean: int, tested: int) -> tuple[dict, dict]:
    """Words and beginnings that are typical of toxic texts beyond chance.

    A beginning counts if several words share it, and then in its longest form:
    one that a longer beginning or a single word explains is left out.
    """
    share, least = toxic / (toxic + clean), 2 * math.log(100 * max(tested, 1))
    found, texts = {}, {}
    for term, bad, good in counts:
        rate = bad / (bad + good)
        surprise = 2 * (bad * math.log(rate / share)
                        + (good * math.log((1 - rate) / (1 - share)) if good else 0.0))
        if rate > max(share, PURE) and surprise > least:
            found[term] = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
            texts[term] = bad
    explained = {}
    for term, bad in texts.items():
        word = term.removeprefix("=")
        for n in BEGINNINGS:
            if n < len(word) or term[0] == "=" and n == len(word):
                explained[word[:n]] = max(explained.get(word[:n], 0), bad)
    words = {term[1:]: w for term, w in found.items() if term[0] == "="}
    beginnings = {term: w for term, w in found.items()
                  if term[0] != "=" and explained.get(term, 0) < 0.9 * texts[term]}
    return words, beginnings


def _without_copies(rows: DataFrame) -> DataFrame:
    """``toxic`` and ``text`` of one document of each group of near copies with
    the same label.

    The words of a text that was copied often would seem typical of its label.
    """
    rows = stored(rows.select("id", "toxic", "text").withColumn("row", F.monotonically_increasing_id()),
                  "labelled-texts")
    # A mark before each word of toxic texts: texts with different labels share no shingle.
    marked = F.when(F.col("toxic") == 1, F.regexp_replace("text", r"([^\x20\x09-\x0D]+)", "\x01$1"))
    groups = near_duplicate_groups(rows.select("row", F.coalesce(marked, "text").alias("text")), "row")
    single = rows.select("id", "row").join(groups.select(F.col("id").alias("row"), "component"), "row").groupBy(
        "component").agg(F.min(F.struct("id", "row"))["row"].alias("row"))
    return rows.join(F.broadcast(single.select("row")), "row").select("toxic", "text")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic",
                 most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns a model from the texts of at most ``most_rows`` labelled documents,
    chosen by a hash of their ids. Rows without a label or id are not used.
    Without labels of both kinds the model knows the fixed threats only."""
    chosen = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(most_rows))
    rows = _without_copies(docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
                           .join(F.broadcast(chosen), "id"))

    def count(batches):
        bad, good = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(WORD.findall(text.lower()))
                terms = {"", *("=" + word for word in words)}
                terms.update(word[:n] for word in words for n in BEGINNINGS if len(word) >= n)
                (bad if toxic else good).update(terms)
        terms = list(bad.keys() | good.keys())
        for first in range(0, len(terms), 50_000):
            part = terms[first:first + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), pa.array([bad[t] for t in part], pa.int64()),
                 pa.array([good[t] for t in part], pa.int64())], names=["term", "bad", "good"])

    terms = stored(rows.mapInArrow(count, "term string, bad long, good long").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")), "terms")
    tested = terms.count()
    texts = terms.where("term = ''").first()  # this term is in every text
    if not texts or not texts["bad"] or not texts["good"]:
        return ToxicityModel({}, {}, PRIOR)
    toxic, clean = texts["bad"], texts["good"]
    counts = terms.where((F.col("term") != "") & (F.col("bad") >= 4)
                         & (F.col("bad") * clean > 5 * F.col("good") * toxic))
    words, beginnings = _lexicon(counts.collect(), toxic, clean, tested)
    model = ToxicityModel(words, beginnings, np.zeros(len(MARKS) + 1))

    def measure(batches):
        of_text = evidence(model)
        for batch in batches:
            sums = np.array([of_text(t) for t in batch.column(1).to_pylist()]).reshape(-1, len(MARKS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column) for column in sums.T)], names=["toxic", *MARKS])

    measured = rows.mapInArrow(measure, "toxic int, " + ", ".join(f"{m} double" for m in MARKS))
    table = np.array(measured.groupBy("toxic", *MARKS).count().collect(), float)
    model.marks = _fit_marks(table[:, 1:-1], table[:, 0], table[:, -1])
    return model


def _fit_marks(values: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Logistic weights of the marks, the constant first, by Newton's method
    with a mild pull to a prior in which negation and report count for less."""
    design = np.column_stack([np.ones(len(values)), values])
    weights = PRIOR.copy()
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (times * (toxic - guess)) - 0.3 * (weights - PRIOR)
        bend = (design * (times * guess * (1 - guess))[:, None]).T @ design + 0.3 * np.eye(len(PRIOR))
        change = np.linalg.solve(bend, slope)
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` in ``doc``, and ``score`` from 0 to 1.

    Null and empty texts score as texts without any match.
    """

    def score(batches):
        of_text = evidence(model)
        for batch in pieces_of(batches, 1):
            sums = np.array([of_text(t) for t in batch.column(1).to_pylist()]).reshape(-1, len(MARKS))
            total = np.clip(sums @ model.marks[1:] + model.marks[0], -30, 30)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-total)))], names=["doc", "score"])

    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"),
                       text_of(text_column).alias("text"))
    return rows.mapInArrow(score, T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())]))
