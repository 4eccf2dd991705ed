"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern. Any other long run of letters and digits is
a candidate: its encoding is inferred from its characters, and a battery of
tests asks whether it could be random in that encoding: chi-squared for an
even use of the alphabet, runs above and below its middle, and correlation of
neighbours. Strings without digits are also tested for letters as common as in
words. Names and identifiers fail; keys pass.

With many candidates some random strings fail by chance. Candidates are
therefore called not random by false-discovery control within classes of
similar length, as the tests see more in longer strings.

Everything is done with built-in expressions, in one pass over the texts; only
counts of p-values are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileledger.llm.common import stored, text_of

ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
#: Known forms: name, pattern, group of the value, its least length.
FORMS = (("assign", ASSIGN, 2, 8),
         ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
         ("hex", r"[0-9a-f]{32,}", 0, 32))
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Encodings by the characters that a string may have, the narrowest first.
ENCODINGS = (("^[0-9]+$", "0123456789"),
             ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
             ("^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
             ("^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
             ("^[0-9a-f]+$", "0123456789abcdef"),
             ("^[0-9A-F]+$", "0123456789ABCDEF"),
             ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
             ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
             ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
             ("^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
             ("", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"))
#: About how many of a thousand letters in words are a, b, c and so on.
LETTERS = (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)
#: Share of false ones allowed among the strings that are called not random.
FALSE_DISCOVERIES = 0.05

SPAN = "array<struct<start:long,rank:int,stop:long,kind:string,value:string>>"


def spans(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """All matches from left to right with their places in code points, without
    those whose value is too short. Places add up what lies between matches."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state, part):
        start = state["at"] + F.length(part["gap"])
        stop = start + F.length(part["match"])
        found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"),
                                 F.lit(kind).alias("kind"), part["value"].alias("value"))).cast(SPAN)
        keep = F.length(part["value"]) >= least
        return F.struct(stop.alias("at"), F.when(keep, F.concat(state["found"], found)).otherwise(
            state["found"]).alias("found"))

    empty = F.array().cast(SPAN)
    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("found"))
    # The last gap has no match after it.
    matched = F.filter(parts, lambda part: part["match"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(
        matched, start, add, lambda state: state["found"])).otherwise(empty)


def two_sided(z: Column) -> Column:
    """The chance that a normal value lies at least ``z`` from its mean, by the
    usual polynomial for the error function."""
    x = F.abs(z) / 2 ** 0.5
    t = 1 / (1 + 0.3275911 * x)
    factors = (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592)
    return F.greatest(reduce(lambda total, a: (total + a) * t, factors, F.lit(0.0)) * F.exp(-x * x),
                      F.lit(1e-300))


def like_words(value: Column) -> Column:
    """The chance that evenly drawn letters are together as common in words as
    those of ``value``, by their summed logarithms."""
    logs = [math.log(count) for count in LETTERS]
    mean = sum(logs) / len(logs)
    spread = (sum((log - mean) ** 2 for log in logs) / len(logs)) ** 0.5
    table = F.array(*(F.lit((log - mean) / spread) for log in logs))
    letters = F.filter(F.split(F.lower(value), ""), lambda c: c.between("a", "z"))
    z = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.element_at(table, F.ascii(c) - 96)) / F.sqrt(
        F.greatest(F.size(letters), F.lit(1)))
    return F.when(z > 0, two_sided(z) / 2).otherwise(F.lit(1.0))


def randomness(value: Column) -> Column:
    """The least p-value of the battery, corrected for the number of tests."""
    alphabet = reduce(lambda rest, e: F.when(value.rlike(e[0]), e[1]).otherwise(rest),
                      reversed(ENCODINGS[:-1]), F.lit(ENCODINGS[-1][1]))

    def tests(known):
        codes, n, k = known["codes"], known["n"], known["k"]
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda total, code: total + F.pow(
            F.size(F.filter(codes, lambda other: other == code)), F.lit(2.0)))
        free = k - 1
        even = F.pow((squares * k / n - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))
        even = even / F.sqrt(2 / (9 * free))

        mean = F.aggregate(codes, F.lit(0.0), lambda total, code: total + code) / n
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                           lambda one, other: F.struct(one.alias("one"), other.alias("other")))
        spread = F.aggregate(codes, F.lit(0.0), lambda total, code: total + F.pow(code - mean, F.lit(2.0)))
        serial = F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + (
            pair["one"] - mean) * (pair["other"] - mean)) / spread * F.sqrt(n)

        high = F.size(F.filter(codes, lambda code: code >= k / 2))
        turns = F.size(F.filter(pairs, lambda p: (p["one"] >= k / 2) != (p["other"] >= k / 2)))
        expected = 2 * high * (n - high) / n
        runs = (turns - expected) / F.sqrt(expected * (expected - 1) / (n - 1))
        # A string on one side of the alphabet, or of one letter, isn't random.
        one_sided = F.when(even > 0, two_sided(even) / 2).otherwise(F.lit(1.0))
        least = F.least(one_sided, two_sided(serial), two_sided(runs))
        least = F.when(value.rlike("[0-9]"), 3 * least).otherwise(4 * F.least(least, like_words(value)))
        return F.when((spread == 0) | (expected <= 1), F.lit(1e-300)).otherwise(F.least(F.lit(1.0), least))

    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""),
                        lambda c: F.position(c, alphabet).cast("double"))
    known = F.array(F.struct(codes.alias("codes"), F.length(value).cast("double").alias("n"),
                             F.length(alphabet).cast("double").alias("k")))
    return F.transform(known, tests)[0]


def _cutoffs(candidates: DataFrame) -> dict[int, float]:
    """Per length class, the p-value up to which candidates are not random.

    The step-up rule needs the candidates' ranks; counts of rounded p-values
    give them without sorting all candidates.
    """
    counts = candidates.select("length_class", F.ceil(F.log10("p") * 50).alias("step")).groupBy(
        "length_class", "step").agg(F.count("*").alias("n"))
    upto = Window.partitionBy("length_class").orderBy("step")
    ranked = counts.select("length_class", F.pow(F.lit(10.0), F.col("step") / 50).alias("p"),
                           F.sum("n").over(upto).alias("rank"),
                           F.sum("n").over(Window.partitionBy("length_class")).alias("all"))
    passed = ranked.where(F.col("p") <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
    return {r[0]: r[1] for r in passed.groupBy("length_class").agg(F.max("p")).collect()}


def _length_class(length: Column) -> Column:
    return F.floor(2 * F.log2(length)).cast("int")


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of every row: ``id``, ``known`` and ``random``, arrays of
    spans (``start``, ``stop`` in code points, ``kind``, ``value``) by place.

    Random strings that touch a known form are not listed again. Null texts
    count as empty and have none.
    """
    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    text = F.col("text")
    known = F.array_sort(F.concat(*(spans(text, pattern, group, least, kind, rank)
                                    for rank, (kind, pattern, group, least) in enumerate(FORMS))))
    others = spans(text, CANDIDATE, 0, 20, "random", len(FORMS))
    found = rows.select("id", known.alias("known"), others.alias("others"))
    found = found.withColumn("others", F.filter("others", lambda c: ~F.exists(
        "known", lambda k: (k["start"] < c["stop"]) & (c["start"] < k["stop"]))))
    found = stored(found.withColumn("others", F.transform("others", lambda c: F.struct(
        c.alias("span"), randomness(c["value"]).alias("p")))), "secrets")

    candidates = found.select(F.explode("others").alias("c")).select(
        _length_class(F.length("c.span.value")).alias("length_class"), "c.p")
    limits = _cutoffs(candidates)
    table = F.create_map(*(F.lit(x) for item in limits.items() for x in item)) if limits else None

    def random(c):
        if table is None:
            return F.lit(True)
        return c["p"] > F.coalesce(table[_length_class(F.length(c["span"]["value"]))], F.lit(0.0))

    return found.select("id", "known", F.transform(
        F.filter("others", random), lambda c: c["span"]).alias("random"))
