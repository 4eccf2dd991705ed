"""Licence notices in texts, by a trained paragraph classifier.

Paragraphs become counts of words and word pairs that occur in known notices. A
logistic regression tells the licence families and "no licence" apart. It is
trained on parts of the notices and on all ordinary paragraphs of the documents that
it may have to tell from a notice. They also set the probability that ordinary
text hardly ever reaches, below which a family stays unknown. A prediction is
confirmed by comparing the paragraph with the family's notices.

A paragraph is confirmed only if it also has the terms that no other family's
notices have, so that the notice of an unknown licence isn't taken for its closest relative.

Every line is a paragraph. Notices wrapped over any number of lines are looked for by
their word pairs, and the joined lines are classified too.

Everything runs on built-in functions and Spark's own models.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileledger.llm.common import stored, text_of

#: Short notices by licence family, each a single sentence.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"],
    "ISC": ["Released under the ISC License.", "Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"],
    "Apache": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
               "You may not use this file except in compliance with the License. You may obtain a copy "
               "of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "Released under the GNU General Public License.", "Licensed under the GPL, version 2.",
            "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 3.",
             "Released under the GNU Lesser General Public License.",
             "This library is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.",
             "Released under the GNU Affero General Public License.",
             "This program is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU Affero General Public License as published by the Free Software Foundation"],
    "BSD": ["Released under the BSD License.", "Licensed under the 3-clause BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"],
    "MPL": ["Licensed under the Mozilla Public License, version 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL": ["Licensed under the Eclipse Public License, version 2.0.",
            "This program and the accompanying materials are made available under the terms of the "
            "Eclipse Public License 2.0"],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons "
              "Attribution 4.0 International License."],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License."],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License."],
    "CC BY-ND": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NoDerivatives 4.0 International License."],
    "Public domain": ["Released into the public domain.", "Released under CC0 1.0.",
                      "This work has been dedicated to the public domain."],
}

#: What all ordinary paragraphs weigh together in training, at most, so that they do
#: not outweigh the notices in a large collection.
ORDINARY_WEIGHT = 5_000
#: What the examples of a notice inside a longer paragraph weigh, for each notice.
INSIDE_WEIGHT = 20
#: Share of a notice's word pairs that a confirmed paragraph has.
CONFIRMED = 0.6
#: Share of the terms that only this family's notices have, in a confirmed paragraph.
CONFIRMED_OWN = 0.5
#: Lines without any word pair of a notice that may stand inside it, such as empty comment lines.
SKIPPED_LINES = 2
#: Words of notices that ordinary texts are full of.
COMMON = set("""the of to in and a is this any may be by for with under into you it at as that are or not
use from has been file work program project can""".split())


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), count), F.slice(words, F.lit(2), count),
                      lambda one, other: F.concat_ws(" ", one, other))


def terms(text: Column) -> Column:
    """Words and word pairs of a text, in lower case."""
    words = _words(text)
    return F.concat(words, _pairs(words))


@dataclass(frozen=True)
class Template:
    """A known notice: its family, its word pairs in order, and those of its words
    and pairs that no other family's notices have."""
    family: str
    pairs: tuple[str, ...]
    own: tuple[str, ...]


def templates(notices: dict[str, list[str]]) -> list[Template]:
    """The notices as templates for comparison."""
    parts = []
    for family, texts in notices.items():
        for text in texts:
            words = re.findall(r"[^\W_]+", text.lower())
            parts.append((family, words, list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))))
    return [Template(family, tuple(pairs), tuple(
        term for term in dict.fromkeys([*words, *pairs])
        if not any(term in other_words or term in other_pairs
                   for other, other_words, other_pairs in parts if other != family)))
        for family, words, pairs in parts]


def _literal(values) -> Column:
    return F.array(*map(F.lit, values))


def _listed(known: list[Template]) -> Column:
    """The templates as one constant array."""
    return F.array(*(F.struct(F.lit(t.family).alias("family"), _literal(t.pairs).alias("pairs"),
                              (_literal(t.own) if t.own else F.array().cast("array<string>")).alias("own"))
                     for t in known))


def _shared(template: Column, part: str, found: Column) -> Column:
    """The share of a template's ``pairs`` or ``own`` terms among the terms ``found``."""
    return F.size(F.array_intersect(template[part], found)) / F.greatest(F.size(template[part]), F.lit(1))


def _similarity(known: list[Template], family: Column, found: Column) -> Column:
    """The share of word pairs of the family's closest notice among the terms
    ``found``; 0 without enough of the terms that only this family has."""
    return F.coalesce(F.array_max(F.transform(
        F.filter(_listed(known), lambda t: (t["family"] == family) & (
            (F.size(t["own"]) == 0) | (_shared(t, "own", found) >= CONFIRMED_OWN))),
        lambda t: _shared(t, "pairs", found))), F.lit(0.0))


def _notices(spark, notices: dict[str, list[str]]) -> DataFrame:
    """Every notice, with its own number (from 0) and its family's (from 1)."""
    labelled = [(label, notice) for label, texts in enumerate(notices.values(), 1) for notice in texts]
    rows = [F.struct(F.lit(number).alias("number"), F.lit(label).alias("label"), F.lit(notice).alias("text"))
            for number, (label, notice) in enumerate(labelled)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")).where(
        F.trim("text") != "")


def _telling_words(known: list[Template]) -> list[str]:
    """Words of which each text with a confirmed notice has one: fewer pairs of
    any notice than are needed lack all of them."""
    chosen: set[str] = set()
    for template in known:
        pairs = [tuple(pair.split(" ")) for pair in template.pairs]
        while len(left := [pair for pair in pairs if not chosen & {*pair}]) >= CONFIRMED * len(pairs):
            chosen.add(max(sorted({word for pair in left for word in pair}), key=lambda word: (
                word not in COMMON, sum(word in pair for pair in left), len(word))))
    return sorted(chosen)


def _computed(frame: DataFrame, **columns: Column) -> DataFrame:
    """``frame`` with more columns, computed once for each row. As the output of a
    generator they are not copied into every expression that uses them."""
    return frame.select("*", F.inline(F.array(F.struct(*(value.alias(name) for name, value in columns.items())))))


def _with_telling_words(rows: DataFrame, known: list[Template]) -> DataFrame:
    """The rows whose ``text`` has one of the telling words. It is lower-cased once, not once for each word."""
    lowered = _computed(rows, lower=F.lower("text"))
    return lowered.where(reduce(or_, (F.contains("lower", F.lit(word)) for word in _telling_words(known)))).drop("lower")


def _wrapped_notices(rows: DataFrame, known: list[Template]) -> DataFrame:
    """Runs of two lines or more that have enough word pairs of a notice: ``row`` (a
    number for the row of ``rows``), ``id``, ``paragraph`` and ``last`` (their first and
    last line), ``stated`` (the notice's family), ``similarity`` and ``terms``.

    Work and memory grow with the length of a text, and no notice is too long."""
    def enough(found, notice):
        return _shared(notice, "pairs", found) >= CONFIRMED

    # Texts that have the pairs anywhere; few are left.
    every_pair = _literal(sorted({pair for t in known for pair in t.pairs}))
    whole = _computed(rows.where(F.col("text").contains("\n")),
                      held=F.array_intersect(every_pair, _pairs(_words(F.col("text")))))
    whole = _computed(whole, notices=F.filter(_listed(known), lambda notice: enough(F.col("held"), notice)))
    lines = _computed(whole.where(F.size("notices") > 0), lines=F.split("text", "\n")).select(
        F.monotonically_increasing_id().alias("row"), "id", "lines", "notices")
    lines = _computed(lines, words=F.transform("lines", _words)).withColumn("notice", F.explode("notices"))

    # The notice's pairs by line; a line's first pair begins with the last word of the line before.
    def pairs_of_line(words, i):
        before = F.coalesce(F.slice(F.get("words", i - 1), -1, 1), F.array().cast("array<string>"))
        return F.transform(F.array_intersect(F.col("notice.pairs"), _pairs(F.concat(before, words))),
                           lambda pair: F.struct(i.alias("line"), pair.alias("pair")))

    hits = _computed(lines, hits=F.flatten(F.transform("words", pairs_of_line)))

    # A run ends before a gap, and where the notice begins again.
    def begins(hit, i):
        gap = hit["line"] - F.get("hits", i - 1)["line"] > SKIPPED_LINES + 1
        return F.when((i == 0) | gap | (hit["pair"] == F.col("notice.pairs")[0]), i)

    def run(start, i):
        return F.slice("hits", start + 1, F.coalesce(F.get("starts", i + 1), F.size("hits")) - start)

    def with_lines(run):
        first = run[0]["line"]
        return F.struct(run.alias("hits"), first.alias("first"), F.slice(
            "lines", first + 1, F.element_at(run, -1)["line"] - first + 1).alias("lines"))

    runs = _computed(hits, starts=F.array_compact(F.transform("hits", begins)))
    runs = _computed(runs, runs=F.filter(F.transform("starts", run), lambda run: enough(run["pair"], F.col("notice"))))
    runs = _computed(runs, found=F.transform("runs", with_lines)).select("row", "id", "notice", F.inline("found"))
    runs = _computed(runs, pairs=F.array_distinct("hits.pair"))

    # It begins at the last line from which all of it is there, and ends as early as possible.
    def lines_with(pair, least):
        return F.filter("hits", lambda hit: (hit["pair"] == pair) & (hit["line"] >= least))["line"]

    runs = _computed(runs, paragraph=F.array_min(F.transform(
        "pairs", lambda pair: F.array_max(lines_with(pair, F.lit(0))))))
    runs = _computed(runs, last=F.array_max(F.transform(
        "pairs", lambda pair: F.array_min(lines_with(pair, F.col("paragraph"))))))
    text = F.array_join(F.slice("lines", F.col("paragraph") - F.col("first") + 1,
                                F.col("last") - F.col("paragraph") + 1), "\n")
    return runs.where(F.col("last") > F.col("paragraph")).select(
        "row", "id", "paragraph", "last", F.col("notice.family").alias("stated"),
        (F.size("pairs") / F.size("notice.pairs")).alias("similarity"), terms(text).alias("terms"))


def _merged(runs: DataFrame) -> DataFrame:
    """Runs of one family that share lines, as one run."""
    before = Window.partitionBy("row", "family").orderBy("paragraph", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return runs.withColumn("new", F.coalesce(F.col("paragraph") > reached, F.lit(True)).cast("int")).withColumn(
        "group", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "row", "family", "group").agg(
        F.first("id").alias("id"), F.min("paragraph").alias("paragraph"), F.max("last").alias("last"),
        F.max("probability").alias("probability"), F.max("similarity").alias("similarity"))


def licence_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """The paragraphs that state a licence of the families in ``notices``.

    Returns ``id``, ``paragraph`` (the number of its first line, from 0), ``family``,
    ``probability`` and ``similarity`` to the family's closest notice. A paragraph that
    reads like a notice, but whose family is improbable or not confirmed, has the family ``unknown``.
    Only paragraphs with a telling word, such as "license", are classified; every confirmed notice has one.
    Null and empty texts have no paragraphs. Each row of ``docs`` is scanned on its own, so repeated
    rows and ids repeat their notices. Texts and notices may be of any length.
    """
    spark = docs.sparkSession
    known = templates(notices)
    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    examples = _notices(spark, notices).withColumn("terms", terms(F.col("text")))
    vocabulary = sorted({term for t in known for pair in t.pairs for term in (pair, *pair.split(" "))})
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features")
    vectorizer.setBinary(True)

    # Notices also appear cut off at either end, or inside a longer paragraph.
    words = F.size(F.split("text", " "))
    part = F.explode(F.array(F.lit(1.0), F.lit(0.8), F.lit(-0.8))).alias("part")
    cut = F.when(F.col("part") > 0, F.slice(F.split("text", " "), F.lit(1), F.ceil(words * F.col("part")).cast("int")))
    cut = cut.otherwise(F.slice(F.split("text", " "), F.ceil(words * 0.2).cast("int"), words))
    positive = examples.select("label", "text", part).select(
        "label", terms(F.array_join(cut, " ")).alias("terms"), F.lit(20.0).alias("weight"))
    # Only the terms that notices have are kept, in one order, so that equal sets of them are counted together.
    telling = stored(_with_telling_words(rows, known), "telling-texts")
    paragraphs = stored(_with_telling_words(_paragraphs(telling), known).select(
        "id", "paragraph", F.lower("text").rlike("licen[sc]e|public domain|copyright").alias("on_licences"),
        F.array_intersect(_literal(vocabulary), terms(F.col("text"))).alias("terms")), "telling-paragraphs")
    # Ordinary paragraphs neither speak of licences nor resemble a notice; most have no pair of any.
    resembling = F.exists("terms", lambda term: F.contains(term, F.lit(" "))) & F.exists(
        _listed(known), lambda t: _shared(t, "pairs", F.col("terms")) >= CONFIRMED / 2)
    ordinary = stored(paragraphs.where(~F.col("on_licences") & ~resembling).groupBy("terms").count(),
                      "ordinary-paragraphs")
    total, sets = ordinary.agg(F.coalesce(F.sum("count"), F.lit(1)), F.count("*")).first()

    def weight(together: int) -> Column:
        return (F.col("count") * min(1.0, together / total)).alias("weight")

    # Each of them also surrounds one of the notices.
    inside = ordinary.withColumn("number", F.pmod(F.xxhash64("terms"), F.lit(len(known)))).join(
        F.broadcast(examples.withColumnRenamed("terms", "notice")), "number").select(
        "label", F.concat("notice", "terms").alias("terms"), weight(INSIDE_WEIGHT * len(known)))
    training = positive.unionByName(inside).unionByName(ordinary.select(
        F.lit(0).alias("label"), "terms", weight(ORDINARY_WEIGHT)))
    # Few bytes, but much work for each set of terms: many of them are dealt out.
    training = training.repartition(1 + sets // 10_000)
    model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=60, weightCol="weight").fit(
        vectorizer.transform(training))

    def predicted(frame: DataFrame) -> DataFrame:
        # Without any term of a notice a paragraph cannot be one.
        shares = vector_to_array("probability")
        scored = model.transform(vectorizer.transform(frame)).withColumn("shares", shares)
        families = F.slice("shares", 2, len(notices))
        return scored.withColumn("probability", F.array_max(families)).withColumn(
            "family", F.element_at(_literal(notices), F.array_position(
                families, F.array_max(families)).cast("int"))).withColumn("none", F.col("shares")[0])

    # Rounded, so that there are few values to count.
    seen = predicted(ordinary).agg(F.percentile(F.round("probability", 4), 0.999, F.col("count")),
                                   F.percentile(F.round("none", 4), 0.001, F.col("count"))).first()
    usual, least_none = seen[0] or 0.0, 1.0 if seen[1] is None else seen[1]
    found = predicted(paragraphs).where(F.col("none") < min(0.5, least_none))

    def compared(frame: DataFrame) -> DataFrame:
        return _computed(frame.drop("similarity"), similarity=_similarity(known, F.col("family"), F.col("terms")))

    found = compared(found)
    sure = (F.col("probability") > max(0.3, usual)) & (F.col("similarity") >= CONFIRMED)
    single = found.select("id", "paragraph", F.when(sure, F.col("family")).otherwise("unknown").alias("family"),
                          "probability", "similarity")

    wrapped = compared(predicted(_wrapped_notices(telling, known)).where(
        (F.col("none") < min(0.5, least_none)) & (F.col("family") == F.col("stated")))).where(sure)
    wrapped = stored(_merged(wrapped).select(*single.columns, "last"), "wrapped-notices")
    # Their lines are not listed again.
    whole = wrapped.select(F.col("id").alias("of"), F.col("paragraph").alias("first"), "last",
                           F.col("family").alias("stated"))
    again = (F.col("id").eqNullSafe(F.col("of")) & F.col("paragraph").between(F.col("first"), F.col("last"))
             & F.col("family").isin("unknown", F.col("stated")))
    return single.join(whole, again, "left_anti").unionByName(wrapped.drop("last"))
