"""Mixing overlapping sources to target weights as a flow of least cost.

Documents are summed up by membership pattern, the set of sources they belong
to. Words flow from patterns to the sources' targets. The first pass over a
pattern is free, each further one costs more (a convex cost), so the flow of
least cost repeats as little as it can. The patterns' totals are a small table
whose size depends on the number of sources, not of documents; only they
reach the driver. The documents of each pattern are then taken in a seeded
order until its share is full.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a pattern that are put in order within one task, about.
BUCKET_DOCUMENTS = 5_000
#: Combinations of sources that one mix may have; the flow is found on the driver.
MOST_PATTERNS = 100_000


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                   most_repeats: int = 2) -> dict[str | None, float]:
    """Shares ``total`` by weight; a source stops at ``most_repeats`` times its
    size, and what it leaves is shared among the others by weight."""
    targets, open_sources, left = {}, set(sizes), total
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources
                if left * weights[s] >= most_repeats * sizes[s] * weight}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        for source in full:
            targets[source] = float(most_repeats * sizes[source])
            left -= targets[source]
        open_sources -= full
    return targets


def least_cost_flow(supplies: dict[tuple, int], targets: dict[str | None, float],
                    most_repeats: int = 2) -> dict[tuple, dict[str | None, int]]:
    """Words routed from each pattern to each source, by successive cheapest paths.

    ``supplies`` maps a pattern (a tuple of sources) to its words. A pattern
    gives its words once at cost 0, a second time at cost 1, and so on. A path
    may take back words that another source was given, which makes the result
    the cheapest of all that fill the targets as far as possible.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in supplies}
    given = dict.fromkeys(supplies, 0)
    of_source: dict = {}
    for pattern in supplies:
        for source in pattern:
            of_source.setdefault(source, []).append(pattern)

    def path_to(source):
        """The way to the cheapest pattern that a source can draw from, directly
        or by taking words that another source then replaces."""
        ways, waiting, best = {source: []}, deque([source]), None
        while waiting:
            at = waiting.popleft()
            for pattern in of_source.get(at, ()):
                way = [*ways[at], (at, pattern)]
                passes = given[pattern] // supplies[pattern]
                if passes < most_repeats and (best is None or passes < best[0]):
                    best = (passes, way)
                for other, words in flow[pattern].items():
                    if words and other not in ways:
                        ways[other] = way
                        waiting.append(other)
        return best and best[1]

    for source in sorted(targets, key=lambda s: (s is None, s or "")):
        left = round(targets[source])
        while left > 0 and (way := path_to(source)):
            last = way[-1][1]
            amount = min(left, supplies[last] - given[last] % supplies[last], *(
                flow[pattern][way[i + 1][0]] for i, (_, pattern) in enumerate(way[:-1])))
            for i, (at, pattern) in enumerate(way):
                flow[pattern][at] += amount
                if i + 1 < len(way):
                    flow[pattern][way[i + 1][0]] -= amount
            given[last] += amount
            left -= amount
    return flow


def mixed_documents(docs: DataFrame, sources: Column, size: Column, weights: Sequence[float],
                    share: float = 1.5, most_repeats: int = 2, id_column: str = "doc_id",
                    seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    ``sources`` is an array with the sources of a document (null: none named,
    which counts as a source of its own) and ``size`` its number of words (null: 0). The
    sources, by code point and null last, have ``weights`` in turn, repeating.
    Together they are to give ``share`` times all words, each at most
    ``most_repeats`` times its own. Returns each row of ``docs`` in ``doc`` with
    its ``size``, ``source_size`` and ``target`` (those of the document's first
    source) and ``times``, how often the mix takes it. Each pattern is filled to
    within half a document. Empty documents are taken as often as the passes
    over their pattern are complete. Equal rows with one id are taken alike.
    """
    spark = docs.sparkSession
    known = F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string")))))
    known = F.when(F.size(known) > 0, known).otherwise(F.array(F.lit(None).cast("string")))
    size = F.coalesce(size.cast("long"), F.lit(0).cast("long"))
    order = F.xxhash64(F.lit(seed), F.col(id_column), size)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       known.alias("pattern"), size.alias("size"), order.alias("order"))

    totals = rows.groupBy("pattern").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    found = totals.limit(MOST_PATTERNS + 1).collect()
    if len(found) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} combinations of sources; group small sources")
    supplies = {tuple(r["pattern"]): r["words"] for r in found}
    sizes: dict = {}
    for pattern, words in supplies.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets = capped_targets(sizes, weight, share * sum(supplies.values()), most_repeats)
    flow = least_cost_flow({p: w for p, w in supplies.items() if w}, targets, most_repeats)

    plan = spark.createDataFrame(
        [(list(p), w, sum(flow.get(p, {}).values()), max(1, -(-r["n"] // BUCKET_DOCUMENTS)),
          sizes[p[0]], targets[p[0]])
         for r in found for p, w in [(tuple(r["pattern"]), r["words"])]],
        "pattern array<string>, words long, taken long, buckets long, source_size long, target double")
    # An array with a null equals itself in a join only by a null-safe text.
    key = F.to_json(F.struct("pattern"), {"ignoreNullFields": "false"})
    rows = rows.withColumn("key", key).drop("pattern").join(
        F.broadcast(plan.withColumn("key", key).drop("pattern")), "key")

    # The order's range is cut into buckets; a document's place in its pattern
    # is the words of earlier buckets plus those before it in its own.
    bucket = F.floor((F.col("order") / F.lit(2.0 ** 64) + 0.5) * F.col("buckets")).cast("long")
    rows = rows.withColumn("bucket", F.least(bucket, F.col("buckets") - 1))
    sums = rows.groupBy("key", "bucket").agg(F.sum("size").alias("in_bucket"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("key", "bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("before"))
    place = Window.partitionBy("key", "bucket").orderBy("order", f"doc.`{id_column}`").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    upto = F.col("before") + F.sum("size").over(place)
    passes = F.when(F.col("words") > 0, F.floor(F.col("taken") / F.col("words"))).otherwise(F.lit(0))
    rest = F.col("taken") - passes * F.col("words")
    times = passes + F.when(upto - F.col("size") / 2 <= rest, 1).otherwise(0) * F.when(
        F.col("size") > 0, 1).otherwise(0)
    return rows.join(sums, ["key", "bucket"]).select(
        "doc", "size", "source_size", "target", times.cast("long").alias("times"))
