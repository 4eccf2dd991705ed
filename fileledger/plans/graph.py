"""Graph views of the ledger: connected groups and similar users.

Components are found by hooking and shortcutting over DataFrames: in each round
every vertex and its parent move below the smallest parent among the vertex's
neighbours, then every vertex moves to its parent's parent. Paths halve, so the
number of rounds grows with the logarithm of a component's size. All steps are
joins and grouped minima with map-side partial aggregation, so a vertex with
millions of edges (a busy organisation) is reduced before the shuffle. Each
round is checkpointed in the shared folder.

Similar users are found with prefix filtering, an exact candidate
generation for set-similarity joins: two sets with Jaccard similarity at
least t share an element among the first |A| - ceil(t|A|) + 1 elements of
each, ordered rarest first. Only users sharing a rare prefix element become
candidates, each candidate pair is checked exactly, and sets whose sizes
alone rule out the threshold are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fileledger.operators.entitlements import active_grant_rows
from fileledger.plans.base import ledger_job
from fileledger.session import shared_folder


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Adds ``root``, which all vertices of a component share, to ``vertices``.

    ``vertices`` has ``vid`` (unique); ``edges`` has ``src`` and ``dst`` vertex
    ids, taken as undirected. The root is the smallest ``vid`` of the component.
    """
    both = _checkpoint(edges.select("src", "dst").union(edges.select("dst", "src")).distinct())
    parents = _checkpoint(vertices.select("vid", F.col("vid").alias("root")))
    while True:
        offers = both.join(parents.withColumnRenamed("vid", "src"), on="src").groupBy(
            F.col("dst").alias("vid")).agg(F.min("root").alias("offer"))
        offered = parents.join(offers, on="vid")
        hooked = parents.union(offered.select("vid", "offer")).union(
            offered.select("root", "offer")).groupBy("vid").agg(F.min("root").alias("root"))
        above = hooked.select(F.col("vid").alias("root"), F.col("root").alias("above"))
        moved = _checkpoint(hooked.join(above, on="root").join(
            parents.withColumnRenamed("root", "before"), on="vid"))
        parents = moved.select("vid", F.col("above").alias("root"))
        if moved.where("above != before").isEmpty():
            return vertices.join(parents, on="vid")


@ledger_job
def exchange_graph_components(ledger) -> DataFrame:
    """Connected groups of users, organisations and partners linked by active
    grants and exchanged files."""
    grants = active_grant_rows(ledger.user_grants).select("NaesbUserKey", "UsKey")
    files = ledger.inbound_files.select("UsKey", "ThemKey").unionByName(
        ledger.outbound_files.select("UsKey", "ThemKey"))

    def vid(kind, col):
        return F.concat(F.lit(kind + ":"), col)

    users = grants.select(F.lit("user").alias("vertex_type"), F.col("NaesbUserKey").alias("key"))
    orgs = grants.select(F.lit("org").alias("vertex_type"), F.col("UsKey").alias("key")).unionByName(
        files.select(F.lit("org").alias("vertex_type"), F.col("UsKey").alias("key")))
    partners = files.select(F.lit("partner").alias("vertex_type"), F.col("ThemKey").alias("key"))
    vertices = users.unionByName(orgs).unionByName(partners).where(F.col("key").isNotNull()) \
        .distinct().withColumn("vid", F.concat(F.col("vertex_type"), F.lit(":"), F.col("key")))
    edges = grants.where(F.col("UsKey").isNotNull()).select(
        vid("user", F.col("NaesbUserKey")).alias("src"), vid("org", F.col("UsKey")).alias("dst")) \
        .unionByName(files.where(F.col("UsKey").isNotNull() & F.col("ThemKey").isNotNull())
                     .select(vid("org", F.col("UsKey")).alias("src"),
                             vid("partner", F.col("ThemKey")).alias("dst"))).distinct()
    labelled = connected_components(vertices, edges)
    components = labelled.groupBy("root").agg(
        F.min("key").alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    return labelled.join(components, on="root").select(
        "vertex_type", F.col("key").alias("vertex_key"), "component_id", "component_size")


@ledger_job
def user_access_similarity(ledger, threshold: float = 0.8) -> DataFrame:
    """Pairs of users whose sets of visible organisations have Jaccard
    similarity at least ``threshold`` (exact for every reported pair)."""
    granted = active_grant_rows(ledger.user_grants).select("NaesbUserKey", "UsKey").distinct()
    # Users with the same organisations are compared once, as one set.
    users = granted.groupBy("NaesbUserKey").agg(F.array_sort(F.collect_set("UsKey")).alias("orgs")) \
        .where(F.size("orgs") >= 2)
    sets = users.groupBy("orgs").agg(F.min("NaesbUserKey").alias("set_id"))
    members = users.join(sets, on="orgs").select("NaesbUserKey", "set_id")
    alike = _similar_sets(sets, threshold).union(
        sets.select("set_id", "set_id", F.lit(1.0)))
    a, b = (members.toDF(f"user_{side}", f"set_{side}") for side in "ab")
    pairs = alike.toDF("set_a", "set_b", "jaccard").join(a, on="set_a").join(b, on="set_b")
    first, second = F.least("user_a", "user_b"), F.greatest("user_a", "user_b")
    # Of an identical set, each pair of its users comes up twice.
    return pairs.where((F.col("set_a") != F.col("set_b")) | (F.col("user_a") < F.col("user_b"))).select(
        first.alias("user_a"), second.alias("user_b"), "jaccard")


def _similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different sets with at least the similarity ``threshold``."""
    members = sets.select("set_id", F.size("orgs").alias("size"), F.explode("orgs").alias("UsKey"))
    freq = members.groupBy("UsKey").agg(F.count(F.lit(1)).alias("_freq"))
    ranked = members.join(freq, on="UsKey").withColumn(
        "_pos", F.row_number().over(Window.partitionBy("set_id").orderBy("_freq", "UsKey")))
    # A small tolerance keeps float rounding from shortening a prefix.
    prefix_len = F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - F.lit(1e-9)) + 1
    prefix = ranked.where(F.col("_pos") <= prefix_len).select("set_id", "UsKey", "size")
    a, b = prefix.alias("a"), prefix.alias("b")
    candidates = a.join(b, on=(F.col("a.UsKey") == F.col("b.UsKey"))
                        & (F.col("a.set_id") < F.col("b.set_id"))
                        & (F.col("b.size") >= F.lit(threshold) * F.col("a.size") - F.lit(1e-9))
                        & (F.col("a.size") >= F.lit(threshold) * F.col("b.size") - F.lit(1e-9))).select(
        F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b")).distinct()
    one, other = (sets.select(F.col("set_id").alias(f"set_{s}"), F.col("orgs").alias(f"orgs_{s}")) for s in "ab")
    jaccard = F.size(F.array_intersect("orgs_a", "orgs_b")) / F.size(F.array_union("orgs_a", "orgs_b"))
    return candidates.join(one, on="set_a").join(other, on="set_b").select(
        "set_a", "set_b", jaccard.alias("jaccard")).where(F.col("jaccard") >= F.lit(threshold))
