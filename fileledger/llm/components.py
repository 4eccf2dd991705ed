"""Connected components by alternating large-star and small-star steps.

Both steps replace a vertex's edges by edges to its smallest neighbour, so
every component turns into a star around its smallest vertex in a number of
rounds that grows with the logarithm of its size, not with its diameter. A
vertex's smallest neighbour is a grouped minimum with map-side partial sums,
and its edges are joined back one by one: no task holds the neighbours of a
vertex together, and adaptive execution can split a hot one. The number of tasks
follows the number of edges, so that few edges leave few shuffle files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.llm.common import checkpointed


#: Edges that one task handles, about.
TASK_EDGES = 20_000


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Links each larger neighbour of a vertex to its smallest neighbour."""
    both = edges.select("high", "low").union(edges.select("low", "high")).toDF("vertex", "other").coalesce(tasks)
    least = both.groupBy("vertex").agg(F.min("other").alias("least"))
    return both.join(least, "vertex").where(F.col("other") > F.col("vertex")).select(
        F.col("other").alias("high"), F.least("vertex", "least").alias("low")).coalesce(tasks).distinct().coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Links a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") > F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).coalesce(tasks).distinct().coalesce(tasks)


def star_components(links: DataFrame) -> DataFrame:
    """The component of every vertex that has a link.

    ``links`` has two columns of vertex numbers, taken as undirected; repeated
    links, loops and links with a null end change nothing. Returns ``vertex``
    and ``component``, the smallest vertex reachable, with one row per vertex
    (a vertex with loops only has none).
    """
    one, other = (F.col(f"`{name}`").cast("long") for name in links.columns[:2])
    edges = checkpointed(links.select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
        .where(one.isNotNull() & other.isNotNull() & (one != other)).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            break
        state = now
        tasks = -(-now[0] // TASK_EDGES)
        edges = checkpointed(_small_star(_large_star(edges, tasks), tasks))
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("vertex"), F.col("low").alias("component")).union(
        roots.select("low", "low"))
