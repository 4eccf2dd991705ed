"""A Merkle manifest of a data set: one root that vouches for every row.

Every row is a leaf. Within a tree, eight consecutive nodes have one parent, the
digest of their digests; the roots of all trees are the leaves of a last one.
Each level is a pivot: a grouped row has one column for each of its children, by
conditional aggregates. All columns joined give the parent's digest; all but a
child's own column are the siblings that its proof needs.

Nodes are numbered by a distributed sort, so that no task holds a whole tree, and
only digests are sorted, never the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileledger.llm.common import stored

#: Children of a node.
FANOUT = 8
SLOTS = [f"child_{slot}" for slot in range(FANOUT)]
STEPS = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """The leaf of a row with these values: their sizes in bytes and the values
    themselves, or ``-`` for a null, hashed together."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests of all siblings on a path, from the leaf up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``at``, a node's number within its ``tree`` by ``order``, and ``total``,
    the nodes of the tree."""
    # In sorted rows, the number of a row is that of its partition and its place there.
    placed = stored(nodes.orderBy("tree", *order).withColumn("place", F.monotonically_increasing_id())
                    .withColumn("part", F.shiftright("place", 33)), "sorted-nodes")
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    parts = parts.select("tree", "part", F.sum("size").over(tree).alias("total"), (
        F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"))
    return placed.join(parts, ["tree", "part"]).withColumn(
        "at", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels above ``nodes``, each with its nodes' children in columns."""
    levels = []
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1:
        children = [F.max(F.when(F.col("at") % FANOUT == slot, F.col("node"))).alias(name)
                    for slot, name in enumerate(SLOTS)]
        nodes = stored(nodes.where("total > 1").groupBy("tree", F.expr(f"at div {FANOUT}").alias("at")).agg(
            F.max(F.ceil(F.col("total") / FANOUT)).alias("total"), *children).withColumn(
            "node", F.sha2(F.concat_ws("", *SLOTS), 256)), "manifest-level")
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def _with_paths(nodes: DataFrame) -> DataFrame:
    """Adds ``path``, the siblings of a node and of all above it, and ``root``."""

    def below(children: DataFrame, parents: DataFrame | None) -> DataFrame:
        if parents is None:
            return children.withColumn("path", F.array().cast(STEPS)).withColumn("root", F.col("node"))
        slot = F.col("at") % FANOUT
        step = F.struct(
            F.concat_ws("", *(F.when(slot > i, F.col(name)) for i, name in enumerate(SLOTS))).alias("before"),
            F.concat_ws("", *(F.when(slot < i, F.col(name)) for i, name in enumerate(SLOTS))).alias("after"))
        above = parents.select("tree", F.col("at").alias("parent"), F.col("path").alias("above"),
                               F.col("root").alias("top"), *SLOTS)
        kept = [F.col(name) for name in children.columns if name not in SLOTS]
        own = [F.col(f"own.{name}").alias(name) for name in children.columns if name in SLOTS]
        held = children.select(*kept, *([F.struct(*SLOTS).alias("own")] if own else []),
                               F.expr(f"at div {FANOUT}").alias("parent"))
        return held.join(above, ["tree", "parent"], "left").select(
            *kept, *own, F.when(F.col("top").isNull(), F.array().cast(STEPS)).otherwise(
                F.concat(F.array(step), "above")).alias("path"), F.coalesce("top", "node").alias("root"))

    parents = None
    for level in reversed(_levels(nodes)):
        parents = below(level, parents)
    return below(nodes, parents)


def dataset_manifest(docs: DataFrame, columns: list[str], tree_column: str = "lang", id_column: str = "doc_id",
                     **more: Column) -> DataFrame:
    """The leaf of every row, the digests above it and its proof.

    Rows with the same ``tree_column`` are the leaves of one tree, in the order of
    their ids. Returns one row per input row: ``id``, ``leaf`` (over ``columns``),
    ``subroot``, ``root``, ``path`` (for ``folded`` and ``siblings``) and the columns
    ``more`` of ``docs``. Trees are ordered by their value, null first; rows with
    equal or null ids by their leaves. Equal rows have equal leaves, but each its own
    place. A tree of one row has that row's leaf as its root.
    """
    tree = F.col(f"`{tree_column}`").cast("string")
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), tree), F.lit("")).alias("tree"), F.col(f"`{id_column}`").alias("id"),
        digest(*(F.col(f"`{name}`") for name in columns)).alias("node"),
        F.struct(F.lit(0).alias("none"), *(value.alias(name) for name, value in more.items())).alias("more")),
        "leaves")
    rows = _with_paths(_numbered(leaves, "id", "node"))
    subroots = rows.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("node"))
    tops = _with_paths(_numbered(subroots, "of")).select(
        F.col("of").alias("tree"), F.col("path").alias("above"), F.col("root").alias("top"))
    return rows.join(tops, "tree").select(
        "id", F.col("node").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("path", "above").alias("path"), *(f"more.{name}" for name in more))
