"""Connected components of any edge list, in a number of rounds that grows with the logarithm
of the graph, however long its chains or large its hubs are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.sources.storage import Materializer


def _ranked(node: str) -> Column:
    # a pseudo-random order of the nodes: in a chain of ascending names only the ends would
    # be local minima, in a hashed order a constant share of all nodes is
    return F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("node"))


def component_labels(edges: DataFrame, keep: Materializer) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``src``, ``dst``), where
    ``component`` is the smallest node reachable from ``node``.

    Each round hooks every node to the lowest-ranked node among itself and its neighbours and
    contracts the edges to the hooked ends, which removes a constant share of the nodes.  It
    runs until no edge is left.  Edges with a null end are dropped, repeated edges and
    self-loops are allowed; a node that has only self-loops is its own component.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    links, stats = keep(_undirected(edges), F.count(F.lit(1)).alias("n"))
    hooks = []
    while stats["n"]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hook, _ = keep(
            both.groupBy("src")
            .agg(F.min(_ranked("dst")).alias("low"))
            .select(F.col("src").alias("node"), F.least("low", _ranked("src"))["node"].alias("parent"))
        )
        hooks.append(hook)
        at_src = hook.select(F.col("node").alias("src"), F.col("parent").alias("a"))
        at_dst = hook.select(F.col("node").alias("dst"), F.col("parent").alias("b"))
        moved = links.join(at_src, "src").join(at_dst, "dst")
        links, stats = keep(
            _undirected(moved.select(F.col("a").alias("src"), F.col("b").alias("dst"))),
            F.count(F.lit(1)).alias("n"),
        )
    if not hooks:
        return loops.distinct().select("node", F.col("node").alias("component"))
    roots = hooks[-1].withColumnRenamed("parent", "root")
    for hook in reversed(hooks[:-1]):
        later = roots.select(F.col("node").alias("parent"), "root")
        roots = hook.join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    roots, _ = keep(roots)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    labels = roots.join(smallest, "root").select("node", "component")
    alone = loops.distinct().join(roots, "node", "left_anti")
    return labels.unionByName(alone.select("node", F.col("node").alias("component")))


def _undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )
