"""Graph analytics over the article navigation graph: PageRank and connected components.

Both are iterative DataFrame jobs.  Each round is a join of the edge list with the current
node values plus an aggregation.  The values are written as a table below
``spark.checkpoint.dir`` after every round and read back, so every round plans in constant
time and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.operators.components import component_labels
from trailmap.site import EXTERNAL
from trailmap.sources.storage import Materializer

DAMPING = 0.85


def article_edges(graph: DataFrame) -> DataFrame:
    """``(src, dst, w)``: non-external graph rows, weights summed per pair."""
    return (
        graph.where(F.col("type") != EXTERNAL)
        .groupBy(F.col("prev").alias("src"), F.col("curr").alias("dst"))
        .agg(F.sum("n").cast("double").alias("w"))
    )


def article_nodes(graph: DataFrame) -> DataFrame:
    """Every title that is a ``curr``, or the ``prev`` of a non-external row."""
    return (
        graph.select(F.col("curr").alias("node"))
        .unionByName(graph.where(F.col("type") != EXTERNAL).select(F.col("prev").alias("node")))
        .distinct()
    )


def pagerank(graph: DataFrame, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank with damping 0.85; dangling mass is spread evenly; ranks sum to 1.

    Each round joins the ranks with the normalised edge list and aggregates the inflow per
    node (one shuffle).  The new ranks are written as a table and read back (see
    :class:`trailmap.sources.storage.Materializer`), and the same write observes the L1 change
    (the stopping test, ``< tol``) and the rank mass on nodes without out-edges, which the
    next round spreads over all nodes: one job per round.  Each round shrinks the change by the damping
    factor at least, so the loop ends.
    """
    spark = graph.sparkSession
    keep = Materializer(spark, "pagerank")
    graph, _ = keep(graph)  # every plan below reads it; the log is read once
    nodes, stats = keep(article_nodes(graph), F.count(F.lit(1)).alias("n"))
    n_nodes = stats["n"]
    if n_nodes == 0:
        return nodes.select(F.col("node").alias("title"), F.lit(0.0).alias("rank"))
    edges = article_edges(graph)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions, _ = keep(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    flagged, stats = keep(
        nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n_nodes).alias("rank")),
        F.count(F.when(~F.col("has_out"), 1)).alias("dangling_nodes"),
    )
    base = (1.0 - DAMPING) / n_nodes
    ranks = flagged
    dangling = stats["dangling_nodes"] / n_nodes
    while True:
        # every node's own row carries its flag and old rank into the same aggregation that
        # sums its inflow, so a round is one join and one shuffle
        contributions = ranks.join(transitions, F.col("node") == F.col("src")).select(
            F.col("dst").alias("node"),
            (F.col("rank") * F.col("p")).alias("inflow"),
            F.lit(None).cast("boolean").alias("has_out"),
            F.lit(None).cast("double").alias("old"),
        )
        own = ranks.select("node", F.lit(0.0).alias("inflow"), "has_out", F.col("rank").alias("old"))
        summed = contributions.unionByName(own).groupBy("node").agg(
            F.sum("inflow").alias("inflow"), F.max("has_out").alias("has_out"), F.max("old").alias("old")
        )
        new = summed.select(
            "node",
            "has_out",
            (F.lit(base) + F.lit(DAMPING) * (F.col("inflow") + F.lit(dangling / n_nodes))).alias("rank"),
            "old",
        )
        ranks, stats = keep(
            new,
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        )
        keep.discard(keep.count - 1)
        ranks = ranks.drop("old")
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            break
    return ranks.select(F.col("node").alias("title"), "rank")


def connected_components(graph: DataFrame) -> DataFrame:
    """Weakly connected components of the article graph: ``(title, component, size)``, where the
    component is named by its smallest title (byte order of UTF-8, which is code point order).
    An article without edges to others is a component of its own."""
    keep = Materializer(graph.sparkSession, "components")
    graph, _ = keep(graph)
    alone = article_nodes(graph).select(F.col("node").alias("src"), F.col("node").alias("dst"))
    labels, _ = keep(component_labels(article_edges(graph).select("src", "dst").unionByName(alone), keep))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("title"), "component", F.col("size").cast("bigint"))
