"""Bounded-memory approximations: distinct counts, heavy pairs and quantiles.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), which merge across
  partitions and are exact in practice for small sets.
* Heavy pairs are counted exactly.
* Quantiles use ``percentile_approx`` with a rank error of ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.operators.pageviews import count_pairs


def distinct_estimate(df: DataFrame, group: str, value, lg_k: int = 12) -> DataFrame:
    """Per ``group``: an HLL estimate of the number of distinct non-null ``value``s."""
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("bigint").alias("estimate")
    )


def pair_fingerprint(prev: str = "prev", curr: str = "curr"):
    """A 64-bit fingerprint of a (prev, curr) pair in which a null curr is its own value."""
    return F.xxhash64(F.col(prev), F.coalesce(F.col(curr), F.lit("")), F.col(curr).isNull())


def heavy_pairs(transitions: DataFrame, support: float = 0.001) -> DataFrame:
    """Pairs whose share of all transitions is at least ``support``, with their counts.

    Counts per pair are summed within each task before the shuffle, which makes exact counts as cheap as a
    summary; the total comes from the same counts."""
    counts = count_pairs(transitions.select("prev", "curr"))
    total = counts.agg(F.sum("n") * support)
    return counts.where(F.col("n") >= total.scalar()).select("prev", "curr", F.col("n").cast("bigint").alias("n_est"))


def count_quantiles(graph: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ``type``: approximate 50th, 90th and 99th percentiles of ``n``."""
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return graph.groupBy("type").agg(q.alias("q")).select(
        "type",
        F.col("q")[0].cast("bigint").alias("q50"),
        F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"),
    )
