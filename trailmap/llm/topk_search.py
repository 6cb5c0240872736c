"""Exact top-k inner-product search: a ball tree per shard, searched by branch and bound.

Every query first searches the shard it lives in; its k-th score from there is shared with all
other shards, which skip every ball that cannot beat it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

LEAF = 256


class BallTree:
    """Balls (centre, radius) over the rows of a matrix, halved until a ball holds a leaf."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        if len(rows) <= LEAF:
            return centre, away.max(), rows, None
        far = points[away.argmax()]
        other = points[np.linalg.norm(points - far, axis=1).argmax()]
        halves = np.argpartition(points @ (far - other), len(rows) // 2)
        middle = len(rows) // 2
        return centre, away.max(), None, (self._grow(rows[halves[:middle]]), self._grow(rows[halves[middle:]]))

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple:
        """The ``k`` best scores and ids per query, ids ascending among ties, leaving out the
        query's own id and all scores below ``floor``; unused places score -inf."""
        norms = np.linalg.norm(queries, axis=1)
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        floor = floor.copy()

        def bound(node: tuple, active: np.ndarray) -> np.ndarray:
            # the slack covers rounding, so a ball with an equal score is never skipped
            top = queries[active] @ node[0] + norms[active] * node[1]
            return top + 1e-9 * (np.abs(top) + 1)

        def visit(node: tuple, active: np.ndarray, top: np.ndarray) -> None:
            active = active[top >= floor[active]]
            if not len(active):
                return
            rows, halves = node[2:]
            if halves:
                tops = [bound(half, active) for half in halves]
                for i in (0, 1) if tops[0].sum() >= tops[1].sum() else (1, 0):
                    visit(halves[i], active, tops[i])
                return
            found = queries[active] @ self.vectors[rows].T
            found[own[active][:, None] == self.ids[rows][None, :]] = -np.inf
            better = (found >= floor[active][:, None]) & (found > -np.inf)
            hit = better.any(axis=1)
            active, found = active[hit], np.where(better[hit], found[hit], -np.inf)
            all_scores = np.hstack([scores[active], found])
            all_ids = np.hstack([ids[active], np.broadcast_to(self.ids[rows], found.shape)])
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[active] = np.take_along_axis(all_scores, best, axis=1)
            ids[active] = np.take_along_axis(all_ids, best, axis=1)
            floor[active] = np.maximum(floor[active], scores[active, -1])

        everyone = np.arange(len(queries))
        visit(self.root, everyone, bound(self.root, everyone))
        return scores, ids


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int, shard_rows: int = 16_384, block_rows: int = 4_096
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of every query with
    all other vectors; ties go to the smaller ``vec_id``.

    ``vectors`` holds ``vec_id`` (unique) and ``vector`` (array<double>, no nulls inside).
    Queries are vectors themselves, picked by ``is_query``.  Vectors of unlike length are
    compared as if padded with zeros.  A query with fewer than ``k`` partners returns them
    all; no vectors give no rows.  Scores of integer vectors are exact below 2^53.

    Queries are cut into blocks and vectors into shards, and a task holds one block and one shard, so
    its memory is bounded at any input size.
    """
    keep = Materializer(vectors.sparkSession, "top-k")
    cut = vectors.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
    counts = cut.agg(
        F.count(F.lit(1)), F.count(F.when(is_query, 1)), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    shards, blocks = -(-counts[0] // shard_rows) or 1, -(-counts[1] // block_rows) or 1
    width = max(counts[2], 1)
    placed, _ = keep(
        cut.select(
            "vec_id",
            "vector",
            F.coalesce(is_query, F.lit(False)).alias("asks"),
            F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
            F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
        )
    )
    found_schema = "query_id long, vec_id long, score double"

    def rows_of(queries: pd.Series, scores: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
        who, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame(
            {"query_id": queries.to_numpy()[who], "vec_id": ids[who, place], "score": scores[who, place]}
        )

    def at_home(shard: pd.DataFrame) -> pd.DataFrame:
        asking = shard[shard["asks"]]
        if asking.empty:
            return rows_of(asking["vec_id"], np.empty((0, k)), np.empty((0, k)))
        tree = BallTree(_matrix(shard["vector"], width), shard["vec_id"].to_numpy())
        own = asking["vec_id"].to_numpy()
        return rows_of(
            asking["vec_id"], *tree.search(_matrix(asking["vector"], width), own, np.full(len(own), -np.inf), k)
        )

    home, _ = keep(placed.groupBy("shard").applyInPandas(at_home, found_schema))
    found = home
    if shards > 1:
        floors = home.groupBy("query_id").agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"), F.first("query_id").alias("vec_id")
        )
        asking = (
            placed.where("asks")
            .join(floors.select("vec_id", "floor"), "vec_id", "left")
            .withColumn("target", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .where(F.col("target") != F.col("shard"))
            .select(
                F.col("vec_id").alias("query_id"),
                F.col("vector").alias("query"),
                "floor",
                F.col("block").alias("block"),
                F.col("target").alias("shard"),
            )
        )
        held = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
            "vec_id", "vector", "block", "shard"
        )

        def elsewhere(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if asking.empty or held.empty:
                return rows_of(asking["query_id"], np.empty((0, k)), np.empty((0, k)))
            tree = BallTree(_matrix(held["vector"], width), held["vec_id"].to_numpy())
            floor = asking["floor"].fillna(-np.inf).to_numpy(dtype=float)
            own = asking["query_id"].to_numpy()
            return rows_of(asking["query_id"], *tree.search(_matrix(asking["query"], width), own, floor, k))

        pairs = asking.groupBy("block", "shard").cogroup(held.groupBy("block", "shard"))
        found = home.unionByName(pairs.applyInPandas(elsewhere, found_schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def quantised(vector: str = "embedding") -> Column:
    """A float vector as integers, floor(64 x); null if it holds a null, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * 64).cast("double")))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by integer inner product, of every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", quantised().alias("vector"))
    found = exact_top_k(vectors, F.col("vec_id") % 20 == 0, k=20)
    return found.withColumn("score", F.col("score").cast("long"))
