"""How much the sources of a corpus differ in their choice of words.

Every source of a language has a count for each of the language's terms.  Over the term ids the counts form a
segment tree, in which equal subtrees are one node, whichever source or place they come from.  Two sources are compared by
walking their trees together: each pair of nodes is priced once, however often it recurs.  A
task holds one block of term ids, for a limited number of sources; Spark adds up the blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

#: Terms are runs of letters A-Z (in lower case) and of anything outside ASCII.
_TERMS = bytes(c | 32 if chr(c).isalpha() and c < 128 else c if c > 127 else 32 for c in range(256))

#: Counted terms that a task holds before it hands them to Spark, and counts compared in one task.
HELD_TERMS = 200_000
TASK_COUNTS = 1 << 16
#: Sources compared with each other in one task, and parts that a language's rows are spread over for a join.
TASK_SOURCES = 512
SPREAD = 256

PAIR, TERM = "pair", "term"


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term and the documents that hold it, for
    ``docs`` (``text, lang, source``; null: empty).  An empty term marks a group that occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def emptied() -> Iterator[pd.DataFrame]:
            for (lang, source), (total, holders) in groups.items():
                found = {"lang": lang, "source": source, "term": [b"", *total], "n": [0, *total.values()]}
                yield pd.DataFrame(found | {"docs": [0, *(holders[t] for t in total)]})
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                total, holders = groups.setdefault((lang, source), (Counter(), Counter()))
                found = text.encode("utf-8", "replace").translate(_TERMS).split()
                total.update(found)
                holders.update(set(found))
            if sum(len(total) for total, _ in groups.values()) > HELD_TERMS:
                yield from emptied()
        yield from emptied()

    bound_batches(docs.sparkSession)
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = filled.mapInPandas(count, "lang string, source string, term binary, n long, docs long")
    return rows.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )


def share(counts: np.ndarray, total: int, terms: int, prior: int, scale: int) -> np.ndarray:
    """``1 + floor(scale * (count + prior) / (total + prior * terms))`` for counts of 0 or more, 0 for others.

    ``scale`` is a power of 1000; it is divided out step by step, so that nothing outgrows 64 bits."""
    whole = max(1, total + prior * terms)
    out, rest = np.zeros(len(counts), np.int64), counts + prior
    while scale > 1:
        rest = rest * 1000
        out, rest, scale = out * 1000 + rest // whole, rest % whole, scale // 1000
    return np.where(counts >= 0, out + 1, 0)


class CountTrees:
    """The segment trees of all rows of a matrix of counts; equal subtrees share one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        filled = np.full((len(counts), width), -1, np.int64)  # no count is below 0: these are no terms
        filled[:, : counts.shape[1]] = counts
        self.values, nodes = np.unique(filled, return_inverse=True)
        self.leaves = nodes = nodes.reshape(filled.shape).astype(np.int64)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            kinds, again = np.unique(nodes[:, ::2] << 32 | nodes[:, 1::2], return_inverse=True)
            self.children.append((kinds >> 32, kinds & 0xFFFFFFFF))
            nodes = again.reshape(len(counts), -1).astype(np.int64)
        self.roots = nodes[:, 0]

    def distance(self, a: int, b: int, value_a: np.ndarray, value_b: np.ndarray) -> int:
        """The sum over all places of the difference between rows ``a`` and ``b``; ``value_a`` and ``value_b`` say
        what each of ``values`` is worth in them."""
        x, y = self.roots[a : a + 1], self.roots[b : b + 1]
        places = []
        for left, right in reversed(self.children):
            below = np.concatenate([left[x], right[x]]) << 32 | np.concatenate([left[y], right[y]])
            met, place = np.unique(below, return_inverse=True)
            places.append(place)
            x, y = met >> 32, met & 0xFFFFFFFF
        price = np.abs(value_a[x] - value_b[y])
        for place in reversed(places):
            halves = price[place].reshape(2, -1)
            price = halves[0] + halves[1]
        return int(price[0])


def divergence(
    docs: DataFrame, least_docs: int = 30, prior: int = 5, scale: int = 10**9, top_terms: int = 50
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of each language apart.

    A language's terms are those in at least ``least_docs`` of its documents, and a term's share in a source is
    smoothed by ``prior`` (see :func:`share`).  Part ``pair`` lists all other sources, by the summed difference of all shares;
    part ``term`` the ``top_terms`` terms that the source uses more than its language does.  Ranks start at 1 with
    the largest value; ties go by item.  Null texts, languages and sources count as empty ones, and a source without
    terms is compared like any other.  Repeated documents count each time.
    """
    keep = Materializer(docs.sparkSession, "divergence")
    counts, _ = keep(term_counts(docs))
    kept = (
        counts.where("term != ''")
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("holders"), F.sum("n").alias("in_lang"))
        .where(F.col("holders") >= least_docs)
        .drop("holders")
    )
    held, _ = keep(counts.where("term != ''").join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "in_lang"))

    present = counts.select("lang", "source").distinct()
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = present.join(totals, ["lang", "source"], "left").na.fill(0, ["total"])
    terms = held.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    langs, _ = keep(
        groups.groupBy("lang")
        .agg(F.count("*").alias("sources"), F.sum("total").alias("lang_total"))
        .join(terms, "lang", "left")
        .na.fill(0, ["terms"])
        .withColumn("tiles", F.ceil(F.col("sources") / TASK_SOURCES))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.least("sources", F.lit(2 * TASK_SOURCES)) / TASK_COUNTS)))
    )

    def in_tasks(rows: DataFrame) -> DataFrame:
        """Rows of one tile of sources go to the tasks where it meets itself and each other tile."""
        return (
            rows.withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .withColumn("low", F.least("tile", "other"))
            .withColumn("high", F.greatest("tile", "other"))
        )

    # a language may hold a third of all rows, so its line is repeated and its rows are spread over the copies
    spread = langs.select("lang", "tiles", "blocks", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    cells = held.withColumn("part", F.pmod(F.xxhash64("term", "source"), F.lit(SPREAD)).cast("int")).join(spread, ["lang", "part"])
    cells = in_tasks(cells.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks"))))
    sources = groups.join(langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    key = ["lang", "block", "low", "high"]

    def compare(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        own = groups.sort_values("source", ignore_index=True)
        names = pd.Index(sorted(counts["term"].unique()))
        matrix = np.zeros((len(own) + 1, len(names)), np.int64)
        at = names.get_indexer(counts["term"])
        matrix[pd.Index(own["source"]).get_indexer(counts["source"]), at] = counts["n"]
        matrix[-1, at] = counts["in_lang"]
        trees = CountTrees(matrix)
        n_terms, alone = int(own["terms"][0]), own["low"][0] == own["high"][0]
        worth = [share(trees.values, int(total), n_terms, prior, scale) for total in own["total"]]
        usual = share(trees.values, int(own["lang_total"][0]), n_terms, prior, scale)
        rows = []
        for a, (source, tile) in enumerate(zip(own["source"], own["tile"])):
            for b in range(a + 1, len(own)):
                if alone or tile != own["tile"][b]:
                    value = trees.distance(a, b, worth[a], worth[b])
                    rows += [(source, PAIR, own["source"][b], value), (own["source"][b], PAIR, source, value)]
            if alone:
                met, place = np.unique(trees.leaves[a] << 32 | trees.leaves[-1], return_inverse=True)
                more = (worth[a][met >> 32] - usual[met & 0xFFFFFFFF])[place][: len(names)]
                more[matrix[a] == 0] = 0
                best = np.argsort(-more, kind="stable")[:top_terms]
                rows += [(source, TERM, names[i], int(more[i])) for i in best if more[i] > 0]
        found = pd.DataFrame(rows, columns=["source", "part", "item", "value"])
        found.insert(0, "lang", own["lang"][0])
        return found

    compared = (
        cells.select(*key, "source", "term", "n", "in_lang")
        .groupBy(*key)
        .cogroup(in_tasks(sources).select(*key, "source", "tile", "total", "terms", "lang_total").distinct().groupBy(*key))
        .applyInPandas(compare, "lang string, source string, part string, item string, value long")
    )
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        compared.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
        .where((F.col("part") == PAIR) | (F.col("rank") <= top_terms))
    )


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """What sets the sources of all documents apart."""
    return divergence(read_table(spark, base_dir, "documents"))
