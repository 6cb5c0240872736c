"""Text quality from a sparse ensemble of rules over simple statistics.

A forest of shallow trees is grown on labelled texts, and every path from a root is a rule: a few
comparisons that must all hold.  A logistic regression with a lasso penalty weighs the rules and leaves most of them
out.  What stays is compiled into one Spark column, so scoring needs the statistics and nothing else."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

#: What is measured of a text.  Shares are of its bytes, words or lines; an empty text has 0 everywhere.
STATISTICS = (
    "words",
    "word_length",
    "distinct_words",
    "lines",
    "distinct_lines",
    "words_per_line",
    "upper_letters",
    "digits",
    "symbols",
    "most_common_symbol",
    "marks_per_word",
)

_ASCII = np.arange(128)
_UPPER = np.array([chr(c).isupper() for c in _ASCII])
_LETTER = np.array([chr(c).isalpha() for c in _ASCII])
_DIGIT = np.array([chr(c).isdigit() for c in _ASCII])
_SYMBOL = np.array([c > 32 and c < 127 and not chr(c).isalnum() for c in _ASCII])
_MARK = np.isin(_ASCII, [ord(c) for c in ".,;:!?"])


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one whole text (null: empty)."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    if not words:
        return (0.0,) * len(STATISTICS)
    found = np.bincount(np.frombuffer(data, np.uint8), minlength=256)[:128]
    symbols = np.where(_SYMBOL & ~_MARK, found, 0)
    filled = sum(map(len, words))
    return (
        float(len(words)),
        filled / len(words),
        len(set(words)) / len(words),
        float(len(lines)),
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        float(found[_UPPER].sum() / max(1, found[_LETTER].sum())),
        float(found[_DIGIT].sum() / filled),
        float(symbols.sum() / filled),
        float(symbols.max() / filled),
        float(found[_MARK].sum() / len(words)),
    )


def text_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` without ``column``, with its ``STATISTICS``; columns already called so are replaced."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([statistics(text) for text in batch], columns=list(STATISTICS))

    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*STATISTICS, column)]
    return docs.select(*others, measure(column).alias("__measured")).select(*others, "__measured.*")


@dataclass(frozen=True)
class Condition:
    """One comparison of a tree: a statistic is above ``limit``, or is not."""

    statistic: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.limit if self.above else value <= self.limit


Rule = frozenset[Condition]

_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def rules_of(forest: str, names: tuple[str, ...] = STATISTICS) -> list[Rule]:
    """Every path of a forest, given as Spark prints it: the conditions from a root to each branch."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, Condition]] = []
    for line in forest.splitlines():
        if branch := _BRANCH.match(line):
            depth = len(branch[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, Condition(names[int(branch[2])], branch[3] == ">", float(branch[4]))))
            rules[frozenset(c for _, c in path)] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(rules)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``weights`` leaves out rules that the lasso set to zero."""

    weights: dict[Rule, float]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality, as a column over the ``STATISTICS``."""
        terms = [
            F.when(reduce(and_, [c.column() for c in sorted(rule, key=repr)]), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Learns from the ``STATISTICS`` and ``quality`` (0 or 1; null: left out) of all rows of ``labelled``.

    Without rows of both kinds there are no rules, and every text scores the share of good rows (0.5 without any)."""
    known = labelled.where("quality is not null").select(*STATISTICS, F.col("quality").cast("double").alias("quality"))
    n, good = known.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0.0))).first()
    if not 0 < good < n:
        share = min(max(good / n, 1e-6), 1 - 1e-6) if n else 0.5
        return RuleModel({}, float(np.log(share / (1 - share))))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="measured").transform(known)
    forest = RandomForestClassifier(
        labelCol="quality", featuresCol="measured", numTrees=trees, maxDepth=depth, maxBins=128, seed=seed
    ).fit(rows)
    rules = rules_of(forest.toDebugString)
    met = [reduce(and_, [c.column() for c in rule]).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)]
    # texts that meet the same rules count as one weighted row
    names = [f"r{i}" for i in range(len(rules))]
    patterns = known.select("quality", *met).groupBy("quality", *names).agg(F.count("*").cast("double").alias("rows"))
    weighed = LogisticRegression(
        labelCol="quality", featuresCol="met", weightCol="rows", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=40
    ).fit(VectorAssembler(inputCols=names, outputCol="met").transform(patterns.coalesce(1)))
    weights = {rule: float(w) for rule, w in zip(rules, weighed.coefficients.toArray()) if w}
    return RuleModel(weights, float(weighed.intercept))


def held_out() -> Column:
    """A fifth of the documents, by checksum of their id, that no rule is learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learnt from labelled rows that are not held out.

    The texts are read once, for their statistics; learning and scoring use those."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    measured, _ = Materializer(spark, "quality")(text_statistics(docs))
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    model = fit_rules(measured.where("not held_out").join(labels, "doc_id"))
    return measured.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
