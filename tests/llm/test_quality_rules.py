from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from trailmap.llm.quality_rules import (
    STATISTICS,
    Condition,
    RuleModel,
    document_quality,
    fit_rules,
    rules_of,
    statistics,
    text_statistics,
)


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = document_quality(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    rows = [r for r in found.join(labels, "doc_id").collect() if r.held_out]
    for quality in (0, 1):
        assert np.mean([r.predicted == quality for r in rows if r.quality == quality]) > 0.9
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_paths_of_trees_are_rules():
    forest = """RandomForestClassificationModel: uid=x, numTrees=2, numClasses=2, numFeatures=2
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 1 <= -2.0E-4)
      Predict: 0.0
     Else (feature 1 > -2.0E-4)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 0.0
  Tree 1 (weight 1.0):
    Predict: 1.0
"""
    low, high = Condition("a", False, 1.5), Condition("a", True, 1.5)
    assert rules_of(forest, ("a", "b")) == [
        frozenset({low}),
        frozenset({low, Condition("b", False, -2e-4)}),
        frozenset({low, Condition("b", True, -2e-4)}),
        frozenset({high}),
    ]


def test_compiled_score_equals_the_weighted_rules(spark):
    many, symbols = Condition("words", True, 2.0), Condition("symbols", False, 0.1)
    model = RuleModel({frozenset({many}): 1.5, frozenset({many, symbols}): -0.5}, 0.25)
    texts = ["one two three", "a b", "# # # #", "", None, "x " * 500_000]
    docs = spark.createDataFrame(enumerate(texts), "doc_id int, text string")
    for row in text_statistics(docs).select("doc_id", model.score().alias("score")).collect():
        got = dict(zip(STATISTICS, statistics(texts[row.doc_id])))
        odds = 0.25 + (got["words"] > 2) * 1.5 - (got["words"] > 2 and got["symbols"] <= 0.1) * 0.5
        assert math.isclose(row.score, 1 / (1 + math.exp(-odds)))


def test_statistics_of_a_small_text():
    got = dict(zip(STATISTICS, statistics("Ab ab\nab, 12 ##\n\nab, 12 ##")))
    assert got["words"] == 8 and got["lines"] == 3 and got["distinct_words"] == 5 / 8
    assert math.isclose(got["distinct_lines"], 2 / 3) and math.isclose(got["upper_letters"], 1 / 8)
    assert math.isclose(got["symbols"], 4 / 18) and math.isclose(got["marks_per_word"], 2 / 8)
    assert statistics(None) == statistics("") == statistics(" \n ") == (0.0,) * len(STATISTICS)


def test_odd_labels(spark):
    # made-up texts and labels; a column named like a statistic is replaced
    docs = spark.createDataFrame([("fine words here", 1, "x"), (None, None, "y")], "text string, quality int, words string")
    measured = text_statistics(docs)
    assert dict(measured.dtypes)["words"] == "double" and "text" not in measured.columns
    for rows, share in ((measured, 1.0), (measured.where("quality is null"), 0.5), (measured.limit(0), 0.5)):
        scores = [r[0] for r in measured.select(fit_rules(rows).score()).collect()]
        assert len(scores) == 2 and all(abs(s - share) < 1e-5 for s in scores)
    assert measured.where(F.col("distinct_words") == 1).count() == 1
