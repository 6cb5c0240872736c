from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from trailmap.llm import source_divergence as operator
from trailmap.llm.source_divergence import CountTrees, divergence, share, source_divergence

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plainly(docs, least_docs=30, prior=5, scale=10**9, top_terms=50):
    """The same report from dictionaries, in integers of any length."""
    texts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        texts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    rows = []
    for lang in {lang for lang, _ in texts}:
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        sources = {s: c for (own, s), c in texts.items() if own == lang}
        sources[None] = sum(sources.values(), Counter())

        def p(source, term):
            counts = sources[source]
            total = sum(counts[t] for t in kept)
            return 1 + scale * (counts[term] + prior) // (total + prior * len(kept))

        shares = {s: {t: p(s, t) for t in kept} for s in sources}
        for source in sources.keys() - {None}:
            pairs = [
                (-sum(abs(shares[source][t] - shares[o][t]) for t in kept), o) for o in sources.keys() - {None, source}
            ]
            more = [(shares[None][t] - shares[source][t], t) for t in kept if sources[source][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(m for m in more if m[0] < 0)[:top_terms])):
                rows += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(rows)


def reported(found):
    assert found.columns == COLUMNS
    return sorted(map(tuple, found.collect()))


def test_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source").collect()
    assert reported(source_divergence(spark, sf0001)) == plainly(docs)


@pytest.mark.parametrize("limits", [{}, {"TASK_COUNTS": 40, "TASK_SOURCES": 3, "HELD_TERMS": 2}])
def test_odd_rows_in_one_task_or_many(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(operator, name, value)
    rng = np.random.default_rng(3)
    # made-up texts of few words; some sources have none
    words = ["Red", "red", "GRÜN", "grün", "a1b", "x_y", "день", "\U0001f600", "B"]
    docs = [(" ".join(rng.choice(words, 6)), "de" if i % 3 else None, f"s{i % 8}") for i in range(90)]
    docs += [(None, "de", "silent"), ("", None, None), ("only once", "xx", "a"), ("", "xx", "b")] + docs[:9]
    df = spark.createDataFrame(docs, "text string, lang string, source string").selectExpr("*", "1 as term", "2 as n")
    assert reported(divergence(df, least_docs=4, top_terms=3)) == plainly(docs, least_docs=4, top_terms=3)


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_equal_subtrees_are_one_node():
    counts = np.array([[1, 2, 1, 2, 0, 0, 0, 0], [0, 0, 0, 0, 1, 2, 1, 2]])
    trees = CountTrees(counts)
    assert [len(left) for left, _ in trees.children] == [2, 2, 2]
    assert trees.distance(0, 1, trees.values, trees.values) == np.abs(counts[0] - counts[1]).sum()


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 7, 10**13, -1])
    got = share(counts, 3 * 10**13, 1000, 5, 10**9).tolist()
    assert got == [1 + 10**9 * (c + 5) // (3 * 10**13 + 5000) for c in counts.tolist()[:3]] + [0]
