from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from trailmap.llm import collocations as operator
from trailmap.llm.collocations import collocations, document_collocations, frequent_phrases


def counted(docs):
    """Occurrences of every phrase, by language; the empty phrase stands for all words."""
    counts = defaultdict(Counter)
    for text, lang in docs:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            own = counts["und" if lang is None else lang]
            own[()] += len(words)
            for size in range(1, 6):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def plainly(docs, least=100, top=2000):
    rows = []
    for lang, f in counted(docs).items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if len(p[i:j]) < len(p) and f[p] >= f[p[i:j]]}
        best = []
        for p in frequent:
            if p not in inside:
                score, k = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -f[p], " ".join(p), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            rows.append((lang, rank, phrase, -a, left, right, f[()], -score))
    return sorted(rows)


def reported(found):
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, found.collect()))


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()
    assert reported(document_collocations(spark, sf001)) == plainly(docs)


@pytest.mark.parametrize("block", [operator.BLOCK, 40])
def test_odd_rows_in_one_block_or_many(spark, monkeypatch, block):
    monkeypatch.setattr(operator, "BLOCK", block)
    rng = np.random.default_rng(5)
    # made-up texts over few words, so that long phrases repeat
    words = ["New", "york", "City\t", "é", "\x00", "a.b", "the", "the", "ÀB", "x\n"]
    docs = [(" ".join(rng.choice(words, 30)), [None, "en", ""][i % 3]) for i in range(60)]
    docs += [("the " * 300, "en"), (None, "en"), ("", None), ("!?", "xx")] + [("to be or not to be", "en")] * 25
    df = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 as n", "'x' as phrase")
    assert reported(collocations(df, least=20, top=40)) == plainly(docs, least=20, top=40)


@pytest.mark.parametrize("shards", [1, 4])
def test_counts_do_not_depend_on_the_shards(spark, shards):
    # made-up texts; the phrase of five words reaches the threshold in the last scans only
    docs = [("one two three four five six", "en")] * 7 + [("two three", "en"), ("five six", None)] * 5
    f = {p: n for p, n in counted(docs)["en"].items() if n >= 7}
    df = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    found = frequent_phrases(df, least=7, shards=shards).where("lang = 'en'").collect()
    assert {tuple(r.phrase.split()): r.n for r in found} == f and len(found) == len(f)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
