from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from trailmap.llm.span_dedup import documents_without_repeats, remove_repeated_spans


def repeats(docs, size):
    """For each document, where a run of ``size`` words starts that also starts earlier."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        words = (text or "").lower().split()
        found = out[doc_id] = set()
        for i in range(len(words) - size + 1):
            run = tuple(words[i : i + size])
            if run in seen:
                found.add(i)
            seen.add(run)
    return out


def test_passages_inside_sentences_go(spark):
    rng = random.Random(7)

    def words(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    passages = [f"{words(25)}. {words(25)}" if i % 2 else words(50) for i in range(200)]
    docs = [(2 * i + late, f"{words(9 + 30 * late)} {p} {words(12)}.") for i, p in enumerate(passages) for late in (0, 1)]
    rows = remove_repeated_spans(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = {r.doc_id: set(r.text.split()) for r in rows}
    for i, passage in enumerate(passages):
        early, late = (set(docs[2 * i + n][1].split()) for n in (0, 1))
        own = set(passage.split())
        assert got[2 * i] == early and late - own <= got[2 * i + 1]
        assert len(got[2 * i + 1] & own) <= 30


def test_table_loses_long_repeats_and_nothing_else(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    rows = {r.doc_id: r for r in documents_without_repeats(spark, sf0001).collect()}
    assert rows.keys() == dict(docs).keys() and sum(r.n_removed > 0 for r in rows.values()) > 10
    short, long = repeats(docs, 20), repeats(docs, 50)
    briefly = Counter(tuple((text or "").lower().split()) for _, text in docs)
    for doc_id, text in docs:
        words, left = (text or "").split(), (rows[doc_id].text or "").split()
        may_go = {i + n for i in short[doc_id] for n in range(20)}
        must_go = {i + n for i in long[doc_id] for n in range(15, 35)}
        if len(words) < 20:
            assert left == words or (not left and briefly[tuple(text.lower().split())] > 1)
            continue
        must_stay = [w for i, w in enumerate(words) if i not in may_go]
        assert len(left) <= len(words) - len(must_go)
        rest = iter(left)
        assert all(w in rest for w in must_stay), doc_id  # in this order


def test_short_copies_of_several_sentences_go(spark):
    docs = [(1, "One here. Two there."), (2, "one here.  Two there."), (3, "One here."), (4, "One here."), (5, "Hi. Ho. One here.")]
    got = {r.doc_id: r.text for r in remove_repeated_spans(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == dict(docs) | {2: ""}


def test_passages_go_and_the_rest_stays(spark):
    rng = random.Random(4)

    def sentence(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + "."

    passage = " ".join(sentence(9) for _ in range(6))
    endless = " ".join(f"x{rng.randrange(10**6)}" for _ in range(300))
    short = "All rights reserved. The end."
    own = [" ".join(sentence(8) for _ in range(5)) for _ in range(8)]
    docs = [(i, f"{own[i]}\n{passage}\n{own[i + 1]} {short}") for i in range(0, 6, 2)]
    docs += [(10, f"{own[6]} {endless}"), (11, f"{own[7]} {endless}"), (12, None), (13, ""), (None, passage), (14, docs[0][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'old' as n_removed", "1 as spans")
    got = {r.doc_id: r.text for r in remove_repeated_spans(df).collect()}
    assert got[0] == docs[0][1] and got[10] == docs[3][1] and got[None] == passage
    for i in (2, 4):
        assert got[i] == f"{own[i]}\n{own[i + 1]} {short}"
    assert got[11].startswith(own[7]) and len(got[11]) < len(own[7]) + 0.2 * len(endless)
    assert (got[12], got[13], got[14]) == (None, "", "")
    assert remove_repeated_spans(df.limit(0)).columns == ["doc_id", "text", "spans", "n_removed"]


def test_places_of_unrepeated_runs_do_not_stay_on_disk(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(2000)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tables = Path(spark.conf.get("spark.checkpoint.dir")) / "trailmap" / "iterations"
    before = set(tables.glob("*"))
    assert all(r.n_removed == 0 for r in remove_repeated_spans(docs).collect())
    written = [part for run in set(tables.glob("*")) - before for part in run.rglob("*.parquet")]
    assert written and sum(spark.read.parquet(str(part)).count() for part in written) == 0
