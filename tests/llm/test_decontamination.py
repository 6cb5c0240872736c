from __future__ import annotations

import random

import numpy as np

from trailmap.llm.decontamination import benchmark_leaks, find_contaminated, without_contaminated
from trailmap.llm.shingles import FixedFilter


def sets(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(docs, items):
    out = set()
    for d, text in docs:
        for i, item in items:
            want = sets(item)
            own = sets(text, min(5, len((item or "").split())) or 5)
            if d is not None and i is not None and want and len(want & own) >= 0.8 * len(want):
                out.add((d, i, len(want & own), len(want)))
    return out


def test_table_equals_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()
    found = benchmark_leaks(spark, sf001)
    want = brute_force(docs, items)
    assert want and {tuple(r)[:4] for r in found.collect()} == want


def test_short_items_inside_longer_documents(spark):
    docs = spark.createDataFrame([(1, "we saw a Red fox there today"), (2, "a red hot fox"), (3, "red fox")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red fox"), (8, "fox"), (9, "a red fox there")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_contaminated(docs, items).collect()}
    assert got == {(1, 7), (1, 8), (1, 9), (2, 8), (3, 7), (3, 8)}


def test_items_of_all_sizes_in_long_and_odd_documents(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    items = [(i, text(n)) for i, n in enumerate([1, 3, 5, 6, 9, 20, 37, 70, 300])] + [(90, None), (91, " "), (None, text(9))]
    docs = [(i, f"{text(rng.randrange(900))} {item} {text(rng.randrange(20_000))}") for i, (_, item) in enumerate(items[:9])]
    docs += [(20, items[0][1]), (21, items[1][1].upper()), (22, None), (23, ""), (None, items[5][1]), (24, text(500))]
    changed = items[7][1].split()
    docs += [(30, " ".join([*changed[:35], "new", *changed[36:]])), (31, " ".join(w if i % 9 else "new" for i, w in enumerate(changed)))]
    docs.append(docs[5])
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as hits")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    assert sorted(tuple(r)[:4] for r in find_contaminated(df, benchmark).collect()) == sorted(want)
    kept = without_contaminated(df, benchmark)
    assert kept.columns == df.columns
    leaked = {d for d, *_ in want}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d) for d, _ in docs if d not in leaked)
    assert find_contaminated(df, benchmark.limit(0)).count() == find_contaminated(df.limit(0), benchmark).count() == 0


def test_filter_grows_with_the_benchmark():
    rng = np.random.default_rng(7)
    for n in (1_000, 3_000_000):
        held, others = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for _ in range(2))
        some = FixedFilter(bits=FixedFilter.bits_for(n))
        some.add(held)
        again = FixedFilter(some.bits.tobytes())
        assert again.may_hold(held).all() and again.may_hold(others).mean() < 0.02
    assert [FixedFilter.bits_for(n) for n in (0, 1 << 19, (1 << 19) + 1, 1 << 40)] == [23, 23, 24, 27]
