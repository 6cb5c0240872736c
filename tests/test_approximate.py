"""Sketch-based jobs against exact brute-force answers, within their stated error bounds;
graph analytics against small in-memory implementations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailmap.functions.urls import url_host
from trailmap.plans import analytics_jobs, graph_jobs, log_jobs


@pytest.fixture(scope="module")
def pair_counts(spark, sf001):
    return {(r.prev, r.curr): r.n for r in graph_jobs.title_pair_counts(spark, sf001).collect()}


def test_heavy_pairs_bounds(spark, sf001, pair_counts):
    total = sum(pair_counts.values())
    got = {(r.prev, r.curr): r.n_est for r in analytics_jobs.approx_heavy_pairs(spark, sf001).collect()}
    for pair, n in pair_counts.items():
        if n >= 0.001 * total:
            assert pair in got, pair
    for pair, est in got.items():
        assert pair_counts[pair] >= 0.0005 * total
        assert abs(est - pair_counts[pair]) <= 0.0001 * total


def test_distinct_referer_hosts(spark, sf001):
    rows = (
        log_jobs.pageview_filter(spark, sf001)
        .where(F.col("page_title").isNotNull())
        .select("page_title", F.lower(url_host("referer")).alias("h"))
        .collect()
    )
    exact = defaultdict(set)
    for r in rows:
        exact.setdefault(r.page_title, set())
        if r.h is not None:
            exact[r.page_title].add(r.h)
    got = {r.page_title: r.hosts for r in analytics_jobs.approx_distinct_referer_hosts(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = 0
    for title, hosts in exact.items():
        true = len(hosts)
        if true <= 100:
            assert got[title] == true, title
        if abs(got[title] - true) <= 0.05 * max(true, 1):
            close += 1
    assert close >= 0.95 * len(exact)


def test_distinct_pairs_per_day(spark, sf001):
    exact = defaultdict(set)
    for r in log_jobs.daily_title_pairs(spark, sf001).collect():
        exact[r.day].add((r.prev, r.curr))
    got = {r.day: r.pairs for r in analytics_jobs.approx_distinct_pairs_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, pairs in exact.items():
        assert abs(got[day] - len(pairs)) <= 0.03 * len(pairs)


def test_count_quantiles_rank_error(spark, sf001):
    by_type = defaultdict(list)
    for r in graph_jobs.graph_pair_lookup(spark, sf001).collect():
        by_type[r.type].append(r.n)
    got = {r.type: r for r in analytics_jobs.approx_count_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        count = len(values)
        for q, est in ((0.5, got[t].q50), (0.9, got[t].q90), (0.99, got[t].q99)):
            exact_rank = q * count
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (t, q, est)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * count + 1


@pytest.fixture(scope="module")
def graph_rows(spark, sf001):
    return graph_jobs.graph_pair_lookup(spark, sf001).collect()


def test_pagerank_matches_power_iteration(spark, sf001, graph_rows):
    nodes = sorted({r.curr for r in graph_rows} | {r.prev for r in graph_rows if r.type != "external"})
    index = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in graph_rows:
        if r.type != "external":
            w[index[r.prev], index[r.curr]] += r.n
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        inflow = np.zeros(n)
        has = out > 0
        inflow += (rank[has, None] * w[has] / out[has, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (inflow + rank[~has].sum() / n)
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    got = {r.title: r.rank for r in analytics_jobs.graph_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for t, i in index.items():
        assert abs(got[t] - rank[i]) < 1e-8, t


def test_components_match_union_find(spark, sf001, graph_rows):
    nodes = {r.curr for r in graph_rows} | {r.prev for r in graph_rows if r.type != "external"}
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for r in graph_rows:
        if r.type != "external":
            a, b = find(r.prev), find(r.curr)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    members = defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    expected = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for v in group:
            expected[v] = (smallest, len(group))
    got = {r.title: (r.component, r.size) for r in analytics_jobs.graph_components(spark, sf001).collect()}
    assert got == expected
