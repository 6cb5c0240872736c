"""The graph, its stages, reports and audits against plain lookups in Python dictionaries."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from trailmap.plans import graph_jobs
from trailmap.site import SOURCE_PAGES

SOURCES = dict(SOURCE_PAGES)


@pytest.fixture(scope="module")
def expected(spark, sf001):
    def table(name, *columns):
        return spark.read.parquet(f"{sf001}/{name}.parquet").where("lang = 'en'").select(*columns).collect()

    pages = {p.page_id: p for p in table("page", "page_id", "page_namespace", "page_title", "page_is_redirect")}
    by_title = {(p.page_namespace, p.page_title): i for i, p in pages.items()}
    ids = defaultdict(list)
    for page_id, page in pages.items():
        if page.page_namespace == 0:
            ids[page.page_title].append(page_id)
    for number, title in SOURCES.items():
        ids[title].append(number)
    target = {
        r.rd_from: by_title[r.rd_namespace, r.rd_title]
        for r in table("redirect", "rd_from", "rd_namespace", "rd_title")
        if r.rd_from in pages and (r.rd_namespace, r.rd_title) in by_title
    }
    direct = {
        (x.pl_from, by_title[x.pl_namespace, x.pl_title])
        for x in table("pagelinks", "pl_from", "pl_namespace", "pl_title")
        if x.pl_from in pages and (x.pl_namespace, x.pl_title) in by_title
    }
    links = {(a, target.get(b, b)) for a, b in direct}
    found = {"id_pairs": Counter(), "resolved": []}
    for row in graph_jobs.title_pair_counts(spark, sf001).collect():
        for prev in ids.get(row.prev, ()):
            for curr in ids.get(row.curr, ()):
                found["id_pairs"][prev, curr] += row.n
    found["resolved"] = sorted((p, target.get(c, c), n) for (p, c), n in found["id_pairs"].items())
    merged = Counter()
    for prev, curr, n in found["resolved"]:
        merged[prev, curr] += n
    frequent = {pair: n for pair, n in merged.items() if n > 10}
    kind = {p: "external" if p[0] < 0 else "link" if p in links else "other" for p in frequent}

    def is_article(i):
        return i < 0 or (pages[i].page_namespace == 0 and not pages[i].page_is_redirect)

    def title(i):
        return SOURCES[i] if i < 0 else pages[i].page_title

    found["unfiltered"] = [
        (title(p), title(c), n) for (p, c), n in merged.items() if p != c and is_article(p) and is_article(c)
    ]
    linked = defaultdict(set)
    for a, b in links:
        if a != b and is_article(a) and is_article(b):
            linked[a].add(b)
    found["link_usage"] = []
    for a, targets in linked.items():
        clicked = sum(kind.get((a, b)) == "link" for b in targets)
        found["link_usage"].append((a, title(a), len(targets), clicked, clicked / len(targets)))
    found["labelled"] = {(*p, kind[p], n) for p, n in frequent.items()}
    found["graph"] = {
        (title(p), title(c), kind[p, c], n)
        for (p, c), n in frequent.items()
        if p != c and is_article(p) and is_article(c)
    }
    found["double"] = sorted(r for r in found["resolved"] if r[1] in target)
    found["via"] = {
        (*p, n)
        for p, n in found["id_pairs"].items()
        if p in direct and not pages[p[0]].page_is_redirect and pages[p[1]].page_is_redirect
    }
    found["redirect_only"] = {(*p, n) for p, n in frequent.items() if kind[p] == "link" and p not in direct}
    return found


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stages(spark, sf001, expected):
    assert rows(graph_jobs.id_pairs(spark, sf001)) == sorted((*p, n) for p, n in expected["id_pairs"].items())
    assert rows(graph_jobs.redirect_resolved_pairs(spark, sf001)) == expected["resolved"]
    assert rows(graph_jobs.labelled_pairs(spark, sf001)) == sorted(expected["labelled"])
    assert rows(graph_jobs.navigation_graph(spark, sf001)) == sorted(expected["graph"])


def test_totals(spark, sf001, expected):
    graph, pairs = expected["graph"], expected["id_pairs"]
    assert rows(graph_jobs.graph_totals(spark, sf001)) == [(len(graph), sum(r[3] for r in graph))]
    by_type = {t: [r[3] for r in graph if r[2] == t] for t in ("external", "link", "other")}
    assert rows(graph_jobs.graph_totals_by_type(spark, sf001)) == [(t, len(n), sum(n)) for t, n in by_type.items() if n]
    sources = {s: [r[3] for r in graph if r[2] == "external" and r[0] == s] for s in sorted(SOURCES.values())}
    assert rows(graph_jobs.external_totals_by_source(spark, sf001)) == [(s, len(n), sum(n)) for s, n in sources.items() if n]
    totals = {r.stage: (r.rows, r.requests) for r in graph_jobs.stage_request_totals(spark, sf001).collect()}
    assert totals["id_pairs"] == (len(pairs), sum(pairs.values()))
    assert totals["graph"] == (len(graph), sum(r[3] for r in graph))
    assert totals["transitions"] == (totals["pairs"][1],) * 2


def test_audits(spark, sf001, expected):
    assert rows(graph_jobs.unresolved_redirect_pairs(spark, sf001)) == expected["double"]
    assert rows(graph_jobs.pairs_via_redirect_links(spark, sf001)) == sorted(expected["via"])
    assert rows(graph_jobs.redirect_only_links(spark, sf001)) == sorted(expected["redirect_only"])


def test_top_sources(spark, sf001, expected):
    heaviest = defaultdict(list)
    for prev, curr, kind, n in sorted(expected["graph"], key=lambda r: (-r[3], r[0], r[2])):
        heaviest[curr].append((curr, prev, kind, n))
    want = sorted(r for own in heaviest.values() for r in own[:5])
    assert rows(graph_jobs.top_sources_per_article(spark, sf001)) == want


def test_top_destinations(spark, sf001, expected):
    heaviest = defaultdict(list)
    for prev, curr, kind, n in sorted(expected["graph"], key=lambda r: (-r[3], r[1], r[2])):
        heaviest[prev].append((prev, curr, kind, n))
    want = sorted(r for own in heaviest.values() for r in own[:5])
    assert rows(graph_jobs.top_destinations_per_page(spark, sf001)) == want


def test_totals_before_the_title_filter_and_per_threshold(spark, sf001, expected):
    by_type = defaultdict(list)
    for *_, kind, n in expected["labelled"]:
        by_type[kind].append(n)
    assert rows(graph_jobs.labelled_totals_by_type(spark, sf001)) == sorted((t, len(n), sum(n)) for t, n in by_type.items())
    want = []
    for least in (0, 5, 10, 20, 50, 100):
        above = [n for *_, n in expected["unfiltered"] if n > least]
        want.append((least, len(above), sum(above)))
    assert rows(graph_jobs.threshold_sensitivity(spark, sf001)) == want


def test_traffic_of_articles(spark, sf001, expected):
    mix, flow = defaultdict(Counter), defaultdict(lambda: [0, 0, 0, 0])
    for prev, curr, kind, n in expected["graph"]:
        mix[curr][prev if kind == "external" else "articles"] += n
        flow[curr][0] += 1
        flow[curr][1] += n
        if kind != "external":
            flow[prev][2] += 1
            flow[prev][3] += n
    parts = ["other-search", "other-external", "other-internal", "other-empty", "other-other", "articles"]
    want = sorted((t, sum(own.values()), *[own[p] / sum(own.values()) for p in parts]) for t, own in mix.items())
    assert rows(graph_jobs.article_traffic_mix(spark, sf001)) == want
    assert rows(graph_jobs.article_in_out(spark, sf001)) == sorted((t, *own) for t, own in flow.items())


def test_link_usage(spark, sf001, expected):
    assert any(r[3] for r in expected["link_usage"])
    assert rows(graph_jobs.link_usage_per_page(spark, sf001)) == sorted(expected["link_usage"])
