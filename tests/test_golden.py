"""A hand-built log and dimensions whose navigation graph is known exactly.

All rows are made up for the test.  Each numbered request group exercises one rule of the
build: referer attribution, title matching, redirect resolution, the threshold, labelling and
the final filter.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trailmap.operators.pageviews import filter_pageviews
from trailmap.plans.navigation import GraphInputs, build_graph, build_graphs, graph_stages
from trailmap.site import Site

W = "https://en.encyclopedia.example/wiki/"
M = "https://en.m.encyclopedia.example/wiki/"
Q = "https://search.example/?q=a"
SEARCH = "external (search engine)"

PAGES = [
    (1, 0, False, "Alpha"),
    (2, 0, False, "Beta"),
    (3, 0, False, "Gamma"),
    (4, 0, True, "B_alias"),
    (5, 0, True, "Double"),
    (6, 1, False, "Alpha"),
    (7, 0, True, "To_talk"),
    (8, 0, False, "X"),
    (9, 0, False, "Café"),
    (10, 0, True, "Broken"),
]
REDIRECTS = [(4, 0, "Beta"), (5, 0, "B_alias"), (7, 1, "Alpha")]
LINKS = [(1, 0, "B_alias"), (3, 0, "Beta"), (3, 0, "B_alias"), (8, 0, "Alpha"), (9, 0, "Alpha")]

MISSING = object()
# (referer, referer_class, page_title, copies)
REQUESTS = [
    (W + "Alpha", "internal", "Beta", 6),
    (M + "Alpha", "internal", "B_alias", 5),
    (W + "Gamma?x=1#s", "internal", "Beta", 12),
    (W + "Beta", "internal", "Alpha", 11),
    (W + "Beta", "internal", "Gamma", 10),
    (None, "none", "Alpha", 3),
    ("", "none", "Alpha", 3),
    ("-", "none", "Alpha", 3),
    ("not a url", "none", "Alpha", 3),
    (Q, SEARCH, "Alpha", 20),
    ("https://blog.example/post", "external", "Beta", 13),
    ("https://fa.encyclopedia.example/wiki/Alpha", "internal", "Gamma", 14),
    (W + "X", "internal", "Alpha", 15),
    ("https://odd.example/", "unknown", "Gamma", 16),
    (W + "Caf%C3%A9", "internal", "Alpha", 17),
    (W + "Alpha", "internal", "Talk:Alpha", 18),
    (W + "Alpha", "internal", MISSING, 2),
    (W + "Beta", "internal", "B_alias", 19),
    (W + "B_alias", "internal", "Gamma", 21),
    (Q, SEARCH, "Double", 22),
    (Q, SEARCH, "To_talk", 23),
    (Q, SEARCH, "Broken", 24),
]

EXPECTED_GRAPH = [
    ("Alpha", "Beta", "link", 11),
    ("Gamma", "Beta", "link", 12),
    ("Beta", "Alpha", "other", 11),
    ("other-empty", "Alpha", "external", 12),
    ("other-external", "Beta", "external", 13),
    ("other-internal", "Alpha", "external", 15),
    ("other-internal", "Gamma", "external", 14),
    ("other-other", "Gamma", "external", 16),
    ("other-search", "Alpha", "external", 20),
]


def _request_rows():
    rows = []
    seq = 0
    base = dict(
        ts=dt.datetime(2026, 3, 2, 10, 15, tzinfo=dt.timezone.utc),
        http_method="GET",
        http_status="200",
        uri_host="en.encyclopedia.example",
        uri_path="/wiki/Alpha",
        uri_query="",
        user_agent="test-agent",
        is_pageview=True,
        agent_type="user",
        normalized_host={"project_class": "encyclopedia", "project": "en", "qualifiers": [], "tld": "example"},
        webrequest_source="text",
        year=2026,
        month=3,
        day=2,
        hour=10,
    )
    for referer, cls, title, copies in REQUESTS:
        info = {"project": "en.encyclopedia", "language_variant": "default"}
        if title is not MISSING:
            info["page_title"] = title
        for _ in range(copies):
            seq += 1
            rows.append(dict(base, hostname="cache-1", sequence=seq, referer=referer, referer_class=cls, pageview_info=info))
    # copies of the first group that each fail one page-view condition: they change nothing
    first = dict(rows[0])
    breakers = [
        {"webrequest_source": "upload"},
        {"normalized_host": dict(first["normalized_host"], project_class="dictionary")},
        {"normalized_host": dict(first["normalized_host"], project="fa")},
        {"normalized_host": dict(first["normalized_host"], project=None)},
        {"is_pageview": False},
        {"agent_type": "spider"},
    ]
    for change in breakers:
        seq += 1
        rows.append(dict(first, sequence=seq, **change))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    schema = spark.read.parquet(os.path.join(data_root(), "sf0.001", "webrequest.parquet")).schema
    requests = spark.createDataFrame(_request_rows(), schema)
    page = spark.createDataFrame(
        [(pid, "en", ns, title, red, 100, dt.datetime(2026, 1, 1)) for pid, ns, red, title in PAGES],
        "page_id bigint, lang string, page_namespace int, page_title string, page_is_redirect boolean,"
        " page_len int, page_touched timestamp",
    )
    redirect = spark.createDataFrame(
        [(f, "en", ns, t, None) for f, ns, t in REDIRECTS],
        "rd_from bigint, lang string, rd_namespace int, rd_title string, rd_fragment string",
    )
    pagelinks = spark.createDataFrame(
        [(f, "en", ns, t, 0) for f, ns, t in LINKS],
        "pl_from bigint, lang string, pl_namespace int, pl_title string, pl_from_namespace int",
    )
    return GraphInputs(requests, page, redirect, pagelinks)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_graph_is_exact(golden):
    assert _rows(build_graph(golden, Site("en"))) == sorted(EXPECTED_GRAPH)


def test_threshold_zero_adds_the_pair_at_the_threshold(golden):
    assert _rows(build_graph(golden, Site("en"), min_count=0)) == sorted(
        EXPECTED_GRAPH + [("Beta", "Gamma", "other", 10)]
    )


def test_staged_build_equals_fused_build(golden):
    for min_count in (0, 10):
        staged = graph_stages(golden, Site("en"), min_count=min_count)["graph"]
        assert _rows(staged) == _rows(build_graph(golden, Site("en"), min_count=min_count))


def test_conservation_laws(golden):
    stages = graph_stages(golden, Site("en"), min_count=0)

    def total(name):
        return stages[name].agg(F.sum("n")).first()[0]

    views = filter_pageviews(golden.requests, Site("en")).count()
    assert stages["transitions"].count() == views == total("pairs")
    assert total("id_pairs") == total("resolved") == total("frequent") == total("labelled")
    assert total("graph") <= total("labelled")


def test_date_range_includes_both_ends(golden):
    assert _rows(build_graph(golden, Site("en"), start="2026-03-02", stop="2026-03-02")) == sorted(EXPECTED_GRAPH)
    assert build_graph(golden, Site("en"), start="2026-03-03", stop="2026-03-31").count() == 0


def test_by_month_equals_single_run(golden, spark):
    sites = spark.createDataFrame(
        [("en", "encyclopedia", "en.encyclopedia.example", "en.m.encyclopedia.example")],
        "lang string, project_class string, desktop_host string, mobile_host string",
    )
    got = build_graphs(golden, sites).select("lang", "month", "prev", "curr", "type", "n")
    assert _rows(got) == sorted(("en", "2026-03", *r) for r in EXPECTED_GRAPH)


def test_article_titled_like_a_source_page_keeps_both(golden, spark):
    page = golden.page.unionByName(
        spark.createDataFrame(
            [(11, "en", 0, "other-search", False, 1, dt.datetime(2026, 1, 1))], golden.page.schema
        )
    )
    inputs = GraphInputs(golden.requests, page, golden.redirect, golden.pagelinks)
    rows = _rows(build_graph(inputs, Site("en")))
    # the search traffic now also counts for the article titled 'other-search'
    assert ("other-search", "Alpha", "external", 20) in rows
    assert ("other-search", "Alpha", "other", 20) in rows
