"""Jobs that explain a graph, checked against the graph itself and against rows worked out by hand."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from trailmap.functions.urls import referer_attribution
from trailmap.plans import graph_jobs, graph_review_jobs
from trailmap.site import Site


def test_decoded_titles_are_counted_only_when_asked(spark):
    site = Site("fa")
    # made-up referers: encoded and plain title, one encoded letter, bad escape, bad UTF-8, plus sign, spelled-out U+FFFD
    titles = ["%D8%B5%D9%81", "صف", "%D8%B5", "100%_x", "a%FFb", "a+b", "a%EF%BF%BDb"]
    rows = spark.createDataFrame([(f"https://{site.desktop_host}/wiki/{t}", "none") for t in titles], "r string, c string")

    def prevs(**rules):
        prev, _ = referer_attribution("r", "c", site.hosts, **rules)
        return [r[0] for r in rows.select(prev).collect()]

    # a bare % makes the whole referer invalid, and a title of one letter falls to the later rules
    assert prevs() == ["%D8%B5%D9%81", "صف", "%D8%B5", "other-empty", "a%FFb", "a+b", "a%EF%BF%BDb"]
    assert prevs(decode_titles=True) == ["صف", "صف", "other-other", "other-empty", "a%FFb", "a+b", "a�b"]
    assert prevs(decode_titles=True, min_title_length=1)[2] == "ص"


def test_decoded_graph_regains_article_traffic(spark, sf001):
    def between_articles(graph):
        return graph.where("type <> 'external'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    plain = graph_jobs.built_graph(spark, sf001, "fa", min_count=0)
    decoded = graph_review_jobs.decoded_navigation_graph(spark, sf001, min_count=0)
    assert between_articles(decoded) > 2 * between_articles(plain)


def test_loss_reasons_account_for_every_pair(spark, sf001):
    found = {r.reason: (r.pairs, r.requests) for r in graph_review_jobs.graph_loss_reasons(spark, sf001).collect()}
    assert tuple(found) and set(found) == set(graph_review_jobs.LOSS_REASONS)
    assert found["kept"] == tuple(graph_jobs.graph_totals(spark, sf001).first())
    resolved = graph_jobs.redirect_resolved_pairs(spark, sf001).agg(F.sum("n")).first()[0]
    assert sum(found[r][1] for r in graph_review_jobs.LOSS_REASONS[3:]) == resolved
    pairs = graph_jobs.title_pair_counts(spark, sf001)
    assert found["no_title"][1] == pairs.where("curr IS NULL").agg(F.sum("n")).first()[0]


def test_pair_lookup_finds_the_rows_of_each_stage(spark, sf001):
    rows = graph_review_jobs.stage_pair_lookup(spark, sf001).collect()
    front = spark.read.parquet(f"{sf001}/page.parquet").where("lang = 'en' AND page_namespace = 0 AND page_title = 'Front_Page'")
    ids = {r.page_id for r in front.collect()}
    assert rows and {r.prev for r in rows} == ids
    labelled = graph_jobs.labelled_pairs(spark, sf001).where(F.col("prev").isin(*ids)).collect()
    assert {(r.curr, r.type, r.n) for r in rows if r.stage == "labelled_pairs"} == {(r.curr, r.type, r.n) for r in labelled}
    assert graph_review_jobs.stage_pair_lookup(spark, sf001, prev=None, curr="no such title").count() == 0


def test_diff_by_type_sums_the_pairs_of_both_months(spark, sf001):
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in graph_jobs.graph_month_over_month(spark, sf001, "en", "2026-03", "2026-04").collect():
        own = expected[r.type]
        own[0] += r.n_a == 0
        own[1] += r.n_b == 0
        own[2] += max(r.change, 0)
        own[3] += max(-r.change, 0)
    got = {r[0]: list(r)[1:] for r in graph_review_jobs.graph_diff_by_type(spark, sf001).collect()}
    assert got == dict(expected)
    gone = graph_review_jobs.graph_diff_by_type(spark, sf001, month_b="2031-01").collect()
    assert gone and all(r.pairs_gained == r.requests_gained == 0 and r.pairs_lost > 0 for r in gone)


def test_markov_chain_probabilities(spark, sf001):
    graph = graph_jobs.built_graph(spark, sf001).collect()
    arrived, moves = defaultdict(int), defaultdict(int)
    for r in graph:
        arrived[r.curr] += r.n
        if r.type != "external":
            moves[r.prev, r.curr] += r.n
    left = defaultdict(int)
    for (a, _), n in moves.items():
        left[a] += n
    expected = {(a, b): n / max(arrived[a], left[a]) for (a, b), n in moves.items()}
    expected |= {(a, None): 1 - left[a] / arrived[a] for a in list(arrived) if arrived[a] > left[a]}
    rows = graph_review_jobs.reader_markov_chain(spark, sf001).collect()
    got = {(r.source, r.target): r.probability for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], abs_tol=1e-12) for k in got)
