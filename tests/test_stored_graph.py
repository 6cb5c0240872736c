"""Graphs kept for lookups, links kept in buckets, and the losses of a build observed as it runs."""

from __future__ import annotations

import re

import pytest

from trailmap.plans import graph_jobs


def rows(df):
    return sorted(map(tuple, df.collect()))


def rows_scanned(df) -> int:
    """How many rows the scans of ``df`` have handed on, once it has run."""
    df.collect()
    plan, found = df._jdf.queryExecution().executedPlan(), 0
    todo = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while todo:
        node = todo.pop()
        if node.nodeName().startswith("Scan parquet"):
            found += node.metrics().get("numOutputRows").get().value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_lookups_read_only_files_that_can_hold_the_title(spark, sf001, tmp_path, monkeypatch):
    graph = rows(graph_jobs.built_graph(spark, sf001, min_count=1))
    stored = str(tmp_path / "lookups")
    prev, curr = next(r[:2] for r in reversed(graph) if not r[0].startswith("other-"))
    assert rows(graph_jobs.graph_pair_lookup(spark, sf001, min_count=1, stored=stored)) == graph
    monkeypatch.setattr(graph_jobs, "store_for_lookups", None)  # it is stored already
    for ends in ({"prev": prev}, {"curr": curr}, {"prev": prev, "curr": curr}, {"prev": prev.upper()}):
        want = [r for r in graph if all(r[i] == ends[end] for i, end in enumerate(("prev", "curr")) if end in ends)]
        found = graph_jobs.graph_pair_lookup(spark, sf001, min_count=1, stored=stored, **ends)
        assert rows(found) == want == rows(graph_jobs.graph_pair_lookup(spark, sf001, min_count=1, **ends))
        if "prev" in ends:
            assert rows_scanned(found) < len(graph) / 10


@pytest.fixture
def joins_by_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_build_reports_its_own_losses(spark, sf001):
    totals = {}
    graph = rows(graph_jobs.navigation_graph(spark, sf001, totals=totals))
    stages = {r.stage: (r.rows, r.requests) for r in graph_jobs.stage_request_totals(spark, sf001).collect()}
    assert totals["graph"] == (len(graph), sum(r[3] for r in graph))
    assert totals == {stage: stages[stage] for stage in ("pairs", "resolved", "frequent", "graph")}
