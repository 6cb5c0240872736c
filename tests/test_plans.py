"""Physical-plan checks of the flagship build: one log scan, pushed filters, no Python, no
cartesian product, and pruned partitions for a date range."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from tests.conftest import data_root
from trailmap.plans.graph_jobs import load_inputs
from trailmap.plans.navigation import build_graph
from trailmap.site import Site


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def plan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    inputs = load_inputs(spark, os.path.join(data_root(), "sf0.01"))
    return _plan(build_graph(inputs, Site("en"), start="2026-03-01", stop="2026-03-31"))


def test_request_log_is_scanned_once(plan):
    scans = re.findall(r"FileScan parquet \[[^\]]*\] [^\n]*webrequest\.parquet", plan)
    assert len(scans) == 1


def test_page_view_filters_reach_the_scan(plan):
    scan = next(line for line in plan.splitlines() if "webrequest.parquet" in line)
    pushed = scan[scan.index("PushedFilters") :]
    for needle in ("webrequest_source", "agent_type", "is_pageview", "normalized_host.project"):
        assert needle in pushed, needle
    assert "year" in pushed


def test_scan_reads_only_needed_columns(plan):
    scan = next(line for line in plan.splitlines() if "webrequest.parquet" in line)
    schema = scan[scan.index("ReadSchema") :]
    for unused in ("user_agent", "uri_query", "http_status", "ts"):
        assert unused not in schema, unused


def test_no_python_and_no_cartesian_product(plan):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_only_bounded_sides_are_broadcast(spark):
    inputs = load_inputs(spark, os.path.join(data_root(), "sf0.01"))
    g = build_graph(inputs, Site("en"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(g)
        # with size-based broadcasting off, the only broadcast left is the explicit one of
        # the (bounded) source-title clash set
        assert plan.count("BroadcastExchange") == 1
        assert g.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_same_result_under_other_partition_counts(spark):
    inputs = load_inputs(spark, os.path.join(data_root(), "sf0.01"))
    expected = sorted(tuple(r) for r in build_graph(inputs, Site("en")).collect())
    for partitions in ("1", "37"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            assert sorted(tuple(r) for r in build_graph(inputs, Site("en")).collect()) == expected
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
