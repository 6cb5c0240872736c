"""Audits that find nothing in clean tables, on tables with made-up faults."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from trailmap.operators import audits
from trailmap.operators.dimensions import prepare_redirects
from trailmap.sources.tables import scan_requests

GRAPH = "prev string, curr string, type string, n bigint"
PAGE = "lang string, page_id bigint, page_namespace int, page_is_redirect boolean, page_title string"


@pytest.fixture(scope="module")
def page(spark):
    rows = [(1, 0, False, "Home"), (2, 0, True, "Old_home"), (3, 0, True, "Older_home"), (4, 1, True, "Talked"), (5, 0, False, "Other")]
    return spark.createDataFrame([("en", *r) for r in rows], PAGE)


@pytest.fixture(scope="module")
def redirect(spark):
    rows = [("en", 2, 0, "Home"), ("en", 3, 0, "Old_home"), ("en", 3, 0, "Old_home")]  # one row is repeated
    return spark.createDataFrame(rows, "lang string, rd_from bigint, rd_namespace int, rd_title string")


@pytest.fixture(scope="module")
def graph(spark):
    rows = [
        ("Home", "Other", "link", 12),
        ("Old_home", "Other", "other", 11),
        ("Older_home", "Old_home", "other", 13),
        ("Home", "Talked", "other", 14),  # a redirect of another namespace is no leak
        ("Home", "Talk:Other", "other", 15),
        ("home", "talk:other", "other", 16),
        ("other-search", "Home", "external", 99),
    ]
    return spark.createDataFrame(rows, GRAPH)


def test_leaked_titles_are_counted_by_end(graph, page):
    assert dict(map(tuple, audits.redirect_title_leaks(graph, page).collect())) == {"prev": 2, "curr": 1}


def test_lookup_of_a_redirect_that_exists(page, redirect):
    prepared = prepare_redirects(redirect.distinct(), page)
    assert [tuple(r) for r in audits.lookup_redirect(prepared, "Older_home").collect()] == [(3, 2, 0, "Old_home")]
    assert audits.lookup_redirect(prepared, "older_home").count() == audits.lookup_redirect(prepared, "Home").count() == 0


def test_redirect_gain(spark):
    before = spark.createDataFrame([(1, 5, 4), (1, 6, 3), (2, 5, 9)], "prev bigint, curr bigint, n bigint")
    after = spark.createDataFrame([(1, 5, 7), (2, 5, 9), (3, 7, 2)], before.schema)  # 6 redirects to 5
    found = {(r.prev, r.curr): (r.before, r.after, r.gain) for r in audits.redirect_gain(before, after).collect()}
    assert found == {(1, 5): (4, 7, 3), (2, 5): (9, 9, 0), (3, 7): (0, 2, 2)}


def test_one_hour_of_a_partitioned_log(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/webrequest.parquet").where("month = 3 and day in (7, 8)")
    log.write.partitionBy("year", "month", "day", "hour").parquet(str(tmp_path / "log"))
    stored = spark.read.parquet(str(tmp_path / "log"))
    hours = Counter((r.day, r.hour) for r in log.select("day", "hour").collect())
    day, hour = max(hours, key=hours.get)
    date = f"2026-03-{day:02d}"
    got = scan_requests(stored, date, date, hour)
    assert got.count() == hours[day, hour] == got.where((F.col("day") == day) & (F.col("hour") == hour)).count()
    assert got.select(F.input_file_name()).distinct().count() == 1
