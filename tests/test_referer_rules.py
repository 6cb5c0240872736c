"""Referer attribution, title extraction and decoding on odd inputs (all made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trailmap.functions.urls import article_title_of_path, decode_title, referer_attribution

HOSTS = ("en.encyclopedia.example", "en.m.encyclopedia.example")
W = "https://en.encyclopedia.example/wiki/"

CASES = [
    # referer, class, expected prev, expected rule
    (None, "internal", "other-empty", "empty"),
    ("", "external", "other-empty", "empty"),
    ("-", None, "other-empty", "empty"),
    ("not a url", "unknown", "other-empty", "empty"),
    ("www", "unknown", "other-empty", "empty"),
    ("%%%", "unknown", "other-empty", "empty"),
    ("https://bad host.example/page", "internal", "other-empty", "empty"),
    ("http://[::1", "unknown", "other-empty", "empty"),
    (W + "Alpha", "internal", "Alpha", "article"),
    ("http://en.m.encyclopedia.example/wiki/A/b?x=1#y", "internal", "A/b", "article"),
    (W + "%D8%B5%D9%81", None, "%D8%B5%D9%81", "article"),
    ("https://en.encyclopedia.example/x/wiki/wiki/Q", "internal", "wiki/Q", "article"),
    (W + "X", "internal", "other-internal", "class"),
    (W, "internal", "other-internal", "class"),
    ("HTTPS://EN.ENCYCLOPEDIA.EXAMPLE/wiki/Alpha", "internal", "other-internal", "class"),
    ("https://fa.encyclopedia.example/wiki/Alpha", "internal", "other-internal", "class"),
    ("https://en.encyclopedia.example/w/index.php?title=A", "internal", "other-internal", "class"),
    ("https://blog.example/post", "external", "other-external", "class"),
    ("https://search.example/?q=a", "external (search engine)", "other-search", "class"),
    ("https://odd.example/", "unknown", "other-other", "other"),
    ("http://localhost:8080/", None, "other-other", "other"),
    ("android-app://org.example.reader/", "unknown", "other-other", "other"),
]


@pytest.fixture(scope="module")
def attributed(spark):
    df = spark.createDataFrame([(r, c) for r, c, _, _ in CASES], "referer string, referer_class string")
    prev, rule = referer_attribution("referer", "referer_class", HOSTS)
    return [(row.prev, row.rule) for row in df.select(prev.alias("prev"), rule.alias("rule")).collect()]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule(attributed, i):
    referer, _, prev, rule = CASES[i]
    assert attributed[i] == (prev, rule), referer


def test_decode_keeps_plus_and_rejects_bad_escapes(spark):
    df = spark.createDataFrame([("Caf%C3%A9",), ("C%2B%2B",), ("a+b",), ("bad%zz",), ("%E2%9C%93",)], "t string")
    got = [r[0] for r in df.select(decode_title("t")).collect()]
    assert got == ["Café", "C++", "a+b", None, "✓"]


def test_article_title_of_path(spark):
    paths = ["/wiki/Alpha", "/wiki/", "/w/index.php", "/wiki/%D8%B5", "/wiki/a%zz", "/wiki/X", None]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(article_title_of_path(F.col("p"))).collect()]
    assert got == ["Alpha", None, None, "ص", None, "X", None]
