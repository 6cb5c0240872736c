"""From raw requests to counted (prev, curr) title pairs.

``filter_pageviews`` keeps the qualifying page views, ``extract_transitions`` attributes each
view to a referring article or a source page, and ``count_pairs`` counts requests per title
pair.  Counting happens before any join: it shrinks the request log by orders of magnitude and
its partial (map-side) aggregation absorbs hot keys such as a front page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.functions.urls import referer_attribution
from trailmap.site import Site


def pageview_condition(project_class: str, lang: str | Column | None) -> Column:
    """Text-source, human page views of one site family (and language, unless ``lang`` is None).

    Every comparison is exact; a null fails it, as a ``where`` drops rows whose condition is
    null.  The conjuncts are plain comparisons so Catalyst pushes them into the Parquet scan,
    struct fields included.
    """
    cond = (
        (F.col("webrequest_source") == "text")
        & (F.col("normalized_host.project_class") == project_class)
        & F.col("is_pageview")
        & (F.col("agent_type") == "user")
    )
    if lang is not None:
        cond = cond & (F.col("normalized_host.project") == lang)
    return cond


def filter_pageviews(requests: DataFrame, site: Site, extra: Sequence[str] = ()) -> DataFrame:
    """Qualifying page views of ``site``, with the title the view landed on as ``page_title``.

    ``page_title`` is the decoded ``pageview_info['page_title']``, null when absent.  Exact
    repeats are kept.  ``extra`` names additional request columns to carry along.
    """
    return requests.where(pageview_condition(site.project_class, site.lang)).select(
        "hostname",
        "sequence",
        "referer",
        "referer_class",
        F.try_element_at("pageview_info", F.lit("page_title")).alias("page_title"),
        "year",
        "month",
        "day",
        "hour",
        *extra,
    )


def extract_transitions(
    pageviews: DataFrame,
    hosts: Sequence[Column | str],
    article_path: str = "/wiki/",
    keep: Sequence[str] = ("hostname", "sequence"),
    with_rule: bool = False,
    min_title_length: int = 2,
    decode_titles: bool = False,
) -> DataFrame:
    """One ``(prev, curr)`` per page view.

    ``prev`` is the referring article's (still encoded) title or a source page, by the ordered
    rules of :func:`trailmap.functions.urls.referer_attribution`; ``curr`` is ``page_title``.
    ``hosts`` are the site's own hosts, as literals or as columns (for several sites at once).
    """
    prev, rule = referer_attribution("referer", "referer_class", hosts, article_path, min_title_length, decode_titles)
    cols = [*keep, prev.alias("prev"), F.col("page_title").alias("curr")]
    if with_rule:
        cols.append(rule.alias("rule"))
    return pageviews.select(*cols)


def count_pairs(transitions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Requests per ``(*keys, prev, curr)``; a null ``curr`` forms its own group."""
    return transitions.groupBy(*keys, "prev", "curr").agg(F.count(F.lit(1)).alias("n"))
