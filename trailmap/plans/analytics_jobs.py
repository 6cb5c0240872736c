"""Jobs that analyse a built graph or the log approximately, and export the graph.

Defaults: language ``en``, all partition dates, ``min_count`` 10.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.functions.urls import url_host
from trailmap.operators import network, sketches
from trailmap.operators.pageviews import extract_transitions, filter_pageviews
from trailmap.plans.graph_jobs import built_graph
from trailmap.site import DEFAULT_MIN_COUNT, Site
from trailmap.sources.storage import run_id, work_dir
from trailmap.sources.tables import partition_date, read_requests
from trailmap.sources.tsv import export_tsv, read_tsv


def graph_pagerank(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Weighted PageRank of the articles over the graph's non-external transitions."""
    return network.pagerank(built_graph(spark, base_dir, lang, start, stop, min_count, label_links=False))


def graph_components(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Weakly connected components of the article graph, labelled by their smallest title."""
    return network.connected_components(
        built_graph(spark, base_dir, lang, start, stop, min_count, label_links=False)
    )


def transitions_of(spark, base_dir, lang="en", start=None, stop=None, keep=()) -> DataFrame:
    """``(prev, curr)`` transitions of one language's page views over a date range."""
    site = Site(lang)
    views = filter_pageviews(read_requests(spark, base_dir, start, stop), site)
    return extract_transitions(views, site.hosts, site.article_path, keep=keep)


def approx_distinct_referer_hosts(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Per viewed title: estimated number of distinct lower-cased referer hosts."""
    views = filter_pageviews(read_requests(spark, base_dir, start, stop), Site(lang))
    hosts = views.where(F.col("page_title").isNotNull()).select(
        "page_title", F.lower(url_host("referer")).alias("host")
    )
    return sketches.distinct_estimate(hosts, "page_title", F.col("host")).withColumnRenamed("estimate", "hosts")


def approx_distinct_pairs_per_day(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Per partition day: estimated number of distinct (prev, curr) transitions."""
    site = Site(lang)
    views = filter_pageviews(read_requests(spark, base_dir, start, stop), site).withColumn("date", partition_date())
    tr = extract_transitions(views, site.hosts, site.article_path, keep=("date",))
    fp = tr.select(F.col("date").alias("day"), sketches.pair_fingerprint().alias("fp"))
    return sketches.distinct_estimate(fp, "day", F.col("fp"), lg_k=14).withColumnRenamed("estimate", "pairs")


def approx_heavy_pairs(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Transitions holding at least 0.1% of all, with their exact counts."""
    return sketches.heavy_pairs(transitions_of(spark, base_dir, lang, start, stop))


def approx_count_quantiles(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of pair counts per transition type."""
    return sketches.count_quantiles(built_graph(spark, base_dir, lang, start, stop, min_count))


def graph_tsv_export(
    spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT, out_dir: str | None = None
) -> DataFrame:
    """Exports the graph as gzip-compressed TSV and returns the export read back."""
    path = out_dir or work_dir(spark, "exports", f"navigation_graph-{lang}-{run_id()}")
    export_tsv(built_graph(spark, base_dir, lang, start, stop, min_count), path)
    return read_tsv(spark, path)

