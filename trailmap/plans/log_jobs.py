"""Jobs over the request log: scans, page views, attribution audits and traffic reports.

Defaults: language ``en``, all partition dates.  The ``*_SQL`` constants state the default
result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmap.functions.urls import decode_title
from trailmap.operators import logs
from trailmap.operators.dimensions import prepare_redirects
from trailmap.operators.logs import REQUEST_KEY, part_by_repeats, partition_hour_index
from trailmap.operators.pageviews import count_pairs, extract_transitions, filter_pageviews, pageview_condition
from trailmap.operators.trends import BASELINE_DAYS, article_names, rising_articles
from trailmap.plans.navigation import counted_pairs
from trailmap.plans.sql_common import (
    HOST_RE,
    PATH_RE,
    VALID_URL_RE,
    sql_str,
    transitions_ctes,
)
from trailmap.site import ARTICLE_NAMESPACE, Site
from trailmap.sources.storage import replace_partitions, replace_slices, run_id, work_dir
from trailmap.sources.tables import (
    PAGE_TABLE,
    REDIRECT_TABLE,
    REQUEST_TABLE,
    SITE_TABLE,
    DateLike,
    partition_date,
    read_requests,
    read_table,
    scan_requests,
)

WITH_TR = "WITH " + transitions_ctes() + "\n"


def _pageviews(spark, base_dir, lang, start, stop, extra=()) -> DataFrame:
    return filter_pageviews(read_requests(spark, base_dir, start, stop), Site(lang), extra)


def _encyclopedia_langs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of the encyclopedia wikis (one row per wiki: a small configuration table)."""
    sites = read_table(spark, base_dir, SITE_TABLE)
    return sites.where(F.col("project_class") == "encyclopedia").select("lang", "desktop_host", "mobile_host")


def request_scan(spark, base_dir, start: DateLike = None, stop: DateLike = None, hour: int | None = None) -> DataFrame:
    """Every request of the partition date range (and hour), all columns, repeats kept."""
    return read_requests(spark, base_dir, start, stop, hour)


def pageview_filter(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Human, text-source page views of one language's encyclopedia."""
    return _pageviews(spark, base_dir, lang, start, stop)


def referer_transitions(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """One (prev, curr) per qualifying page view: referring article title or source page."""
    site = Site(lang)
    return extract_transitions(_pageviews(spark, base_dir, lang, start, stop), site.hosts, site.article_path)


REQUEST_SCAN_SQL = "SELECT * FROM webrequest"
PAGEVIEW_FILTER_SQL = WITH_TR + (
    "SELECT hostname, sequence, referer, referer_class, page_title, year, month, day, hour FROM pv"
)
REFERER_TRANSITIONS_SQL = WITH_TR + "SELECT hostname, sequence, prev, curr FROM tr"


def duplicate_requests(spark, base_dir) -> DataFrame:
    """Requests delivered more than once, with their number of copies."""
    return logs.duplicate_requests(read_table(spark, base_dir, REQUEST_TABLE))


def late_arrivals(spark, base_dir) -> DataFrame:
    """Per partition day: rows, rows that arrived after the hour they were made, longest delay."""
    return logs.late_arrivals(read_table(spark, base_dir, REQUEST_TABLE))


def hourly_pageviews(spark, base_dir) -> DataFrame:
    """Human page views per encyclopedia language and UTC hour of request time."""
    langs = _encyclopedia_langs(spark, base_dir).select(F.col("lang").alias("site_lang"))
    views = (
        read_table(spark, base_dir, REQUEST_TABLE)
        .where(pageview_condition("encyclopedia", None))
        .select(F.col("normalized_host.project").alias("lang"), "ts")
        .join(F.broadcast(langs), F.col("lang") == F.col("site_lang"), "left_semi")
    )
    return logs.hourly_views(views)


def filter_loss_breakdown(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Rows of the range removed by each page-view condition, in order, and rows kept."""
    return logs.filter_loss(read_requests(spark, base_dir, start, stop), Site(lang))


def referer_rule_breakdown(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Requests per (referer rule that set prev, upstream referer class)."""
    site = Site(lang)
    tr = extract_transitions(
        _pageviews(spark, base_dir, lang, start, stop), site.hosts, site.article_path,
        keep=("referer_class",), with_rule=True,
    )
    return logs.rule_breakdown(tr)


def article_view_count(spark, base_dir, lang="en", start=None, stop=None, hour=None) -> DataFrame:
    """Page views whose decoded request path names an article."""
    requests = scan_requests(read_table(spark, base_dir, REQUEST_TABLE), start, stop, hour)
    return logs.article_views(requests.where(pageview_condition("encyclopedia", lang)).select("uri_path"))


def mobile_share(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Per viewed title: views and the share made on the mobile site."""
    return logs.mobile_share(_pageviews(spark, base_dir, lang, start, stop, ("normalized_host.qualifiers",)))


def language_cross_traffic(spark, base_dir, start=None, stop=None) -> DataFrame:
    """Page views of each encyclopedia language referred by an article URL of each edition."""
    sites = _encyclopedia_langs(spark, base_dir)
    views = (
        read_requests(spark, base_dir, start, stop)
        .where(pageview_condition("encyclopedia", None))
        .select(F.col("normalized_host.project").alias("to_lang"), "referer")
        .join(F.broadcast(sites.select(F.col("lang").alias("to_lang"))), "to_lang", "left_semi")
    )
    hosts = sites.select(F.col("desktop_host").alias("host"), F.col("lang").alias("from_lang")).unionByName(
        sites.select(F.col("mobile_host").alias("host"), F.col("lang").alias("from_lang"))
    )
    return logs.cross_language(views, hosts)


def short_title_fallthrough(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Own-site article referers whose title is empty or one character, and where they fell."""
    site = Site(lang)
    tr = extract_transitions(
        _pageviews(spark, base_dir, lang, start, stop), site.hosts, site.article_path, keep=("referer",)
    )
    return logs.short_titles(tr, site)


def redirect_landing_traffic(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Page views landing on a redirect title, per redirect and its target."""
    page = read_table(spark, base_dir, PAGE_TABLE).where(F.col("lang") == lang)
    redirect = read_table(spark, base_dir, REDIRECT_TABLE).where(F.col("lang") == lang)
    return logs.redirect_landings(_pageviews(spark, base_dir, lang, start, stop), prepare_redirects(redirect, page))


def trending_articles(spark, base_dir, k: int = 10) -> DataFrame:
    """Per encyclopedia language and day, the ``k`` articles whose readership rose most above its mean of the week
    before, and where the additional readers came from.  The first week of the log only serves as a baseline."""
    requests = read_table(spark, base_dir, REQUEST_TABLE)
    pairs = counted_pairs(requests, read_table(spark, base_dir, SITE_TABLE), {"day": partition_date()})
    names = article_names(read_table(spark, base_dir, PAGE_TABLE), read_table(spark, base_dir, REDIRECT_TABLE))
    first = requests.agg(F.min(partition_date())).first()[0]
    complete = F.col("day") >= F.date_add(F.lit(first).cast("date"), BASELINE_DAYS)
    return rising_articles(pairs, names, k).where(complete)


def encoded_title_loss(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Referring titles lost because they stay percent-encoded although, decoded, they name an
    article.  Transitions are counted per title first, so the joins see one row per title."""
    site = Site(lang)
    tr = extract_transitions(
        _pageviews(spark, base_dir, lang, start, stop), site.hosts, site.article_path, keep=(), with_rule=True
    )
    per_title = tr.where(F.col("rule") == "article").groupBy("prev").agg(F.count(F.lit(1)).alias("requests"))
    titles = read_table(spark, base_dir, PAGE_TABLE).where(
        (F.col("lang") == lang) & (F.col("page_namespace") == ARTICLE_NAMESPACE)
    ).select("page_title")
    lost = per_title.join(titles, per_title["prev"] == titles["page_title"], "left_anti")
    decoded = lost.select("prev", decode_title(F.col("prev")).alias("decoded"), "requests").where(
        F.col("decoded").isNotNull()
    )
    return decoded.join(titles, decoded["decoded"] == titles["page_title"], "left_semi")


DUPLICATE_REQUESTS_SQL = (
    "SELECT hostname, sequence, count(*)::BIGINT AS copies FROM webrequest GROUP BY ALL HAVING count(*) > 1"
)
LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT make_date(year, month, day) AS day,
         (date_diff('day', DATE '1970-01-01', make_date(year, month, day)) * 24 + hour)
           - floor(epoch(ts) / 3600)::BIGINT AS delay
  FROM webrequest
)
SELECT day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE delay > 0)::BIGINT AS late,
       coalesce(max(delay) FILTER (WHERE delay > 0), 0)::BIGINT AS max_delay_hours
FROM d GROUP BY day
"""
HOURLY_PAGEVIEWS_SQL = """
SELECT normalized_host.project AS lang, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
       count(*)::BIGINT AS views
FROM webrequest
WHERE webrequest_source = 'text' AND normalized_host.project_class = 'encyclopedia' AND is_pageview
  AND agent_type = 'user'
  AND normalized_host.project IN (SELECT lang FROM wiki_site WHERE project_class = 'encyclopedia')
GROUP BY ALL
"""
FILTER_LOSS_BREAKDOWN_SQL = """
WITH s AS (
  SELECT CASE
    WHEN coalesce(webrequest_source = 'text', false) = false THEN 1
    WHEN coalesce(normalized_host.project_class = 'encyclopedia', false) = false THEN 2
    WHEN coalesce(normalized_host.project = 'en', false) = false THEN 3
    WHEN coalesce(is_pageview, false) = false THEN 4
    WHEN coalesce(agent_type = 'user', false) = false THEN 5
    ELSE 6 END AS step
  FROM webrequest
)
SELECT t.step::INT AS step, t.name, count(s.step)::BIGINT AS dropped
FROM (VALUES (1, 'source'), (2, 'family'), (3, 'language'), (4, 'pageview'), (5, 'agent'), (6, 'kept')) t(step, name)
LEFT JOIN s ON s.step = t.step GROUP BY t.step, t.name
"""
REFERER_RULE_BREAKDOWN_SQL = WITH_TR + (
    "SELECT rule, referer_class, count(*)::BIGINT AS requests FROM tr GROUP BY rule, referer_class"
)
ARTICLE_VIEW_COUNT_SQL = WITH_TR + """
SELECT count(*)::BIGINT AS views FROM pv
WHERE regexp_full_match(uri_path, '([^%]|%[0-9A-Fa-f]{2})*')
  AND length(regexp_extract(try(url_decode(uri_path)), '/wiki/(.*)', 1)) > 0
"""
MOBILE_SHARE_SQL = WITH_TR + """
SELECT page_title, count(*)::BIGINT AS views,
       count(*) FILTER (WHERE list_contains(normalized_host.qualifiers, 'm'))::BIGINT AS mobile_views,
       count(*) FILTER (WHERE list_contains(normalized_host.qualifiers, 'm')) / count(*) AS share
FROM pv WHERE page_title IS NOT NULL GROUP BY page_title
"""
LANGUAGE_CROSS_TRAFFIC_SQL = f"""
WITH s AS (SELECT * FROM wiki_site WHERE project_class = 'encyclopedia'),
v AS (
  SELECT normalized_host.project AS to_lang, referer,
    regexp_full_match(referer, {sql_str(VALID_URL_RE)}) AS ok,
    regexp_extract(referer, {sql_str(HOST_RE)}, 1) AS host,
    regexp_extract(referer, {sql_str(PATH_RE)}, 1) AS path
  FROM webrequest
  WHERE webrequest_source = 'text' AND normalized_host.project_class = 'encyclopedia' AND is_pageview
    AND agent_type = 'user' AND normalized_host.project IN (SELECT lang FROM s)
),
h AS (SELECT desktop_host AS host, lang FROM s UNION ALL SELECT mobile_host, lang FROM s)
SELECT h.lang AS from_lang, v.to_lang, count(*)::BIGINT AS requests
FROM v JOIN h ON v.host = h.host
WHERE v.ok AND contains(v.path, '/wiki/')
GROUP BY ALL
"""
SHORT_TITLE_FALLTHROUGH_SQL = WITH_TR + """
SELECT ref_title AS title, prev, count(*)::BIGINT AS requests FROM tr
WHERE ref_valid AND ref_host IN ('en.encyclopedia.example', 'en.m.encyclopedia.example')
  AND contains(regexp_extract(referer, '""" + PATH_RE + """', 1), '/wiki/') AND length(ref_title) <= 1
GROUP BY ALL
"""
REDIRECT_LANDING_TRAFFIC_SQL = WITH_TR + """
, pg AS (SELECT * FROM page WHERE lang = 'en'),
prd AS (
  SELECT f.page_namespace AS from_ns, f.page_title AS from_title, t.page_title AS to_title,
         t.page_namespace AS to_ns
  FROM redirect r JOIN pg f ON r.rd_from = f.page_id
  JOIN pg t ON r.rd_namespace = t.page_namespace AND r.rd_title = t.page_title
  WHERE r.lang = 'en'
)
SELECT p.from_title AS redirect_title, p.to_title AS target_title, p.to_ns AS target_namespace,
       count(*)::BIGINT AS requests
FROM prd p JOIN pv ON pv.page_title = p.from_title
WHERE p.from_ns = 0 GROUP BY ALL
"""
ENCODED_TITLE_LOSS_SQL = WITH_TR + """
, t AS (SELECT page_title FROM page WHERE lang = 'en' AND page_namespace = 0),
a AS (SELECT prev, count(*)::BIGINT AS requests FROM tr WHERE rule = 'article' GROUP BY prev),
d AS (
  SELECT prev, try(url_decode(replace(prev, '+', '%2B'))) AS decoded, requests FROM a
  WHERE prev NOT IN (SELECT page_title FROM t)
)
SELECT prev, decoded, requests FROM d WHERE decoded IN (SELECT page_title FROM t)
"""


def daily_title_pairs(
    spark, base_dir, lang="en", start=None, stop=None, out_dir: str | None = None, buckets_per_day: int = 8
) -> DataFrame:
    """Title pair counts per partition day, stored one partition per language and day.

    A run replaces exactly its language's days of its range, also those that are now empty, so rerunning
    a day replaces only that day and a restart after a stop rewrites the range without
    skipping or repeating a day.  Summing ``n`` over any days
    gives that period's title pair counts.  Returns the stored days of the range.

    The counts are aggregated with map-side combining first; only the (much smaller) result
    is redistributed by day and a hash bucket of the pair, so each writer task fills a few
    day folders instead of every task writing every day.  Without ``out_dir`` the days go to a
    fresh folder below ``spark.checkpoint.dir``.
    """
    site = Site(lang)
    views = filter_pageviews(read_requests(spark, base_dir, start, stop), site)
    tr = extract_transitions(views.withColumn("day", partition_date()), site.hosts, site.article_path, keep=("day",))
    bucket = F.pmod(F.xxhash64("prev", "curr"), F.lit(buckets_per_day))
    counts = count_pairs(tr, ("day",)).repartition("day", bucket)
    path = out_dir or work_dir(spark, "daily_title_pairs", f"lang={lang}", run_id())
    scope = F.col("lang") == lang
    if start is not None:
        scope = scope & (F.col("day") >= F.lit(str(start)).cast("date"))
    if stop is not None:
        scope = scope & (F.col("day") <= F.lit(str(stop)).cast("date"))
    return replace_slices(counts.withColumn("lang", F.lit(lang)), path, ["lang", "day"], scope).select("day", "prev", "curr", "n")


DAILY_TITLE_PAIRS_SQL = WITH_TR + (
    "SELECT make_date(year, month, day) AS day, prev, curr, count(*)::BIGINT AS n FROM tr GROUP BY ALL"
)


REQUEST_PARTITIONS = ("year", "month", "day", "hour")


def stored_hours(spark: SparkSession, target: str, schema: StructType, new_requests: DataFrame) -> DataFrame:
    """The rows of ``target`` in the partition hours that ``new_requests`` has; no other folder is read."""
    stored = spark.read.schema(schema).parquet(target)
    touched = [r[0] for r in new_requests.select(partition_hour_index()).distinct().collect()]  # one per hour of log
    return stored.where(partition_hour_index().isin(touched))


def upsert_requests(new_requests: DataFrame, target: str) -> None:
    """Merges ``new_requests`` into the request table at ``target``, one row per request.

    Copies of a request are identical, partition columns included, so only the partition hours
    present in the new rows are read back, merged with the new rows, deduplicated on
    ``(hostname, sequence)`` and replaced with dynamic partition overwrite.  Rerunning with the same
    input, or merging a partition twice, changes nothing.

    Rows are rebalanced by hour: Spark splits an hour that holds more than one task should write.  For a new
    table that is the only time whole rows are shuffled, but for the few with copies.  Merged rows are shuffled by
    request before, and checkpointed (to ``spark.checkpoint.dir``) before they replace the files they were read from.
    """
    spark = new_requests.sparkSession
    try:
        stored = stored_hours(spark, target, new_requests.schema, new_requests)
        unique = stored.unionByName(new_requests).dropDuplicates(list(REQUEST_KEY)).checkpoint(eager=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        single, rest = part_by_repeats(new_requests)
        unique = single.unionByName(rest.dropDuplicates(list(REQUEST_KEY)))
    replace_partitions(unique.hint("rebalance", *REQUEST_PARTITIONS), target, REQUEST_PARTITIONS)


def request_dedup(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """The request log with each request once, stored partitioned like the source.

    With ``out_dir`` the rows are merged into the table there (an upsert); without it they go
    to a fresh folder below ``spark.checkpoint.dir``.
    """
    requests = read_table(spark, base_dir, REQUEST_TABLE)
    target = out_dir or work_dir(spark, "request_dedup", run_id())
    upsert_requests(requests, target)
    stored = spark.read.parquet(target)
    return stored.select(*requests.columns)


REQUEST_DEDUP_SQL = "SELECT DISTINCT * FROM webrequest"
