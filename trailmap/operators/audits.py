"""Data-quality audits of the dimensions and of the build's stages.

Audits that should find nothing on clean data return the offending rows (or a count), so a
check is ``audit(...).isEmpty()`` or a zero count.  None of them deduplicates its input:
finding a repeated key is the point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.operators.dimensions import prepare_redirects
from trailmap.operators.pairs import spread_title_key
from trailmap.site import ARTICLE_NAMESPACE, LINK, SOURCE_TITLES
from trailmap.sources.tsv import BREAKS_LINE


def key_uniqueness(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Rows against distinct keys, per language present in ``page``, for three tables.

    ``page`` keyed by ``page_id``, ``redirect`` by ``rd_from`` and the prepared redirects by
    ``rd_from_page_id``.  A language without rows in a table reports 0 and 0.
    """
    langs = page.select("lang").distinct()
    prepared = prepare_redirects(redirect, page)
    parts = [
        ("page", page, "page_id"),
        ("redirect", redirect, "rd_from"),
        ("prepared_redirects", prepared, "rd_from_page_id"),
    ]
    out = None
    for name, df, key in parts:
        counts = df.groupBy("lang").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")
        )
        part = langs.join(counts, "lang", "left").select(
            F.lit(name).alias("table_name"),
            "lang",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def dangling_redirects(redirect: DataFrame, page: DataFrame) -> DataFrame:
    """Redirect rows whose source page is gone (``no_source``) or, failing that, whose target
    ``(namespace, title)`` names no page (``no_target``)."""
    ids = page.select("lang", F.col("page_id").alias("rd_from"))
    titles = page.select(
        "lang", F.col("page_namespace").alias("rd_namespace"), F.col("page_title").alias("rd_title")
    )
    rd = redirect.select("lang", "rd_from", "rd_namespace", "rd_title")
    no_source = rd.join(ids, ["lang", "rd_from"], "left_anti").withColumn("reason", F.lit("no_source"))
    no_target = (
        rd.join(ids, ["lang", "rd_from"], "left_semi")
        .join(titles, ["lang", "rd_namespace", "rd_title"], "left_anti")
        .withColumn("reason", F.lit("no_target"))
    )
    return no_source.unionByName(no_target)


def double_redirects(prepared: DataFrame) -> DataFrame:
    """Prepared redirects whose target is itself a redirect."""
    return prepared.where(F.col("rd_to_page_is_redirect")).select(
        "lang", "rd_from_page_id", "rd_from_page_title", "rd_to_page_id", "rd_to_page_title"
    )


def wanted_pages(pagelinks: DataFrame, page: DataFrame) -> DataFrame:
    """Link targets that are no page, with the number of links and of linking pages."""
    titles = page.select(
        "lang", F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title")
    )
    return (
        pagelinks.join(titles, ["lang", "pl_namespace", "pl_title"], "left_anti")
        .groupBy("lang", "pl_namespace", "pl_title")
        .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("pl_from").alias("sources"))
    )


def orphan_articles(page: DataFrame, links: DataFrame) -> DataFrame:
    """Articles (namespace 0, not redirects) that no other page links to after resolution.

    ``links`` are resolved links ``(lang, from_id, to_id)``.
    """
    arts = page.where(
        (F.col("page_namespace") == ARTICLE_NAMESPACE) & ~F.col("page_is_redirect")
    ).select("lang", "page_id", "page_title")
    linked = links.where(F.col("from_id") != F.col("to_id")).select(
        "lang", F.col("to_id").alias("page_id")
    )
    return arts.join(linked, ["lang", "page_id"], "left_anti")


def title_case_collisions(page: DataFrame) -> DataFrame:
    """Pages whose lower-cased title equals another page's in the same language and namespace
    while the exact titles differ."""
    folded = page.select("lang", "page_namespace", F.lower("page_title").alias("folded"), "page_id", "page_title")
    clashes = (
        folded.groupBy("lang", "page_namespace", "folded")
        .agg(F.count_distinct("page_title").alias("titles"))
        .where(F.col("titles") > 1)
        .drop("titles")
    )
    return folded.join(clashes, ["lang", "page_namespace", "folded"], "left_semi")


def unresolved_redirects(resolved: DataFrame, prepared: DataFrame) -> DataFrame:
    """Resolved id pairs whose ``curr`` is still the source of a redirect (a double redirect)."""
    sources = prepared.select(F.col("rd_from_page_id").alias("curr"))
    return resolved.join(sources, "curr", "left_semi").select("prev", "curr", "n")


def redirect_gain(id_pairs: DataFrame, frequent: DataFrame) -> DataFrame:
    """Per frequent pair: count before (as an id pair) and after folding redirects in."""
    before = id_pairs.groupBy("prev", "curr").agg(F.sum("n").alias("before"))
    return (
        frequent.join(before, ["prev", "curr"], "left")
        .select(
            "prev",
            "curr",
            F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
            F.col("n").cast("bigint").alias("after"),
        )
        .withColumn("gain", F.col("after") - F.col("before"))
    )


def pairs_via_redirect_links(id_pairs: DataFrame, prepared_links: DataFrame) -> DataFrame:
    """Id pairs that follow a link from a non-redirect page to a redirect page."""
    links = prepared_links.where(
        ~F.col("pl_from_page_is_redirect") & F.col("pl_to_page_is_redirect")
    ).select(F.col("pl_from_page_id").alias("prev"), F.col("pl_to_page_id").alias("curr"))
    return id_pairs.join(links, ["prev", "curr"], "left_semi").select("prev", "curr", "n")


def redirect_only_links(labelled: DataFrame, prepared_links: DataFrame) -> DataFrame:
    """Pairs labelled 'link' that have no direct link: the label comes through a redirect."""
    direct = prepared_links.select(
        F.col("pl_from_page_id").alias("prev"), F.col("pl_to_page_id").alias("curr")
    )
    return (
        labelled.where(F.col("type") == LINK)
        .join(direct, ["prev", "curr"], "left_anti")
        .select("prev", "curr", "n")
    )


def redirect_title_leaks(graph: DataFrame, page: DataFrame) -> DataFrame:
    """Two rows, ``prev`` and ``curr``: graph rows whose title at that end is a namespace-0
    redirect title.  A semi join counts each row once however many redirects match."""
    titles = page.where(
        (F.col("page_namespace") == ARTICLE_NAMESPACE) & F.col("page_is_redirect")
    ).select(F.col("page_title").alias("title"))

    def leaks(end: str) -> DataFrame:
        hits = graph.join(titles, graph[end] == titles["title"], "left_semi")
        return hits.agg(F.count(F.lit(1)).alias("leaks")).select(F.lit(end).alias("end"), "leaks")

    return leaks("prev").unionByName(leaks("curr"))


def lookup_redirect(prepared: DataFrame, title: str, namespace: int = ARTICLE_NAMESPACE) -> DataFrame:
    """Where a title redirects to: prepared redirects from ``(namespace, title)``."""
    return prepared.where(
        (F.col("rd_from_page_namespace") == namespace) & (F.col("rd_from_page_title") == title)
    ).select("rd_from_page_id", "rd_to_page_id", "rd_to_page_namespace", "rd_to_page_title")


#: Namespace prefixes that no title of a graph may carry.
LEAKING_PREFIXES = ("Talk:", "User:")


def slice_checks(graphs: DataFrame, page: DataFrame) -> DataFrame:
    """Per ``(lang, month)`` of ``graphs``: its pairs and requests, and the rows that break one of three rules.

    ``redirect_leaks``: an end is titled like a redirect; ``namespace_leaks``: the target carries a
    namespace prefix; ``broken_titles``: an end holds a character that breaks a line of text.  A row counts once
    per rule.  Source pages stand at a third of all rows, so those rows take part in the join with salted keys and meet
    the few redirects titled like a source page in a broadcast of at most five titles per language.
    """
    redirects = (
        page.where((F.col("page_namespace") == ARTICLE_NAMESPACE) & F.col("page_is_redirect"))
        .select("lang", F.col("page_title").alias("title"))
        .distinct()
    )
    from_source = F.col("prev").isin(*SOURCE_TITLES)
    like_source = redirects.where(F.col("title").isin(*SOURCE_TITLES))
    ends = (
        graphs.withColumn("_prev", spread_title_key(F.col("prev"), from_source, F.col("curr")))
        .join(redirects.select("lang", F.col("title").alias("_prev"), F.lit(1).alias("_article")), ["lang", "_prev"], "left")
        .join(redirects.select("lang", F.col("title").alias("curr"), F.lit(1).alias("_target")), ["lang", "curr"], "left")
        .join(
            F.broadcast(like_source.select("lang", F.col("title").alias("prev"), F.lit(1).alias("_source"))),
            ["lang", "prev"],
            "left",
        )
    )
    prefixed = F.lit(False)
    for prefix in LEAKING_PREFIXES:
        prefixed = prefixed | F.col("curr").contains(prefix)
    breaks = F.col("prev").rlike(BREAKS_LINE) | F.col("curr").rlike(BREAKS_LINE)
    return ends.groupBy("lang", "month").agg(
        F.count("*").alias("n_pairs"),
        F.sum("n").alias("n_requests"),
        F.count(F.coalesce("_article", "_target", "_source")).alias("redirect_leaks"),
        F.count_if(prefixed).alias("namespace_leaks"),
        F.count_if(breaks).alias("broken_titles"),
    )
