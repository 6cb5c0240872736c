"""Page, redirect and link dimensions: nodes, prepared edge tables and resolved links.

All frames carry ``lang``: page ids and titles are unique only within one language, so
``lang`` is part of every join key.  Restricting a job to one language is a filter on ``lang``
that Catalyst pushes into the scans.

At full scale these tables are large (tens of millions of pages, billions of links), so no
join here is broadcast; Spark chooses sort-merge joins and adaptive execution may switch a
side that turns out small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.site import ARTICLE_NAMESPACE, SOURCE_PAGES

PAGE_COLUMNS = ("page_id", "page_namespace", "page_is_redirect", "page_title")


def _prefixed(page: DataFrame, prefix: str) -> DataFrame:
    return page.select("lang", *[F.col(c).alias(prefix + c) for c in PAGE_COLUMNS])


def source_page_rows(page: DataFrame) -> DataFrame:
    """The five source pages, once for every language that has at least one page."""
    rows = F.array(
        *[
            F.struct(
                F.lit(page_id).cast("bigint").alias("page_id"),
                F.lit(ARTICLE_NAMESPACE).cast("int").alias("page_namespace"),
                F.lit(False).alias("page_is_redirect"),
                F.lit(title).alias("page_title"),
            )
            for page_id, title in SOURCE_PAGES
        ]
    )
    langs = page.groupBy("lang").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") > 0)
    return langs.select("lang", F.inline(rows))


def graph_nodes(page: DataFrame) -> DataFrame:
    """Every page (all namespaces, redirects included) plus the five source pages per language.

    Source titles share the title space with articles: an article titled like a source page
    keeps its own row next to the source page.
    """
    return page.select("lang", *PAGE_COLUMNS).unionByName(source_page_rows(page))


def prepare_redirects(redirect: DataFrame, page: DataFrame) -> DataFrame:
    """Redirects with id, namespace, redirect flag and title attached to both ends.

    The source is matched by id, the target by exact ``(namespace, title)``; redirects from a
    deleted page or to a missing page drop.  A target title held by two pages gives two rows.
    """
    src = _prefixed(page, "rd_from_")
    tgt = _prefixed(page, "rd_to_")
    rd = redirect.select(
        "lang",
        F.col("rd_from").alias("rd_from_page_id"),
        F.col("rd_namespace").alias("rd_to_page_namespace"),
        F.col("rd_title").alias("rd_to_page_title"),
    )
    return (
        rd.join(src, ["lang", "rd_from_page_id"])
        .join(tgt, ["lang", "rd_to_page_namespace", "rd_to_page_title"])
        .select(
            "lang",
            *["rd_from_" + c for c in PAGE_COLUMNS],
            *["rd_to_" + c for c in PAGE_COLUMNS],
        )
    )


def prepare_pagelinks(pagelinks: DataFrame, page: DataFrame) -> DataFrame:
    """Links with id, namespace, redirect flag and title attached to both ends.

    The source is matched by id, the target by exact ``(namespace, title)``; links to missing
    pages drop.  Links from and to every namespace are kept.
    """
    src = _prefixed(page, "pl_from_")
    tgt = _prefixed(page, "pl_to_")
    pl = pagelinks.select(
        "lang",
        F.col("pl_from").alias("pl_from_page_id"),
        F.col("pl_namespace").alias("pl_to_page_namespace"),
        F.col("pl_title").alias("pl_to_page_title"),
    )
    return (
        pl.join(src, ["lang", "pl_from_page_id"])
        .join(tgt, ["lang", "pl_to_page_namespace", "pl_to_page_title"])
        .select(
            "lang",
            *["pl_from_" + c for c in PAGE_COLUMNS],
            *["pl_to_" + c for c in PAGE_COLUMNS],
        )
    )


def split_edges(edges: DataFrame, page: DataFrame, prefix: str) -> DataFrame:
    """Redirects (``prefix`` 'rd') or links ('pl') with both ends attached as far as they exist, and why not.

    The columns are those of :func:`prepare_redirects` or :func:`prepare_pagelinks`, and ``reason``: null where both ends are pages, and then
    the row is one of theirs; ``no_source`` where the source id is no page; else ``no_target`` where the target title is none.
    One pass gives the prepared rows and those to set aside.
    """
    source, target = f"{prefix}_from_", f"{prefix}_to_"
    named = edges.select(
        "lang",
        F.col(f"{prefix}_from").alias(source + "page_id"),
        F.col(f"{prefix}_namespace").alias(target + "page_namespace"),
        F.col(f"{prefix}_title").alias(target + "page_title"),
    )
    sources = _prefixed(page, source).withColumn("_source", F.lit(True))
    joined = named.join(sources, ["lang", source + "page_id"], "left").join(
        _prefixed(page, target).where(F.col(target + "page_id").isNotNull()),
        ["lang", target + "page_namespace", target + "page_title"],
        "left",
    )
    reason = F.when(F.col("_source").isNull(), "no_source").when(F.col(target + "page_id").isNull(), "no_target")
    return joined.select(
        "lang", *[source + c for c in PAGE_COLUMNS], *[target + c for c in PAGE_COLUMNS], reason.alias("reason")
    )


def redirect_targets(redirect: DataFrame, page: DataFrame) -> DataFrame:
    """``(lang, rd_from, rd_to)``: each redirect whose target page exists, by target id.

    Joined on a page id that comes from ``page``, this is the same as joining the prepared
    redirects: the prepared table's extra join only checks that ``rd_from`` is a page, which
    such a key already is.  It saves one shuffle of the redirect table.
    """
    tgt = page.select(
        "lang",
        F.col("page_namespace").alias("rd_namespace"),
        F.col("page_title").alias("rd_title"),
        F.col("page_id").alias("rd_to"),
    )
    return redirect.select("lang", "rd_from", "rd_namespace", "rd_title").join(
        tgt, ["lang", "rd_namespace", "rd_title"]
    ).select("lang", "rd_from", "rd_to")


def resolved_links(pagelinks: DataFrame, page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Distinct ``(lang, from_id, to_id)`` links, a redirect target replaced by its target.

    Built from the prepared links (both ends must be pages); resolution is one hop, and a
    target that is no redirect keeps its id.  Self links and all namespaces are kept.
    """
    links = prepare_pagelinks(pagelinks, page).select(
        "lang", F.col("pl_from_page_id").alias("from_id"), F.col("pl_to_page_id").alias("to_id")
    )
    rd = prepare_redirects(redirect, page).select(
        "lang", F.col("rd_from_page_id").alias("to_id"), F.col("rd_to_page_id").alias("rd_to")
    )
    return (
        links.join(rd, ["lang", "to_id"], "left")
        .select("lang", "from_id", F.coalesce("rd_to", "to_id").alias("to_id"))
        .distinct()
    )


def title_targets(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """``(lang, page_namespace, page_title, page_id, resolved_id)`` for every page.

    ``resolved_id`` is the page's redirect target (one hop) or the page itself.
    """
    rd = redirect_targets(redirect, page).withColumnRenamed("rd_from", "page_id")
    return (
        page.select("lang", *PAGE_COLUMNS)
        .join(rd, ["lang", "page_id"], "left")
        .select(
            "lang",
            "page_namespace",
            "page_title",
            "page_id",
            F.coalesce("rd_to", "page_id").alias("resolved_id"),
        )
    )


def link_edges(pagelinks: DataFrame, page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Resolved links for labelling pairs whose ``prev`` is a page id.

    Equals :func:`resolved_links` on every ``from_id`` that is a page (the only ids a labelled
    pair can hold), but skips the join that checks the source page exists: one shuffle of
    the link table fewer, on the largest dimension.  Targets are matched by exact
    ``(namespace, title)`` and resolved one hop through redirects.
    """
    targets = title_targets(page, redirect).select(
        "lang",
        F.col("page_namespace").alias("pl_namespace"),
        F.col("page_title").alias("pl_title"),
        F.col("resolved_id").alias("to_id"),
    )
    return (
        pagelinks.select("lang", F.col("pl_from").alias("from_id"), "pl_namespace", "pl_title")
        .join(targets, ["lang", "pl_namespace", "pl_title"])
        .select("lang", "from_id", "to_id")
        .distinct()
    )


def articles(page: DataFrame, keys: Sequence[str] = ("lang",)) -> DataFrame:
    """Namespace-0 pages that are not redirects: ``(*keys, page_id, page_title)``."""
    return page.where(
        (F.col("page_namespace") == ARTICLE_NAMESPACE) & ~F.col("page_is_redirect")
    ).select(*keys, "page_id", "page_title")
