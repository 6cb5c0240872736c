"""Counted title pairs to a labelled, thresholded navigation graph.

Every function takes ``keys``: the columns that identify one graph (``("lang",)`` for a single
graph, ``("lang", "month")`` when many graphs are built in one run).  Dimensions are joined on
``lang`` only.

Skew.  The five source pages are the hottest ``prev`` values: together they can carry a third
of all pairs (every article reached from search has an ``other-search`` pair).  Their ids and
titles are constants, so wherever a shuffle join is keyed on ``prev`` these rows get a salted
key that matches nothing and spreads them over many tasks; the only thing they must still
meet - articles that happen to carry a source page's title - is a bounded set that is
broadcast.  Every step stays one linear plan: splitting a stage into filtered branches would
make Catalyst push the filters below the aggregations and recompute the log scan per branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmap.site import ARTICLE_NAMESPACE, EXTERNAL, LINK, OTHER, SOURCE_PAGES, SOURCE_TITLES

DIM_KEYS = ("lang",)


def source_id_of_title(title: Column) -> Column:
    """The source page id for a source title, else null."""
    out = F.lit(None).cast("bigint")
    for page_id, name in reversed(SOURCE_PAGES):
        out = F.when(title == name, F.lit(page_id).cast("bigint")).otherwise(out)
    return out


def source_title_of_id(page_id: Column) -> Column:
    """The source page title for a negative source id, else null."""
    out = F.lit(None).cast("string")
    for pid, name in reversed(SOURCE_PAGES):
        out = F.when(page_id == pid, F.lit(name)).otherwise(out)
    return out


def _ns0(nodes: DataFrame, *cols: str) -> DataFrame:
    return nodes.where(F.col("page_namespace") == ARTICLE_NAMESPACE).select(*DIM_KEYS, *cols)


HOT_KEY_SALT = 1024


def spread_title_key(title: Column, hot: Column, spread_by: Column) -> Column:
    """``title``, except for hot rows: a salted key that matches no title.

    A source title would send a large share of all rows to one task of a shuffle join.
    Those rows never need the join (their ids and titles are constants), so their key is
    replaced by one of ``HOT_KEY_SALT`` values that start with a NUL character, which no
    page title does: the rows spread over many tasks and meet nothing.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(HOT_KEY_SALT)).cast("string")
    return F.when(hot, F.concat(F.lit("\u0000source-"), salt)).otherwise(title)


def _spread_id_key(page_id: Column, spread_by: Column) -> Column:
    """``page_id``, except for source ids: a salted negative key that matches no page."""
    salt = F.pmod(F.xxhash64(spread_by), F.lit(HOT_KEY_SALT))
    return F.when(page_id < 0, F.lit(-1_000_000) - salt).otherwise(page_id)


def map_prev_titles(pairs: DataFrame, nodes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Replaces the ``prev`` title by every namespace-0 node id with exactly that title.

    ``nodes`` are graph nodes (pages plus source pages).  One linear plan, so the pairs are
    computed once:

    1. a broadcast left join attaches, to source-titled rows, the source id and the id of
       any namespace-0 article that carries the same title.  That broadcast side holds the
       five source pages and at most one article per (language, namespace-0 title) for five
       fixed titles, so it stays tiny however large the page table grows;
    2. a shuffle left join maps every other title to its articles; source-titled rows take
       part with a salted key that matches nothing (see :func:`spread_title_key`).
    """
    ns0 = _ns0(nodes, "page_title", "page_id")
    hot_map = ns0.where(F.col("page_title").isin(*SOURCE_TITLES)).select(
        *DIM_KEYS, F.col("page_title").alias("prev"), F.col("page_id").alias("hot_id")
    )
    is_hot = F.col("prev").isin(*SOURCE_TITLES)
    with_hot = pairs.join(F.broadcast(hot_map), [*DIM_KEYS, "prev"], "left").withColumn(
        "_prev_key", spread_title_key(F.col("prev"), is_hot, F.col("curr"))
    )
    articles_ns0 = ns0.where(F.col("page_id") >= 0).select(
        *DIM_KEYS, F.col("page_title").alias("_prev_key"), F.col("page_id").alias("article_id")
    )
    mapped = with_hot.join(articles_ns0, [*DIM_KEYS, "_prev_key"], "left").select(
        *keep, F.coalesce("hot_id", "article_id").alias("prev"), "curr", "n"
    )
    return mapped.where(F.col("prev").isNotNull())


def map_curr_titles(pairs: DataFrame, nodes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Replaces the ``curr`` title by every namespace-0 node id with exactly that title."""
    ns0 = _ns0(nodes, "page_title", "page_id").withColumnRenamed("page_title", "curr")
    return pairs.join(ns0, [*DIM_KEYS, "curr"]).select(
        *keep, "prev", F.col("page_id").alias("curr"), "n"
    )


def titles_to_ids(pairs: DataFrame, nodes: DataFrame, keys: Sequence[str] = DIM_KEYS) -> DataFrame:
    """Both titles of each counted pair to namespace-0 node ids (redirects included).

    A pair drops when either title has no match: unknown or still-encoded titles, titles with
    a namespace prefix and a null ``curr``.  A title with two matches gives a row for each.
    """
    return map_prev_titles(map_curr_titles(pairs, nodes, keys), nodes, keys)


def resolve_redirects(id_pairs: DataFrame, redirects: DataFrame, keys: Sequence[str] = DIM_KEYS) -> DataFrame:
    """Replaces ``curr`` by its redirect target, one hop; rows are not merged.

    ``redirects`` has ``(lang, rd_from, rd_to)``, e.g. :func:`redirect_targets`.
    """
    rd = redirects.select(*DIM_KEYS, F.col("rd_from").alias("curr"), "rd_to")
    return id_pairs.join(rd, [*DIM_KEYS, "curr"], "left").select(
        *keys, "prev", F.coalesce("rd_to", "curr").alias("curr"), "n"
    )


def titles_to_resolved_ids(
    pairs: DataFrame, nodes: DataFrame, targets: DataFrame, keys: Sequence[str] = DIM_KEYS
) -> DataFrame:
    """``titles_to_ids`` followed by ``resolve_redirects`` in one join on the pairs side.

    ``targets`` is :func:`trailmap.operators.dimensions.title_targets`; its ``resolved_id``
    already applies the one-hop redirect, so the pairs are shuffled once for ``curr`` instead
    of twice.  Source pages are never redirects and resolve to themselves.
    """
    sources = nodes.where(F.col("page_id") < 0).select(
        *DIM_KEYS, "page_namespace", "page_title", "page_id", F.col("page_id").alias("resolved_id")
    )
    curr_nodes = (
        targets.unionByName(sources)
        .where(F.col("page_namespace") == ARTICLE_NAMESPACE)
        .select(*DIM_KEYS, F.col("page_title").alias("curr"), "resolved_id")
    )
    resolved = pairs.join(curr_nodes, [*DIM_KEYS, "curr"]).select(
        *keys, "prev", F.col("resolved_id").alias("curr"), "n"
    )
    return map_prev_titles(resolved, nodes, keys)


def merge_frequent(resolved: DataFrame, min_count: int, keys: Sequence[str] = DIM_KEYS) -> DataFrame:
    """Sums ``n`` per pair again and keeps pairs with a sum strictly above ``min_count``."""
    return (
        resolved.groupBy(*keys, "prev", "curr")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > min_count)
    )


def label_link_types(frequent: DataFrame, links: DataFrame | None, keys: Sequence[str] = DIM_KEYS) -> DataFrame:
    """Adds ``type``: 'external' for a source ``prev``, else 'link' when the resolved link
    ``prev -> curr`` exists, else 'other'.  Without ``links`` no pair is a 'link'.

    ``links`` holds distinct ``(lang, from_id, to_id)``.  The frequent pairs come out of
    their merge hash-partitioned by ``(keys, prev, curr)``, so joining on the pair shuffles
    only the link side; source rows are spread by ``curr`` and match no link.
    """
    if links is None:
        kind = F.when(F.col("prev") < 0, F.lit(EXTERNAL)).otherwise(F.lit(OTHER))
        return frequent.select(*keys, "prev", "curr", kind.alias("type"), "n")
    edges = links.select(
        *DIM_KEYS,
        F.col("from_id").alias("prev"),
        F.col("to_id").alias("curr"),
        F.lit(True).alias("linked"),
    )
    return frequent.join(edges, [*DIM_KEYS, "prev", "curr"], "left").select(
        *keys,
        "prev",
        "curr",
        F.when(F.col("prev") < 0, F.lit(EXTERNAL))
        .when(F.col("linked"), F.lit(LINK))
        .otherwise(F.lit(OTHER))
        .alias("type"),
        "n",
    )


def drop_self_loops(labelled: DataFrame) -> DataFrame:
    """Removes pairs whose two (resolved) ids are equal."""
    return labelled.where(F.col("prev") != F.col("curr"))


def ids_to_titles(labelled: DataFrame, page: DataFrame, keys: Sequence[str] = DIM_KEYS) -> DataFrame:
    """Drops self-loops and replaces both ids by titles.

    Both ends must be namespace-0 pages that are not redirects (source pages qualify), so a
    redirect as ``prev``, a double or dangling redirect as ``curr`` and any other namespace
    drop.  Source ids - the hot ``prev`` values - take their titles from a constant map and
    join with a salted key that matches no page (see :func:`_spread_id_key`).
    """
    valid = page.where(
        (F.col("page_namespace") == ARTICLE_NAMESPACE) & ~F.col("page_is_redirect")
    ).select(*DIM_KEYS, "page_id", "page_title")
    langs_with_pages = page.groupBy(*DIM_KEYS).agg(F.count(F.lit(1)).alias("pages"))
    source_rows = langs_with_pages.select(
        *DIM_KEYS,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(pid).cast("bigint").alias("page_id"), F.lit(t).alias("page_title"))
                    for pid, t in SOURCE_PAGES
                ]
            )
        ),
    )
    curr_titles = valid.unionByName(source_rows).select(
        *DIM_KEYS, F.col("page_id").alias("curr"), F.col("page_title").alias("curr_title")
    )
    prev_titles = valid.select(
        *DIM_KEYS, F.col("page_id").alias("_prev_key"), F.col("page_title").alias("article_title")
    )
    return (
        drop_self_loops(labelled)
        .join(curr_titles, [*DIM_KEYS, "curr"])
        .withColumn("_prev_key", _spread_id_key(F.col("prev"), F.col("curr")))
        .join(prev_titles, [*DIM_KEYS, "_prev_key"], "left")
        .select(
            *keys,
            F.coalesce(source_title_of_id(F.col("prev")), F.col("article_title")).alias("prev"),
            F.col("curr_title").alias("curr"),
            "type",
            "n",
        )
        .where(F.col("prev").isNotNull())
    )
