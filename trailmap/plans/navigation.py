"""The navigation graph build: request log + dimensions -> (prev, curr, type, n).

``build_graph`` composes the operators into one lazy plan:

    requests -> qualifying page views -> (prev, curr) -> count per title pair
             -> titles to ids, curr resolved through redirects (one join on the pairs side)
             -> merge and keep n > min_count -> label against resolved links
             -> drop self-loops, ids back to titles

The log is scanned once, counted before any join, and from then on pairs carry integer ids.
``graph_stages`` exposes every intermediate stage (with the unfused id and redirect steps)
for audits; the two agree row for row.

``build_graphs`` builds one graph per (language, period) from a single scan: the slice keys
ride along in every group key and ``lang`` in every join key, and the threshold applies per
slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.operators.dimensions import (
    graph_nodes,
    link_edges,
    redirect_targets,
    resolved_links,
    title_targets,
)
from trailmap.operators.pageviews import count_pairs, extract_transitions, filter_pageviews, pageview_condition
from trailmap.operators.pairs import (
    ids_to_titles,
    label_link_types,
    merge_frequent,
    resolve_redirects,
    titles_to_ids,
    titles_to_resolved_ids,
)
from trailmap.site import DEFAULT_MIN_COUNT, Site
from trailmap.sources.tables import DateLike, scan_requests

KEYS = ("lang",)


def _with_lang(df: DataFrame, lang: str) -> DataFrame:
    return df.select(F.lit(lang).alias("lang"), *df.columns)


def _one_lang(df: DataFrame, lang: str) -> DataFrame:
    return df.where(F.col("lang") == lang)


@dataclass(frozen=True)
class GraphInputs:
    """The four inputs of a build: request log and the page, redirect, pagelinks dimensions."""

    requests: DataFrame
    page: DataFrame
    redirect: DataFrame
    pagelinks: DataFrame

    def for_lang(self, lang: str) -> GraphInputs:
        return GraphInputs(
            self.requests,
            _one_lang(self.page, lang),
            _one_lang(self.redirect, lang),
            _one_lang(self.pagelinks, lang),
        )


def site_transitions(views: DataFrame, site: Site, keep: Sequence[str] = ("hostname", "sequence")) -> DataFrame:
    """The ``(prev, curr)`` of every page view, by the site's own rules for referring titles."""
    return extract_transitions(
        views,
        site.hosts,
        site.article_path,
        keep,
        min_title_length=site.min_title_length,
        decode_titles=site.decode_titles,
    )


def site_pairs(requests: DataFrame, site: Site, start: DateLike = None, stop: DateLike = None) -> DataFrame:
    """``(lang, prev, curr, n)``: title pair counts of one site over a partition date range."""
    views = filter_pageviews(scan_requests(requests, start, stop), site)
    transitions = site_transitions(views, site, keep=())
    return _with_lang(count_pairs(transitions), site.lang).select("lang", "prev", "curr", "n")


def build_graph(
    inputs: GraphInputs,
    site: Site,
    start: DateLike = None,
    stop: DateLike = None,
    min_count: int = DEFAULT_MIN_COUNT,
    label_links: bool = True,
    links: DataFrame | None = None,
    watch: Callable[[str, DataFrame], DataFrame] = lambda stage, df: df,
) -> DataFrame:
    """The navigation graph of ``site`` over ``[start, stop]``: ``(prev, curr, type, n)``.

    Every ``n > min_count``; ``type`` is 'external' exactly when ``prev`` is a source page,
    else 'link' or 'other'.  Reports that need no such difference leave out ``label_links``: then both
    are 'other', and the link table, the largest dimension, is not read.  ``links`` takes its place by prepared
    ones, such as :func:`trailmap.plans.dimension_jobs.store_links` keeps.  ``watch`` sees every stage by its name and may observe it.
    Titles are exact.
    """
    dims = inputs.for_lang(site.lang)
    pairs = watch("pairs", site_pairs(inputs.requests, site, start, stop))
    nodes = graph_nodes(dims.page)
    resolved = watch("resolved", titles_to_resolved_ids(pairs, nodes, title_targets(dims.page, dims.redirect), KEYS))
    frequent = watch("frequent", merge_frequent(resolved, min_count, KEYS))
    if links is None and label_links:
        links = link_edges(dims.pagelinks, dims.page, dims.redirect)
    labelled = label_link_types(frequent, links, KEYS)
    return watch("graph", ids_to_titles(labelled, dims.page, KEYS).select("prev", "curr", "type", "n"))


STAGE_NAMES = ("transitions", "pairs", "id_pairs", "resolved", "frequent", "labelled", "graph")


def graph_stages(
    inputs: GraphInputs,
    site: Site,
    start: DateLike = None,
    stop: DateLike = None,
    min_count: int = DEFAULT_MIN_COUNT,
    store: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> dict[str, DataFrame]:
    """Every stage of the build, by name, for audits and stage-by-stage checks.

    ``transitions``: ``(hostname, sequence, prev, curr)``; ``pairs``: title pairs with ``n``;
    ``id_pairs``, ``resolved``, ``frequent``: id pairs with ``n``; ``labelled``: plus ``type``;
    ``graph``: titles.  ``store`` may write the pairs, so that later stages do not count them anew.  All but ``transitions`` and ``graph`` carry no ``lang`` column.
    """
    dims = inputs.for_lang(site.lang)
    views = filter_pageviews(scan_requests(inputs.requests, start, stop), site)
    transitions = site_transitions(views, site)
    pairs = store(_with_lang(count_pairs(transitions.drop("hostname", "sequence")), site.lang))
    nodes = graph_nodes(dims.page)
    id_pairs = titles_to_ids(pairs, nodes, KEYS)
    resolved = resolve_redirects(id_pairs, redirect_targets(dims.redirect, dims.page), KEYS)
    frequent = merge_frequent(resolved, min_count, KEYS)
    labelled = label_link_types(frequent, resolved_links(dims.pagelinks, dims.page, dims.redirect), KEYS)
    graph = ids_to_titles(labelled, dims.page, KEYS)
    stages = {
        "transitions": transitions,
        "pairs": pairs,
        "id_pairs": id_pairs,
        "resolved": resolved,
        "frequent": frequent,
        "labelled": labelled,
        "graph": graph,
    }
    return {k: (v.drop("lang") if "lang" in v.columns else v) for k, v in stages.items()}


def month_label() -> F.Column:
    """'YYYY-MM' of a request's partition date."""
    return F.format_string("%04d-%02d", F.col("year"), F.col("month"))


def counted_pairs(
    requests: DataFrame,
    sites: DataFrame,
    periods: Mapping[str, F.Column],
    project_class: str = "encyclopedia",
    article_path: str = "/wiki/",
) -> DataFrame:
    """``(lang, *periods, prev, curr, n)``: title pair counts of every site and period, from one scan; ``periods``
    names columns over the request's.

    ``sites`` is the site table (``lang``, ``project_class``, ``desktop_host``,
    ``mobile_host``): one row per wiki, a small configuration table that does not grow with
    traffic, so it is broadcast to attach each page view's own hosts.
    """
    keys = ("lang", *periods)
    site_hosts = sites.where(F.col("project_class") == project_class).select(
        F.col("lang").alias("site_lang"), "desktop_host", "mobile_host"
    )
    views = (
        requests.where(pageview_condition(project_class, None))
        .select(
            F.col("normalized_host.project").alias("lang"),
            *[period.alias(name) for name, period in periods.items()],
            "referer",
            "referer_class",
            F.try_element_at("pageview_info", F.lit("page_title")).alias("page_title"),
        )
        .join(F.broadcast(site_hosts), F.col("lang") == F.col("site_lang"))
    )
    transitions = extract_transitions(
        views, [F.col("desktop_host"), F.col("mobile_host")], article_path, keep=keys
    )
    return count_pairs(transitions, keys)


def monthly_pairs(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """``(lang, month, prev, curr, n)``: title pair counts of every encyclopedia and calendar month."""
    return counted_pairs(requests, sites, {"month": month_label()})


def graphs_of_pairs(pairs: DataFrame, inputs: GraphInputs, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """One graph per (language, calendar month) of counted title pairs: ``(lang, month, prev, curr, type, n)``."""
    keys = ("lang", "month")
    nodes = graph_nodes(inputs.page)
    resolved = titles_to_resolved_ids(pairs, nodes, title_targets(inputs.page, inputs.redirect), keys)
    frequent = merge_frequent(resolved, min_count, keys)
    labelled = label_link_types(frequent, link_edges(inputs.pagelinks, inputs.page, inputs.redirect), keys)
    return ids_to_titles(labelled, inputs.page, keys).select(*keys, "prev", "curr", "type", "n")


def build_graphs(inputs: GraphInputs, sites: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """One graph per (language, calendar month), from a single scan of the request log; each slice
    equals :func:`build_graph` for that language and month."""
    return graphs_of_pairs(monthly_pairs(inputs.requests, sites), inputs, min_count)
