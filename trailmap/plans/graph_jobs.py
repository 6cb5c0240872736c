"""Jobs that build the navigation graph, its stages and the reports over it.

Each job reads the tables it needs from ``base_dir`` and returns a lazy DataFrame; the ones
that must store a result write it first and return what was stored.  Defaults: language
``en``, all partition dates, ``min_count`` 10.

``TITLE_PAIR_COUNTS_SQL`` states, in DuckDB SQL over the same tables, what the pair counts are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailmap.operators import audits, reports
from trailmap.operators.dimensions import prepare_pagelinks, prepare_redirects, resolved_links
from trailmap.plans.navigation import (
    STAGE_NAMES,
    GraphInputs,
    build_graph,
    build_graphs,
    graph_stages,
    graphs_of_pairs,
    monthly_pairs,
    site_pairs,
)
from trailmap.plans.sql_common import transitions_ctes
from trailmap.site import DEFAULT_MIN_COUNT, OTHER, Site
from trailmap.sources.storage import (
    Materializer,
    is_published,
    publish_version,
    read_published,
    read_slices,
    replace_slices,
    run_id,
    side_by_side,
    work_dir,
)
from trailmap.sources.tables import (
    PAGE_TABLE,
    PAGELINKS_TABLE,
    REDIRECT_TABLE,
    REQUEST_TABLE,
    SITE_TABLE,
    DateLike,
    as_date,
    read_table,
)
from trailmap.sources.tsv import GRAPH_SCHEMA

GRAPH_SLICES = "lang string, month string, prev string, curr string, type string, n bigint"


def load_inputs(spark: SparkSession, base_dir: str) -> GraphInputs:
    return GraphInputs(
        read_table(spark, base_dir, REQUEST_TABLE),
        read_table(spark, base_dir, PAGE_TABLE),
        read_table(spark, base_dir, REDIRECT_TABLE),
        read_table(spark, base_dir, PAGELINKS_TABLE),
    )


def built_graph(
    spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT, label_links=True
) -> DataFrame:
    """The navigation graph of one language, built lazily from the tables in ``base_dir``."""
    return build_graph(load_inputs(spark, base_dir), Site(lang), start, stop, min_count, label_links)


def _stages(spark, base_dir, lang, start, stop, min_count) -> dict[str, DataFrame]:
    return graph_stages(load_inputs(spark, base_dir), Site(lang), start, stop, min_count)


# --- the graph -------------------------------------------------------------------------------


def navigation_graph(
    spark: SparkSession,
    base_dir: str,
    lang: str = "en",
    start: DateLike = None,
    stop: DateLike = None,
    min_count: int = DEFAULT_MIN_COUNT,
    out_dir: str | None = None,
    links: DataFrame | None = None,
    totals: dict[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Builds and stores one language's navigation graph; returns the stored graph.

    ``links`` are prepared ones (:func:`trailmap.plans.dimension_jobs.store_links`).  ``totals`` is filled with the rows
    and requests of each stage of this very build: title pairs, resolved id pairs, frequent pairs, and the graph.

    The table is partitioned by ``lang`` and ``period`` (the date range).  The graph for this
    language and range is replaced as a whole at job commit, also by an empty one, whatever its
    ``min_count``; other graphs stay, and a rerun after a stop stores the same rows.
    Without ``out_dir`` the graph goes to a fresh folder below ``spark.checkpoint.dir``.
    """
    path = out_dir or work_dir(spark, "navigation_graph", run_id())
    period = f"{as_date(start) or 'all'}_{as_date(stop) or 'all'}"
    observed: dict[str, Observation] = {}

    def watch(stage: str, df: DataFrame) -> DataFrame:
        if totals is None:
            return df
        observed[stage] = Observation(stage)
        requests = F.coalesce(F.sum("n"), F.lit(0)).alias("requests")
        return df.observe(observed[stage], F.count(F.lit(1)).alias("rows"), requests)

    graph = build_graph(load_inputs(spark, base_dir), Site(lang), start, stop, min_count, links=links, watch=watch)
    keyed = graph.withColumn("lang", F.lit(lang)).withColumn("period", F.lit(period))
    scope = (F.col("lang") == lang) & (F.col("period") == period)
    stored = replace_slices(keyed, path, ["lang", "period"], scope).select("prev", "curr", "type", "n")
    if totals is not None:
        totals.update({stage: (o.get["rows"], o.get["requests"]) for stage, o in observed.items()})
    return stored


def navigation_graphs_by_month(
    spark: SparkSession,
    base_dir: str,
    min_count: int = DEFAULT_MIN_COUNT,
    out_dir: str | None = None,
    slices: Sequence[tuple[str, str]] | None = None,
    run: str | None = None,
) -> DataFrame:
    """One graph per encyclopedia language and calendar month, from one scan of the log.

    Slices are written partitioned by ``lang`` and ``month``.  A run replaces all of them, also
    those that are now empty; ``slices`` restricts a run to some
    ``(lang, 'YYYY-MM')`` slices, e.g. to redo only those.  Returns the stored slices.

    The pairs of all slices are counted and stored first; then the languages are built from them side by
    side, and the months of each are committed together.  ``run`` names a run (say, by the scheduler's
    id of it): started again under its name after a stop, it neither counts
    the log nor builds a committed slice again.  Without ``out_dir`` the slices go to a fresh folder below ``spark.checkpoint.dir``.
    """
    inputs = load_inputs(spark, base_dir)
    sites = read_table(spark, base_dir, SITE_TABLE)
    if slices:
        wanted = F.lit(False)
        for lang, month in slices:
            y, m = (int(x) for x in month.split("-"))
            wanted = wanted | (
                (F.col("normalized_host.project") == lang) & (F.col("year") == y) & (F.col("month") == m)
            )
        inputs = GraphInputs(inputs.requests.where(wanted), inputs.page, inputs.redirect, inputs.pagelinks)
    path = out_dir or work_dir(spark, "navigation_graphs_by_month", run_id())
    progress = f"{path}/_runs/{run or run_id()}"
    if not is_published(spark, f"{progress}/pairs"):
        publish_version(monthly_pairs(inputs.requests, sites), f"{progress}/pairs", ["lang"])
    pairs = read_published(spark, f"{progress}/pairs", "lang string, month string, prev string, curr string, n bigint")
    scope = F.lit(not slices)
    for lang, month in slices or ():
        scope = scope | ((F.col("lang") == lang) & (F.col("month") == month))
    langs = {r.lang for r in sites.where(F.col("project_class") == "encyclopedia").select("lang").distinct().collect()}

    def build(lang: str) -> None:
        if not is_published(spark, f"{progress}/finished/{lang}"):
            graphs = graphs_of_pairs(pairs.where(F.col("lang") == lang), inputs.for_lang(lang), min_count)
            replace_slices(graphs, path, ["lang", "month"], scope & (F.col("lang") == lang))
            publish_version(spark.createDataFrame([(lang,)], "lang string"), f"{progress}/finished/{lang}")

    side_by_side(spark, build, sorted(langs & {lang for lang, _ in slices} if slices else langs))
    return read_slices(spark, path, GRAPH_SLICES, ["lang", "month"], scope).select(
        "lang", "month", "prev", "curr", "type", "n"
    )


# --- stages ----------------------------------------------------------------------------------


def title_pair_counts(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Requests per (prev, curr) title pair, before any matching to pages."""
    return site_pairs(read_table(spark, base_dir, REQUEST_TABLE), Site(lang), start, stop).drop("lang")


def id_pairs(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Title pairs mapped to namespace-0 node ids; unmatched pairs drop."""
    return _stages(spark, base_dir, lang, start, stop, DEFAULT_MIN_COUNT)["id_pairs"]


def redirect_resolved_pairs(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Id pairs with ``curr`` replaced by its redirect target (one hop), not merged."""
    return _stages(spark, base_dir, lang, start, stop, DEFAULT_MIN_COUNT)["resolved"]


def frequent_pairs(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Resolved pairs merged and kept when their sum exceeds ``min_count``."""
    return _stages(spark, base_dir, lang, start, stop, min_count)["frequent"]


def labelled_pairs(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Frequent pairs labelled 'external', 'link' or 'other'."""
    return _stages(spark, base_dir, lang, start, stop, min_count)["labelled"]


def stage_request_totals(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Rows and requests at each stage of the build, showing where traffic is lost.

    The pairs are counted once and stored; all stages are taken from them."""
    keep = Materializer(spark, "stage-totals")
    inputs = load_inputs(spark, base_dir)
    stages = graph_stages(inputs, Site(lang), start, stop, min_count, store=lambda pairs: keep(pairs)[0])
    out = None
    for no, name in enumerate(STAGE_NAMES, 1):
        requests = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
        rows = requests if name == "transitions" else F.count(F.lit(1))
        df = stages["pairs" if name == "transitions" else name]
        part = df.agg(rows.alias("rows"), requests.alias("requests")).select(
            F.lit(no).cast("int").alias("stage_no"), F.lit(name).alias("stage"), "rows", "requests"
        )
        out = part if out is None else out.unionByName(part)
    return out


TITLE_PAIR_COUNTS_SQL = (
    "WITH " + transitions_ctes() + " SELECT prev, curr, count(*)::BIGINT AS n FROM tr GROUP BY prev, curr"
)


# --- reports on the graph --------------------------------------------------------------------


def graph_totals(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Total pairs and requests of the graph."""
    return reports.graph_totals(built_graph(spark, base_dir, lang, start, stop, min_count, label_links=False))


def graph_totals_by_type(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Pairs and requests of the graph per transition type."""
    return reports.totals_by_type(built_graph(spark, base_dir, lang, start, stop, min_count))


def labelled_totals_by_type(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Pairs and requests per type before the final title and namespace filter."""
    return reports.totals_by_type(_stages(spark, base_dir, lang, start, stop, min_count)["labelled"])


def external_totals_by_source(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Requests per source page among the graph's external rows."""
    return reports.totals_by_source(built_graph(spark, base_dir, lang, start, stop, min_count, label_links=False))


def top_unlinked_pairs(
    spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT, type_=OTHER, k=10
) -> DataFrame:
    """The heaviest pairs of one type, by default transitions between unlinked articles."""
    return reports.top_pairs(built_graph(spark, base_dir, lang, start, stop, min_count), type_, k)


def namespace_leaks(
    spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT, pattern="Talk:"
) -> DataFrame:
    """Graph rows whose target title carries a namespace prefix; expected empty."""
    return reports.namespace_leaks(built_graph(spark, base_dir, lang, start, stop, min_count), pattern)


def store_for_lookups(graph: DataFrame, path: str, files: int = 64) -> None:
    """Keeps a graph in ``files`` files (or fewer) sorted by ``prev``, with a Bloom filter over ``curr``, so that a lookup
    skips those that cannot hold its title."""
    keep, _ = Materializer(graph.sparkSession, "lookups")(graph)  # its range is sampled, then it is sorted
    in_order = keep.repartitionByRange(files, "prev", "curr").sortWithinPartitions("prev", "curr")
    publish_version(in_order, path, options={"parquet.bloom.filter.enabled#curr": "true"})


def graph_pair_lookup(
    spark,
    base_dir,
    lang="en",
    start=None,
    stop=None,
    min_count=DEFAULT_MIN_COUNT,
    prev: str | None = None,
    curr: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Graph rows by referring title, target title, or both.

    With ``stored``, a folder for graphs kept for lookups, only the first lookup in a graph builds it; later ones read neither the log
    nor the files that cannot hold the titles.  A graph is known by its language, dates and threshold: choose a
    new folder when the tables change."""
    graph = built_graph(spark, base_dir, lang, start, stop, min_count)
    if stored:
        path = f"{stored}/{lang}/{as_date(start) or 'all'}_{as_date(stop) or 'all'}/above-{min_count}"
        if not is_published(spark, path):
            store_for_lookups(graph, path)
        graph = read_published(spark, path, GRAPH_SCHEMA)
    return reports.lookup_pairs(graph, prev, curr)


def top_sources_per_article(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT, k=5) -> DataFrame:
    """For each article, its ``k`` heaviest incoming transitions."""
    g = built_graph(spark, base_dir, lang, start, stop, min_count)
    return reports.top_k_per_group(g, "curr", k, tie_cols=("prev", "type")).select("curr", "prev", "type", "n")


def top_destinations_per_page(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT, k=5) -> DataFrame:
    """For each referring page or source, the ``k`` articles its readers went to most."""
    g = built_graph(spark, base_dir, lang, start, stop, min_count)
    return reports.top_k_per_group(g, "prev", k, tie_cols=("curr", "type")).select("prev", "curr", "type", "n")


def article_traffic_mix(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Per article: total traffic and the share from search, outside, empty, internal, other
    sources and from articles."""
    return reports.traffic_mix(built_graph(spark, base_dir, lang, start, stop, min_count, label_links=False))


def article_in_out(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Incoming and outgoing pairs and requests of every title in the graph."""
    return reports.in_out(built_graph(spark, base_dir, lang, start, stop, min_count, label_links=False))


def threshold_sensitivity(
    spark, base_dir, lang="en", start=None, stop=None, thresholds: Sequence[int] = (0, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Graph pairs and requests for each count threshold, from a single build."""
    return reports.threshold_totals(built_graph(spark, base_dir, lang, start, stop, 0, label_links=False), thresholds)


def link_usage_per_page(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Per article: its resolved links to other articles and how many readers followed."""
    inputs = load_inputs(spark, base_dir).for_lang(lang)
    labelled = graph_stages(load_inputs(spark, base_dir), Site(lang), start, stop, min_count)["labelled"]
    links = resolved_links(inputs.pagelinks, inputs.page, inputs.redirect)
    return reports.link_usage(links, inputs.page, labelled)


def graph_month_over_month(
    spark, base_dir, lang="en", month_a: str | None = None, month_b: str | None = None
) -> DataFrame:
    """Compares two months' graphs of one language pair by pair (default: first two months).

    Both graphs come from one scan through the by-month build, restricted to the language.
    """
    inputs = load_inputs(spark, base_dir)
    if month_a is None or month_b is None:
        months = [
            f"{r.year:04d}-{r.month:02d}"
            for r in inputs.requests.select("year", "month").distinct().orderBy("year", "month").take(2)
        ]
        month_a = month_a or months[0]
        month_b = month_b or (months[1] if len(months) > 1 else months[0])
    wanted = F.lit(False)
    for m in (month_a, month_b):
        y, mm = (int(x) for x in m.split("-"))
        wanted = wanted | ((F.col("year") == y) & (F.col("month") == mm))
    requests = inputs.requests.where(wanted & (F.col("normalized_host.project") == lang))
    sites = read_table(spark, base_dir, SITE_TABLE).where(F.col("lang") == lang)
    graphs = build_graphs(GraphInputs(requests, *[d.where(F.col("lang") == lang) for d in (inputs.page, inputs.redirect, inputs.pagelinks)]), sites)
    return reports.compare_periods(graphs, "month", month_a, month_b)


# --- audits of the stages --------------------------------------------------------------------


def _prepared(spark, base_dir, lang):
    page = read_table(spark, base_dir, PAGE_TABLE).where(F.col("lang") == lang)
    redirect = read_table(spark, base_dir, REDIRECT_TABLE).where(F.col("lang") == lang)
    return prepare_redirects(redirect, page)


def _prepared_links(spark, base_dir, lang):
    page = read_table(spark, base_dir, PAGE_TABLE).where(F.col("lang") == lang)
    links = read_table(spark, base_dir, PAGELINKS_TABLE).where(F.col("lang") == lang)
    return prepare_pagelinks(links, page)


def unresolved_redirect_pairs(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Resolved pairs whose target is still a redirect (double redirects)."""
    resolved = _stages(spark, base_dir, lang, start, stop, DEFAULT_MIN_COUNT)["resolved"]
    return audits.unresolved_redirects(resolved, _prepared(spark, base_dir, lang))


def redirect_gain(spark, base_dir, lang="en", start=None, stop=None, min_count=0) -> DataFrame:
    """Per frequent pair, its count before and after redirect traffic was folded in."""
    stages = _stages(spark, base_dir, lang, start, stop, min_count)
    return audits.redirect_gain(stages["id_pairs"], stages["frequent"])


def pairs_via_redirect_links(spark, base_dir, lang="en", start=None, stop=None) -> DataFrame:
    """Observed id pairs following a link from a non-redirect page to a redirect page."""
    stages = _stages(spark, base_dir, lang, start, stop, DEFAULT_MIN_COUNT)
    return audits.pairs_via_redirect_links(stages["id_pairs"], _prepared_links(spark, base_dir, lang))


def redirect_only_links(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Pairs labelled 'link' only through a redirect, with no direct link."""
    stages = _stages(spark, base_dir, lang, start, stop, min_count)
    return audits.redirect_only_links(stages["labelled"], _prepared_links(spark, base_dir, lang))


def redirect_title_leaks(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Graph rows whose prev or curr title is a redirect title; both counts expected 0."""
    page = read_table(spark, base_dir, PAGE_TABLE).where(F.col("lang") == lang)
    return audits.redirect_title_leaks(built_graph(spark, base_dir, lang, start, stop, min_count, label_links=False), page)
