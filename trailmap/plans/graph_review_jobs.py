"""Jobs that explain a navigation graph: what a build loses and why, how one pair came about, what
changed between months, and where readers go next.

Parameters and defaults are those of :mod:`trailmap.plans.graph_jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.operators.dimensions import graph_nodes, prepare_pagelinks, resolved_links
from trailmap.plans.graph_jobs import built_graph, load_inputs, navigation_graphs_by_month
from trailmap.plans.navigation import build_graph, graph_stages
from trailmap.site import ARTICLE_NAMESPACE, DEFAULT_MIN_COUNT, EXTERNAL, Site
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import REQUEST_TABLE, read_table

LOSS_REASONS = (
    "no_title",
    "unknown_target",
    "unknown_source",
    "infrequent",
    "self_loop",
    "source_redirect",
    "target_redirect",
    "target_namespace",
    "kept",
)


def decoded_navigation_graph(
    spark, base_dir, lang="fa", start=None, stop=None, min_count=DEFAULT_MIN_COUNT, min_title_length=2
) -> DataFrame:
    """The navigation graph with referring titles percent-decoded, so that articles with non-Latin titles
    keep the traffic they send."""
    site = Site(lang, decode_titles=True, min_title_length=min_title_length)
    return build_graph(load_inputs(spark, base_dir), site, start, stop, min_count)


def graph_loss_reasons(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """Pairs and requests of a build per reason: kept in the graph, or the first step that lost them.

    Title pairs are summed per title before they are looked up, so that a source page with a third of all
    pairs is one row by then.
    """
    keep = Materializer(spark, "loss-reasons")
    inputs = load_inputs(spark, base_dir)
    # a threshold of 0 keeps every merged pair
    stages = graph_stages(inputs, Site(lang), start, stop, 0, store=lambda pairs: keep(pairs)[0])
    nodes = graph_nodes(inputs.for_lang(lang).page)
    titles = nodes.where(F.col("page_namespace") == ARTICLE_NAMESPACE).select("page_title").distinct()

    pairs = stages["pairs"]
    known_target = pairs.join(titles, pairs["curr"] == titles["page_title"], "left_semi")
    totals = [F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("requests")]
    by_target = pairs.where(F.col("curr").isNotNull()).groupBy(F.col("curr").alias("page_title")).agg(*totals)
    by_source = known_target.groupBy(F.col("prev").alias("page_title")).agg(*totals)
    lost = [
        pairs.where(F.col("curr").isNull()).agg(*totals).withColumn("reason", F.lit("no_title")),
        by_target.join(titles, "page_title", "left_anti").withColumn("reason", F.lit("unknown_target")),
        by_source.join(titles, "page_title", "left_anti").withColumn("reason", F.lit("unknown_source")),
    ]

    merged, _ = keep(stages["frequent"])
    frequent = merged.where(F.col("n") > min_count)
    source = nodes.select(F.col("page_id").alias("prev"), F.col("page_is_redirect").alias("from_redirect"))
    target = nodes.select(
        F.col("page_id").alias("curr"), F.col("page_is_redirect").alias("to_redirect"), "page_namespace"
    )
    # source pages have negative ids and are no redirects; they need no lookup
    known = frequent.where(F.col("prev") < 0).withColumn("from_redirect", F.lit(False))
    placed = frequent.where(F.col("prev") >= 0).join(source, "prev").unionByName(known).join(target, "curr")
    reason = (
        F.when(F.col("prev") == F.col("curr"), "self_loop")
        .when(F.col("from_redirect"), "source_redirect")
        .when(F.col("to_redirect"), "target_redirect")
        .when(F.col("page_namespace") != ARTICLE_NAMESPACE, "target_namespace")
        .otherwise("kept")
    )
    lost.append(merged.where(F.col("n") <= min_count).agg(*totals).withColumn("reason", F.lit("infrequent")))
    lost.append(placed.groupBy(reason.alias("reason")).agg(*totals))

    found = lost[0].select("reason", "pairs", "requests")
    for part in lost[1:]:
        found = found.unionByName(part.select("reason", "pairs", "requests"))
    found = found.groupBy("reason").agg(F.sum("pairs").alias("pairs"), F.sum("requests").alias("requests"))
    reasons = spark.createDataFrame(list(enumerate(LOSS_REASONS, 1)), "reason_no int, reason string")
    return reasons.join(found, "reason", "left").select(
        "reason_no", "reason", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pairs", "requests")]
    )


def stage_pair_lookup(
    spark,
    base_dir,
    lang="en",
    start=None,
    stop=None,
    min_count=DEFAULT_MIN_COUNT,
    prev: str | None = "Front_Page",
    curr: str | None = None,
) -> DataFrame:
    """The rows of a pair of titles in every stage of a build and in the link tables, to see how the pair
    got its count and label.  A title stands for all article ids that have it; an end without a title is
    not constrained."""
    keep = Materializer(spark, "pair-lookup")
    inputs = load_inputs(spark, base_dir)
    stages = graph_stages(inputs, Site(lang), start, stop, min_count, store=lambda pairs: keep(pairs)[0])
    dims = inputs.for_lang(lang)
    links = prepare_pagelinks(dims.pagelinks, dims.page)
    tables = {
        "id_pairs": stages["id_pairs"],
        "redirect_resolved_pairs": stages["resolved"],
        "frequent_pairs": stages["frequent"],
        "labelled_pairs": stages["labelled"],
        "prepared_pagelinks": links.select(F.col("pl_from_page_id").alias("prev"), F.col("pl_to_page_id").alias("curr")),
        "resolved_links": resolved_links(dims.pagelinks, dims.page, dims.redirect).select(
            F.col("from_id").alias("prev"), F.col("to_id").alias("curr")
        ),
    }
    articles = graph_nodes(dims.page).where(F.col("page_namespace") == ARTICLE_NAMESPACE)
    out = None
    for stage, rows in tables.items():
        for end, title in (("prev", prev), ("curr", curr)):
            if title is not None:
                ids = articles.where(F.col("page_title") == title).select(F.col("page_id").alias(end))
                rows = rows.join(ids, end, "left_semi")
        kind = F.col("type") if "type" in rows.columns else F.lit(None).cast("string")
        n = F.col("n") if "n" in rows.columns else F.lit(None).cast("bigint")
        part = rows.select(F.lit(stage).alias("stage"), "prev", "curr", kind.alias("type"), n.alias("n"))
        out = part if out is None else out.unionByName(part)
    return out


def graph_diff_by_type(
    spark, base_dir, lang="en", month_a: str | None = None, month_b: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Pairs and requests gained and lost per transition type from one stored month's graph to another's
    (default: the log's first two months).  A month without a graph counts as empty."""
    log = read_table(spark, base_dir, REQUEST_TABLE)
    first = log.select("year", "month").distinct().orderBy("year", "month").take(2)
    months = [f"{r.year:04d}-{r.month:02d}" for r in first] + [None, None]
    month_a, month_b = month_a or months[0], month_b or months[1]
    slices = [(lang, month) for month in (month_a, month_b) if month]
    stored = navigation_graphs_by_month(spark, base_dir, out_dir=out_dir, slices=slices)

    def requests(month: str | None) -> F.Column:
        return F.sum(F.when(F.col("month") == F.lit(month), F.col("n")).otherwise(0))

    pairs = stored.groupBy("prev", "curr", "type").agg(requests(month_a).alias("a"), requests(month_b).alias("b"))
    rise = F.col("b") - F.col("a")
    return pairs.groupBy("type").agg(
        F.count_if(F.col("a") == 0).alias("pairs_gained"),
        F.count_if(F.col("b") == 0).alias("pairs_lost"),
        F.sum(F.greatest(rise, F.lit(0))).alias("requests_gained"),
        F.sum(F.greatest(-rise, F.lit(0))).alias("requests_lost"),
    )


def reader_markov_chain(spark, base_dir, lang="en", start=None, stop=None, min_count=DEFAULT_MIN_COUNT) -> DataFrame:
    """For every article, the probability of each next article and (target null) of stopping there."""
    keep = Materializer(spark, "markov-chain")
    graph, _ = keep(built_graph(spark, base_dir, lang, start, stop, min_count, label_links=False))
    moves = (
        graph.where(F.col("type") != EXTERNAL)
        .groupBy(F.col("prev").alias("source"), F.col("curr").alias("target"))
        .agg(F.sum("n").alias("n"))
    )
    arrived = graph.groupBy(F.col("curr").alias("source")).agg(F.sum("n").alias("arrived"))
    left = moves.groupBy("source").agg(F.sum("n").alias("left"))
    visits = arrived.join(left, "source", "full").fillna(0, ["arrived", "left"])
    steps = moves.join(visits, "source").select(
        "source", "target", (F.col("n") / F.greatest("arrived", "left")).alias("probability")
    )
    stops = visits.where(F.col("arrived") > F.col("left")).select(
        "source",
        F.lit(None).cast("string").alias("target"),
        ((F.col("arrived") - F.col("left")) / F.col("arrived")).alias("probability"),
    )
    return steps.unionByName(stops)
