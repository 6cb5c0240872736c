"""Where chains of redirects end, in a number of rounds that grows with the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.sources.storage import Materializer


def chain_ends(prepared: DataFrame, page: DataFrame, keep: Materializer) -> DataFrame:
    """``(lang, page_id, page_title, end_page_id, end_page_title, hops, end_is_redirect)`` for every page that
    redirects, by the ``prepared`` redirects; of several targets the smallest id counts.

    Every page points some way down its chain.  Each round, a page that has not reached the end takes over the pointer of the
    page it points to, so pointers double their reach.  As long as an open chain is left, one of its pages is
    within reach of the end; so when a round finishes none, what is left runs into loops, and has no end.
    """
    step = prepared.groupBy("lang", F.col("rd_from_page_id").alias("page_id")).agg(F.min("rd_to_page_id").alias("at"))
    more = step.select("lang", F.col("page_id").alias("at"), F.lit(False).alias("ended"))
    pointers, stats = keep(
        step.join(more, ["lang", "at"], "left").select(
            "lang", "page_id", "at", F.lit(1).cast("long").alias("hops"), F.coalesce("ended", F.lit(True)).alias("ended")
        ),
        F.count_if(~F.col("ended")).alias("open"),
    )
    left = None
    while stats["open"] and stats["open"] != left:
        left = stats["open"]
        reached = pointers.select(
            "lang", F.col("page_id").alias("at"), F.col("at").alias("next"), F.col("hops").alias("further"), F.col("ended").alias("last")
        )
        moved = pointers.where("not ended").join(reached, ["lang", "at"]).select(
            "lang", "page_id", F.col("next").alias("at"), (F.col("hops") + F.col("further")).alias("hops"), F.col("last").alias("ended")
        )
        pointers, stats = keep(pointers.where("ended").unionByName(moved), F.count_if(~F.col("ended")).alias("open"))
        keep.discard(keep.count - 1)

    ends = pointers.select(
        "lang", "page_id", *[F.when(F.col("ended"), F.col(c)).alias(name) for c, name in (("at", "end_page_id"), ("hops", "hops"))]
    )
    titles = page.select("lang", "page_id", "page_title")
    last = page.select(
        "lang",
        F.col("page_id").alias("end_page_id"),
        F.col("page_title").alias("end_page_title"),
        F.col("page_is_redirect").alias("end_is_redirect"),
    )
    return (
        ends.join(titles, ["lang", "page_id"])
        .join(last, ["lang", "end_page_id"], "left")
        .select(
            "lang", "page_id", "page_title", "end_page_id", "end_page_title", F.col("hops").cast("int").alias("hops"), "end_is_redirect"
        )
    )
