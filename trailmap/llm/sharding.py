"""Balanced contiguous shards: global prefix sums of sizes, cut at equal targets.

Only totals per partition meet in one place; every row finds its own place from its
partition's prefix and a running sum inside the partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table


def text_bytes(text: str | Column = "text") -> Column:
    """Stored size of a text: its UTF-8 bytes (none for null) and one separator."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def contiguous_shards(rows: DataFrame, size: Column, shards: int, order_by: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... inside the shard).

    Rows are laid out by ``order_by`` (nulls first, ties by size) and the line of their sizes is
    cut into ``shards`` equal parts; a row goes where its middle byte lies, so a shard is off
    its target by less than one row at each end.  Repeated rows are kept, no rows give no
    rows, and columns already called ``shard`` or ``slot`` are replaced.  A row larger than
    a target can leave shards empty.
    """
    keep = Materializer(rows.sparkSession, "shards")
    laid_out, _ = keep(
        rows.select(F.struct("*").alias("row"), F.col(order_by).alias("key"), size.cast("long").alias("size"))
        .repartitionByRange("key", "size")
        .withColumn("part", F.spark_partition_id())
    )
    everything = Window.orderBy("part")
    earlier = everything.rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition, so the single window and the broadcast stay small
    totals = (
        laid_out.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("total"),
        )
    )
    inside = Window.partitionBy("part").orderBy("key", "size")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        laid_out.withColumns({"upto": F.sum("size").over(running), "nth": F.row_number().over(inside)})
        .join(F.broadcast(totals), "part")
        .withColumn("twice_middle", 2 * (F.col("bytes_before") + F.col("upto")) - F.col("size"))
        .select(
            "row",
            F.expr(f"int(twice_middle * {shards} div (2 * total))").alias("shard"),
            (F.col("rows_before") + F.col("nth")).alias("place"),
        )
    )
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))  # one row per shard
    others = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.join(F.broadcast(starts), "shard").select(
        *others, "shard", (F.col("place") - F.col("start")).alias("slot")
    )


def write_shards(rows: DataFrame, path: str, shards: int, order_by: str = "doc_id", text: str = "text") -> None:
    """Writes ``rows`` as one folder per shard of nearly equal text size."""
    placed = contiguous_shards(rows, text_bytes(text), shards, order_by)
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of the documents, of equal bytes: where each document goes, with its size
    and checksum to verify the written shards."""
    digests = read_table(spark, base_dir, "documents").select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    placed = contiguous_shards(digests, F.col("size"), 8)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))
