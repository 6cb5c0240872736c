"""Reading the request log and the dimension tables.

Tables live in one folder as ``<folder>/<name>.parquet`` (a file or a directory of parts,
partitioned or not).  Every reader returns a lazy DataFrame, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REQUEST_TABLE = "webrequest"
PAGE_TABLE = "page"
REDIRECT_TABLE = "redirect"
PAGELINKS_TABLE = "pagelinks"
SITE_TABLE = "wiki_site"

DateLike = dt.date | str | None


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def partition_date(prefix: str = "") -> Column:
    """The arrival date of a request, from its partition columns year, month and day."""
    return F.make_date(F.col(prefix + "year"), F.col(prefix + "month"), F.col(prefix + "day"))


def _on_or_after(d: dt.date) -> Column:
    y, m, day = F.col("year"), F.col("month"), F.col("day")
    return (y > d.year) | ((y == d.year) & (m > d.month)) | ((y == d.year) & (m == d.month) & (day >= d.day))


def _on_or_before(d: dt.date) -> Column:
    y, m, day = F.col("year"), F.col("month"), F.col("day")
    return (y < d.year) | ((y == d.year) & (m < d.month)) | ((y == d.year) & (m == d.month) & (day <= d.day))


def date_range_filter(start: DateLike = None, stop: DateLike = None, hour: int | None = None) -> Column:
    """Predicate selecting partitions whose date lies in ``[start, stop]`` (both included).

    Each bound is written twice: as plain comparisons on ``year``, ``month`` and ``day``,
    which Spark pushes into the Parquet scan (row groups outside the range are skipped, and
    on a table partitioned by year/month/day/hour whole partitions are pruned), and as the
    exact ``make_date`` test.
    """
    start, stop = as_date(start), as_date(stop)
    cond = F.lit(True)
    if start is not None:
        cond = cond & _on_or_after(start) & (partition_date() >= F.lit(start))
    if stop is not None:
        cond = cond & _on_or_before(stop) & (partition_date() <= F.lit(stop))
    if hour is not None:
        cond = cond & (F.col("hour") == hour)
    return cond


def scan_requests(
    requests: DataFrame,
    start: DateLike = None,
    stop: DateLike = None,
    hour: int | None = None,
) -> DataFrame:
    """Requests whose partition date lies in ``[start, stop]``, and optionally one hour.

    The request time ``ts`` is not consulted: a late row belongs to the partition it arrived in.
    Repeated rows are kept.
    """
    if start is None and stop is None and hour is None:
        return requests
    return requests.where(date_range_filter(start, stop, hour))


def read_requests(
    spark: SparkSession,
    base_dir: str,
    start: DateLike = None,
    stop: DateLike = None,
    hour: int | None = None,
) -> DataFrame:
    return scan_requests(read_table(spark, base_dir, REQUEST_TABLE), start, stop, hour)


def dimension(spark: SparkSession, base_dir: str, name: str, lang: str | None = None) -> DataFrame:
    """A dimension table, optionally restricted to one language (pushed into the scan)."""
    df = read_table(spark, base_dir, name)
    return df if lang is None else df.where(F.col("lang") == lang)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads a dimension table from a database in ``partitions`` parallel range queries on the
    integer column ``key`` (e.g. ``page_id``), so executors share the import instead of one
    connection pulling the whole table.  ``lower``/``upper`` only shape the ranges; rows
    outside them are still read, by the first and last range."""
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
