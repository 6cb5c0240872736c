"""Writing results so that reruns and restarts are safe.

* ``work_dir``: the shared folder the cluster names in ``spark.checkpoint.dir``.  Jobs that
  must store a result, and no output path is given, write below it.
* ``replace_partitions``: dynamic partition overwrite.  Spark stages the new files and, at
  job commit, replaces exactly the partitions the job wrote; other partitions are untouched,
  and a rerun of the same input writes the same partitions again.
* ``publish_version`` / ``read_published``: a whole-table replacement that readers never see
  half done.  Each run writes a fresh version folder, then appends one line to the table's
  commit log; readers follow the newest committed version.  A run stopped before its commit
  line leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

COMMIT_LOG = "_commits"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: it must name a folder shared by all executors"
        )
    return "/".join([root.rstrip("/"), "trailmap", *parts])


def run_id() -> str:
    """A sortable, unique name for one run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def side_by_side(spark: SparkSession, work: Callable, items: Iterable, at_once: int = 8) -> list:
    """``work`` of every item, as Spark jobs that run at the same time, so that small ones do not leave the
    cluster idle.  All items are tried; then the first failure, if any, is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
    return [job.result() for job in started]


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Writes ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def replace_slices(df: DataFrame, path: str, slice_cols: Sequence[str], scope: Column) -> DataFrame:
    """Replaces the stored slices within ``scope`` (a condition on ``slice_cols``) by ``df``; returns
    what is stored there now.

    Dynamic partition overwrite leaves slices alone that ``df`` no longer has.  They are known by their
    unchanged first file, and a single row without values then takes their place.  An empty ``df``
    leaves an empty table."""
    spark = df.sparkSession

    def first_files() -> set[tuple]:
        """A slice and the name of its first file, for each slice stored within ``scope``."""
        stored = spark.read.schema(df.schema).parquet(path).where(scope)
        files = stored.select(*slice_cols, F.col("_metadata.file_path").alias("_file"))
        return {tuple(r) for r in files.groupBy(*slice_cols).agg(F.min("_file")).collect()}

    try:
        before = first_files()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        before = set()
    replace_partitions(df, path, slice_cols)
    if before and (stale := {own[:-1] for own in before & first_files()}):
        emptied = spark.createDataFrame(sorted(stale), df.select(*slice_cols).schema)
        replace_partitions(df.limit(0).unionByName(emptied, allowMissingColumns=True), path, slice_cols)
    return read_slices(spark, path, df.schema, slice_cols, scope)


def read_slices(
    spark: SparkSession, path: str, schema: StructType | str, slice_cols: Sequence[str], scope: Column
) -> DataFrame:
    """The rows of the slices within ``scope`` that :func:`replace_slices` stored; emptied slices have none."""
    stored = spark.read.schema(schema).parquet(path)
    valued = reduce(or_, [F.col(c).isNotNull() for c in stored.columns if c not in slice_cols])
    return stored.where(scope & valued)


def save_table(df: DataFrame, name: str, buckets: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """Replaces the catalog table ``name`` with ``df`` and returns it.

    With ``buckets``, rows are dealt into so many files by a hash of the columns ``by`` and sorted by them.  Joins on
    those columns then read the table as it lies, without shuffling it; ``buckets`` should be the
    number of shuffle partitions of the jobs that use it."""
    writer = df.write.mode("overwrite").format("parquet")
    if buckets:
        df = df.repartition(buckets, *by)  # one file a bucket
        writer = df.write.mode("overwrite").format("parquet").bucketBy(buckets, *by).sortBy(*by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def _commit(spark: SparkSession, path: str, version: str) -> None:
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(
        f"{path}/{COMMIT_LOG}"
    )


def publish_version(
    df: DataFrame, path: str, partition_cols: Sequence[str] = (), options: Mapping[str, str] | None = None
) -> str:
    """Writes ``df`` as a new version of the table at ``path``, with the writer's ``options``, and commits it;
    returns the version."""
    version = run_id()
    df.write.mode("errorifexists").options(**(options or {})).partitionBy(*partition_cols).parquet(f"{path}/v={version}")
    _commit(df.sparkSession, path, version)
    return version


def publish_together(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str, partition_cols: Sequence[str] = ()
) -> str:
    """Writes several tables as one new version at ``path``: readers get all of them from one run, or none.

    :func:`read_published` reads one of them by its name."""
    version = run_id()

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").partitionBy(*partition_cols).parquet(f"{path}/v={version}/{name}")

    side_by_side(spark, write, tables)
    _commit(spark, path, version)
    return version


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest committed version of the table at ``path``."""
    row = spark.read.schema("version string").json(f"{path}/{COMMIT_LOG}").agg(F.max("version")).first()
    if row is None or row[0] is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return row[0]


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has a committed version."""
    try:
        latest_version(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_published(
    spark: SparkSession, path: str, schema: StructType | str | None = None, table: str | None = None
) -> DataFrame:
    """The newest committed version of the table at ``path``, or of one ``table`` of several that were published
    together; a partitioned table without rows needs its ``schema``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet("/".join([path, f"v={latest_version(spark, path)}", *([table] if table else [])]))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has written ``path`` to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


class Materializer:
    """Writes intermediate results of an iterative job as tables below ``spark.checkpoint.dir``.

    Reading a written table back gives a plan with no lineage, so every round of an
    iteration plans and runs in constant time, and a lost executor never recomputes earlier
    rounds.  Each job run uses its own folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, "iterations", f"{job}-{run_id()}")
        self.count = 0

    def __call__(self, df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
        """Writes ``df`` and reads it back; ``metrics`` are aggregate columns computed during
        the same write (through ``observe``) and returned as a dict."""
        self.count += 1
        path = f"{self.root}/{self.count:05d}"
        values: dict = {}
        if metrics:
            observation = Observation(f"round-{self.count}")
            df.observe(observation, *metrics).write.parquet(path)
            values = observation.get
        else:
            df.write.parquet(path)
        return self.spark.read.parquet(path), values

    def discard(self, number: int) -> None:
        """Deletes the ``number``-th table that this run wrote, once nothing reads it any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{number:05d}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
