"""Sinks and stored results: exact round trips, idempotent reruns and restartable streams."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from trailmap.plans import graph_jobs, log_jobs

# Titles made up for the test: quotes, backslashes, a literal \N, %, non-Latin script, emoji,
# leading and trailing spaces.
ODD_TITLES = ['Say_"hi"', "Back\\slash", "Literal_\\N", "100%_pure", "صفحه", "Rocket_🚀", " padded ", "it's"]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_daily_pairs_rerun_replaces_only_its_days(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    full = _sorted(log_jobs.daily_title_pairs(spark, sf0001, out_dir=out))
    one_day = _sorted(log_jobs.daily_title_pairs(spark, sf0001, start="2026-03-05", stop="2026-03-05", out_dir=out))
    assert one_day and all(str(r[0]) == "2026-03-05" for r in one_day)
    assert _sorted(spark.read.parquet(out).withColumn("day", F.col("day").cast("date")).select("day", "prev", "curr", "n")) == full
    summed = (
        spark.read.parquet(out)
        .groupBy("prev", "curr")
        .agg(F.sum("n").alias("n"))
    )
    assert _sorted(summed) == _sorted(graph_jobs.title_pair_counts(spark, sf0001))


def test_request_dedup_is_idempotent(spark, sf0001, tmp_path):
    out = str(tmp_path / "dedup")
    first = log_jobs.request_dedup(spark, sf0001, out_dir=out).count()
    second = log_jobs.request_dedup(spark, sf0001, out_dir=out).count()
    distinct = spark.read.parquet(os.path.join(sf0001, "webrequest.parquet")).select("hostname", "sequence").distinct().count()
    assert first == second == distinct


def test_stored_graph_rerun_gives_the_same_graph(spark, sf0001, tmp_path):
    out = str(tmp_path / "graphs")
    first = _sorted(graph_jobs.navigation_graph(spark, sf0001, out_dir=out))
    second = _sorted(graph_jobs.navigation_graph(spark, sf0001, out_dir=out))
    assert first == second
    assert spark.read.parquet(out).count() == len(first)


def test_by_month_slices_equal_single_runs(spark, sf0001, tmp_path):
    out = str(tmp_path / "months")
    slices = _sorted(graph_jobs.navigation_graphs_by_month(spark, sf0001, out_dir=out))
    expected = []
    for lang in ("en", "fa", "ar", "de"):
        for month, start, stop in (("2026-03", "2026-03-01", "2026-03-31"), ("2026-04", "2026-04-01", "2026-04-30"),
                                   ("2026-05", "2026-05-01", "2026-05-31")):
            for r in graph_jobs.built_graph(spark, sf0001, lang, start, stop, 10).collect():
                expected.append((lang, month, *r))
    assert slices == sorted(expected)
    # rerunning one slice replaces only that slice
    graph_jobs.navigation_graphs_by_month(spark, sf0001, out_dir=out, slices=[("en", "2026-03")])
    assert _sorted(spark.read.parquet(out).select("lang", "month", "prev", "curr", "type", "n")) == slices


def test_month_over_month_equals_two_single_month_graphs(spark, sf001):
    got = {
        (r.prev, r.curr, r.type): (r.n_a, r.n_b, r.change)
        for r in graph_jobs.graph_month_over_month(spark, sf001, "en", "2026-03", "2026-04").collect()
    }
    sums: dict = {}
    for slot, (start, stop) in enumerate((("2026-03-01", "2026-03-31"), ("2026-04-01", "2026-04-30"))):
        for r in graph_jobs.built_graph(spark, sf001, "en", start, stop, 10).collect():
            both = sums.setdefault((r.prev, r.curr, r.type), [0, 0])
            both[slot] += r.n
    expected = {k: (a, b, b - a) for k, (a, b) in sums.items()}
    assert got == expected


def test_save_table_replaces_a_catalog_table(spark):
    from trailmap.sources.storage import save_table

    first = spark.createDataFrame([("a", "b", "other", 11)], "prev string, curr string, type string, n bigint")
    second = spark.createDataFrame([("c", "d", "link", 12)], first.schema)
    assert save_table(first, "saved_graph_for_test", 2, ["prev"]).count() == 1
    save_table(second, "saved_graph_for_test")
    assert [tuple(r) for r in spark.table("saved_graph_for_test").collect()] == [("c", "d", "link", 12)]
    spark.sql("DROP TABLE saved_graph_for_test")


def test_slices_of_two_languages_and_emptied_slices(spark, sf0001, tmp_path):
    out = str(tmp_path / "pairs")
    en = _sorted(log_jobs.daily_title_pairs(spark, sf0001, "en", out_dir=out))
    fa = _sorted(log_jobs.daily_title_pairs(spark, sf0001, "fa", out_dir=out))
    assert fa and fa == _sorted(log_jobs.daily_title_pairs(spark, sf0001, "fa"))
    assert en == _sorted(log_jobs.daily_title_pairs(spark, sf0001, "en", out_dir=out))
    assert log_jobs.daily_title_pairs(spark, sf0001, start="2031-01-01", out_dir=out).count() == 0
    graphs = str(tmp_path / "graphs")
    assert graph_jobs.navigation_graph(spark, sf0001, min_count=0, out_dir=graphs).count() > 0
    assert graph_jobs.navigation_graph(spark, sf0001, min_count=10**9, out_dir=graphs).count() == 0
    assert graph_jobs.navigation_graph(spark, sf0001, min_count=10**9).count() == 0
    months = str(tmp_path / "months")
    assert graph_jobs.navigation_graphs_by_month(spark, sf0001, min_count=0, out_dir=months).count() > 0
    assert graph_jobs.navigation_graphs_by_month(spark, sf0001, min_count=10**9, out_dir=months).count() == 0


def test_stopped_by_month_run_redoes_only_unfinished_slices(spark, sf0001, tmp_path, monkeypatch):
    out = str(tmp_path / "months")
    write, built, one_by_one = graph_jobs.replace_slices, [], threading.Lock()

    def stops_at_third(df, *args):
        with one_by_one:
            if len(built) == 2:
                raise RuntimeError("stopped")
            built.append(1)
        return write(df, *args)

    monkeypatch.setattr(graph_jobs, "replace_slices", stops_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        graph_jobs.navigation_graphs_by_month(spark, sf0001, min_count=0, out_dir=out, run="april")
    monkeypatch.setattr(graph_jobs, "replace_slices", lambda *args: built.append(1) or write(*args))
    monkeypatch.setattr(graph_jobs, "monthly_pairs", None)  # the log is not counted again
    resumed = _sorted(graph_jobs.navigation_graphs_by_month(spark, sf0001, min_count=0, out_dir=out, run="april"))
    monkeypatch.undo()
    assert len(built) == 4
    assert resumed == _sorted(graph_jobs.navigation_graphs_by_month(spark, sf0001, min_count=0))


@pytest.fixture
def growing_log(spark, sf0001, tmp_path):
    """A folder of tables whose request log is itself a folder; each call adds the next quarter of the
    log to it, in order of arrival."""
    base = tmp_path / "tables"
    log = spark.read.parquet(f"{sf0001}/webrequest.parquet")
    days = F.ntile(4).over(Window.orderBy("year", "month", "day", "hour"))
    parts = log.withColumn("part", days).cache()
    added = iter(range(1, 5))

    def add() -> str:
        part = parts.where(F.col("part") == next(added)).drop("part")
        part.coalesce(1).write.mode("append").parquet(str(base / "webrequest.parquet"))
        return str(base)

    yield add
    parts.unpersist()


def test_merge_reads_only_touched_hours_and_splits_large_ones(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "merged")
    log = spark.read.parquet(f"{sf0001}/webrequest.parquet")
    one_hour = log.withColumns({"month": F.lit(3), "day": F.lit(7), "hour": F.lit(5)})
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        log_jobs.upsert_requests(one_hour, out)
    finally:
        for name in small:
            spark.conf.unset(name)
    files = spark.read.parquet(out).select(F.input_file_name()).distinct().count()
    assert files > 1
    log_jobs.upsert_requests(one_hour.withColumn("day", F.lit(8)), out)
    log_jobs.upsert_requests(one_hour.limit(10), out)
    expected = log.select("hostname", "sequence").distinct().count()
    assert [r["count"] for r in spark.read.parquet(out).groupBy("day").count().collect()] == [expected] * 2
    log_jobs.stored_hours(spark, out, log.schema, one_hour.limit(10)).explain()
    assert "PartitionFilters: [" in (plan := capsys.readouterr().out) and "PartitionFilters: []" not in plan
