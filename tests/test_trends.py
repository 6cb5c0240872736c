"""Rising articles against plain sums over a dictionary of daily views."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from tests.conftest import duck_for
from trailmap.plans.log_jobs import DAILY_TITLE_PAIRS_SQL, trending_articles

K = 10


def articles_by_name(con):
    pages = con.execute("SELECT page_id, page_namespace, page_title, page_is_redirect FROM page WHERE lang = 'en'").fetchall()
    by_id = {p[0]: p for p in pages}
    by_title = {p[1:3]: p for p in pages}
    names = defaultdict(set)
    for page_id, namespace, title, is_redirect in pages:
        if namespace == 0 and not is_redirect:
            names[title].add(page_id)
    for start, namespace, title in con.execute("SELECT rd_from, rd_namespace, rd_title FROM redirect WHERE lang = 'en'").fetchall():
        source, target = by_id.get(start), by_title.get((namespace, title))
        if source and target and source[1] == 0 and target[1] == 0 and not target[3]:
            names[source[2]].add(target[0])
    return names, {i: p[2] for i, p in by_id.items()}


def test_table_equals_sums_of_daily_views(spark, sf001):
    con = duck_for(sf001)
    names, titles = articles_by_name(con)
    views, from_source = Counter(), Counter()
    for day, prev, curr, n in con.execute(DAILY_TITLE_PAIRS_SQL).fetchall():
        for page_id in names.get(curr, ()):
            views[page_id, day] += n
            from_source[page_id, day, prev] += n
    week = [dt.timedelta(days=d) for d in range(1, 8)]
    first = con.execute("SELECT min(make_date(year, month, day)) FROM webrequest").fetchone()[0]
    growth, sources = defaultdict(dict), defaultdict(dict)
    for (page_id, day), n in views.items():
        if day >= first + week[-1]:
            growth[day][page_id] = 7 * n - sum(views[page_id, day - d] for d in week if (page_id, day - d) in views)
    for (page_id, day, prev), n in from_source.items():
        sources[page_id, day][prev] = 7 * n - sum(from_source.get((page_id, day - d, prev), 0) for d in week)

    found = defaultdict(dict)
    for r in trending_articles(spark, sf001, K).where("lang = 'en'").collect():
        found[r.day][r.page_id] = round(7 * (r.views - r.baseline))
        assert (r.page_title, r.views) == (titles[r.page_id], views[r.page_id, r.day])
        assert sources[r.page_id, r.day][r.source] == max(sources[r.page_id, r.day].values())
    assert found and set(found) == {day for day, own in growth.items() if max(own.values()) > 0}
    for day, own in found.items():
        assert all(growth[day][i] == g for i, g in own.items())
        assert sorted(own.values(), reverse=True) == sorted((g for g in growth[day].values() if g > 0), reverse=True)[:K]


def test_every_language_and_an_empty_log(spark, sf001, tmp_path):
    found = trending_articles(spark, sf001)
    assert found.select("lang").distinct().count() > 1
    for name in ("page", "redirect", "wiki_site"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{sf001}/webrequest.parquet").limit(0).write.parquet(f"{tmp_path}/webrequest.parquet")
    assert trending_articles(spark, str(tmp_path)).collect() == []
