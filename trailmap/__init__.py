"""trailmap: navigation graphs of an encyclopedia site, built from its request log on Spark.

The library turns raw HTTP request logs into a weighted, directed graph of how readers move
between articles: for each (referring page, article) pair, how many requests made that move,
and whether it followed a link, came from outside the site, or neither.  Around that job sit
the reports and data-quality audits a team needs to trust and explore the graph.

Everything is a lazy Spark DataFrame plan built from Spark's own functions; nothing passes
through the driver.

Sub-packages:

* ``trailmap.sources``   reading the request log and dimensions, snapshots, TSV export.
* ``trailmap.functions`` column expressions (referer parsing, title extraction).
* ``trailmap.operators`` DataFrame -> DataFrame steps of the build, reports and audits.
* ``trailmap.plans``     whole jobs that read tables from a folder and compose operators.
* ``trailmap.streaming`` the incremental, Structured Streaming versions of some jobs.
"""

from trailmap.site import SOURCE_PAGES, Site

__all__ = ["SOURCE_PAGES", "Site"]
