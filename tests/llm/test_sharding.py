from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from trailmap.llm.sharding import contiguous_shards, document_shards, text_bytes, write_shards


def check(rows, shards):
    total = sum(r.size for r in rows)
    for s in range(shards):
        own = sorted((r for r in rows if r.shard == s), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / shards) <= max(r.size for r in rows)


def test_documents_are_contiguous_and_balanced(spark, sf0001):
    rows = document_shards(spark, sf0001).collect()
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
    check(rows, 8)
    assert [r.shard for r in sorted(rows, key=lambda r: r.doc_id)] == sorted(r.shard for r in rows)


def test_odd_rows(spark, tmp_path):
    # made-up rows: null ids and texts, repeats, an emoji, and columns named like the results
    made = [(None, None, 1), (3, "é😀", 2), (3, "é😀", 2), (3, "", 3), (9, None, 4), (9, "x" * 5000, 5)]
    df = spark.createDataFrame(made, "doc_id long, text string, size int").withColumns(
        {"slot": F.lit("old"), "shard": F.lit("old"), "row": F.lit("kept"), "part": F.lit(1)}
    )
    out = contiguous_shards(df, text_bytes(), 3)
    rows = out.collect()
    assert sorted((r.size, r.row, r.part) for r in rows) == [(s, "kept", 1) for s in (1, 2, 2, 3, 4, 5)]
    for s in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert contiguous_shards(df.limit(0), text_bytes(), 3).collect() == []
    write_shards(df.drop("shard"), str(tmp_path / "shards"), 2)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(made)
