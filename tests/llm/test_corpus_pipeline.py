from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] >= 0.97 * counts[0] and counts[-1] > 0.5 * counts[0]
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_documents_without_a_language_stay(spark, sf0001):
    # made-up rows: letters of any script count, number signs do not
    texts = ["Some words", "день", "½ Ⅷ 12", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, sf0001)
    assert {r.doc_id for r in kept.collect()} == {0, 1} and kept.columns == docs.columns
    assert corpus_pipeline.known_language(spark, docs.limit(0), sf0001).count() == 0
