from __future__ import annotations

from pyspark.sql import functions as F

from trailmap.llm.language_id import document_languages, fit_language_filter, grams, identify_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    found = document_languages(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    unseen = [r for r in rows if r.held_out]
    wrong = [(r.doc_id, r.lang, r.lang_pred, r.score, r.text[:60]) for r in unseen if r.lang != r.lang_pred]
    assert len(unseen) > 200 and len(wrong) <= 0.03 * len(unseen), wrong
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    # made-up words of two invented languages
    made = [("aba baba abab " * 5, "xa"), ("zuzu uzuz zuz " * 5, "xz"), (None, "xa"), ("text", None)]
    model = fit_language_filter(spark.createDataFrame(made, "text string, lang string"))
    texts = [None, "", "12 %% _", "baba", "ZUZU", "qqqq", "a", "zuz " * 600_000, "😀 baba"[2:]]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "n int, text string, score string")
    rows = [(r.lang_pred, r.score > 0) for r in identify_languages(df, model).orderBy("n").collect()]
    und, none = ("und", False), ("xa", False)
    assert rows[:6] == [und, und, und, ("xa", True), ("xz", True), none]
    assert rows[7:] == [("xz", True), ("xa", True)]
    assert fit_language_filter(df.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in identify_languages(df, None).collect()} == {"und"}


def test_blocks_join_up():
    whole = "abcdefg " * 200_000
    assert sum(map(len, grams(whole))) == len(whole.strip()) + 2 - 3


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    candidates = spark.range(3000).selectExpr("concat('zzz qqq xxx ', id) as text")
    hot = candidates.orderBy(F.expr("pmod(xxhash64(text), 1 << 20)")).first()[0]
    rows = [(f"the river runs below the old bridge {i}", "en") for i in range(300)]
    copies = spark.range(20_000).select(F.lit(hot).alias("text"), F.lit("en").alias("lang"))
    model = fit_language_filter(spark.createDataFrame(rows, "text string, lang string").union(copies), rows_per_language=100)
    assert model.predict("the old bridge")[1] > 0.8
