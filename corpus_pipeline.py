"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, base_dir)`` and returns what it keeps; its result is written as a table, which
the next stage reads.  Texts that are null, empty or without letters go in the first stage, rows
that repeat an id stay or go together, and an empty table gives an empty result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.decontamination import without_contaminated
from trailmap.llm.jaccard_join import one_of_each
from trailmap.llm.language_id import UNDETERMINED, fit_language_filter, identify_languages
from trailmap.llm.packing import pack_documents
from trailmap.llm.span_dedup import remove_repeated_spans
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

#: A text of which no language contains this share of n-grams is not written in any of them.
LEAST_LANGUAGE_SHARE = 0.1


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops texts without letters and texts in none of the corpus' languages; if no row names its language, only the
    former."""
    languages = fit_language_filter(docs)
    if languages is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, languages)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return kept.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents with nothing else go."""
    cut = remove_repeated_spans(docs).where((F.coalesce("n_removed", F.lit(0)) == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return without_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``: where each kept piece of text is packed."""
    keep = Materializer(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs, _ = keep(stage(spark, docs, base_dir))
    return docs
