"""Removes passages that repeat across documents.

Texts are cut into sentences, and those further into short pieces, at places that only depend on the words next to
them.  Every run of several pieces in a row, of twenty words or a little more, is hashed and joined with all
other runs; only the first place of a repeated run keeps its words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches, give_back
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

#: A sentence ends after . ! or ? before white space, and at a line break.
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n\s*")
WORD = re.compile(r"\s*\S+\s*")
#: A run has as many pieces as it takes to hold so many words.
RUN_WORDS = 20
#: Of so many places in a row, at least one is a cut.  So any 50 words that two texts share hold a whole run,
#: wherever they stand: cuts agree from 7 words inside, one comes within 8, and a run has at most 27.
WINDOW = 8
#: A span is stored as one number: its first word times this, plus its words, which are always fewer.
SPAN = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def word_ends(text: str) -> np.ndarray:
    """The positions at which the words of ``text`` end, white space after them included."""
    return np.cumsum([len(word) for word in WORD.findall(text)], dtype=np.int64)


def _span_hashes(own: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the words from ``first`` to before ``stop``, from the hashes of all words."""
    powers, inverses = (np.full(len(own) + 1, base).cumprod(dtype=np.uint64) for base in (BASE, INVERSE))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * powers[:-1], dtype=np.uint64)])
    out = (before[stop] - before[first]) * inverses[first] + (stop - first).astype(np.uint64)
    return (out ^ (out >> np.uint64(32))) * BASE


def _least_of_window(hashes: np.ndarray) -> np.ndarray:
    """Which hashes are the least of any ``WINDOW`` in a row; windows may reach over the ends."""
    edge = np.full(WINDOW - 1, np.iinfo(np.uint64).max)
    least = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, hashes, edge]), WINDOW).min(axis=1)
    return np.lib.stride_tricks.sliding_window_view(least, WINDOW).max(axis=1) == hashes


def runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and span (first word, end) of each run to compare: from every cut on, and up to every end of a sentence.

    A text of fewer than twenty words is one run if it has several sentences, else it has none."""
    text = text or ""
    words = text.encode("utf-8", "replace").decode().lower().split()
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    breaks = np.unique([0, *np.searchsorted(word_ends(text), ends, "right"), len(words)])
    if len(words) < RUN_WORDS:
        spans = np.array([[0, len(words)]] if len(breaks) > 2 else np.zeros((0, 2)), np.int64)
        return _span_hashes(own, *spans.T), spans
    nearby = (own[:-1] ^ (own[1:] * BASE)) * INVERSE
    cuts = np.union1d(np.flatnonzero(_least_of_window(nearby)) + 1, breaks)
    stop = np.searchsorted(cuts, cuts + RUN_WORDS)
    onward = np.stack([cuts, cuts[np.minimum(stop, len(cuts) - 1)]], axis=1)[stop < len(cuts)]
    late = breaks[breaks >= RUN_WORDS]
    back = np.stack([cuts[np.searchsorted(cuts, late - RUN_WORDS, "right") - 1], late], axis=1)
    spans = np.unique(np.concatenate([onward, back]), axis=0)
    return _span_hashes(own, *spans.T), spans


def without_words(text: str | None, spans: list | None) -> str | None:
    """``text`` without the words that the spans, as stored, cover."""
    if text is None or spans is None or not len(spans):
        return text
    ends = word_ends(text)
    gone = np.zeros(len(ends), bool)
    for span in spans:
        gone[span // SPAN : span // SPAN + span % SPAN] = True
    return "".join(text[a:b] for a, b, out in zip([0, *ends], ends, gone) if not out)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: where each document has runs that stand earlier in the corpus, by
    ``doc_id`` and place; documents without such runs have no row, nor have rows with a null id."""
    keep = Materializer(docs.sparkSession, "spans")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(text) for text in batch["text"]]
            if found:
                ids = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(own) for own, _ in found])
                own, spans = (np.concatenate(part) for part in zip(*found))
                stored = spans[:, 0] * SPAN + spans[:, 1] - spans[:, 0]
                yield pd.DataFrame({"run": own.view(np.int64), "doc_id": ids, "span": stored})
            del batch, found
        give_back()

    bound_batches(docs.sparkSession)
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    spans, _ = keep(known.mapInPandas(hashed, "run long, doc_id long, span long"))
    # all runs are counted by their hash alone; only repeated ones, as a rule few, take their places along
    repeated, _ = keep(spans.groupBy("run").count().where("count > 1").select("run"))
    shared, _ = keep(spans.join(repeated, "run"))
    keep.discard(1)
    origin = F.struct("doc_id", "span")
    # stored, so that Spark can split a run that very many documents share when it joins
    firsts, _ = keep(shared.groupBy("run").agg(F.min(origin).alias("origin")))
    return (
        shared.join(firsts, "run")
        .where(origin != F.col("origin"))
        .groupBy("doc_id")
        .agg(F.collect_set("span").alias("spans"))
    )


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_removed``, the characters cut.

    The first document by ``doc_id`` keeps a passage, later ones lose it; a copy of a whole
    document keeps an empty text, unless it is one sentence of under twenty words.  Of a passage that starts or ends inside
    a sentence, up to 15 words may stay at that end.  Passages of under twenty words within longer texts stay.  White space and case do not count in
    comparisons.  Ids must be unique (repeated rows are one document); rows with a null id
    or text stay as they are.
    """
    keep = Materializer(docs.sparkSession, "repeated")
    found, _ = keep(repeated_spans(docs).select(F.col("doc_id").alias("__doc"), F.col("spans").alias("__spans")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_words(t, s) for t, s in zip(texts, spans)], dtype=object)

    columns = [c for c in docs.columns if c != "n_removed"]
    joined = docs.join(found, F.col("doc_id") == F.col("__doc"), "left")
    kept = joined.withColumn("__kept", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(cut("text", "__spans")))
    return kept.select(
        *[F.col("__kept").alias("text") if c == "text" else F.col(f"`{c}`") for c in columns],
        (F.length("text") - F.length("__kept")).alias("n_removed"),
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one already has."""
    return remove_repeated_spans(read_table(spark, base_dir, "documents").select("doc_id", "text"))
