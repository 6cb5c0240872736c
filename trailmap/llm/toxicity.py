"""Toxicity scores from weak supervision.

Many small voters (words of a lexicon, and patterns that match how a word begins) each say
"toxic" or nothing.  A generative model estimates from their agreement how accurate and how
correlated they are, and gives every training text a probability; a linear classifier
learns from those and scores the corpus."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches
from trailmap.llm.language_id import held_out
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

#: Lengths of the word beginnings that patterns match.
STEMS = (4, 5, 6)
#: The share of given labels that the label model expects to be wrong.
GIVEN_ERRS = 0.05
WORD = re.compile(r"\w+")


def terms_of(word: str) -> list[str]:
    """A word and, marked with a star, its beginnings."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def terms(text: str | None) -> set[str]:
    """All words of a text, in lower case, and their beginnings."""
    return {t for word in set(WORD.findall((text or "").lower())) for t in terms_of(word)}


def association(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Likelihood ratio (G squared) of a term's texts being toxic more often than ``share``;
    0 if they are not."""
    n = toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        g = 2 * (
            np.where(toxic > 0, toxic * np.log(toxic / (n * share)), 0)
            + np.where(clean > 0, clean * np.log(clean / (n * (1 - share))), 0)
        )
    return np.where(toxic > n * share, g, 0)


def label_model(
    votes: np.ndarray, share: float, rows: np.ndarray | None = None, given: np.ndarray | None = None, rounds: int = 50
) -> np.ndarray:
    """Probability that each text is toxic, from an n x m matrix of votes (1: says toxic);
    ``rows`` says how many texts each line stands for.

    Where labels are ``given``, the voters' rates and correlations are taken from those, and each text's label is estimated
    once, with the given one as a further voter that errs in ``GIVEN_ERRS`` of its votes: voters of a
    language with few texts then keep their say.

    Expectation maximisation over the unknown label: each voter has a rate of voting on toxic
    and on clean texts.  Voters that still agree once the label is known are correlated, and their
    evidence is divided by the number of voters they echo."""
    votes = votes.astype(float)
    rows = np.ones(len(votes)) if rows is None else rows
    posterior = np.where(votes.any(axis=1), 0.9, 0.02) if given is None else given.astype(float)
    for _ in range(rounds if given is None else 1):
        toxic, clean = rows * posterior, rows * (1 - posterior)
        hit = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        miss = np.minimum((clean @ votes + 0.05) / (clean.sum() + 1), hit)
        rest = votes - np.outer(posterior, hit) - np.outer(1 - posterior, miss)
        common = (rest.T * rows) @ rest
        spread = np.sqrt(np.diag(common)) + 1e-9
        echoes = np.maximum(np.clip(common / np.outer(spread, spread), 0, 1).sum(axis=0), 1)
        says, silent = np.log(hit / miss) / echoes, np.log((1 - hit) / (1 - miss)) / echoes
        odds = np.log(share / (1 - share)) + votes @ says + (1 - votes) @ silent
        if given is not None:
            odds += np.log((1 - GIVEN_ERRS) / GIVEN_ERRS) * (2 * given - 1)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


def logistic(features: np.ndarray, target: np.ndarray, rows: np.ndarray, steps: int = 2000) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-regularised logistic regression on soft targets, by
    accelerated gradient steps; ``rows`` says how many texts each line stands for."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(float)
    weights, ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    ridge = np.append(np.full(features.shape[1], 0.02), 0.0)
    step = 1 / (np.linalg.norm((x.T * rows) @ x, 2) / 4 + ridge.max())
    for i in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - step * (x.T @ (rows * (p - target)) + ridge * ahead)
        ahead = new + i / (i + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    intercept: float

    def scorer(self):
        """A function from a text to its probability; it remembers the words it has met."""
        stems = [(n, {t[:-1] for t in self.weights if t[-1] == "*" and len(t) == n + 1}) for n in STEMS]

        def score(text: str | None) -> float:
            met = set()
            for word in set(WORD.findall((text or "").lower())):
                if word in self.weights:
                    met.add(word)
                for n, own in stems:
                    if len(word) > n and word[:n] in own:
                        met.add(word[:n] + "*")
            odds = self.intercept + sum(self.weights[t] for t in sorted(met))
            return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        return score


def fit_toxicity(labelled: DataFrame, max_rows: int = 12_000, max_terms: int = 800) -> ToxicityModel:
    """Learns from ``text`` and ``toxic`` (0 or 1); rows with a null in either are left out.

    It fits on all rows, or if they are over ``max_rows``, on about so many different texts, chosen by their hash.  Voters are
    the up to ``max_terms`` terms most tied to toxic texts.  Without a toxic row, or without any such term,
    every text scores the toxic share of the sample (0 without rows).
    """
    keep = Materializer(labelled.sparkSession, "toxicity")
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull()).select("text", "toxic")
    n_all, n_texts = rows.agg(F.count("*"), F.approx_count_distinct("text")).first()
    part = max_rows / max(max_rows, n_texts)
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part * (1 << 20)).distinct()
    sample, _ = keep(picked if n_all > max_rows else rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                own = Counter(t for text in texts for t in terms(text))
                yield pd.DataFrame({"term": list(own), "toxic": toxic, "n": list(own.values())})

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_rows, n_toxic = sum(totals.values()), totals.get(1, 0)
    if not 0 < n_toxic < n_rows:
        share = n_toxic / max(1, n_rows)
        return ToxicityModel({}, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    share = n_toxic / n_rows
    by_term = (
        sample.mapInPandas(count, "term string, toxic int, n long")
        .groupBy("term")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
        .where((F.col("bad") >= 3) & (F.col("bad") > 3 * share / (1 - share) * F.col("good")))
    )
    # the frequent ones first: their association can be judged
    found = by_term.orderBy(F.desc(F.col("bad") - F.col("good")), "term").limit(4 * max_terms).toPandas()
    found["g"] = association(found["bad"].to_numpy(float), found["good"].to_numpy(float), share)
    found = found[found["g"] > 16].sort_values(["g", "term"], ascending=[False, True]).head(max_terms)
    voters = {t: i for i, t in enumerate(found["term"])}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [sorted(voters[t] for t in terms(text) if t in voters) for text in batch["text"]]
            yield pd.DataFrame({"votes": own, "toxic": batch["toxic"]})

    lines = sample.mapInPandas(vote, "votes array<int>, toxic int").groupBy("votes", "toxic").count().toPandas()
    votes = np.zeros((len(lines), len(voters)), np.uint8)
    for row, own in zip(votes, lines["votes"]):
        row[np.asarray(own, int)] = 1
    if not voters:
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    counts = lines["count"].to_numpy(float)
    weights, intercept = logistic(votes, label_model(votes, share, counts, lines["toxic"].to_numpy()), counts)
    return ToxicityModel({t: float(w) for t, w in zip(voters, weights)}, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of each text (null: empty) being toxic; an
    existing column ``score`` is replaced."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value.scorer()
        for batch in texts:
            yield batch.map(own).astype(float)

    return docs.withColumn("score", score("text"))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """``text, toxic`` of the labelled rows of ``docs``, or of about ``max_rows`` different texts if there are more.

    They are chosen by id and text hash; only the texts chosen are moved."""
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    hashed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash")).join(known, "doc_id")
    texts, _ = Materializer(docs.sparkSession, "labelled")(hashed.groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id")))
    part = max_rows / max(max_rows, texts.count())
    picked = texts.where(F.pmod("hash", F.lit(1 << 20)) < part * (1 << 20)).select("doc_id", "toxic")
    return docs.join(F.broadcast(picked), "doc_id").select("text", "toxic")  # at most about max_rows ids


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from labelled rows that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(labelled_texts(docs.where(~held_out()), labels.where(~held_out())))
    scored = score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
