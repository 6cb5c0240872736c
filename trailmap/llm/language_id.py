"""Language identification with one Bloom filter that knows, for each character n-gram, all
languages it occurs in.

The filter is bit-sliced: position p holds one bit per language, so one lookup answers for
all languages at once.  A text goes to the language that contains most of its n-grams, after
the share that the filter reports by mistake is taken off."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches, give_back
from trailmap.sources.tables import read_table

GRAM = 4
PROBES = 3
#: Odd multipliers: one mixes the characters, the others give the filter's positions.
MIX = 0x9E3779B97F4A7C15
SPREAD = (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)
BLOCK = 1 << 20

UNDETERMINED = "und"


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of all character n-grams of the letters of ``text``, words set apart by a space.

    Works in blocks, so memory stays bounded for texts of any length."""
    letters = " " + re.sub(r"[\W\d_]+", " ", text.lower()).strip() + " "
    codes = np.frombuffer(letters.ljust(GRAM).encode("utf-32-le", "replace"), "<u4")
    for start in range(0, len(codes) - GRAM + 1, BLOCK):
        block = codes[start : start + BLOCK + GRAM - 1].astype(np.uint64)
        hashed = np.zeros(len(block) - GRAM + 1, np.uint64)
        for i in range(GRAM):
            hashed = (hashed ^ block[i : i + len(hashed)]) * np.uint64(MIX)
            hashed ^= hashed >> np.uint64(29)
        yield hashed


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter of any script; number signs such as ½ or Ⅷ are none."""
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageFilter:
    """``slices[i, p]`` holds the bits of languages 8i to 8i+7 at position p."""

    languages: list[str]
    slices: np.ndarray
    mistaken: np.ndarray
    usual: int

    @classmethod
    def build(cls, languages: list[str], usual: str, hashes: np.ndarray, known: np.ndarray) -> LanguageFilter:
        """From n-gram hashes and, per n-gram, a row of flags, one for each language."""
        size = 1 << max(10, int(np.ceil(np.log2(8 * max(1, len(hashes))))))
        slices = np.zeros((-(-len(languages) // 8), size), np.uint8)
        packed = np.packbits(known, axis=1, bitorder="little")
        for at in cls._positions(hashes, size):
            for i, held in enumerate(slices):
                np.bitwise_or.at(held, at, packed[:, i])
        filled = [(slices[i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))]
        return cls(languages, slices, np.array(filled) ** PROBES, languages.index(usual))

    @staticmethod
    def _positions(hashes: np.ndarray, size: int) -> list[np.ndarray]:
        shift = np.uint64(64 - int(size).bit_length() + 1)
        return [hashes * np.uint64(m) >> shift for m in SPREAD]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and the share of its n-grams that language contains.

        Null and letterless texts are ``und`` with score 0.  A text whose n-grams are all
        unknown gets the most common language, with score 0; ties go to the first name."""
        if not has_letter(text):
            return UNDETERMINED, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for hashed in grams(text):
            total += len(hashed)
            at = self._positions(hashed, self.slices.shape[1])
            for i, held in enumerate(self.slices):
                mask = held[at[0]] & held[at[1]] & held[at[2]]
                popular = np.bincount(mask, minlength=256)
                for bit in range(min(8, len(self.languages) - 8 * i)):
                    hits[8 * i + bit] += popular[np.arange(256) >> bit & 1 == 1].sum()
        share = np.clip((hits / total - self.mistaken) / (1 - self.mistaken), 0, 1)
        best = int(share.argmax()) if share.any() else self.usual
        return self.languages[best], float(share[best])


def fit_language_filter(
    docs: DataFrame, rows_per_language: int = 4000, least_share: float = 0.002, rivalry: float = 0.25
) -> LanguageFilter | None:
    """Learns the filter from ``text`` and ``lang``; None if no row has both.

    It fits on a bounded sample: about ``rows_per_language`` different texts of each language, chosen by
    their hash.  A language contains an n-gram that occurs in at least ``least_share``
    of its texts and at least ``rivalry`` times as often as in the language where it is most common,
    so foreign passages and wrong labels do not blur the languages.  The n-grams kept are
    limited by the sample, and so is the filter.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counted = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("texts")).collect()
    sizes = {r["lang"]: r["n"] for r in counted}
    if not sizes:
        return None
    languages = sorted(sizes)
    keep_one_in = F.create_map(*[F.lit(x) for r in counted for x in (r["lang"], max(1.0, r["texts"] / rows_per_language))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * keep_one_in[F.col("lang")] < (1 << 20)).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                own = [np.unique(np.concatenate(list(grams(t)))) for t in texts if has_letter(t)]
                if own:
                    found, n = np.unique(np.concatenate(own), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": n})
        give_back()

    used = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    rates = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("gram")
    per_language = [
        F.sum(F.when(F.col("lang") == lang, F.col("n"))).alias(f"l{i}") for i, lang in enumerate(languages)
    ]
    share = [F.coalesce(F.col(f"l{i}"), F.lit(0)) / used.get(lang, 1) for i, lang in enumerate(languages)]
    top = F.greatest(*share) if len(share) > 1 else share[0]
    common = rates.agg(*per_language).where(top >= least_share)
    known = common.select("gram", *[((s >= least_share) & (s >= rivalry * top)).alias(f"k{i}") for i, s in enumerate(share)])
    found = known.toPandas()
    hashes = found["gram"].to_numpy(np.int64).view(np.uint64)
    usual = max(languages, key=lambda lang: sizes[lang])
    return LanguageFilter.build(languages, usual, hashes, found.drop(columns="gram").to_numpy(bool))


def identify_languages(docs: DataFrame, model: LanguageFilter | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every row (see ``LanguageFilter.predict``);
    columns already called so are replaced.  Without a model every text is ``und``."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for batch in texts:
            answers = [own.predict(t) if own else (UNDETERMINED, 0.0) for t in batch]
            yield pd.DataFrame(answers, columns=["lang_pred", "score"])
        give_back()

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    answered = docs.select(*[F.col(f"`{c}`") for c in others], predict("text").alias("__answer"))
    return answered.select(*[F.col(f"`{c}`") for c in others], "__answer.lang_pred", "__answer.score")


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of their id, that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the rows not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_language_filter(docs.where(~held_out()))
    asked = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(asked, model).drop("text")
