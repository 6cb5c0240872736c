"""Finds short test items inside long documents: MinHash search partitioned by item size.

An item can only resemble a window of about its own length.  Items fall into size classes, each
document is cut into overlapping windows for every class, and a window that shares a MinHash
value with an item of its class makes a candidate, which the exact containment of the
item's shingles in the whole document then confirms or rejects.  Items of fewer words than a
shingle are looked up among the document's runs of their own length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches, give_back
from trailmap.llm.shingles import WIDTH, FixedFilter, shingles, word_hashes
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

#: Hash functions of the search.  A contained item fills a quarter of its window at least, so all
#: of them miss it with probability 0.75^64, or one in a hundred million.
HASHES = 64
SEEDS = np.random.default_rng(20).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def size_class(n: int) -> int:
    """Class c holds the items of 2^(c-1) + 1 to 2^c shingles."""
    return max(0, int(n) - 1).bit_length()


def signature_keys(own: np.ndarray, in_class: int) -> np.ndarray:
    """For windows of 2^(class + 1) shingles, half of which overlap the next: one row per window,
    holding for each hash function a key made of the function, the class and the least value."""
    step = 1 << in_class
    blocks = -(-len(own) // step)
    keys = np.empty((max(1, blocks - 1), HASHES), np.uint64)
    starts = np.arange(blocks) * step
    for i, seed in enumerate(SEEDS):
        least = np.minimum.reduceat(own * seed, starts)
        window = np.minimum(least[:-1], least[1:]) if blocks > 1 else least
        keys[:, i] = window ^ (window >> np.uint64(31)) ^ np.uint64(i * 64 + in_class)
    return keys * np.uint64(0xC2B2AE3D27D4EB4F)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _item_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for item_id, text in zip(batch["item_id"], batch["text"]):
            own = np.unique(shingles(text))
            if 0 < (n_words := len(word_hashes(text))) < WIDTH:
                rows.append((item_id, -n_words, _signed(own), _signed(own)))
            elif n_words:
                in_class = size_class(len(own))
                rows.append((item_id, in_class, _signed(own), _signed(signature_keys(own, in_class)[0])))
        yield pd.DataFrame(rows, columns=["item_id", "size_class", "own", "keys"])


def _item_filters(wanted: DataFrame) -> tuple[bytes, bytes]:
    """Filters over the shingles and over the search keys of all items, sized by their number."""
    held = wanted.agg(*[F.coalesce(F.sum(F.size(c)), F.lit(0)) for c in ("own", "keys")]).first()
    bits = FixedFilter.bits_for(max(held))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, keys = FixedFilter(bits=bits), FixedFilter(bits=bits)
        for batch in batches:
            for a, b in zip(batch["own"], batch["keys"]):
                own.add(np.asarray(a, np.int64).view(np.uint64))
                keys.add(np.asarray(b, np.int64).view(np.uint64))
        yield pd.DataFrame({"own": [own.bits.tobytes()], "keys": [keys.bits.tobytes()]})

    any_own, any_key = FixedFilter(bits=bits), FixedFilter(bits=bits)
    for part in wanted.select("own", "keys").mapInPandas(fill, "own binary, keys binary").toLocalIterator():
        any_own.bits |= np.frombuffer(part["own"], np.uint8)
        any_key.bits |= np.frombuffer(part["keys"], np.uint8)
    return any_own.bits.tobytes(), any_key.bits.tobytes()


def find_contaminated(docs: DataFrame, items: DataFrame, least_share: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, shared, item_shingles, containment)`` for every item of which at
    least ``least_share`` of the five-word shingles stand in a document.

    Items (``item_id, text``) without words match nothing; an item of fewer than five words is one shingle
    of its own length.  Rows with a null id take no part; repeated rows
    give one result.
    """
    keep = Materializer(docs.sparkSession, "decontamination")
    item_schema = "item_id long, size_class int, own array<long>, keys array<long>"
    wanted, _ = keep(
        items.where("item_id is not null").select(F.col("item_id").cast("long"), "text").mapInPandas(_item_rows, item_schema)
    )
    # a class below zero holds the items of so many words, which are too short for a shingle
    found_classes = sorted(r[0] for r in wanted.select("size_class").distinct().collect())
    classes, short = [c for c in found_classes if c >= 0], [-c for c in found_classes if c < 0]
    shared = docs.sparkSession.sparkContext.broadcast(_item_filters(wanted))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some_own, some_key = map(FixedFilter, shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(text)
                hits = np.unique(own[some_own.may_hold(own)])
                brief = [np.unique(shingles(text, n)) for n in short]
                found = [b[some_own.may_hold(b)] for b in brief]
                hits = np.unique(np.concatenate([hits, *found]))
                if not len(hits):
                    continue  # no item has a shingle of this document
                keys = [np.unique(signature_keys(own, c)) for c in classes]
                found += [k[some_key.may_hold(k)] for k in keys]
                if sum(map(len, found)):
                    rows.append((doc_id, _signed(hits), _signed(np.concatenate(found))))
            yield pd.DataFrame(rows, columns=["doc_id", "hits", "keys"])
        give_back()

    bound_batches(docs.sparkSession)
    candidates, _ = keep(
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInPandas(search, "doc_id long, hits array<long>, keys array<long>")
    )
    by_key = wanted.select("item_id", F.explode("keys").alias("key"))
    pairs = candidates.select("doc_id", F.explode("keys").alias("key")).join(by_key, "key").select("doc_id", "item_id")
    sizes = wanted.select("item_id", "own")
    checked = pairs.distinct().join(candidates.select("doc_id", "hits"), "doc_id").join(sizes, "item_id")
    counts = checked.select(
        "doc_id",
        "item_id",
        F.size(F.array_intersect("own", "hits")).cast("long").alias("shared"),
        F.size("own").cast("long").alias("item_shingles"),
    )
    share = F.col("shared") / F.col("item_shingles")
    return counts.where(share >= least_share).withColumn("containment", share).distinct()


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain a test item; rows with a null id stay."""
    found, _ = Materializer(docs.sparkSession, "contaminated")(find_contaminated(docs, items).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return find_contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
