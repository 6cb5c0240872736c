"""Links documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The global order of shingles (by hash) is cut into fragments.  Each fragment sees its part of every document
and counts, on its own, how much of the document other documents share.  Summed per document, these partial
counts leave only documents that can have a partner at all.  Their least common shingles, of which two linked
documents have one in common, bring candidates into families, and inside a family the partial
overlaps of each pair are summed again over fragments.  No list of all pairs is ever written."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches, give_back
from trailmap.llm.shingles import shingles
from trailmap.operators.components import component_labels
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

#: Two sets link if 100 * intersection >= LEAST * union.
LEAST = 80
#: Text bytes behind one fragment, and shingles compared in one task.
FRAGMENT_BYTES = 8 << 20
TASK_SHINGLES = 400_000

#: A batch of documents with their postings in one part: one row instead of a row per shingle.
LAYOUT = {"ids": np.int64, "sizes": np.int32, "lengths": np.int32, "hashes": np.uint64, "spread": np.int32}
PACKED = "part long, " + ", ".join(f"{name} binary" for name in LAYOUT)


def _packed(part: int, *arrays: np.ndarray) -> pd.DataFrame:
    held = [a.astype(kind).tobytes() for a, kind in zip(arrays, LAYOUT.values())]
    return pd.DataFrame([[part, *held]], columns=["part", *LAYOUT])


def _unpacked(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in LAYOUT.items()]


def _dealt(
    parts: np.ndarray, ids: np.ndarray, sizes: np.ndarray, owner: np.ndarray, hashes: np.ndarray, spread: np.ndarray
) -> Iterator[pd.DataFrame]:
    """One packed row for each part that postings (owner, hash, spread; sorted by owner) go to."""
    order = np.argsort(parts, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
        if len(own):
            held, lengths = np.unique(owner[own], return_counts=True)
            yield _packed(parts[own[0]], ids[held], sizes[held], lengths, hashes[own], spread[own])


def _occurrences(hashes: np.ndarray) -> np.ndarray:
    """How often each hash occurs, in about half the memory that ``np.unique`` needs to tell."""
    order = np.argsort(hashes)
    held = hashes[order]
    starts = np.flatnonzero(np.append(True, held[1:] != held[:-1])[: len(held)])
    counts = np.diff(starts, append=len(held)).astype(np.int32)
    out = np.empty(len(hashes), np.int32)
    out[order] = np.repeat(counts, counts)
    return out


def shared_sets(docs: DataFrame, keep: Materializer) -> DataFrame:
    """Per document: ``doc_id, n`` (its distinct shingles), and, if at least 80 % of them occur in other
    documents too, those ``shared`` shingles (packed, rarest first), the ``probes`` of them by
    which a partner must be found, and ``content``, equal for equal sets."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(docs.sparkSession.sparkContext.defaultParallelism, text_bytes // FRAGMENT_BYTES)
    width = np.uint64((1 << 64) // fragments + 1)
    none = np.zeros(0)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            sets = [np.unique(shingles(text)) for text in batch["text"]]
            ids, sizes = batch["doc_id"].to_numpy(np.int64), np.array([len(s) for s in sets])
            hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            unsized, unknown = np.zeros(len(ids)), np.zeros(len(hashes))
            yield from _dealt((hashes // width).astype(np.int64), ids, unsized, owner, hashes, unknown)
            # only here has a document its size; this also lists those that share nothing
            yield _packed(ids[0] % fragments, ids, sizes, np.zeros(len(ids)), none, none)
            del batch, sets, hashes, owner, unknown
        give_back()

    def count(fragment: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, lengths, hashes, _ = _unpacked(fragment)
        spread, owner = _occurrences(hashes), np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        common, listed = np.flatnonzero(spread > 1), np.flatnonzero(lengths == 0)
        out = list(_dealt((ids % fragments)[owner[common]], ids, sizes, owner[common], hashes[common], spread[common]))
        for part in np.unique(ids[listed] % fragments):
            own = listed[ids[listed] % fragments == part]
            out.append(_packed(part, ids[own], sizes[own], lengths[own], none, none))
        del hashes, spread, owner
        give_back()
        return pd.concat(out) if out else _packed(0, *[none] * 5)

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, lengths, hashes, spread = _unpacked(part)
        known, where = np.unique(ids, return_inverse=True)
        totals = np.zeros(len(known), np.int64)
        np.maximum.at(totals, where, sizes)
        owner = np.repeat(where, lengths)
        order = np.lexsort((hashes, spread, owner))
        owner, hashes = owner[order], hashes[order]
        fresh = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
        owner, hashes = owner[fresh], hashes[fresh]
        counts = np.bincount(owner, minlength=len(known))
        rows = []
        for doc_id, n, own in zip(known.tolist(), totals.tolist(), np.split(hashes, np.cumsum(counts)[:-1])):
            needed = -(-LEAST * n // 100)  # of n shingles, so many must be a partner's too
            if not n or len(own) < needed:
                rows.append((doc_id, n, None, None, None))
                continue
            # a partner has one of the n - needed + 1 rarest; those that nobody shares come first
            probes = own[: len(own) - needed + 1].view(np.int64)
            whole = len(own) == n
            content = xxhash.xxh3_128_digest(np.sort(own).tobytes()) if whole else str(doc_id).encode()
            rows.append((doc_id, n, own.tobytes(), probes, content))
        del hashes, spread, owner, order
        give_back()
        return pd.DataFrame(rows, columns=["doc_id", "n", "shared", "probes", "content"])

    bound_batches(docs.sparkSession)
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    counted = known.mapInPandas(cut, PACKED).groupBy("part").applyInPandas(count, PACKED)
    schema = "doc_id long, n long, shared binary, probes array<long>, content binary"
    return keep(counted.groupBy("part").applyInPandas(gather, schema))[0]


def linked_rows(sets: list[np.ndarray], sizes: np.ndarray, piece: int = 1 << 16) -> list[tuple[int, int]]:
    """Pairs of rows that connect all rows which links connect, found by walking the links; each row is at most
    once the second of a pair, and the first ones are never second.

    A row is compared with all rows not yet reached at once: its shingles' lists of owners are read fragment by
    fragment (``piece`` entries), and each adds its partial overlaps to the sums."""
    links: list[tuple[int, int]] = []
    left = np.ones(len(sets), bool)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    n_tokens = int(token.max()) + 1

    def index(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.flatnonzero(rows[owner])
        own = own[np.argsort(token[own], kind="stable")]
        return owner[own], np.searchsorted(token[own], np.arange(n_tokens + 1))

    owners, bounds = index(left)
    indexed = int(left.sum())
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start], queue = False, [start]
        while queue:
            row = queue.pop()
            if 2 * left.sum() < indexed:
                owners, bounds = index(left)
                indexed = int(left.sum())
            if not indexed:
                return links
            own = token[starts[row] : starts[row + 1]]
            overlap = np.zeros(len(sets), np.int64)
            lengths = bounds[own + 1] - bounds[own]
            cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // piece, prepend=0)) if lengths.sum() > piece else []
            for tokens, counts in zip(np.split(own, cuts), np.split(lengths, cuts)):
                if total := int(counts.sum()):
                    at = np.arange(total) + np.repeat(bounds[tokens] - np.cumsum(counts) + counts, counts)
                    overlap += np.bincount(owners[at], minlength=len(sets))
            union = sizes[row] + sizes - overlap
            for other in np.flatnonzero(left & (100 * overlap >= LEAST * union)).tolist():
                links.append((start, other))
                left[other] = False
                queue.append(other)
    return links


def _links_in_families(sets: DataFrame, keep: Materializer) -> DataFrame:
    """Links that connect all connected documents of ``sets`` (``doc_id, n, shared, probes``)."""
    probes = sets.select("doc_id", F.explode("probes").alias("probe"))
    lead = probes.groupBy("probe").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead != last")
    candidates = probes.join(lead, "probe").select(F.col("doc_id").alias("src"), F.col("lead").alias("dst")).distinct()
    families, _ = keep(component_labels(candidates.where("src != dst"), keep))
    members, _ = keep(
        families.withColumnRenamed("node", "doc_id").join(sets.select("doc_id", "n"), "doc_id")
    )
    tasks = members.agg(F.ceil(F.coalesce(F.sum("n"), F.lit(0)) / TASK_SHINGLES)).first()[0] + 1

    def link(group: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(s, np.uint64) for s in group["shared"]]
        ids = group["doc_id"].to_numpy()
        pairs = linked_rows(own, group["n"].to_numpy(np.int64))
        return pd.DataFrame([(ids[a], ids[b]) for a, b in pairs], columns=["src", "dst"])

    def compared(rows: DataFrame, blocks: DataFrame, every_two: bool = False) -> DataFrame:
        """Links within each block of a family, or within ``every_two`` of its blocks."""
        others = F.sequence(F.lit(0), F.col("blocks") - 1) if every_two else F.array("block")
        placed = (
            rows.join(blocks, "component")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(others))
            .where((F.lit(not every_two)) | (F.col("block") != F.col("other")))
            .select(
                "doc_id",
                F.when(F.col("blocks") > 1, F.col("component")).alias("family"),  # small ones share tasks
                F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).alias("task"),
                F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"),
            )
        )
        held = placed.join(sets.select("doc_id", "n", "shared"), "doc_id")
        return held.groupBy("family", "task", "low", "high").applyInPandas(link, "src long, dst long")

    def cut(rows: DataFrame) -> DataFrame:
        """How many blocks each family needs, so that a task can hold one."""
        return rows.groupBy("component").agg(F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("blocks"))

    # A family too large for one task is linked block by block, and then only those that nothing has linked to
    # an earlier document meet again, until that links no more.
    blocks, stats = keep(cut(members), F.count_if(F.col("blocks") > 1).alias("large"))
    links, _ = keep(compared(members, blocks))
    found = links
    if stats["large"]:
        large = blocks.where("blocks > 1")
        left, apart = members.join(large, "component", "left_semi"), None
        while True:
            left = left.join(links.select(F.col("dst").alias("doc_id")), "doc_id", "left_anti")
            several = left.groupBy("component").count().where("count > 1")
            left, stats = keep(left.join(several, "component", "left_semi"), F.count("*").alias("n"))
            if stats["n"] in (0, apart):
                break
            apart = stats["n"]
            links, _ = keep(compared(left, cut(left)))
            found = found.unionByName(links)
        if stats["n"]:  # these families may hold links between documents that do not stand for their blocks
            rest = members.join(left, "component", "left_semi")
            found = found.unionByName(keep(compared(rest, large, every_two=True))[0])
    return found


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links lead to.  Words are what stands between ASCII white space, with
    A-Z in lower case.  A text of fewer than five words is one shingle; a null or empty one has none and links with nothing.  Rows with a
    null id are left out, and repeated rows give one row.
    """
    keep = Materializer(docs.sparkSession, "similar")
    sets = shared_sets(docs, keep)
    partners = sets.where("shared is not null")
    copies, _ = keep(partners.groupBy("content").agg(F.min("doc_id").alias("first")))
    distinct = partners.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    links = _links_in_families(distinct, keep)
    same = partners.select("doc_id", "content").join(copies, "content").where("doc_id != first")
    edges = links.unionByName(same.select(F.col("doc_id").alias("src"), F.col("first").alias("dst")))
    labels = component_labels(edges, keep).withColumnRenamed("node", "doc_id")
    return sets.join(labels, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each group of similar documents; rows with a null id stay."""
    keep = Materializer(docs.sparkSession, "one-of-each")
    dropped, _ = keep(similar_documents(docs).where("component_id != doc_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_similarity_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of similar documents that every document belongs to."""
    return similar_documents(read_table(spark, base_dir, "documents"))
