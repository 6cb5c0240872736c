"""Collocations: phrases whose words stand together more often than their parts would by chance.

Frequent phrases are found by dynamic itemset counting.  The documents are dealt into shards, which are
scanned in a cycle, each scan a Spark job.  Lengths are interleaved: a longer phrase is counted from the first scan at which
both phrases it consists of (without its last and without its first word) have reached the threshold, until it has
seen every shard once.  So most phrases are done long before a scan per length would be, and no count is an estimate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches
from trailmap.llm.shingles import ODD, FixedFilter
from trailmap.sources.storage import Materializer, run_id, work_dir
from trailmap.sources.tables import read_table

LONGEST = 5
#: Stands for the end of a piece; no word holds it.
END = b"."
_CLEAN = bytes(
    END[0] if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c | 32 if 65 <= c <= 90 else c for c in range(256)
)
#: Text bytes whose phrases a task counts at once.
BLOCK = 8 << 20
COUNTS = "lang string, words int, phrase binary, n long"


#: The phrase filter has a bit for so many bytes of text, within these powers of two.
FILTER_BYTES, FILTER_BITS = 64, (16, 26)


class PhraseFilter(FixedFilter):
    """The phrases that have reached the threshold, in ``2 ** bits`` bits; all filters of a run are of one size.

    A phrase taken for a frequent one by mistake only makes longer ones be counted in vain."""

    def __init__(self, bits: int):
        self.BITS = bits
        super().__init__()

    @classmethod
    def of(cls, phrases: DataFrame, size: int) -> PhraseFilter:
        """From ``lang`` and ``phrase``; what reaches the driver is limited by the filter's size."""

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())
                hashes = np.array([_phrase_hash(lang, phrase) for lang, phrase in rows], np.uint64)
                at = np.concatenate([(byte << 3) + np.log2(bit).astype(np.int64) for byte, bit in cls(size)._places(hashes)])
                bits = np.uint64(1) << (at & 63).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(bits.view(np.int64))], ["slot", "bits"])

        found = phrases.select("lang", "phrase").mapInArrow(places, "slot long, bits long")
        rows = found.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toPandas()
        own = cls(size)
        own.bits.view(np.int64)[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
        return own


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of all but its last word, and that word's."""
    out = (first ^ last) * ODD
    return out ^ (out >> np.uint64(32))


def _phrase_hash(lang: str, phrase: bytes) -> int:
    found = _word_hashes([lang.encode()])
    for word in _word_hashes(phrase.split()):
        found = _joined(found, word)
    return int(found[0])


def block_phrases(
    lang: str, words: list[bytes], seen: int, reached: PhraseFilter, before: PhraseFilter | None
) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """``(length, phrases, counts)`` for the words of one block, piece ends included.

    The first ``seen`` words are the last ones of the block before: only phrases that go beyond them count.
    ``reached`` holds the frequent phrases of now, ``before`` those at the last scan of this shard (None:
    there was none): what was active then has been counted here."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    names, codes = coded.dictionary, coded.indices.to_numpy()
    single = _word_hashes(names.to_pylist())
    is_end = np.asarray(pc.equal(names, END))

    texts, hashes = names, _joined(_word_hashes([lang.encode()]), single)
    ids = np.where(is_end[codes], -1, codes).astype(np.int64)
    if before is None:
        counts = np.bincount(codes[seen:], minlength=len(names))
        counts[is_end] = 0
        yield 0, pa.array([b""], pa.binary()), np.array([counts.sum()])
        yield 1, texts, counts
    known = reached.may_hold(hashes)
    old = before.may_hold(hashes) if before else np.zeros(len(hashes), bool)
    for length in range(2, LONGEST + 1):
        first, rest = ids[:-1], ids[1:]
        at = np.flatnonzero((first >= 0) & (rest >= 0) & known[first] & known[rest])
        if not len(at):
            return
        kinds, example, place = np.unique(
            first[at] * len(names) + codes[at + length - 1], return_index=True, return_inverse=True
        )
        counts = np.bincount(place[at + length > seen], minlength=len(kinds))
        done = old[first[at[example]]] & old[rest[at[example]]]
        start, last = kinds // len(names), kinds % len(names)
        texts = pc.binary_join_element_wise(texts.take(pa.array(start)), names.take(pa.array(last)), b" ")
        yield length, texts, np.where(done, 0, counts)
        hashes = _joined(hashes[start], single[last])
        known = reached.may_hold(hashes)
        old = done & before.may_hold(hashes) if before else np.zeros(len(hashes), bool)
        ids = np.full(len(first), -1, np.int64)
        ids[at] = place


def _scan(shard: DataFrame, reached: PhraseFilter, before: PhraseFilter | None) -> DataFrame:
    """What one scan adds to the counts."""
    context = shard.sparkSession.sparkContext
    shared = context.broadcast((reached, before))

    def count(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        data = b" . ".join(texts).translate(_CLEAN).replace(END, b" . ")
        start, carried = 0, []
        while start < len(data):
            stop = data.find(b" ", start + BLOCK)
            words = carried + data[start : stop if stop >= 0 else len(data)].split()
            for length, phrases, counts in block_phrases(lang, words, len(carried), *shared.value):
                met = np.flatnonzero(counts)
                columns = [pa.array([lang] * len(met), pa.string()), pa.array(np.full(len(met), length, np.int32))]
                columns += [phrases.take(pa.array(met)), pa.array(counts[met].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])
            start = stop if stop >= 0 else len(data)
            carried = words[1 - LONGEST :]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                held.setdefault(lang, []).append(text)
                size += len(text)
            if size > BLOCK:
                for lang, texts in held.items():
                    yield from count(lang, texts)
                held, size = {}, 0
        for lang, texts in held.items():
            yield from count(lang, texts)

    return shard.mapInArrow(scan, COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 100, shards: int = 3) -> DataFrame:
    """``(lang, words, phrase, n)``: every phrase of up to ``LONGEST`` words that occurs ``least`` times in its
    language (null: ``und``), and with 0 words the number of all words.

    Texts are cut into pieces at ``.,;:!?`` and line ends, pieces into words at spaces and tabs; only A-Z is
    lower-cased.  Overlapping occurrences all count, and so do repeated documents."""
    spark = docs.sparkSession
    bound_batches(spark)
    keep = Materializer(spark, "phrases")
    path = work_dir(spark, "phrase-shards", run_id())
    dealt = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard"),
    )
    dealt.write.partitionBy("shard").parquet(path)
    stored = spark.read.schema("lang string, text binary, shard int").parquet(path)

    n_bytes = stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = min(max((n_bytes // FILTER_BYTES).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    reached = [PhraseFilter(size)]  # at the start of each scan
    totals = spark.createDataFrame([], f"{COUNTS}, since int")
    # ends when a whole cycle has made no further phrase frequent: then nothing is left to count
    while len(reached) <= shards or (reached[-1].bits != reached[-1 - shards].bits).any():
        scan = len(reached) - 1
        before = reached[scan - shards] if scan >= shards else None
        new = _scan(stored.where(F.col("shard") == scan % shards), reached[scan], before)
        added = totals.unionByName(new.withColumn("since", F.lit(scan))).groupBy("lang", "words", "phrase")
        summed = added.agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        # a phrase that has seen every shard and stayed rare is dropped
        totals, _ = keep(summed.where((F.col("n") >= least) | (F.col("since") + shards - 1 > scan)))
        reached.append(PhraseFilter.of(totals.where((F.col("n") >= least) & F.col("words").between(1, LONGEST - 1)), size))
    return totals.where(F.col("n") >= least).select("lang", "words", F.col("phrase").cast("string").alias("phrase"), "n")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` collocations of each language of ``docs``.

    A phrase of two or more words that occurs ``a`` times scores ``floor(1000 * a * n / (l * r))``, where ``n`` counts the language's words and
    ``l`` and ``r`` the occurrences of its two parts, cut where that is lowest (ties: the first such cut).
    Phrases that only occur inside one longer phrase are left out.  Ties go by ``a``, then by phrase."""
    keep = Materializer(docs.sparkSession, "collocations")
    frequent, _ = keep(frequent_phrases(docs, least))
    found = frequent.where("words > 1").withColumnRenamed("n", "a")
    split = F.split("phrase", " ")

    inner = found.where("words > 2").select(
        "lang",
        F.explode(
            F.array(
                F.array_join(F.slice(split, F.lit(1), F.col("words") - 1), " "),
                F.array_join(F.slice(split, F.lit(2), F.col("words") - 1), " "),
            )
        ).alias("phrase"),
        "a",
    )
    whole = found.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice(split, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(split, F.col("cut") + 1, F.col("words")), " ").alias("rest"),
    )
    counted = frequent.where("words > 0")
    of_first = counted.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    of_rest = counted.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # the words of a language, on every task: languages are few, but their number has no bound, so Spark picks the join
    sizes = frequent.where("words = 0").select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("part"))
    scored = (
        cuts.join(of_first, ["lang", "first"])
        .join(of_rest, ["lang", "rest"])
        .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)).cast("int"))
        .join(sizes, ["lang", "part"])
        .withColumn(
            "score",
            F.expr("(1000 * cast(a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)"),
        )
    )
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.select("lang", "phrase", "best.*")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collocations of every language of the documents."""
    return collocations(read_table(spark, base_dir, "documents"))
