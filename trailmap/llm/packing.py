"""Best-fit packing of documents into training sequences, with certified partitions.

Every partition packs its own pieces by best-fit decreasing and compares its number of
sequences with a lower bound.  Where both agree the partition is optimal and stays; the others
exchange the pieces of their unfilled sequences and pack those again."""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmap.llm.batches import bound_batches, give_back
from trailmap.sources.storage import Materializer
from trailmap.sources.tables import read_table

#: Words whose ids a task remembers before it starts afresh; they take about 100 MB.
REMEMBERED = 650_000
END_OF_DOCUMENT = 0
#: What may close a word; an apostrophe may belong to it.
CLOSING = string.punctuation.replace("'", "")


@cache
def worker_vocabulary(path: str):
    """The vocabulary, loaded once for all tasks of a Python worker: as it is; for lists of words that are letters
    only, which need none of its rules for cutting text; and which of its ids end a word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    whole = Tokenizer.from_file(path)
    letters = Tokenizer(whole.model)
    letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    letters.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    ending = np.zeros(whole.get_vocab_size(), bool)
    ending[[i for token, i in whole.get_vocab().items() if token.endswith(whole.model.end_of_word_suffix)]] = True
    return whole, letters, ending


class WordTokenizer:
    """Token ids of whole texts from a vocabulary that joins neither across white space nor across
    the end of a run of letters.  The ids of each distinct word, and of words without their
    closing punctuation, are looked up once and remembered, packed as bytes.  Each task has its own, so that
    idle workers hold no memory that later stages need."""

    def __init__(self, path: str):
        self.whole, self.letters, self.ending = worker_vocabulary(path)
        self.words: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        if new := [w for w in dict.fromkeys(words) if w not in self.words]:
            if len(self.words) > REMEMBERED:
                self.words.clear()
                new = list(dict.fromkeys(words))
            self._learn(new)
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")

    def _learn(self, words: list[str]) -> None:
        split, plain, other = [], {}, {}
        known = self.words  # a word's parts are words as well
        for word in words:
            # the vocabulary is in lower case; outside ASCII, case and accents depend on each other
            stem, closing = word.lower() if word.isascii() else word, ""
            if not stem.isalpha():
                if "<|" in word:  # it may be a special token
                    stem = word
                elif (opened := stem.rstrip(CLOSING)).lower()[-1:].isalpha():
                    stem, closing = opened, stem[len(opened) :]
                if closing and closing not in known:
                    other[closing] = None
            if stem not in known:
                # a letter's lower case may hold an accent of its own, which is no letter
                (plain if stem.lower().isalpha() else other)[stem] = None
            split.append((word, stem, closing))
        if plain:
            ids = np.array(self.letters.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            coded, start = ids.tobytes(), 0
            for part, end in zip(plain, ((np.flatnonzero(self.ending[ids]) + 1) * 4).tolist(), strict=True):
                known[part] = coded[start:end]
                start = end
        for part, coded in zip(other, self.whole.encode_batch_fast(list(other), add_special_tokens=False)):
            known[part] = array("I", coded.ids).tobytes()
        for word, stem, closing in split:
            known[word] = known[stem] + known[closing] if closing else known[stem]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32`` (and ``ids``).

    A document's ids end with id 0; null and empty texts are that id alone.  Only documents
    longer than ``capacity`` are cut, every ``capacity`` ids.  Repeated rows each give
    their own pieces.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.ids(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    row = (doc_id, piece, start, len(own), zlib.crc32(own.tobytes()))
                    rows.append((*row, own.astype(int)) if with_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
            out = pd.DataFrame(rows, columns=names)
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out
        give_back()

    bound_batches(docs.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    The largest bound of two families of dual feasible functions: one rounds pieces above
    capacity - t up to a whole sequence and drops those below t, for every t; the other
    rounds pieces down to multiples of 1/k of a sequence."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    middle = total[capacity - t] - total[t - 1]
    bounds = [int(total[-1]), int((large * capacity + middle).max())]
    x = np.arange(capacity + 1)
    for k in range(1, 21):
        whole = (k + 1) * x % capacity == 0
        scaled = np.where(whole, x * k, (k + 1) * x // capacity * capacity)
        bounds.append(-(-int((scaled * counts).sum()) // k))
    return -(-max(bounds) // capacity)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece: longest first, each into the fullest
    sequence that still has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has exactly r free places
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, used = capacity, used, used + 1
        bins[i], offsets[i] = own, capacity - room
        if left := room - length:
            by_room[left].append(own)
            rooms |= 1 << left
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, group_rows: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every piece has ``length`` 1 to ``capacity``.

    Pieces are dealt to groups of about ``group_rows``, so a task's memory is bounded.  Groups whose count of
    sequences equals its lower bound are certified.  From the others, the pieces of all
    unfilled sequences are pooled, dealt anew and packed again, as long as that saves sequences
    and more than one group has a gap.  No pieces give no rows; existing columns called
    ``sequence_id`` or ``offset`` are replaced.
    """
    keep = Materializer(pieces.sparkSession, "packing")
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    count = F.count(F.lit(1)).alias("rows")
    rows, stats = keep(pieces.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), "length"), count)
    done, turn, sequences = [], 0, None
    while stats["rows"]:
        groups = -(-stats["rows"] // group_rows)
        placed, found = keep(_pack_groups(rows, groups, capacity, turn), *_gap_metrics())
        if sequences is not None and found["sequences"] >= sequences:
            break  # the exchange saved nothing: the earlier places stand
        if done:
            done[-1] = done[-1].where(~F.col("open"))
        done.append(placed)
        if found["gaps"] < 2 or groups < 2:
            break
        exchanged = placed.where("open")
        rows, stats = exchanged.select("row", "length"), {"rows": found["open_rows"]}
        sequences, turn = found["open_sequences"], turn + 1
    if not done:
        return pieces.select(*own, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(*[F.col("row")[c].alias(c) for c in own], "sequence_id", "offset")


def _gap_metrics() -> list:
    first = F.col("offset") == 0  # one piece per sequence starts it
    return [
        F.count(F.when(first, 1)).alias("sequences"),
        F.count(F.when(first & F.col("open"), 1)).alias("open_sequences"),
        F.count(F.when(F.col("open"), 1)).alias("open_rows"),
        F.count(F.when(F.col("gap"), 1)).alias("gaps"),
    ]


def _pack_groups(rows: DataFrame, groups: int, capacity: int, turn: int) -> DataFrame:
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        gap = int(bins.max()) + 1 > fewest_sequences(lengths, capacity)
        unfilled = np.bincount(bins, weights=lengths)[bins] < capacity
        group["sequence_id"] = (turn << 56) + (int(group["group"].iloc[0]) << 24) + bins
        group["offset"], group["open"] = offsets, unfilled & gap
        group["gap"] = gap & (np.arange(len(group)) == 0)  # one mark for the group
        return group.drop(columns="group")

    schema = dealt.drop("group").schema
    for name, kind in (("sequence_id", "long"), ("offset", "long"), ("open", "boolean"), ("gap", "boolean")):
        schema = schema.add(name, kind)
    return dealt.groupBy("group").applyInPandas(pack_group, schema)


def sequences(docs: DataFrame, placed: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ids in order."""
    pieces = token_pieces(docs, tokenizer_path, capacity, with_ids=True).select("doc_id", "piece", "ids")
    put = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    return put.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])).alias("ids")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document goes in sequences of at most ``capacity`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, capacity), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
