"""Word shingles of whole texts as 64-bit hashes, and a filter of bounded size over them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

WIDTH = 5
ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of every word: what stands between ASCII white space, with A-Z in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The hash of every run of ``width`` words, in text order; a shorter text is one run, and a text
    without words has none."""
    words = word_hashes(text)
    width = min(width, len(words))
    out = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for i in range(width):
        out = (out ^ words[i : i + len(out)]) * ODD
        out ^= out >> np.uint64(32)
    return out


class FixedFilter:
    """A Bloom filter of ``2 ** BITS`` bits; its size is bounded, so it may be sent to every task.

    It can report a hash that is not in it, never miss one that is."""

    BITS = 23
    MOST_BITS = 27

    def __init__(self, held: bytes | None = None, bits: int | None = None):
        if held or bits:
            self.BITS = bits or (8 * len(held)).bit_length() - 1
        self.bits = np.frombuffer(held, np.uint8).copy() if held else np.zeros(1 << (self.BITS - 3), np.uint8)

    @classmethod
    def bits_for(cls, hashes: int) -> int:
        """Sixteen bits for each hash, so that one in seventy others passes, from 1 MB up to 16 MB.  Beyond that
        (8 million hashes) more pass, which costs time only."""
        return min(cls.MOST_BITS, max(cls.BITS, (16 * hashes - 1).bit_length()))

    def _places(self, hashes: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        for drop in (0, 23):
            at = (hashes >> np.uint64(drop)) & np.uint64((1 << self.BITS) - 1)
            yield (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.bits, byte, bit)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        (a, p), (b, q) = self._places(hashes)
        return ((self.bits[a] & p) > 0) & ((self.bits[b] & q) > 0)
