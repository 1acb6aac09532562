"""Hashing the words of many texts at once.

A word is a run of letters and digits, without regard to case; every
character beyond ASCII counts as a letter.  Texts arrive as an Arrow array and
are worked on in slices, so that memory stays bounded however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # small enough for the arrays on a slice to stay in the processor's cache
RADIX = 0x9E3779B97F4A7C15

IS_WORD = np.zeros(256, bool)
IS_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


@dataclass
class Words:
    """The words of some texts: ``hashes[first[i]:first[i + 1]]`` are those of text ``i``.

    ``start`` and ``end`` are their places in the bytes of all texts together.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prefixes: list[np.ndarray]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse modulo 2**64."""
    up, down = np.full(1 << bits, RADIX, np.uint64), np.full(1 << bits, pow(RADIX, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text begins (one more than texts)."""
    first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if first[0] == first[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(first), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first[0] : first[-1]]
    return data, first.astype(np.int64) - first[0]


def slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column of about ``size`` bytes each, nulls as empty texts,
    with the number of their first row."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.string()).fill_null("")
    if not len(texts):
        return
    _, first = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(first, first[at] + size, side="right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


def words_of(texts: pa.Array, prefixes: tuple[int, ...] = (), in_place: bool = False) -> Words:
    """Hash every word of ``texts``; for each length in ``prefixes``, also the word's first bytes.

    With ``in_place``, only ASCII letters lose their case, so that the words'
    places hold for the texts as given.
    """
    data, begins = text_bytes(pc.ascii_lower(texts) if in_place else pc.utf8_lower(texts))
    size = len(data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = IS_WORD[data]
    cuts = begins[:-1][begins[:-1] < size]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    before[cuts] = False
    after[cuts[cuts > 0] - 1] = False
    start, end = np.flatnonzero(here & ~before), np.flatnonzero(here & ~after) + 1
    up, down = powers(max(19, int(size).bit_length()))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:size], out=total[1:])
    back = down[start]
    of_bytes = lambda stop: mixed((total[stop] - total[start]) * back)
    return Words(
        of_bytes(end),
        np.searchsorted(start, begins),
        start,
        end,
        [of_bytes(np.minimum(end, start + n)) for n in prefixes],
    )


def shingles_of(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every ``length`` words in a row, and where each text's shingles begin.

    A text of fewer words, but one at least, has a single shingle of all its words.
    """
    n = np.diff(words.first)
    count = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    padded = np.concatenate([words.hashes, np.zeros(length, np.uint64)])
    up, _ = powers(19)
    out = np.zeros(len(place), np.uint64)
    for i in range(length):
        out += padded[place + i] * up[i + 1]
    for i in np.flatnonzero((n > 0) & (n < length)):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        out[first[i]] = (own * up[1 : len(own) + 1]).sum(dtype=np.uint64)
    return mixed(out), first


class Runs:
    """Hashes of runs of words, whatever place in their text they start at."""

    def __init__(self, words: Words):
        up, self.down = powers(max(19, len(words.hashes).bit_length()))
        self.total = np.zeros(len(words.hashes) + 1, np.uint64)
        np.cumsum(words.hashes * up[: len(words.hashes)], out=self.total[1:])

    def sums(self, start: np.ndarray, end: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
        """Sums for the words from ``start`` to ``end``, as if they stood at place ``at`` of a run."""
        return (self.total[end] - self.total[start]) * self.down[start - at]

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed(self.sums(start, end))
