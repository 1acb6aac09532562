"""Benchmark passages in training documents, found with spaced seeds."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.storing import stored
from auditlake.llm.words import Words, mixed, powers, slices, words_of

# Words under a 1 must agree, those under a 0 may differ.  Together the masks
# find every stretch of 10 to 19 words with four fifths equal, wherever the
# changed words stand; any longer one holds such a stretch.
MASKS = ("110101011", "1101111", "11110011", "111111", "111001011")
MIN_WORDS = 10
SAME, OF = 4, 5  # so many of so many words must be equal
BLOCK_BYTES = 16 << 20

OVERLAPS = (
    "doc_id long, item_id long, words long, same_words long, doc_word long, item_word long"
)


def _seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words under a mask laid at every place where it fits its text; the places."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    place = np.flatnonzero(np.arange(len(ends)) + len(mask) <= ends)
    up, _ = powers(19)
    out = np.zeros(len(place), np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            out += words.hashes[place + i] * up[i + 1]
    return mixed(out), place


class _Items:
    """Benchmark items with their seeds in sorted order."""

    def __init__(self, items: pa.Table):
        texts = items.column("text").combine_chunks()
        self.ids = items.column("item_id").to_numpy()
        self.words = words_of(texts.cast(pa.string()).fill_null(""))
        self.seeds = []
        for mask in MASKS:
            seed, place = _seeds(self.words, mask)
            order = np.argsort(seed, kind="stable")
            seed, place = seed[order], place[order]
            there = np.zeros(1 << 20, bool)
            there[seed >> np.uint64(44)] = True
            self.seeds.append((seed, place, there))

    def hits(self, words: Words) -> np.ndarray:
        """Distinct (document, item, word of the document minus word of the item) that share a seed."""
        found = []
        for mask, (seeds, places, there) in zip(MASKS, self.seeds):
            seed, place = _seeds(words, mask)
            near = np.flatnonzero(there[seed >> np.uint64(44)])
            seed, place = seed[near], place[near]
            left, right = np.searchsorted(seeds, seed), np.searchsorted(seeds, seed, side="right")
            times = right - left
            at = np.repeat(left - np.cumsum(times) + times, times) + np.arange(times.sum())
            theirs, ours = places[at], np.repeat(place, times)
            doc = np.searchsorted(words.first, ours, side="right") - 1
            item = np.searchsorted(self.words.first, theirs, side="right") - 1
            found.append(np.stack([doc, item, ours - theirs], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlap(self, words: Words, doc: int, item: int, shift: int) -> tuple[int, int, int, int] | None:
        """The longest overlap of a document and an item at one shift: words, equal words, first words."""
        start = max(words.first[doc], self.words.first[item] + shift)
        end = min(words.first[doc + 1], self.words.first[item + 1] + shift)
        same = words.hashes[start:end] == self.words.hashes[start - shift : end - shift]
        # Enough words of a stretch are equal if the score does not fall from its begin to its end.
        score = np.concatenate([[0], np.cumsum(np.where(same, OF - SAME, -SAME))])
        highest_ahead = np.maximum.accumulate(score[::-1])[::-1]
        stops = np.searchsorted(-highest_ahead, -score, side="right") - 1
        # The longest stretch; of several, the one with most equal words.
        begin = int(((stops - np.arange(len(score))) * len(score) + score[stops] - score).argmax())
        stop = int(stops[begin])
        if stop - begin < MIN_WORDS:
            return None
        return (
            stop - begin, int(same[begin:stop].sum()),
            int(start + begin - words.first[doc]), int(start - shift + begin - self.words.first[item]),
        )


def _overlaps(items: _Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
            for at, texts in slices(batch.column("text")):
                words = words_of(texts)
                for doc, item, shift in items.hits(words).tolist():
                    if found := items.overlap(words, doc, item, shift):
                        key = (at + doc, item)
                        best[key] = max(best.get(key, found), found)
            rows = [[ids[doc].as_py(), int(items.ids[item]), *found] for (doc, item), found in best.items()]
            names = ["doc_id", "item_id", "words", "same_words", "doc_word", "item_word"]
            columns = list(zip(*rows)) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find passages that documents share with benchmark items, a few words changed or not.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  Fixed masks are laid over every place of both; the hash of the
    words they let through is the same if only masked words differ.  Around each
    pair of equal hashes the texts are compared word by word: an overlap has at
    least ten words, four fifths of them equal, wherever the changed ones stand.

    The benchmark goes to the tasks in blocks of about BLOCK_BYTES of text,
    and all documents are read once for each block.  What one block finds is
    written before the next is read, so benchmarks of any size work in the
    memory that one block takes.

    Returns a row for each document and item that overlap, with the longest
    overlap: its number of words and of equal words, and its first word (from
    0) in either text.  Items with equal texts are reported under the smallest
    ``item_id``.  Null and empty texts, and texts under ten words, overlap
    with nothing; items without ``item_id`` are left out.
    """
    items = (
        benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
        .groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    overlaps = lambda b: docs.mapInArrow(_overlaps(_Items(items.where(block == b).toArrow())), OVERLAPS)
    if blocks == 1:
        return overlaps(0)
    return reduce(DataFrame.unionAll, [stored(overlaps(b), "overlaps") for b in range(blocks)])
