"""Grouping the spelling variants of words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.storing import stored
from auditlake.llm.words import slices

MIN_LETTERS = 7
MIN_COUNT = 2
MORE_COMMON = 10

# Latin letters with and without accents.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

REMEMBERED = 200_000  # distinct words counted in a task before they are passed on
BLOCK = 8192  # words indexed, and words looked up in the index, at once
CELLS = 1 << 16  # 64-bit cells of the bitsets worked on at once


def _counts(min_letters: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        words, n = pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())
        counts.clear()
        return pa.RecordBatch.from_arrays([words, n], names=["word", "n"])

    for batch in batches:
        for _, texts in slices(batch.column("text")):
            for text in pc.ascii_lower(texts).to_pylist():
                counts.update(word for word in LETTERS.findall(text) if len(word) >= min_letters)
            if len(counts) > REMEMBERED:
                yield passed_on()
    yield passed_on()


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: the words of all texts, ASCII letters in lower case, and how often they occur."""
    counted = docs.select("text").mapInArrow(partial(_counts, min_letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """For every place and letter, the set of words of one length that have it there.

    Sets are bits, 64 words to a cell, so that one operation works on 64 words.
    """

    def __init__(self, letters: np.ndarray):
        count, self.length = letters.shape
        self.codes, row = np.unique(self._code(letters, np.arange(self.length)), return_inverse=True)
        # The last row stands for letters that no word has at a place.
        self.bits = np.zeros((len(self.codes) + 1, -(-count // 64)), np.uint64)
        word = np.arange(count)[:, None]
        cell = np.broadcast_to(word >> 6, letters.shape)
        bit = np.broadcast_to(np.uint64(1) << (word & 63).astype(np.uint64), letters.shape)
        np.bitwise_or.at(self.bits, (row.reshape(letters.shape), cell), bit)
        self.every = np.bitwise_or.reduce(self.bits, axis=0)

    @staticmethod
    def _code(letters: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        return letters.astype(np.int64) + (np.int64(place) << 21 if np.isscalar(place) else place.astype(np.int64) << 21)

    def having(self, letters: np.ndarray, place: int) -> np.ndarray:
        """A row for each of ``letters``: the words that have it at ``place``."""
        code = self._code(letters, place)
        row = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return self.bits[np.where(self.codes[row] == code, row, len(self.codes))]

    def one_apart(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) one letter apart; queries have the words' length, or one letter more."""
        found = [np.zeros((2, 0), np.int64)]
        step = max(1, CELLS // self.bits.shape[1])
        for at in range(0, len(letters), step):
            query, cell, bits = self._search(letters[at : at + step])
            which, bit = np.nonzero(np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            found.append(np.stack([at + query[which], cell[which] * 64 + bit]))
        query, word = np.concatenate(found, axis=1)
        return query, word

    def _search(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        longer = letters.shape[1] - self.length
        # Words that agree with the query so far, and words that do but for one letter.
        same = np.tile(self.every, (len(letters), 1))
        one = np.zeros_like(same)
        for place in range(letters.shape[1]):
            here = self.having(letters[:, place], place) if place < self.length else np.zeros_like(same)
            if longer:  # the letter may be left out, which moves all later ones back by a place
                back = self.having(letters[:, place], place - 1) if place else np.zeros_like(same)
                one = (one & back) | same
            else:
                one = (one & here) | (same & ~here)
            same &= here
        query, cell = np.nonzero(one)
        return query, cell, one[query, cell]


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)


def _pairs(key: tuple, rows: pa.Table) -> pa.Table:
    """Words one letter apart: those of the indexed block with those of the other block."""
    length, indexed, asked = key[0].as_py(), key[2].as_py(), key[3].as_py()
    word, n = rows["word"].combine_chunks(), rows["n"].to_numpy()
    block, size = rows["block"].to_numpy(), pc.utf8_length(word).to_numpy(zero_copy_only=False)
    known = np.flatnonzero((block == indexed) & (size == length))
    left, right = [], []
    if len(known):
        index = PositionIndex(_letters(word.take(pa.array(known)).to_pylist(), length))
        for more in (0, 1):
            queries = np.flatnonzero((block == asked) & (size == length + more))
            if len(queries):
                a, b = index.one_apart(_letters(word.take(pa.array(queries)).to_pylist(), length + more))
                left.append(queries[a])
                right.append(known[b])
                if more:
                    left.append(known[b])
                    right.append(queries[a])
    a, b = (np.concatenate([*side, np.zeros(0, np.int64)]).astype(np.int64) for side in (left, right))
    return pa.table({"word": word.take(pa.array(a)), "near": word.take(pa.array(b)), "near_n": pa.array(n[b])})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that differ by one inserted, deleted or replaced letter, both ways.

    ``words`` has distinct ``word`` values and ``n``.  Two such words have the
    first or the last half of the shorter one in common, so words meet in
    groups by length and half.  Large groups are cut into blocks of about BLOCK
    words, and every two blocks are compared through a :class:`PositionIndex`.

    Returns ``word``, ``near`` and ``near_n``, the ``n`` of ``near``.
    """
    parts = words.count() // BLOCK + 1
    size = F.length("word")
    # The shorter word of a pair has the word's own length, or a letter less.
    halves = [
        F.struct(length.alias("length"), F.xxhash64(F.lit(side), half(F.col("word"), F.floor(length / 2).cast("int"))).alias("half"))
        for length in (size, size - 1)
        for side, half in (("first", F.left), ("last", F.right))
    ]
    grouped = words.select("word", "n", F.explode(F.array(*halves)).alias("at")).select(
        "word", "n", "at.length", F.pmod("at.half", F.lit(parts)).alias("part")
    )
    blocks = grouped.groupBy("length", "part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word", F.lit("block")), "blocks").cast("int")
    both_ways = F.expr(
        "array_distinct(flatten(transform(sequence(0, blocks - 1),"
        " other -> array(struct(block AS indexed, other AS asked), struct(other AS indexed, block AS asked)))))"
    )
    met = (
        grouped.join(blocks, ["length", "part"])
        .withColumn("block", own)
        .withColumn("met", F.explode(both_ways))
        .select("length", "part", "met.indexed", "met.asked", "block", "word", "n")
    )
    pairs = met.groupBy("length", "part", "indexed", "asked").applyInArrow(_pairs, "word string, near string, near_n long")
    return pairs.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """From ``word`` and ``form``, the last word that following the forms leads to, as ``root``."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots",
        )
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, more_common: int = MORE_COMMON
) -> DataFrame:
    """Find the usual spelling of each rare word in a corpus.

    ``docs`` needs a ``text``; a null text has no words.  Words are runs of
    Latin letters, ASCII ones in lower case, of ``min_letters`` letters or more
    that occur at least ``min_count`` times in all texts.  Two words are near if
    one inserted, deleted or replaced letter turns one into the other.

    Returns a row per word: ``word``, ``form`` (its most common near word, of
    equally common ones the first in code-point order, if it is ``more_common``
    times as common, else null), ``root`` (where following the forms ends; the
    word itself without a form), ``n``, ``n_near`` (how many near words it has)
    and ``form_n``.
    """
    words = stored(word_counts(docs, min_letters, min_count), "words")
    commonest = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), commonest.alias("best"))
    common = -F.col("best.minus_n") >= F.col("n") * more_common
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, -F.col("best.minus_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
