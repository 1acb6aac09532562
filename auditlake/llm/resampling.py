"""Drawing the documents whose word n-grams resemble a target corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.storing import stored, with_positions
from auditlake.llm.words import slices

BUCKETS = 10_000
LONGEST = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42

# Digits, lower-case ASCII letters and everything beyond ASCII, as UTF-8 bytes.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
SPACE = np.uint32(crc32(b" "))


class _Checksums(dict):
    """The CRC-32 of each word asked for, worked out once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = crc32(word)
        return value


@lru_cache(maxsize=32)
def _zeros(power: int) -> np.ndarray:
    """What 2**power zero bytes after it make of a CRC-32: for each of its four bytes, by its value."""
    if power:
        return _appended(_zeros(power - 1), _zeros(power - 1))
    low = np.array([crc32(bytes([value ^ 0xFF])) for value in range(256)], np.uint32) ^ np.uint32(0xFF000000)
    byte = np.arange(256, dtype=np.uint32)
    return np.stack([low, byte, byte << 8, byte << 16])


def _appended(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = table[0][crc & np.uint32(255)]
    for place in range(1, 4):
        out ^= table[place][(crc >> np.uint32(8 * place)) & np.uint32(255)]
    return out


def followed(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The part of each CRC-32 in that of longer data, ``length`` bytes of which follow.

    The CRC-32 of two pieces in a row is ``followed(first, len(second)) ^ second``.
    """
    out = crc.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero((length >> power) & 1)
        out[at] = _appended(_zeros(power), out[at])
    return out


def ngrams(texts: pa.Array, longest: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text, and for each length up to ``longest`` all runs of so many words.

    Runs are given as the CRC-32 of their words joined by a space, and the
    number of their text.  The texts are joined and searched as one.
    """
    parts = pc.ascii_lower(texts).cast(pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(parts)], pa.int32()), parts), SEPARATOR)[0].as_py()
    sizes = pc.binary_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + len(SEPARATOR))])[:-1]
    checksums = _Checksums()
    found = ((m.start(), m.end(), checksums[m[0]]) for m in WORD.finditer(joined))
    words = np.fromiter(found, [("start", np.int64), ("end", np.int64), ("crc", np.uint32)])
    text = np.searchsorted(begins, words["start"], side="right") - 1
    length = words["end"] - words["start"]

    def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        crc = words["crc"]
        yield crc, text
        after_space = followed(np.full(len(length), SPACE), length) ^ crc
        for more in range(1, longest):
            crc = followed(crc[:-1], length[more:] + 1) ^ after_space[more:]
            whole = text[more:] == text[: len(text) - more]
            yield crc[whole], text[more:][whole]

    return np.bincount(text, minlength=len(texts)), runs()


def _bucket_counts(buckets: int, longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, texts in slices(batch.column("text")):
            for crc, _ in ngrams(texts, longest)[1]:
                total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["bucket", "n"])


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many word n-grams of all texts fall into each bucket."""
    counted = docs.select("text").mapInArrow(partial(_bucket_counts, buckets, longest), "bucket int, n long")
    found = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more often the target has the n-grams of a bucket: 1000 times the logarithm of the ratio.

    Every bucket counts once more than it occurs, so that none has a ratio of zero.
    """
    buckets = len(corpus)
    ratio = ((target + 1.0) * (corpus.sum() + buckets)) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weights(gains: np.ndarray, longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            n_words, runs = ngrams(texts, longest)
            features, weight = np.zeros((2, len(texts)), np.int64)
            for crc, text in runs:
                features += np.bincount(text, minlength=len(texts))
                gained = np.bincount(text, gains[crc % np.uint32(len(gains))], len(texts))
                weight += gained.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(texts)), pa.array(n_words), pa.array(features), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"],
            )


def gumbel(doc_id: Column | str, seed: int = SEED) -> Column:
    """Random noise of each document, 1000 times a standard Gumbel variable, from its id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / float(1 << 32)))).cast("long")


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    longest: int = LONGEST,
    seed: int = SEED,
) -> DataFrame:
    """Weigh documents by their likeness to a target corpus, and draw ``percent`` of them by it.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` a ``text``.  A text's
    features are its runs of one to ``longest`` words, hashed to ``buckets``.
    Its weight is the sum over its features of how much more common their
    bucket is in the target.  The highest weights after adding random noise
    are drawn, which draws without replacement in proportion to the
    (exponential) weights.  The noise depends on ``seed`` and ``doc_id`` only.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` (with noise) and ``rank``, from 1 for the highest
    score, null if not drawn.  Equal scores go by the smaller ``doc_id``.  Only
    texts of ``min_words`` words or more are drawn, and counted for
    ``percent``.  Null texts are empty.  Rows without ``doc_id`` are weighed,
    but have no score.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weighed = rows.mapInArrow(
        partial(_weights, gains, longest), "doc_id long, n_words long, n_features long, weight long"
    )
    scored = weighed.withColumn("score", F.col("weight") + gumbel("doc_id", seed))
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    scored = stored(scored.withColumn("_eligible", eligible), "weights")
    drawn = scored.where("_eligible").count() * percent // 100
    order = [F.desc("_eligible"), F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features")]
    placed = with_positions(scored, order, "_position", "by-score")
    rank = F.when(F.col("_position") < drawn, F.col("_position") + 1)
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The documents that :func:`importance_ranks` draws, with all their columns."""
    drawn = importance_ranks(docs, target, **options).where("rank IS NOT NULL").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
