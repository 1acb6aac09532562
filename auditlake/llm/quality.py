"""Rejecting junk and toxic documents with a classifier trained on weak labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.storing import stored
from auditlake.llm.words import mixed, slices, text_bytes, words_of

FEATURES = 1 << 20
# Words also count by their first bytes, which join the forms of a word.
PREFIXES = (6, 8)
MIN_WORDS = 10
MAX_TRAINING_DOCS = 8000

BAD, FINE, ABSTAIN = 1, 0, -1

INSULTS = (
    "bastard", "clown", "disgusting", "dumb", "filth", "garbage", "idiot", "idiotic", "imbecile",
    "jerk", "loser", "moron", "moronic", "pathetic", "scum", "stupid", "trash", "vermin", "worthless",
)

SIGN, CAPITAL, LETTER = np.zeros((3, 256), bool)
SIGN[[*b"!\"#$%&()*+/<=>@[\\]^_`{|}~"]] = True
CAPITAL[65:91] = True
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True

# Shares that ordinary prose rarely reaches.
STYLES = {"signs": 0.1, "capitals": 0.5, "repeats": 0.2, "bars": 0.2}


@dataclass
class Evidence:
    """What is known of some texts: shares of each style (a column each), and features by text."""

    styles: np.ndarray
    counts: np.ndarray
    text: np.ndarray
    feature: np.ndarray
    words: np.ndarray


def _evidence(texts: pa.Array) -> Evidence:
    data, begins = text_bytes(texts)
    words = words_of(texts, prefixes=PREFIXES)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(texts)), count)
    total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[begins])
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    letters = np.maximum(total(LETTER[data]), 1)
    some = np.maximum(count, 1)
    styles = np.stack(
        [
            total(SIGN[data]) / np.maximum(np.diff(begins), 1),
            total(CAPITAL[data]) / letters,
            np.bincount(text[again], minlength=len(texts)) / some,
            total(data == ord("|")) / some,
        ],
        axis=1,
    )
    tenths = np.minimum(styles * 10, 10).astype(np.int64)
    kinds = [words.hashes, *(p ^ np.uint64(i + 1) for i, p in enumerate(words.prefixes))]
    long = np.flatnonzero(count >= MIN_WORDS)  # a few words have no style
    by_style = mixed((np.arange(len(STYLES)) * 16 + tenths[long] + 7).astype(np.uint64).ravel())
    feature = np.concatenate([*kinds, by_style]) >> np.uint64(44)
    text = np.concatenate([np.tile(text, len(kinds)), np.repeat(long, len(STYLES))])
    return Evidence(styles, count, text, feature.astype(np.int64), words.hashes)


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(text * FEATURES + feature)
    return both // FEATURES, both % FEATURES


def _half(ids: np.ndarray) -> np.ndarray:
    return (mixed(ids.astype(np.uint64)) & np.uint64(1)).astype(np.int64)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            found = _evidence(texts)
            text, feature = _distinct(found.text, found.feature)
            ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(texts)), lists], names=["doc_id", "features"]
            )


def _vote_rows(marked: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes of each heuristic: for junk one by each style, for toxicity two by words."""
    insults = np.sort(words_of(pa.array(INSULTS)).hashes)
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for at, texts in slices(batch.column("text")):
            own, found = ids[at : at + len(texts)], _evidence(texts)
            styles = np.where(found.styles > list(STYLES.values()), BAD, ABSTAIN)
            styles[found.counts < MIN_WORDS] = ABSTAIN
            # Marked words come from labelled documents of the other half.
            hit = marked[1 - _half(own)[found.text], found.feature]
            text, _ = _distinct(found.text[hit], found.feature[hit])
            marks = np.bincount(text, minlength=len(texts))
            by_marks = np.where(marks > 3, BAD, ABSTAIN)
            near = np.minimum(np.searchsorted(insults, found.words), len(insults) - 1)
            insulting = np.bincount(found.text[: len(near)][insults[near] == found.words], minlength=len(texts))
            by_insults = np.where(insulting > 1, BAD, ABSTAIN)
            votes = np.column_stack([styles, by_marks, by_insults]).astype(np.int8)
            columns = [pa.array(np.ascontiguousarray(v)) for v in votes.T]
            yield pa.RecordBatch.from_arrays([pa.array(own), *columns], names=["doc_id", *VOTES])


VOTES = [*STYLES, "marked_words", "insults"]
JUNK_VOTES = [*STYLES, "labelled_junk"]
TOXIC_VOTES = ["marked_words", "insults", "labelled_toxic"]


def label_model(votes: np.ndarray, rows: np.ndarray, turns: int = 50) -> np.ndarray:
    """The probability that each pattern of votes means a bad document.

    ``votes`` has a row for each pattern and a column for each labeller,
    ``rows`` how many documents have the pattern.  Expectation-maximisation
    estimates how often each labeller says what about bad and about fine
    documents, taking labellers as independent of each other; one that
    abstains says nothing about the document.  The last
    labeller is the labels given: they are taken to be right nearly always,
    so that they settle what the others are measured against.
    """
    said = np.stack([votes == v for v in (BAD, FINE, ABSTAIN)], axis=2)
    bad = np.where((votes == BAD).any(axis=1), 0.9, 0.05)
    for _ in range(turns):
        weight = np.stack([bad * rows, (1 - bad) * rows])
        prior = (weight.sum(axis=1) + 1) / (rows.sum() + 2)
        # Labellers are taken to be right more often than wrong before any are counted.
        expected = np.tile(np.array([[2.0, 1.0, 1.0], [0.1, 3.0, 1.0]])[:, None], (1, votes.shape[1], 1))
        expected[:, -1] = np.array([[0.495, 0.005, 0.5], [0.005, 0.495, 0.5]]) * 10 * (rows.sum() + 1)
        counts = np.einsum("cp,plv->clv", weight, said) + expected
        chance = np.log(counts / counts.sum(axis=2, keepdims=True))
        both = np.log(prior)[:, None] + np.einsum("plv,clv->cp", said[:, :, :2], chance[:, :, :2])
        bad = 1 / (1 + np.exp(np.clip(both[1] - both[0], -50, 50)))
    return bad


@dataclass
class Scorer:
    """A linear model on hashed features: their weights and what is added to the sum."""

    weights: np.ndarray
    bias: float

    def scores(self, text: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        used = self.weights[feature] != 0
        text, feature = _distinct(text[used], feature[used])
        total = np.bincount(text, self.weights[feature], minlength=texts) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def train_scorer(text: np.ndarray, feature: np.ndarray, bad: np.ndarray, turns: int = 200) -> Scorer:
    """Logistic regression on the probabilities ``bad``, over features that speak for bad documents.

    Features enter with the logarithm of how much more often they stand in bad
    documents, which leaves little for the regression to learn.
    """
    n = len(bad)
    in_bad = np.bincount(feature, bad[text], minlength=FEATURES)
    in_all = np.bincount(feature, minlength=FEATURES)
    ratio = np.log((in_bad + 1) / (bad.sum() + 2)) - np.log((in_all - in_bad + 1) / (n - bad.sum() + 2))
    ratio[(in_all < 3) | (ratio < 0.7)] = 0
    used = ratio[feature] > 0
    text, feature = text[used], feature[used]
    value = ratio[feature]
    weights, bias = np.full(FEATURES, 0.3), -3.0
    seen, seen_bias = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(turns if n else 0):
        total = np.bincount(text, weights[feature] * value, minlength=n) + bias
        wrong = 1 / (1 + np.exp(-np.clip(total, -50, 50))) - bad
        slope = np.bincount(feature, wrong[text] * value, minlength=FEATURES) / n + 1e-5 * weights
        seen += slope**2
        weights -= 0.1 * slope / np.sqrt(seen)
        seen_bias += wrong.mean() ** 2
        bias -= 0.3 * wrong.mean() / np.sqrt(seen_bias)
    return Scorer((weights * ratio).astype(np.float32), float(bias))


def _scored(junk: Scorer, toxic: Scorer, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            found = _evidence(texts)
            scores = [pa.array(s.scores(found.text, found.feature, len(texts))) for s in (junk, toxic)]
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(at, len(texts)).columns, *scores], names=[*batch.schema.names, "junk", "toxic"]
            )


def _marked_words(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, half: np.ndarray) -> np.ndarray:
    """For each half of the labelled documents, the features found almost only in toxic ones."""
    marked = np.zeros((2, FEATURES), bool)
    for h in (0, 1):
        own = half[text] == h
        bad = np.bincount(feature[own & (toxic[text] == 1)], minlength=FEATURES) + 0.1
        fine = np.bincount(feature[own & (toxic[text] == 0)], minlength=FEATURES) + 0.1
        there = (half == h) & (toxic >= 0)
        odds = (bad / fine) * ((toxic[there] == 0).sum() + 1) / ((toxic[there] == 1).sum() + 1)
        marked[h] = (bad > 4) & (odds > 20)
    return marked


def train_quality(docs: DataFrame, labels: DataFrame) -> tuple[Scorer, Scorer]:
    """Train scorers for junk and for toxic documents.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id``,
    ``quality`` (0 is junk) and ``toxic`` (1 is toxic) for some of them, each
    of which may be null.  Heuristics vote on every document: shares of signs,
    capitals, repeated words and bars speak for junk; insults, and words found
    almost only in documents labelled toxic, for toxicity.  The labels given
    are one more voter, the most trusted one.  The scorers learn from the votes' joint verdict on at most MAX_TRAINING_DOCS
    labelled documents, chosen by a hash.
    """
    label = lambda c, bad: F.when(F.col(c) == bad, BAD).when(F.col(c).isNotNull(), FINE).otherwise(ABSTAIN)
    given = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    given = given.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        label("quality", 0).alias("labelled_junk"), label("toxic", 1).alias("labelled_toxic"),
    )
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = given.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCS)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text")
    sample = sample.mapInArrow(_feature_rows, "doc_id long, features array<int>").join(F.broadcast(chosen), "doc_id")
    sample = sample.toArrow().combine_chunks()
    ids = sample["doc_id"].to_numpy()
    lists = sample["features"].combine_chunks()
    text = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())) if len(ids) else np.zeros(0, np.int64)
    feature = lists.flatten().to_numpy().astype(np.int64)
    marked = _marked_words(text, feature, sample["labelled_toxic"].to_numpy(), _half(ids))

    schema = ", ".join(["doc_id long", *(f"{v} byte" for v in VOTES)])
    votes = stored(docs.mapInArrow(partial(_vote_rows, marked), schema), "votes").join(given, "doc_id", "left")
    votes = votes.fillna(ABSTAIN, ["labelled_junk", "labelled_toxic"])
    all_votes = [*VOTES, "labelled_junk", "labelled_toxic"]
    # As many rows as there are patterns of votes.
    patterns = votes.groupBy(*all_votes).count().toPandas()
    of_sample = votes.join(F.broadcast(chosen.select("doc_id")), "doc_id").toPandas().drop_duplicates("doc_id")
    of_sample = of_sample.set_index("doc_id").loc[ids]
    scorers = []
    for own in (JUNK_VOTES, TOXIC_VOTES):
        counted = patterns.groupby(own)["count"].sum().reset_index()
        bad = label_model(counted[own].to_numpy(), counted["count"].to_numpy(float))
        verdict = dict(zip(map(tuple, counted[own].to_numpy().tolist()), bad))
        target = np.array([verdict[tuple(v)] for v in of_sample[own].to_numpy().tolist()])
        scorers.append(train_scorer(text, feature, target))
    return scorers[0], scorers[1]


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add to every document the probabilities that it is ``junk`` and that it is ``toxic``.

    See ``train_quality``.  Existing columns of these names are replaced.  Null
    and empty texts have nothing that speaks against them.
    """
    docs = docs.drop("junk", "toxic")
    schema = ", ".join([f"`{c}` {t}" for c, t in docs.dtypes] + ["junk double", "toxic double"])
    return docs.mapInArrow(partial(_scored, *train_quality(docs, labels)), schema)


def acceptable(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely fine than junk, and than toxic, with both probabilities."""
    return with_quality(docs, labels).where("junk < 0.5 AND toxic < 0.5")
