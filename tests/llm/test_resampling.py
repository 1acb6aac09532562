"""Importance resampling against plain counting, feature by feature."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from auditlake.llm.resampling import followed, importance_ranks, ngrams, resampled
from tests.llm.rows import ODD_TEXTS, documents, prose

BUCKETS = 500


def features(text: str | None) -> list[bytes]:
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", (text or "").encode().lower().decode())
    return [" ".join(words[i : i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs: list[tuple], target: list, percent: int) -> dict:
    count = lambda texts: Counter(crc32(f) % BUCKETS for t in texts for f in features(t))
    corpus, wanted = count([t for _, t in docs]), count(target)
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + BUCKETS) / ((corpus[b] + 1) * (t + BUCKETS))))
    out = {}
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain(crc32(f) % BUCKETS) for f in found)
        noise = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
    long = [d for d, text in docs if len(re.findall(r"[^\W_]+", text or "")) >= 20]
    for rank, doc_id in enumerate(sorted(long, key=lambda d: (-out[d][2], d))[: len(long) * percent // 100], 1):
        out[doc_id][3] = rank
    return out


def test_checksums_of_joined_data():
    rng = random.Random(1)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(n)) for n in [0, 1, 2, 3, 7, 64, 300, 70_000]]
    first, second = (np.array([crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    joined = followed(first, np.array([len(b) for _, b in pairs])) ^ second
    assert joined.tolist() == [crc32(a + b) for a, b in pairs]


def test_no_run_of_words_crosses_texts():
    n_words, runs = ngrams(pa.array(["", "one two", "", "Drei ÉÉ vier", "!", "five"]), 3)
    assert n_words.tolist() == [0, 2, 0, 3, 0, 1]
    found = sorted((int(t), int(c)) for crc, text in runs for c, t in zip(crc, text))
    want = [(1, b"one"), (1, b"two"), (1, b"one two"), (5, b"five")]
    want += [(3, w.encode()) for w in ("drei", "ÉÉ", "vier", "drei ÉÉ", "ÉÉ vier", "drei ÉÉ vier")]
    assert found == sorted((t, crc32(w)) for t, w in want)


def test_agrees_with_plain_counting(spark):
    rng = random.Random(7)
    texts = [*ODD_TEXTS, *(prose(rng, rng.randint(1, 80)) for _ in range(80))]
    texts += [texts[-1]] * 3
    target = [None, "", *(prose(rng, 30) for _ in range(5)), texts[20]]
    docs = documents(spark, texts)
    got = importance_ranks(docs, documents(spark, target).select("text"), percent=30, buckets=BUCKETS)
    want = expected(list(enumerate(texts)), target, 30)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == want
    drawn = resampled(docs, documents(spark, target), percent=30, buckets=BUCKETS)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {d for d, row in want.items() if row[3]}


@pytest.mark.parametrize("texts, ids", [([], []), ([None, "", "a b"], [None, 1, 1])])
def test_empty_tables_and_missing_ids(spark, texts, ids):
    got = importance_ranks(documents(spark, texts, ids), documents(spark, []), min_words=0, percent=100).collect()
    assert sorted(r.n_features for r in got) == ([0, 0, 3] if texts else [])
    assert all((r.score is None) == (r.doc_id is None) == (r["rank"] is None) for r in got)
