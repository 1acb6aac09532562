"""Fingerprints: equal for equal texts, alike for edited ones, and as a plain version gives them."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from auditlake.llm.fingerprints import BIN_BITS, PIECES, SAMPLED, fingerprint, likeness, signature
from tests.llm.rows import ODD_TEXTS, documents, prose

PLACES = 1 << 26


def hashes(spark, rows: list[list], kind: str) -> list[int]:
    """Spark's 64-bit hash of each value."""
    if not rows:
        return []
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"i int, v {kind}").repartition(4)
    value = F.xxhash64("v") if kind.startswith("array") else F.xxhash64("v.a", "v.b")
    return [r.h for r in df.select("i", value.alias("h")).orderBy("i").collect()]


def plain_signature(spark, text: str | None) -> list[int]:
    pieces = re.findall(r"[^ \t\n\x0b\f\r]{1,8}", text or "")
    signed = lambda x: (x + (1 << 63)) % (1 << 64) - (1 << 63)
    kmers = [signed(h << 26) >> 26 for h in hashes(spark, [pieces[i : i + PIECES] for i in range(len(pieces))], "array<string>")]
    before: dict[int, int] = {}
    numbered = []
    for kmer in kmers:
        numbered.append((kmer, before.get(kmer, 0)))
        before[kmer] = before.get(kmer, 0) + 1
    labels = [signed(h << 26) for h in hashes(spark, numbered, "struct<a: long, b: int>")]
    bins: dict[int, list] = {}
    for place, label in enumerate(labels):
        bins.setdefault((label % (1 << 64)) >> (64 - BIN_BITS), []).append((label, place))
    numbers = sorted(bins, key=lambda b: min(bins[b]))
    chosen = [[label for label, _ in sorted(sorted(bins[b])[:SAMPLED], key=lambda x: x[1])] for b in numbers]
    return [(b << 16) + h % (1 << 16) for b, h in zip(numbers, hashes(spark, chosen, "array<long>"))]


def test_agrees_with_a_plain_version(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "again " * 500, *(prose(rng, n) for n in (1, 4, 30, 400))]
    rows = documents(spark, texts).select("doc_id", signature("text").alias("s")).collect()
    for row in rows:
        assert row.s == plain_signature(spark, texts[row.doc_id]), texts[row.doc_id]


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(4)
    sentences = [prose(rng, 12) for _ in range(60)]
    text = " ".join(sentences)
    cases = {
        "same": text,
        "one word": text.replace(" ", " new ", 1),
        "a tenth": " ".join(sentences[:54] + [prose(rng, 12) for _ in range(6)]),
        "half": " ".join(sentences[:30] + [prose(rng, 12) for _ in range(30)]),
        "other": " ".join(prose(rng, 12) for _ in range(60)),
        "backwards": " ".join(sentences[::-1]),
    }
    df = spark.createDataFrame([(k, text, v) for k, v in cases.items()], "name string, a string, b string")
    got = {r.name: r.like for r in df.select("name", likeness(signature("a"), signature("b")).alias("like")).collect()}
    assert got["same"] == 1 and got["other"] == 0
    assert got["same"] >= got["one word"] > got["a tenth"] > got["half"] > 0.15
    # The same words in another order are less alike than a small edit leaves them.
    assert got["backwards"] < got["one word"]


def test_texts_without_words_and_clashing_columns(spark):
    docs = documents(spark, [None, "", " \n", "a", "a"])
    rows = docs.select("*", fingerprint(signature("text")).alias("f"), likeness(signature("text"), signature(F.lit(""))).alias("like"))
    got = {r.doc_id: (r.f, r.like) for r in rows.collect()}
    assert got[0] == got[1] == got[2] == ("", 1)
    assert got[3] == got[4] and len(got[3][0]) == 6 and got[3][1] == 0
    assert documents(spark, []).select(signature("text")).count() == 0


def test_plan_has_no_python(spark):
    plan = documents(spark, ["a"]).select(likeness(signature("text"), signature("source")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("words", [100_000])
def test_very_long_text(spark, words):
    rng = random.Random(6)
    text = " ".join(str(rng.random()) for _ in range(words))
    row = documents(spark, [text]).select(likeness(signature("text"), signature(F.left("text", F.length("text") / 2))).alias("like")).first()
    assert 0.3 < row.like < 0.7
