"""The quality classifier, the character tagger and personal data."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from auditlake.llm import tagger
from auditlake.llm.personal_data import KINDS, personal_data, plain_spans, tagged_spans, train_tagger, valid
from auditlake.llm.quality import label_model, with_quality
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_label_model_finds_the_accuracies():
    rng = np.random.default_rng(0)
    bad = rng.random(20_000) < 0.2
    votes = np.full((len(bad), 4), -1)
    for column, (hit, false, says) in enumerate(((0.9, 0.02, 1), (0.5, 0.3, 1), (0.7, 0.05, 1), (0.98, 0.01, 0.3))):
        vote = np.where(bad, rng.random(len(bad)) < hit, rng.random(len(bad)) < false)
        votes[:, column] = np.where(rng.random(len(bad)) < says, vote, -1)
    patterns, which, rows = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    verdict = label_model(patterns, rows.astype(float))[which.ravel()] > 0.5
    assert (verdict == bad).mean() > 0.96


def test_classifier_on_held_out_documents(spark):
    """Made-up junk and insults; every second document has labels."""
    rng = random.Random(11)
    texts, kinds = [], []
    for i in range(600):
        words, kind = prose(rng, 60).split(), i % 6
        if kind == 0:
            words = [w + "***" for w in words]
        if kind == 1:
            for _ in range(5):
                words.insert(rng.randrange(len(words)), rng.choice(["gurkel", "gurkelig", "idiot"]))
        texts.append(" ".join(words))
        kinds.append(kind)
    labels = [(i, int(k != 0), int(k == 1)) for i, k in enumerate(kinds) if i // 6 % 2] + [(None, 1, 0), (1, None, None)]
    docs = documents(spark, texts + ODD_TEXTS)
    rows = {r.doc_id: r for r in with_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    held_out = [i for i in range(600) if not i // 6 % 2]
    assert np.mean([(rows[i].junk > 0.5) == (kinds[i] == 0) for i in held_out]) > 0.97
    assert np.mean([(rows[i].toxic > 0.5) == (kinds[i] == 1) for i in held_out]) > 0.97
    assert all(rows[600 + i].toxic < 0.5 for i in range(len(ODD_TEXTS)))


def test_classifier_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert with_quality(documents(spark, ["one two", None]), none).count() == 2
    assert with_quality(documents(spark, []), none).count() == 0


def test_tagger_slopes_are_right():
    params = tagger.new_params(5, 3, 4, dtype=np.float64)
    rng = np.random.default_rng(1)
    x, tags = rng.integers(0, 5, (6, 3)), rng.integers(0, 4, (6, 3))
    _, slopes = tagger.loss_and_slopes(x, tags, params)
    for name, values in params.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        own = values[at]
        loss = []
        for step in (1e-5, -1e-5):
            values[at] = own + step
            loss.append(tagger.loss_and_slopes(x, tags, params)[0])
        values[at] = own
        assert abs((loss[0] - loss[1]) / 2e-5 - slopes[name][at]) < 1e-6


def test_tagger_learns_to_mark_runs():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 4, (600, 20))
    tags = (x == 3) * 1
    tags[:, 1:] += (x[:, 1:] == 3) & (x[:, :-1] == 3)
    params = tagger.train(x[:500], tags[:500], tagger.new_params(4, 8, 3), 150)
    assert (tagger.decode(x[500:], params) == tags[500:]).mean() > 0.99


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def test_patterns_find_what_plain_ones_find():
    """Random strings of the signs that the patterns look at."""
    rng = random.Random(12)
    for _ in range(4000):
        text = "".join(rng.choices("a1234567890@.. +-()x", k=rng.randint(0, 60)))
        want = sorted(
            (m.start(), k, m.end())
            for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text) if valid(k, m[0])
        )
        assert plain_spans(text) == want, text


def test_personal_data_on_made_up_texts(spark):
    """Addresses and numbers here are invented."""
    rng = random.Random(13)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    made = []
    for i in range(240):
        card = next(c for c in ("4" + digits(15) for _ in range(1000)) if valid(2, c))
        item = [f"al{digits(2)}@mail{digits(1)}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), card,
                f"+1 ({digits(3)}) 555-{digits(4)}"][i % 4]
        made.append(f"{prose(rng, 15)} {item} {prose(rng, 15)} {digits(3)} {prose(rng, 5)}")
    long = ["a@b" * 50_000, "1." * 50_000 + "x", "7" * 100_000]  # slow for patterns that try every start
    docs = documents(spark, made + ODD_TEXTS + long)
    rows = {r.doc_id: r for r in personal_data(docs).collect()}
    for i in range(240):
        counts = [rows[i][f"n_{kind}"] for kind in KINDS]
        assert counts[i % 4] == 1 and sum(counts) == 1
    assert all(rows[240 + i].spans == "" for i in range(len(ODD_TEXTS)))
    # Written as the patterns do not find them, in texts that the tagger has not seen.
    unseen = [f"{prose(rng, 9)} el{digits(2)} @ mail{digits(1)}.example.com {prose(rng, 9)}" for _ in range(50)]
    found = tagged_spans(unseen, train_tagger(docs.select("doc_id", "text")))
    assert np.mean([len(spans) == 1 and spans[0][1] == 0 for spans in found]) > 0.8
    assert personal_data(documents(spark, [])).count() == 0


def test_tagger_learns_from_rare_personal_data(spark):
    """The address is invented; its document comes last in the order in which documents are drawn."""
    last = spark.range(3000).orderBy(F.xxhash64("id").desc()).first().id
    texts = [f"page {i}" for i in range(3000)]
    texts[last] = "write to al12@mail.example.com today"
    assert train_tagger(documents(spark, texts).select("doc_id", "text")) is not None
