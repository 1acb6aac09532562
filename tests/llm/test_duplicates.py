"""Exact and near duplicates against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from auditlake.llm.components import connected
from auditlake.llm.exact_dedup import exact_copies
from auditlake.llm.order_minhash import may_be_near, near_duplicates, parities
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_exact_copies_match_a_plain_grouping(spark):
    rng = random.Random(1)
    base = [prose(rng, 30) for _ in range(20)]
    texts = [rng.choice(base).replace(" ", rng.choice([" ", "  ", "\t"])) for _ in range(200)] + ODD_TEXTS * 2
    groups = defaultdict(list)
    normal = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    for i, t in enumerate(normal):
        groups[t].append(i)
    want = {
        i: (groups[t][0], len(groups[t]), groups[t][0] == i, sha256(t.encode()).hexdigest())
        for i, t in enumerate(normal)
    }
    rows = exact_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want


def test_exact_copies_keep_one_row_where_ids_are_missing_or_repeated(spark):
    rows = exact_copies(documents(spark, ["a", "a", "a", "b", "b"], [None, 5, 5, None, None])).collect()
    kept = [(r.keep_id, r.group_size) for r in rows if r.kept]
    assert sorted(kept, key=str) == [(5, 3), (None, 2)]


def test_connected_groups_long_chains(spark):
    rng = random.Random(2)
    nodes = list(range(400))
    rng.shuffle(nodes)
    chain = [(a, b) for a, b in zip(nodes[:300], nodes[1:300])] + [(1000, 1001), (7000, 7000)]
    rows = connected(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r.node, r.group) for r in rows} == {(n, min(nodes[:300])) for n in nodes[:300]} | {(1000, 1000), (1001, 1000)}


def _shingles(text: str | None) -> set:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    seen, out = defaultdict(int), set()
    for i in range(max(1, len(words) - 4)) if words else []:
        shingle = tuple(words[i : i + 5])
        out.add((shingle, seen[shingle]))
        seen[shingle] += 1
    return out


def _groups(texts: list) -> list[int]:
    """The smallest number of the texts that each is connected to, by brute force."""
    shingles = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j in range(i):
            b = shingles[j]
            if a == b or len(a & b) >= 0.8 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = prose(rng, rng.randint(8, 300)).split(" ")
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                copy[rng.randrange(len(copy))] = rng.choice(["kamine", ""])
            texts.append(" ".join(copy))
    group = _groups(texts)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(group))
    assert all(r.class_size == group.count(r.class_id) for r in rows)


def _edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    """These words with single ones, far from each other, replaced by new ones."""
    places = rng.sample(range(3, len(words), 6), edits)
    return [f"new{rng.random()}".replace(".", "x") if i in places else w for i, w in enumerate(words)]


def test_near_duplicates_that_drift_away_from_many_copies(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(304)]
    texts = [" ".join(_edited(rng, base, 1)) for _ in range(100)]
    for _ in range(40):
        near = _edited(rng, base, 5)
        texts += [" ".join(near), " ".join(_edited(rng, near, 4))]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(_groups(texts)))


def test_near_duplicates_within_a_family_of_one_template(spark):
    rng = random.Random(5)
    template = [f"w{i}" for i in range(304)]
    texts = [" ".join(_edited(rng, template, 12)) for _ in range(150)]
    for i in range(60):
        texts.append(" ".join(_edited(rng, texts[i].split(" "), 5)))
    rows = near_duplicates(documents(spark, texts)).collect()
    found, want = {r.doc_id: r.class_id for r in rows}, _groups(texts)
    assert len(set(want)) > 100
    assert found == dict(enumerate(want))


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = near_duplicates(documents(spark, ["one two", "one two"], [None, 3])).collect()
    assert {(r.doc_id, r.class_id) for r in rows} == {(None, None), (3, 3)}


def test_parities_rule_out_unrelated_texts_of_any_length_and_no_near_ones():
    rng = np.random.default_rng(5)
    for size in (30, 1000, 1500, 3000, 10_000, 70_000):
        base = rng.integers(0, 1 << 63, size, np.uint64)
        fresh = lambda n: rng.integers(0, 1 << 63, n, np.uint64)
        changed = size // 9  # on both sides, which leaves four fifths of all labels shared
        near = [base, np.concatenate([base[changed:], fresh(changed)]), np.concatenate([base, fresh(size // 4)]), base[size // 5 :]]
        other = [fresh(size) for _ in range(5)]
        texts = near + other
        sizes = np.array([len(t) for t in texts])
        bits = parities(np.concatenate(texts), np.concatenate([[0], np.cumsum(sizes)])).to_pylist()
        possible = may_be_near(bits, sizes, bits, sizes)
        assert possible[0, :4].all() and possible[:4, 0].all()
        assert (possible[4:] == np.eye(9, dtype=bool)[4:]).all()


def test_long_texts_with_a_passage_in_common(spark):
    rng = random.Random(8)
    passage = prose(rng, 3000)
    texts = [f"{prose(rng, 3000)} {passage} {prose(rng, 3000)}" for _ in range(12)]
    texts += [texts[3] + " and more", "so " + texts[7]]
    classes = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert classes == {i: i for i in range(12)} | {12: 3, 13: 7}
