"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from auditlake.llm import spelling
from auditlake.llm.spelling import PositionIndex, _letters, near_words, spelling_variants
from tests.llm.rows import ODD_TEXTS, documents


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts: list) -> set[tuple]:
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [o for o in counts if one_apart(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def variants(rng: random.Random, word: str) -> str:
    place, letter = rng.randrange(len(word) + 1), rng.choice("abeé")
    return rng.choice([word[:place] + letter + word[place:], word[:place] + letter + word[place + 1 :], word[:place] + word[place + 1 :]])


def corpus(rng: random.Random) -> list:
    """Invented texts: common words, rare misspellings of them, and rarer ones of those."""
    words: list[str] = []
    for _ in range(12):
        word = "".join(rng.choice("abcdeéÀ") for _ in range(rng.randint(6, 12)))
        words += [word] * 400
        for _ in range(6):
            rare = variants(rng, word)
            words += [rare] * 30 + [variants(rng, rare)] * 2 + [variants(rng, rare)] * 3
    rng.shuffle(words)
    return [*ODD_TEXTS, "y" * 3000, "y" * 3000, "y" * 2999, "y" * 2999, *(" ".join(words[i : i + 50]).title() for i in range(0, len(words), 50))]


@pytest.mark.parametrize("block", [8192, 40])
def test_agrees_with_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    texts = corpus(random.Random(3))
    got = spelling_variants(documents(spark, texts)).collect()
    want = expected(texts)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(r.form and r.root != r.form for r in got)


def test_index_finds_all_words_one_letter_apart():
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("abc") for _ in range(6)) for _ in range(300)})
    index = PositionIndex(_letters(words, 6))
    for length in (6, 7):
        asked = ["".join(rng.choice("abcd") for _ in range(length)) for _ in range(200)]
        query, word = index.one_apart(_letters(asked, length))
        found = set(zip(query.tolist(), word.tolist()))
        assert len(found) == len(query)
        assert found == {(q, w) for q in range(len(asked)) for w in range(len(words)) if one_apart(asked[q], words[w])}


def test_empty_tables(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
    assert near_words(spark.createDataFrame([("lonelyword", 5)], "word string, n long")).count() == 0
    assert spelling_variants(documents(spark, ["Lonelyword lonelyword"])).collect() == [("lonelyword", None, "lonelyword", 2, 0, None)]
