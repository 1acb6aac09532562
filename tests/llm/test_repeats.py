"""Repeated lines, repeated passages and benchmark overlaps."""

from __future__ import annotations

import random
import re
from itertools import combinations

from auditlake.llm import decontamination
from auditlake.llm.decontamination import benchmark_overlaps
from auditlake.llm.near_lines import one_word_apart, without_repeated_lines
from auditlake.llm.passages import without_repeated_passages
from tests.llm.rows import ODD_TEXTS, documents, prose


def _words(line: str) -> tuple:
    return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), line)))


def _one_apart(a: tuple, b: tuple) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(4)
    pool = [" ".join(prose(rng, n).split()) for n in (1, 3, 5, 9, 10, 11, 12, 25) for _ in range(6)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        lines = []
        for line in rng.choices(pool, k=4):
            words = line.split(" ")
            if rng.random() < 0.5:
                at = rng.randrange(len(words))
                words[at : at + rng.choice([0, 1])] = rng.choice([[], ["kamine"], ["solu"]])
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    seen, want = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = _words(line)
            again = len(words) >= 5 and any(
                words == o or len(words) >= 10 and len(o) >= 10 and _one_apart(words, o) for o in seen
            )
            kept += [] if again else [line]
            seen += [] if again else [words]
        want.append(kept)
    docs = documents(spark, texts)
    rows = without_repeated_lines(docs)
    assert set(rows.columns) == set(docs.columns)
    for r in rows.collect():
        lines = (r.text or "").split("\n")
        assert [x for x in lines if x] == [x for x in want[r.doc_id] if x], r.doc_id
        assert r.removed or r.text == texts[r.doc_id]


def test_lines_stay_if_only_lines_that_went_are_like_them(spark):
    """Made-up lines, each one word different from the one before."""
    words = [[f"w{i + (i < step) * 100}" for i in range(12)] for step in range(13)]
    rows = {r.doc_id: r for r in without_repeated_lines(documents(spark, [" ".join(w) for w in words])).collect()}
    kept = [i for i, r in sorted(rows.items()) if r.text]
    assert kept == list(range(0, 13, 2))
    assert all(r.removed[0].first_doc_id in kept for r in rows.values() if not r.text)


def test_one_word_apart():
    rng = random.Random(8)
    for _ in range(3000):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(1, 5))] for _ in range(2))
        assert one_word_apart(" ".join(a), " ".join(b)) == (a != b and _one_apart(tuple(a), tuple(b)))


def test_ids_that_stand_for_two_texts(spark):
    rng = random.Random(9)
    passage = "Tano " + prose(rng, 60).replace("\n", " ") + "."
    texts = [passage, passage + " " + prose(rng, 40), prose(rng, 120), prose(rng, 30), prose(rng, 30)]
    docs = documents(spark, texts, [1, 2, 2, 3, 3])
    for cut in (without_repeated_lines, without_repeated_passages):
        assert sorted(r.text for r in cut(docs).collect()) == sorted(texts)


def _units(text: str) -> list[tuple]:
    """(words, start) of each line, sentence and part that begins with a capital."""
    out, end = [], 0
    for word in re.finditer("[0-9A-Za-z\x80-\U0010ffff]+", text):
        if not out or re.search("[\n.!?]", text[end : word.start()]) or word[0][0] in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
            out.append(([], word.start()))
        out[-1][0].extend(_words(word[0]))
        end = word.end()
    return [(tuple(words), start) for words, start in out]


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(10)
    pool = [prose(rng, n).strip(",. \n").capitalize() + ". " for n in (2, 5, 9, 14, 30) for _ in range(8)]
    texts = [*ODD_TEXTS, *("".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(60))]
    first: dict[tuple, int] = {}
    for doc_id, text in enumerate(texts):
        units, keepers = _units(text or ""), []
        for words, _ in units:
            keepers.append(first.get(words))
            first.setdefault(words, doc_id)
        gone, run = [], []
        for i in range(len(units) + 1):
            if i < len(units) and keepers[i] is not None:
                run.append(i)
                continue
            if sum(len(units[j][0]) for j in run) >= 25:
                gone += run
            run = []
        texts[doc_id] = (text, {i: keepers[i] for i in gone}, [start for _, start in units] + [len(text or "")])
    rows = {r.doc_id: r for r in without_repeated_passages(documents(spark, [t for t, _, _ in texts])).collect()}
    several = 0
    for doc_id, (text, gone, starts) in enumerate(texts):
        covered = {}
        for span in rows[doc_id].removed:
            covered |= {i: span.first_doc_id for i, at in enumerate(starts[:-1]) if span.start <= at < span.end}
        assert covered == gone, doc_id
        assert rows[doc_id].text == (text and "".join(
            [text[: starts[0]], *(text[a:b] for i, (a, b) in enumerate(zip(starts, starts[1:])) if i not in gone)]
        ))
        several += len(set(gone.values())) > 1
    assert several


def test_repeated_passages_go_and_their_first_stays(spark):
    rng = random.Random(5)
    passage = "Kélu " + prose(rng, 60).replace("\n", " ") + " ende."
    texts = [prose(rng, 80) + ".\n" for _ in range(12)]
    for i in (3, 7, 8):
        texts[i] = texts[i] + passage + " " + prose(rng, 20)
    docs = documents(spark, texts + ODD_TEXTS + [None])
    rows = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    assert len(rows) == docs.count()
    assert rows[3].text == texts[3]
    for i in (7, 8):
        assert passage not in rows[i].text
        (gone,) = rows[i].removed
        assert gone.first_doc_id == 3
        assert texts[i][gone.start : gone.end].strip() == passage
        assert texts[i][: gone.start] + texts[i][gone.end :] == rows[i].text
    for i in set(range(len(texts))) - {7, 8}:
        assert rows[i].text == texts[i]
        assert not rows[i].removed


def test_benchmark_overlaps_tolerate_changed_words(spark):
    rng = random.Random(6)
    items = [" ".join(prose(rng, n).split()) for n in (9, 12, 30, 60)]
    changed = items[2].split(" ")
    changed[5] = changed[15] = "kamine"
    texts = [prose(rng, 100) for _ in range(10)] + [
        prose(rng, 40) + " " + items[1].upper() + " " + prose(rng, 40),
        prose(rng, 40) + " " + " ".join(changed),
        " ".join(items[3].split(" ")[20:45]),
        items[0],
    ] + ODD_TEXTS
    benchmark = spark.createDataFrame(
        [*enumerate(items), (9, items[3]), (10, None), (None, "x"), (11, "")], "item_id long, text string"
    )
    rows = benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.words) for r in rows} == {(10, 1, 12), (11, 2, 30), (12, 3, 25)}
    assert {r.doc_id: r.words - r.same_words for r in rows} == {10: 0, 11: 2, 12: 0}
    assert benchmark_overlaps(documents(spark, texts), benchmark.limit(0)).count() == 0
    assert benchmark_overlaps(documents(spark, []), benchmark).count() == 0


def test_benchmark_overlaps_with_changed_words_at_every_place(spark):
    items = [[f"w{size}x{i}" for i in range(size)] for size in (10, 12, 15, 17)]
    texts, want = [], {}
    for number, item in enumerate(items):
        for changed in combinations(range(len(item)), len(item) // 5):
            want[len(texts)] = (number, len(item), len(item) - len(changed))
            texts.append(" ".join("other" if i in changed else w for i, w in enumerate(item)))
    texts += [" ".join(["other"] * 3 + items[0][3:]), " ".join(items[0][:9])]
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    rows = benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.item_id, r.words, r.same_words) for r in rows} == want


def test_benchmark_overlaps_are_the_longest(spark):
    rng = random.Random(7)
    item = [f"w{i}" for i in range(45)]
    texts, want = [], {}
    for number in range(300):
        same = [rng.random() < 0.75 for _ in item]
        texts.append(" ".join(w if s else "other" for w, s in zip(item, same)))
        found = [
            (end - start, sum(same[start:end]))
            for start in range(len(item)) for end in range(start + 10, len(item) + 1)
            if 5 * sum(same[start:end]) >= 4 * (end - start)
        ]
        if found:
            want[number] = max(found)
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    rows = benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.words, r.same_words) for r in rows} == want


def test_benchmark_in_blocks_gives_the_same_overlaps(spark, monkeypatch):
    rng = random.Random(31)
    items = [prose(rng, 30) for _ in range(12)] + [None, ""]
    docs = documents(spark, [f"{prose(rng, 20)} {items[i % 12]} {items[i % 7]}" for i in range(40)] + ODD_TEXTS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole = sorted(benchmark_overlaps(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    assert whole and sorted(benchmark_overlaps(docs, benchmark).collect()) == whole
