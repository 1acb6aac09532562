"""E-mail addresses, IP addresses, card and phone numbers in texts."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.storing import stored
from auditlake.llm.tagger import Params, decode, new_params, train

KINDS = ("email", "ip", "card", "phone")
# Runs are taken whole, which finds the same as trying every start and takes linear time.
PATTERNS = (
    re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"),
    re.compile(r"[0-9](?:[ -]?[0-9])+"),
    re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
)

TRAINING_DOCS = 300  # with each kind of personal data, and without any
EXAMPLES_PER_DOC = 8
CONTEXT = 40
HIDDEN = 20
STEPS = 700
# Windows overlap by half: each decides on its middle, and the rest is what it sees around it.
WINDOW, MIDDLE = 64, 32

CHARACTERS = "\0 \n@.+-()_%/:,;='\"0aA"
OTHER = len(CHARACTERS)
CLASS = np.full(128, OTHER, np.int16)
for _i, _c in enumerate(CHARACTERS):
    CLASS[ord(_c)] = _i
CLASS[48:58], CLASS[97:123], CLASS[65:91] = (CHARACTERS.index(c) for c in "0aA")

Span = tuple[int, int, int]  # start, kind, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def valid(kind: int, found: str) -> bool:
    """Whether what looks like personal data of a kind can be it."""
    digits = _digits(found)
    if KINDS[kind] == "email":
        return "@" in found
    if KINDS[kind] == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in parts)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[Span]:
    """What the patterns find: per kind the leftmost matches that do not overlap, if valid."""
    return sorted(
        (m.start(), kind, m.end())
        for kind, pattern in enumerate(PATTERNS) for m in pattern.finditer(text) if valid(kind, m[0])
    )


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, CLASS[np.minimum(points, 127)], OTHER)


def _examples(text: str) -> list[Span]:
    """The spans in a text that are short enough to learn from, up to EXAMPLES_PER_DOC of each kind."""
    short = [s for s in plain_spans(text) if s[2] - s[0] <= WINDOW]
    return [s for kind in range(len(KINDS)) for s in [s for s in short if s[1] == kind][:EXAMPLES_PER_DOC]]


def _kind_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kinds of personal data in each document, -1 for none."""
    for batch in batches:
        kinds = [sorted({kind for _, kind, _ in _examples(t)}) or [-1] for t in batch.column("text").to_pylist()]
        rows = np.repeat(np.arange(len(kinds)), [len(k) for k in kinds])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows)), pa.array([k for ks in kinds for k in ks], pa.int8())],
            names=["doc_id", "kind"],
        )


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans with the text around them, and other strings with digits, of kind -1."""
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            spans = plain_spans(text)
            covered = {i for start, _, end in spans for i in (start, end - 1)}
            others = [
                (m.start(), -1, m.end()) for m in re.finditer(r"(?<!\S)[^\s0-9]*+[0-9]\S*", text)
                if not any(i in covered for i in range(m.start(), min(m.end(), m.start() + 200)))
            ]
            for start, kind, end in _examples(text) + others[:EXAMPLES_PER_DOC]:
                if end - start <= WINDOW:
                    rows.append((text[max(0, start - CONTEXT) : start], text[start:end], text[end : end + CONTEXT], kind))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.string()] * 3 + [pa.int8()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["before", "found", "after", "kind"]
        )


def _rewritten(kind: int, found: str, rng: np.random.Generator) -> str:
    """The same data as people also write it, which the patterns miss."""
    pick = lambda *ways: ways[rng.integers(len(ways))]
    if kind < 0:
        return found
    if KINDS[kind] == "email":
        return pick(found, re.sub(r"\.?[0-9]+", "", found)).replace("@", pick(" @ ", "@ ", " @"))
    if KINDS[kind] == "ip":
        return found.replace(".", pick(" . ", ". ", "-"))
    digits = _digits(found)
    if KINDS[kind] == "card":
        return pick(".", "  ", " - ", "_").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    groups = [digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]]
    return pick("-", " ", ".", "/").join(g for g in groups[pick(0, 1) :] if g)


def _tags(before: str, found: str, after: str, kind: int) -> np.ndarray:
    """A tag for each character: 0 for none; for each kind one for a span's first, one for the others."""
    spans = plain_spans(before)
    start = len(before)
    if kind >= 0:
        spans.append((start, kind, start + len(found)))
    start += len(found)
    spans += [(start + a, k, start + b) for a, k, b in plain_spans(after)]
    tags = np.zeros(start + len(after), np.int8)
    for a, k, b in spans:
        tags[a:b] = 2 + 2 * k
        tags[a] = 1 + 2 * k
    return tags


def train_tagger(docs: DataFrame) -> Params | None:
    """Train the tagger on spans that the patterns find in a sample of documents.

    The sample has up to TRAINING_DOCS documents with each kind of personal
    data, however rare it is, and as many with digits but without any.  Each span is learned as it stands and rewritten, beside other strings with
    digits, which are no personal data.  Returns None if there is no span.
    """
    marked = docs.where(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull())
    kinds = stored(marked.mapInArrow(_kind_rows, "doc_id long, kind byte"), "kinds")
    chosen = reduce(DataFrame.unionAll, [
        kinds.where(F.col("kind") == kind).select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
        for kind in range(-1, len(KINDS))
    ]).distinct()
    examples = docs.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(
        _example_rows, "before string, found string, after string, kind byte"
    )
    rows = sorted(map(tuple, examples.toPandas().itertuples(index=False)))
    if not any(kind >= 0 for *_, kind in rows):
        return None
    rng = np.random.default_rng(0)
    x, tags = [], []
    for before, found, after, kind in rows:
        for text in (found, _rewritten(kind, found, rng)):
            at = int(rng.integers(max(0, len(before) + len(text) - WINDOW), len(before) + 1))
            padded = lambda a: np.pad(a[at : at + WINDOW], (0, max(0, WINDOW - len(a[at:]))))
            x.append(padded(_classes(before + text + after)))
            tags.append(padded(_tags(before, text, after, kind)))
    params = new_params(OTHER + 1, HIDDEN, 1 + 2 * len(KINDS))
    return train(np.array(x), np.array(tags, np.int64), params, STEPS)


def tagged_spans(texts: list[str], params: Params) -> list[list[Span]]:
    """What the tagger finds in each text, if valid.

    Every span holds a digit or an @, so only windows near one are looked at.
    Each window settles the tags of its middle; joined, they give the spans of
    the whole text, whatever windows these cross.
    """
    windows, middles = [], []
    for number, text in enumerate(texts):
        classes = _classes(text)
        marks = np.flatnonzero((classes == CLASS[48]) | (classes == CLASS[64])) // MIDDLE
        near = np.unique(np.concatenate([marks - 1, marks, marks + 1]))
        near = near[(near >= 0) & (near * MIDDLE < len(classes))]
        side = (WINDOW - MIDDLE) // 2
        padded = np.pad(classes, (side, WINDOW))
        windows.append(padded[near[:, None] * MIDDLE + np.arange(WINDOW)])
        middles.append(np.column_stack([np.full(len(near), number), near * MIDDLE]))
    window, middle = np.concatenate(windows), np.concatenate(middles)
    side = (WINDOW - MIDDLE) // 2
    tags = [decode(window[i : i + 2048], params)[:, side : side + MIDDLE] for i in range(0, len(window), 2048)]
    found: list[list[Span]] = [[] for _ in texts]
    if not tags:
        return found
    tag = np.concatenate(tags).ravel()
    number = np.repeat(middle[:, 0], MIDDLE)
    place = (middle[:, 1, None] + np.arange(MIDDLE)).ravel()
    kind = (tag - 1) // 2
    changed = lambda x: np.diff(x, prepend=-9) != 0
    new = (tag % 2 == 1) | (np.diff(place, prepend=-9) != 1) | changed(kind) | changed(number)
    starts = np.flatnonzero(new)
    for a, b in zip(starts[tag[starts] > 0], np.append(starts[1:], len(tag))[tag[starts] > 0]):
        text = texts[number[a]]
        start, end = int(place[a]), min(int(place[b - 1]) + 1, len(text))
        start += len(text[start:end]) - len(text[start:end].lstrip())
        end -= len(text[start:end]) - len(text[start:end].rstrip())
        if valid(int(kind[a]), text[start:end]):
            found[number[a]].append((start, int(kind[a]), end))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _span_rows(params: Params | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        plain: list[list[Span]] = [[] for _ in texts]
        every: list[list[Span]] = [[] for _ in texts]
        some = [i for i, t in enumerate(texts) if re.search("[0-9@]", t)]
        for at in range(0, len(some), 256):
            part = some[at : at + 256]
            tagged = tagged_spans([texts[i] for i in part], params) if params else [[] for _ in part]
            for i, more in zip(part, tagged):
                plain[i] = plain_spans(texts[i])
                taken = np.zeros(len(texts[i]) + 1, bool)
                for start, _, end in plain[i]:
                    taken[start:end] = True
                every[i] = plain[i] + [s for s in more if not taken[s[0] : s[2]].any()]
        counts = [[sum(k == kind for _, k, _ in spans) for spans in plain] for kind in range(len(KINDS))]
        digests = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in plain]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                pa.array(digests, pa.string()), pa.array(list(map(_joined, every)), pa.string()),
            ],
            names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
        )


def personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every text.

    ``docs`` needs ``doc_id`` and ``text``; null texts are empty.  Patterns
    find what is written in the usual way.  A character tagger, trained on
    these spans and on rewritten ones, adds others ("me @ example.com"), which
    must pass the same checks of their digits and not touch a pattern's span.

    Returns a row per input row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone``, the patterns' spans of each kind; ``base_sha256``, a
    digest of these spans; and ``spans``, all spans as ``kind:start:end`` in
    characters, by start, joined by commas.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string"])
    return docs.mapInArrow(partial(_span_rows, train_tagger(docs)), schema)
