"""Passages that documents repeat from earlier ones."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.cutting import cut_out, told_apart
from auditlake.llm.storing import stored
from auditlake.llm.words import Runs, slices, text_bytes, words_of

MIN_WORDS = 25

BREAK = np.zeros(256, bool)
BREAK[[*b"\n.!?"]] = True


def _units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into units: lines, and within them sentences and what follows a capital.

    Returns each unit's hash, the first byte of its first word, and the number
    of the first unit of each text.  Texts without words have no unit.
    """
    data, _ = text_bytes(texts)
    words = words_of(texts, in_place=True)
    n = len(words.hashes)
    broken = np.concatenate([[0], np.cumsum(BREAK[data])])
    begins = np.zeros(n, bool)
    begins[1:] = broken[words.start[1:]] > broken[words.end[:-1]]
    begins |= (data[words.start] >= 65) & (data[words.start] <= 90)
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    first = np.flatnonzero(begins)
    hashes = Runs(words).hashes(first, np.append(first[1:], n)) if n else words.hashes
    return hashes, words.start[first], np.searchsorted(first, words.first)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for at, texts in slices(batch.column("text")):
            hashes, _, first = _units(texts)
            doc = np.repeat(np.arange(len(texts)), np.diff(first))
            unit = np.arange(len(hashes)) - first[doc]
            order = np.lexsort((hashes, doc))
            again = np.zeros(len(hashes), bool)
            same = (hashes[order][1:] == hashes[order][:-1]) & (doc[order][1:] == doc[order][:-1])
            again[order[1:][same]] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids[at + doc]), pa.array(unit.astype(np.int32)), pa.array(again)],
                names=["digest", "doc_id", "unit", "again"],
            )


def _same_source(units: range, firsts: dict[int, int]) -> Iterator[tuple[int, int]]:
    """Cut consecutive units where the document that has them first changes."""
    for _, group in groupby(units, key=firsts.__getitem__):
        group = list(group)
        yield group[0], group[-1] + 1


def _passages(text: str, firsts: dict[int, int]) -> list[tuple[int, int, int]]:
    """Runs of repeated units that are long enough, as spans of characters."""
    texts = pa.array([text])
    _, start, _ = _units(texts)
    data, _ = text_bytes(texts)
    words = np.append(0, np.cumsum(np.diff(np.searchsorted(words_of(texts, in_place=True).start, np.append(start, len(data))))))
    places = np.append(start, len(data))
    known = np.array(sorted(u for u in firsts if u < len(start)))
    runs = np.split(known, np.flatnonzero(np.diff(known) > 1) + 1) if len(known) else []
    runs = [(int(r[0]), int(r[-1]) + 1) for r in runs if words[r[-1] + 1] - words[r[0]] >= MIN_WORDS]
    if not runs:
        return []
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    # A passage put together from several documents is several spans.
    parts = [(a, b) for start, end in runs for a, b in _same_source(range(start, end), firsts)]
    return [(int(characters[places[a]]), int(characters[places[b]]), firsts[a]) for a, b in parts]


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove passages that an earlier document, or the document itself, has already.

    ``docs`` needs ``doc_id`` and ``text``.  Texts are cut into lines, and
    lines into sentences and what begins with a capital.  Each unit's words,
    without case and punctuation, give a digest; of equal units in the corpus
    the one in the document with the smallest ``doc_id`` stays, there the
    first.  The others go where they follow one another over MIN_WORDS words
    or more, so short phrases that texts share by chance stay.

    Returns all rows and columns of ``docs`` with the shortened ``text`` and
    ``removed``, an array of ``start``, ``end`` (characters of the original
    text) and ``first_doc_id``, the document that keeps this part; a passage
    that several documents keep is several parts.  Rows without ``doc_id`` or
    text, and those whose ``doc_id`` also stands for another text, stay as they
    are and are not compared.
    """
    named = told_apart(docs)
    units = named.mapInArrow(_digests, "digest long, doc_id long, unit int, again boolean")
    repeated = units.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n"))
    repeated = stored(repeated.where("n > 1").select("digest", "first_doc_id"), "repeated-units")
    later = units.join(repeated, "digest").where("again OR doc_id > first_doc_id")
    return cut_out(docs, later.select("doc_id", "unit", "first_doc_id"), _passages)
