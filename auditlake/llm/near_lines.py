"""Lines that repeat an earlier line, word for word or but for one word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.cutting import cut_out, told_apart
from auditlake.llm.storing import stored
from auditlake.llm.words import Runs, mixed, slices, text_bytes, words_of

MIN_WORDS = 5
MIN_WORDS_CHANGED = 10
FILTER_BITS = 26

# What a key stands for: a line with a gap for one word, one word left out, or the whole line.
CHANGED, SHORTENED, WHOLE = 0, 1, 2


class _Lines:
    """The lines of some texts that have MIN_WORDS words at least."""

    def __init__(self, texts: pa.Array):
        data, begins = text_bytes(texts)
        self.words = words = words_of(texts, in_place=True)
        newlines = np.concatenate([[0], np.cumsum(data == 0x0A)])
        line = newlines[words.start]
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        new = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        end = np.append(new[1:], len(line))
        long = end - new >= MIN_WORDS
        self.start, self.end = new[long], end[long]
        self.text = text[self.start]
        self.number = line[self.start] - newlines[begins[self.text]]
        self.runs = Runs(words)
        self.hashes = self.runs.hashes(self.start, self.end)

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first and last words of lines that may have a word changed; their lines.

        Two lines that differ by one word agree in the half before or after
        it.  The halves leave out the middle, in two sizes where lines with a
        word more or less have another size.
        """
        size = self.end - self.start
        at = np.flatnonzero(size >= MIN_WORDS_CHANGED)
        keys = []
        for half in ((size[at] - 1) // 2, (size[at] - 2) // 2):
            keys.append(self.runs.hashes(self.start[at], self.start[at] + half))
            keys.append(mixed(self.runs.hashes(self.end[at] - half, self.end[at])))
        return np.concatenate(keys), np.tile(at, 4)

    def variants(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the lines ``at`` with each word left out in turn: keys, what they are, lines."""
        size = self.end[at] - self.start[at]
        line = np.repeat(at, size)
        place = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
        start, end = self.start[line], self.end[line]
        left = self.runs.sums(start, start + place) + self.runs.sums(start + place + 1, end, place)
        # The place and the number of words say where the gap is.
        gap = mixed(left + mixed((place * 65_537 + end - start).astype(np.uint64)))
        kinds = np.repeat([CHANGED, SHORTENED, WHOLE], [len(line), len(line), len(at)])
        return np.concatenate([gap, mixed(left), self.hashes[at]]), kinds, np.concatenate([line, line, at])


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for at, texts in slices(batch.column("text")):
            lines = _Lines(texts)
            keys, of = lines.halves()
            order = np.argsort(of, kind="stable")
            ends = np.searchsorted(of[order], np.arange(len(lines.hashes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[at + lines.text]), pa.array(lines.number.astype(np.int32)),
                    _long(lines.hashes), pa.ListArray.from_arrays(pa.array(ends), _long(keys[order])),
                ],
                names=["doc_id", "unit", "line", "halves"],
            )


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set in a bitmap of :func:`_key_filter`."""
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _with_marked_keys(bitmap: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_marked(bitmap, batch.column("key").to_numpy().view(np.uint64))))


def _variant_rows(shared: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for at, texts in slices(batch.column("text")):
            lines = _Lines(texts)
            keys, of = lines.halves()
            keys, kinds, line = lines.variants(np.unique(of[_marked(shared, keys)]))
            yield pa.RecordBatch.from_arrays(
                [
                    _long(keys), pa.array(kinds.astype(np.int8)), _long(lines.hashes[line]),
                    pa.array(ids[at + lines.text[line]]), pa.array(lines.number[line].astype(np.int32)),
                ],
                names=["key", "kind", "line", "doc_id", "unit"],
            )


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits with the leading bits of each key: 8 MB for any number of keys."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    words = keys.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")
    )
    found = words.toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _spans(text: str, firsts: dict[int, int]) -> list[tuple[int, int, int]]:
    """The lines with these numbers, each with its line end."""
    out, at = [], 0
    for number, line in enumerate(text.split("\n")):
        end = min(at + len(line) + 1, len(text))
        if number in firsts:
            out.append((at, end, firsts[number]))
        at = end
    return out


def _line_texts(wanted: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each line that the bitmap ``wanted`` allows for, once in a slice of texts."""
    for batch in batches:
        for _, texts in slices(batch.column("text")):
            lines = _Lines(texts)
            hashes, at = np.unique(lines.hashes, return_index=True)
            at = at[_marked(wanted, hashes)]
            data, _ = text_bytes(pc.ascii_lower(texts))
            start, end = lines.words.start, lines.words.end
            words = [
                b" ".join(data[start[w] : end[w]].tobytes() for w in range(lines.start[i], lines.end[i])).decode()
                for i in at
            ]
            yield pa.RecordBatch.from_arrays([_long(lines.hashes[at]), pa.array(words, pa.string())], names=["line", "words"])


def one_word_apart(a: str, b: str) -> bool:
    """Whether one word replaced, added or left out makes one line of the other."""
    short, long = sorted((a.split(" "), b.split(" ")), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    rest = same + (len(short) == len(long))
    return len(long) - len(short) <= 1 and a != b and short[rest:] == long[same + 1 :]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("words").to_pylist(), batch.column("kept_words").to_pylist())
        yield batch.select(["line", "doc_id", "unit"]).filter(pa.array([one_word_apart(a, b) for a, b in pairs], pa.bool_()))


def _near_kept_lines(members: DataFrame) -> DataFrame:
    """For lines that are one word apart from an earlier line that stays, that line.

    ``members`` says which lines meet under a key: ``key``, ``kind``, ``line``
    and ``first``, the line's first place.  In each round, lines near an
    earlier one that stays go, and lines stay once no line before them that
    they are near is open.  Returns ``line``, ``kept`` and ``first``, the first
    place of ``kept``.
    """
    members = members.withColumn("stays", F.lit(False))
    gone = []
    while True:
        this = F.struct("first", "line")
        place = lambda kind, stays: F.min(F.when((F.col("kind") == kind) & (F.col("stays") == stays), this))
        groups = members.groupBy("key").agg(
            *[place(kind, stays).alias(f"{name}_{kind}") for name, stays in (("kept", True), ("open", False)) for kind in (CHANGED, SHORTENED, WHOLE)]
        )
        # Lines with a gap are near each other, shortened lines only the whole ones.
        other = lambda name: F.min(
            F.when(F.col("kind") == CHANGED, F.col(f"{name}_{CHANGED}"))
            .when(F.col("kind") == SHORTENED, F.col(f"{name}_{WHOLE}"))
            .otherwise(F.col(f"{name}_{SHORTENED}"))
        )
        seen = members.where("NOT stays").join(groups, "key").groupBy("line", "first").agg(
            other("kept").alias("kept"), other("open").alias("open")
        )
        before = lambda place: F.coalesce(F.col(f"{place}.first") < F.col("first"), F.lit(False))
        seen = stored(seen.select("line", "kept", before("kept").alias("goes"), before("open").alias("waits")), "line-round")
        gone.append(seen.where("goes").select("line", F.col("kept.line").alias("kept"), F.col("kept.first").alias("first")))
        if seen.where("waits AND NOT goes").isEmpty():
            return reduce(DataFrame.unionAll, gone)
        members = members.join(seen.select("line", "goes", "waits"), "line", "left").where("goes IS NULL OR NOT goes")
        members = stored(members.select("key", "kind", "line", "first", F.coalesce(~F.col("waits"), "stays").alias("stays")), "line-members")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove lines that an earlier line has already, or has but for one word.

    ``docs`` needs ``doc_id`` and ``text``.  Lines are compared by their words,
    without case and punctuation.  Taken in order (by ``doc_id``, then place), a
    line of MIN_WORDS words or more goes if an earlier one that stays is equal,
    and one of MIN_WORDS_CHANGED words or more also if one word was replaced,
    added or left out.  So for every line that goes, one like it stays.

    To find these, each line gives a key for every word that may differ: the
    line without it.  Keys that hold the gap's place match between lines of
    equal length, keys without it match whole lines that are shorter by a
    word.  Lines that share no half with any other line cannot match and give
    no keys; a bitmap of fixed size tells most of them, and errs only towards
    more keys.  Before a line goes, its words are compared with those of the
    line that stays.

    Returns all rows and columns of ``docs`` with the shortened ``text`` and
    ``removed`` (see ``cut_out``).  Rows without ``doc_id`` or text, and those
    whose ``doc_id`` also stands for another text, stay as they are and are not
    compared.  A text may end up empty.
    """
    named = told_apart(docs)
    lines = stored(
        named.mapInArrow(_line_rows, "doc_id long, unit int, line long, halves array<long>"), "lines"
    )
    place = F.struct("doc_id", "unit")
    halves = lines.select("line", F.explode("halves").alias("key")).groupBy("key")
    shared = _key_filter(halves.agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b"))
    variants = stored(
        named.mapInArrow(partial(_variant_rows, shared), "key long, kind byte, line long, doc_id long, unit int")
        .groupBy("key", "kind", "line").agg(F.min(place).alias("first")),
        "line-variants",
    )
    # Different lines meet under a key with a gap, whole lines and shortened ones under one without.
    side = F.when(F.col("kind") == CHANGED, F.shiftleft("line", 2)).otherwise(F.when(F.col("kind") == WHOLE, 1).otherwise(-1))
    met = variants.groupBy("key").agg(F.min(side).alias("a"), F.max(side).alias("b")).where("a != b")
    met = stored(met.select("key"), "shared-keys")
    # Most lines meet no other, which the bitmap tells before they are shuffled.
    members = variants.mapInArrow(partial(_with_marked_keys, _key_filter(met)), variants.schema).join(met, "key", "left_semi")
    members = stored(members, "line-members")
    near = stored(_near_kept_lines(members), "near-lines")

    wanted = _key_filter(near.select(F.explode(F.array("line", "kept")).alias("key")))
    texts = named.mapInArrow(partial(_line_texts, wanted), "line long, words string")
    texts = stored(texts.groupBy("line").agg(F.min("words").alias("words")), "line-texts")
    compared = near.join(texts, "line").join(texts.toDF("kept", "kept_words"), "kept")
    verified = compared.select("line", "first.*", "words", "kept_words").mapInArrow(_verified, "line long, doc_id long, unit int")

    equal = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = equal.select("line", "first").unionAll(verified.select("line", place.alias("first")))
    # A line near one that stays goes with all its copies, so that line comes before its own first place.
    firsts = stored(firsts.groupBy("line").agg(F.min("first").alias("first")), "first-lines")
    later = lines.select("doc_id", "unit", "line").join(firsts, "line").where(F.col("first") < place)
    return cut_out(docs, later.select("doc_id", "unit", F.col("first.doc_id").alias("first_doc_id")), _spans)
