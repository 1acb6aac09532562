"""SentencePiece ids of texts with varied segmentations, and back."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from auditlake.llm.units import UnitMemory, cut_units, unit_hashes
from auditlake.llm.words import mixed, slices, text_bytes

# Texts are encoded and decoded in parts, as the arrays on a part take many times its size.
ENCODED_BYTES = 1 << 19
DECODED_IDS = 1 << 17
BLANK = "▁"
NO_MERGE = np.int32(1 << 30)


def skipped(keys: np.ndarray, merges: np.ndarray, dropout: float) -> np.ndarray:
    """Whether each merge is skipped where the word has this key."""
    limit = np.uint64(int(dropout * (1 << 64)) if dropout < 1 else (1 << 64) - 1)
    return mixed(keys ^ mixed(merges.astype(np.uint64))) < limit


class Pieces:
    """The pieces of a merge-type SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = self.size = model.get_piece_size()
        piece = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        ids = {piece[i]: i for i in plain}
        if any(BLANK in p.lstrip(BLANK) for p in ids):
            raise ValueError("pieces of this model join words")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if model.is_unknown(int(self.byte_ids[0])):
            raise ValueError("this model has no pieces for single bytes")
        # Characters without a piece stand above all ids until they become bytes.
        self.of_character = np.arange(n, n + 0x110000, dtype=np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.of_character[ord(p)] = i
        self.of_character[ord(" ")] = ids[BLANK]
        self.of_character[ord(BLANK)] = n + ord(BLANK)
        # Each pair of pieces that together are a piece; the best score merges first.
        pairs = [
            (ids[p[:k]] * n + ids[p[k:]], i)
            for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        ]
        pairs.sort()
        self.pairs, self.merged = np.array(pairs, np.int64).T
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.rank = np.full(n, NO_MERGE)
        self.rank[order] = np.arange(len(order))
        self.by_rank = np.array(order, np.int32)
        raw = [b""] * n
        for i in plain:
            raw[i] = piece[i].replace(BLANK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            raw[i] = bytes([b])
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.first_byte = np.concatenate([[0], np.cumsum([len(r) for r in raw])])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair of pieces, NO_MERGE where they make no piece."""
        pair = np.where((left < self.size) & (right < self.size), left.astype(np.int64) * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[self.merged[at]], NO_MERGE)

    def merge(
        self, characters: np.ndarray, sizes: np.ndarray, keys: np.ndarray, dropout: float,
        log: list[tuple[np.ndarray, np.ndarray]] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the characters of many units into pieces, in each unit the best pair first.

        ``keys`` has a number for each unit.  Whenever a merge is due, a hash
        of this key, the place and the merge decides whether it is skipped,
        with probability ``dropout``; a skipped pair stays apart until one of
        its pieces changes.  Returns the ids of all units and how many each has.
        The merges that were due, and their units, are added to ``log``.
        """
        piece = self.of_character[characters]
        unit = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rank = np.full(len(piece), NO_MERGE)
        inner = np.flatnonzero(unit[:-1] == unit[1:])
        rank[inner] = self.ranks(piece[inner], piece[inner + 1])
        done = []
        while len(piece):
            begins = np.flatnonzero(np.diff(unit, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(unit))))
            over = best == NO_MERGE
            if over.any():
                done.append((unit[over], piece[over]))
                piece, unit, place, rank, best = (x[~over] for x in (piece, unit, place, rank, best))
            due = np.flatnonzero(rank == best)
            if (dropout or log is not None) and len(due):
                merge = (best[due].astype(np.int64) << 32) + place[due]
                if log is not None:
                    log.append((unit[due], merge))
                skip = skipped(keys[unit[due]], merge, dropout)
                rank[due[skip]] = NO_MERGE
                due = due[~skip]
            if not len(due):
                continue
            # Of merges that overlap, as in "aaa", every other one from the left.
            run = np.flatnonzero(np.diff(due, prepend=-2) != 1)
            nth = np.arange(len(due)) - np.repeat(run, np.diff(np.append(run, len(due))))
            due = due[nth % 2 == 0]
            piece[due] = self.by_rank[rank[due]]
            stays = np.ones(len(piece), bool)
            stays[due + 1] = False
            now = np.cumsum(stays)[due] - 1
            piece, unit, place, rank = (x[stays] for x in (piece, unit, place, rank))
            changed = np.zeros(len(piece) + 1, bool)
            changed[now] = changed[now - 1] = True
            rank[changed[:-1]] = NO_MERGE
            changed = np.flatnonzero(changed[:-2] & (unit[:-1] == unit[1:]))
            rank[changed] = self.ranks(piece[changed], piece[changed + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
        unit, piece = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(unit, kind="stable")
        return self.with_bytes(piece[order], unit[order], len(sizes))

    def with_bytes(self, piece: np.ndarray, unit: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        unknown = np.flatnonzero(piece >= self.size)
        if len(unknown):
            raw = [chr(c).encode() for c in (piece[unknown] - self.size).tolist()]
            times = np.ones(len(piece), np.int64)
            times[unknown] = [len(r) for r in raw]
            ends = np.cumsum(times)
            piece, unit = np.repeat(piece, times), np.repeat(unit, times)
            at = np.concatenate([np.arange(ends[i] - times[i], ends[i]) for i in unknown])
            piece[at] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return piece.astype(np.int32), np.bincount(unit, minlength=units)


@lru_cache(maxsize=1)
def pieces_of(model_file: str) -> Pieces:
    return Pieces(model_file)


def _characters(units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all units in a row and how many each has."""
    characters = np.frombuffer("".join(units.to_pylist()).encode("utf-32-le"), np.uint32)
    return characters, pc.utf8_length(units).to_numpy().astype(np.int64)


@lru_cache(maxsize=1)
def _memories(model_file: str) -> tuple[UnitMemory, UnitMemory]:
    """The ids of units met by this worker if no merge is skipped, and the merges that lead to them."""
    pieces = pieces_of(model_file)

    def encode(units: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return pieces.merge(*_characters(units), keys, 0)

    def merges(units: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        log = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        pieces.merge(*_characters(units), keys, 0, log)
        unit, merge = (np.concatenate(x) for x in zip(*log))
        return merge[np.argsort(unit, kind="stable")], np.bincount(unit, minlength=len(units))

    return UnitMemory(encode), UnitMemory(merges)


def _varied(model_file: str, dropout: float, units: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all units in a row, and where each unit's begin.

    ``keys`` has a number for each unit, which decides what merges it skips.
    Only units that skip one are merged anew.
    """
    plain, merges = _memories(model_file)
    hashes, every = unit_hashes(units), np.arange(len(units) + 1)
    ids, first = plain.joined(plain.places(hashes, units), every)
    if not dropout:
        return ids, first
    due, first_due = merges.joined(merges.places(hashes, units), every)
    unit = np.repeat(every[:-1], np.diff(first_due))
    anew = np.zeros(len(units), bool)
    anew[unit[skipped(keys[unit], due, dropout)]] = True
    anew = np.flatnonzero(anew)
    if not len(anew):
        return ids, first
    others, count = pieces_of(model_file).merge(*_characters(units.take(pa.array(anew))), keys[anew], dropout)
    start, sizes = first[:-1].copy(), np.diff(first)
    start[anew], sizes[anew] = len(ids) + np.cumsum(count) - count, count
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return np.concatenate([ids, others])[np.repeat(start - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _encoded(model_file: str, dropout: float, seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy()
        for at, texts in slices(batch.column("text"), ENCODED_BYTES):
            lead = pc.if_else(pc.equal(texts, ""), "", " ")
            data, begins = text_bytes(pc.binary_join_element_wise(lead, texts, ""))
            space = (data == 0x20) | (data == 0x0A)
            cut = np.zeros(len(data), bool)
            cut[1:] = space[1:] & ~space[:-1]
            units, first_unit = cut_units(data, begins, cut)
            own = np.repeat(ids[at : at + len(texts)].astype(np.uint64), np.diff(first_unit))
            place = (np.arange(len(units)) - np.repeat(first_unit[:-1], np.diff(first_unit))).astype(np.uint64)
            found, first = _varied(model_file, dropout, units, mixed(mixed(own + np.uint64(seed)) + place))
            first = first[first_unit]
            rows = batch.slice(at, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found))],
                names=[*batch.schema.names, "ids"],
            )


def _decoded(model_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = pieces_of(model_file)
    for batch in batches:
        lists = batch.column("ids")
        all_offsets = lists.offsets.to_numpy()
        end = 0
        while end < len(batch):
            at = end
            end = max(at + 1, int(np.searchsorted(all_offsets, all_offsets[at] + DECODED_IDS, side="right")) - 1)
            part = lists.slice(at, end - at)
            offsets = part.offsets.to_numpy()
            ids = part.values.to_numpy()[offsets[0] : offsets[-1]]
            start = pieces.first_byte[ids]
            size = pieces.first_byte[ids + 1] - start
            ends = np.concatenate([[0], np.cumsum(size)])
            data = pieces.bytes[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
            first = ends[offsets - offsets[0]]
            stays = np.ones(len(data), bool)  # without the blank that every text begins with
            stays[first[:-1][np.diff(first) > 0]] = False
            first = np.concatenate([[0], np.cumsum(stays)])[first]
            texts = pa.StringArray.from_buffers(
                len(part), pa.py_buffer(first.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[stays]))
            )
            rows = batch.slice(at, end - at)
            yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*batch.schema.names, "text"])


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Encode ``text`` as SentencePiece ids, skipping some merges.

    Characters merge into pieces in the order of the model's scores, but each
    merge is skipped with probability ``dropout``, decided by a hash of the
    seed, the document, the word's place in it and the merge.  So each
    occurrence of a word is segmented on its own, in the same way in every run,
    and all of them decode to the same text.  With ``dropout`` 0 the ids are those of the model.

    ``docs`` needs ``doc_id`` and ``text``.  Returns its columns without
    ``text`` and with ``ids`` (replacing a column of that name).  Null texts
    count as empty and have no ids.  The model must be of the merge type (BPE)
    with byte fallback and no normalisation, and the workers must be able to
    open ``model_file``.
    """
    docs = docs.drop("ids")
    whole = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(partial(_encoded, model_file, dropout, seed), whole).drop("text")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the ``text`` of ``ids``, replacing a column of that name."""
    encoded = encoded.drop("text")
    whole = T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())])
    return encoded.mapInArrow(partial(_decoded, model_file), whole)
