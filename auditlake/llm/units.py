"""Encoding texts through a memory of the units they are made of.

A tokenizer that never joins characters across certain places gives what lies
between them the same ids wherever it stands.  Such units repeat so often that
encoding each distinct one once takes a fraction of the time of encoding whole
texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from auditlake.llm.words import mixed, powers, text_bytes

KNOWN_UNITS = 600_000


def cut_units(data: np.ndarray, begins: np.ndarray, cut: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut texts, given as their bytes and where each begins, before every byte marked in ``cut``.

    Returns the units and the number of the first unit of each text; a text's
    units, joined, are the text.
    """
    marked = np.append(cut, True)
    marked[begins] = True
    places = np.flatnonzero(marked)
    units = pa.StringArray.from_buffers(
        len(places) - 1, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
    )
    return units, np.searchsorted(places, begins)


def unit_hashes(units: pa.Array) -> np.ndarray:
    """A 64-bit hash of each unit's bytes."""
    data, first = text_bytes(units)
    up, down = powers(max(19, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mixed((total[first[1:]] - total[first[:-1]]) * down[first[:-1]])


class UnitMemory:
    """The ids of units, each distinct one encoded once while it is remembered.

    Units go by a 64-bit key, so that known ones need not become strings.
    ``encode`` turns an array of new units and their keys into the ids of all
    in a row and how many each has.  When about KNOWN_UNITS are remembered,
    the memory starts anew.
    """

    def __init__(self, encode: Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known = pd.Index(np.zeros(0, np.uint64))
        self.ids = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)

    def places(self, keys: np.ndarray, units: pa.Array) -> np.ndarray:
        """The numbers under which the ids of units with these keys are stored."""
        if len(self.known) > KNOWN_UNITS:
            self.forget()
        which, distinct = pd.factorize(keys)
        places = self.known.get_indexer(distinct)
        new = np.flatnonzero(places < 0)
        if len(new):
            at = np.zeros(len(distinct), np.int64)
            at[which] = np.arange(len(which))
            ids, sizes = self.encode(units.take(pa.array(at[new])), distinct[new])
            places[new] = len(self.known) + np.arange(len(new))
            self.known = self.known.append(pd.Index(distinct[new]))
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
        return places[which]

    def joined(self, places: np.ndarray, first_unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a sequence of units in a row, and where each text's ids begin."""
        start = self.first[places]
        sizes = self.first[places + 1] - start
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(start - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[at], ends[first_unit]
