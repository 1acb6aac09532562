"""Fingerprints of documents by Order MinHash, in column functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word, or a piece of a long one, so that texts without white space have many too.
PIECE = r"\S{1,8}"
PIECES = 5
SAMPLED = 2
BIN_BITS = 6

# A long holds a hash above the number of the piece where the k-mer starts.
PLACE_BITS = 26


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _runs(values: Column, of: Callable[[Column], Column]) -> Column:
    """Cut a sorted array wherever ``of`` its values changes."""

    def cut(v: Column) -> Column:
        begins = lambda x, i: F.when((i == 0) | (of(F.get(v, i - 1)) != of(x)), i)
        run = lambda starts: lambda start, r: F.slice(
            v, start + 1, F.coalesce(F.get(starts, r + 1), F.size(v)) - start
        )
        return _let(F.array_compact(F.transform(v, begins)), lambda starts: F.transform(starts, run(starts)))

    return _let(values, cut)


def _place(x: Column) -> Column:
    return x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _hash(x: Column) -> Column:
    return F.shiftright(x, PLACE_BITS)


def _packed(number: Column, place: Column) -> Column:
    return F.shiftleft(number, PLACE_BITS).bitwiseOR(place)


def signature(text: Column | str) -> Column:
    """The Order MinHash of a text: for each of 2**BIN_BITS bins that it fills, an integer.

    A text's k-mers are all runs of PIECES words (fewer at its end).  Each is
    numbered by how often the text had it before, and hashed with that number,
    which puts it into a bin.  Of each bin the SAMPLED smallest are taken, in
    the order in which the text has them, and hashed together.  So a value
    depends on what the text says and on its order, and a change of the text
    changes the values near it only.

    Texts without words, null and empty ones too, have an empty signature.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    kmers = _let(
        F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)),
        lambda pieces: F.transform(
            pieces, lambda _, i: _packed(F.xxhash64(F.slice(pieces, i + 1, F.lit(PIECES))), i.cast("long"))
        ),
    )
    numbered = F.flatten(
        F.transform(
            _runs(F.sort_array(kmers), _hash),
            lambda equal: F.transform(equal, lambda x, before: _packed(F.xxhash64(_hash(x), before), _place(x))),
        )
    )
    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS)
    # With the place above the hash, sorting restores the order of the text.
    in_order = lambda few: F.sort_array(
        F.transform(few, lambda x: F.shiftleft(_place(x), 64 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(x, PLACE_BITS)))
    )
    hashes = lambda few: F.transform(in_order(few), lambda x: F.shiftleft(x, PLACE_BITS))
    value = lambda smallest: F.shiftleft(bin_of(smallest[0]), 16).bitwiseOR(
        F.xxhash64(hashes(smallest)).bitwiseAND(F.lit(0xFFFF))
    )
    return F.transform(
        _runs(F.sort_array(numbered), bin_of), lambda same_bin: value(F.slice(same_bin, 1, SAMPLED)).cast("int")
    )


def fingerprint(sketch: Column | str) -> Column:
    """A signature as text: six hexadecimal digits for each value."""
    return F.array_join(F.transform(sketch, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much of their k-mers, in the same order, two texts share by their signatures, from 0 to 1.

    Bins agree if all SAMPLED k-mers do, so the part of them that agrees is
    about the share to that power.  Two texts without words are alike.
    """
    bins = lambda sketch: F.transform(sketch, lambda x: F.shiftright(x, 16))
    filled = F.size(F.array_union(bins(a), bins(b)))
    equal = F.size(F.array_intersect(a, b))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.pow(equal / filled, F.lit(1 / SAMPLED)))
