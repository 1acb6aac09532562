"""Small document tables that the tests build."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators also use inside.
CLASHING = ("unit", "removed", "cut", "bucket", "part", "row", "digest", "of", "id", "count")

# Invented texts: nulls, nothing but signs or blanks, one very long word, signs beyond ASCII.
ODD_TEXTS = [None, "", " ", "\n\n", "!!! ???", "x" * 5000, "é ñ 漢字 ▁ 😀 ́", "a\tb\r\nc\x0b d", "\0 zero"]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """A documents table with these texts, numbered from 0, and columns with awkward names."""
    ids = list(range(len(texts))) if ids is None else ids
    schema = ", ".join(["doc_id long", "text string", "source string", *(f"`{c}` string" for c in CLASHING)])
    return spark.createDataFrame([(i, t, "s", *CLASHING) for i, t in zip(ids, texts)], schema)


def prose(rng: random.Random, words: int) -> str:
    """Invented prose: random words in sentences and lines."""
    out = []
    for _ in range(words):
        word = "".join(rng.choice(["ta", "ro", "mi", "ne", "lu", "ka", "so", "vé"]) for _ in range(rng.randint(1, 4)))
        out.append(word + rng.choice(["", "", "", "", ",", ".", ".\n"]))
    return " ".join(out).replace("\n ", "\n")
