"""Token ids of a corpus as Parquet files that can be read in part."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from auditlake.llm.units import UnitMemory, cut_units, unit_hashes
from auditlake.llm.words import slices, text_bytes

TOKEN_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("part_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
    ]
)

# Ids repeat, so they are stored as indices into a dictionary; the ascending
# columns beside them as deltas.  Small pages, each listed in the file's page
# index, let a reader fetch single documents.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


# Signs that begin a piece of their own after a letter; not those of special tokens and of "it's".
SIGN = np.zeros(256, bool)
SIGN[[*b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = True
# Words that go to the model as they are, in small letters.
WORD = re.compile(r"[a-zA-ZÀ-ÖØ-öø-ÿ]+ *")
# The model's alphabet: printable bytes stand for themselves, the others for signs from 256 on.
BYTE_SIGNS = {b: 256 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into words with the white space after them, and what else there is.

    The tokenizer looks at letters, digits and other signs apart and ignores
    case, so a sign after a letter begins a unit of its own and ASCII
    capitals become small, save where that could alter an accent written as a
    character of its own or a special token.
    """
    data, begins = text_bytes(texts)
    after = np.append(data[1:], 0)
    if not pc.any(pc.match_substring(texts, "<|")).as_py():
        data = data + 32 * ((data >= 65) & (data <= 90) & (after < 128)).astype(np.uint8)
    data = np.where(data == 0x0A, np.uint8(0x20), data)
    space = data == 0x20
    letter = (data >= 97) & (data <= 122)
    cut = np.zeros(len(data), bool)
    cut[1:] = (space[:-1] & ~space[1:]) | (letter[:-1] & SIGN[data[1:]])
    return cut_units(data, begins, cut)


@lru_cache(maxsize=1)
def _memory(tokenizer_file: str) -> UnitMemory:
    """The worker's tokenizer with the units it has met, shared by all tasks of the worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    model = tokenizer.model
    model._resize_cache(0)  # the units remembered here are all it could hold

    def ids_of(word: str) -> list[int]:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return [token.id for token in model.tokenize(word)]

    def encode(units: pa.Array, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = units.to_pylist()
        lists = [ids_of(u.rstrip()) if WORD.fullmatch(u) else None for u in texts]
        others = [i for i, ids in enumerate(lists) if ids is None]
        encoded = tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)
        for i, e in zip(others, encoded):
            lists[i] = e.ids
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.int32, sizes.sum()), sizes

    return UnitMemory(encode)


def _tokens(tokenizer_file: str, end_id: int):
    """Encode sorted batches of one partition, keeping the running number of ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, start = _memory(tokenizer_file), 0
        for batch in batches:
            for at, texts in slices(batch.column("text"), 1 << 20):
                units, first_unit = _units(texts)
                ids, first = memory.joined(memory.places(unit_hashes(units), units), first_unit)
                first = first + np.arange(len(first))  # room for an end id after each text
                all_ids = np.full(first[-1], end_id, np.int32)
                own = np.ones(first[-1], bool)
                own[first[1:] - 1] = False
                all_ids[own] = ids
                rows = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("part"),
                        pa.array(start + first[:-1]),
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(all_ids)),
                    ],
                    names=TOKEN_SCHEMA.names,
                )
                start += int(first[-1])

    return run


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every document and write its ids to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; null texts are empty and get the
    end id only, and rows without ``doc_id`` come first.  ``tokenizer_file`` is
    a tokenizer of the tokenizers library that drops white space; the workers
    must be able to open it.  The files' names sort in corpus order, and
    ``part`` with ``part_start`` says how many ids of the same file precede
    a document.
    """
    order = [F.col("doc_id"), F.octet_length("text")]
    (
        docs.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(_tokens(tokenizer_file, end_id), TOKEN_SCHEMA)
        .write.options(**LAYOUT)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``."""
    tokens = spark.read.schema(TOKEN_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        tokens.groupBy("part")
        .agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
        .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    )
    # One row for each file.
    return tokens.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            first = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "start", "n_tokens")] + [pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
