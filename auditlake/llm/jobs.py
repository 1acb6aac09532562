"""Corpus jobs over the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/documents.parquet``
and what else it needs, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.decontamination import benchmark_overlaps
from auditlake.llm.exact_dedup import exact_copies
from auditlake.llm.near_lines import without_repeated_lines
from auditlake.llm.order_minhash import near_duplicates
from auditlake.llm.passages import without_repeated_passages
from auditlake.llm.personal_data import personal_data
from auditlake.llm.pieces import decode_pieces, encode_pieces
from auditlake.llm.quality import acceptable
from auditlake.llm.resampling import importance_ranks
from auditlake.llm.sharding import interleaved_shards
from auditlake.llm.token_files import read_tokens, with_checksums, write_tokens
from auditlake.session import work_dir
from auditlake.sources.tables import load_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    return exact_copies(load_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 16 shards that all match the mixture of sources.

    ``size`` is the text's UTF-8 length plus one; ``law`` says that the
    shards' row counts are what is kept equal.
    """
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return interleaved_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and check what they hold.

    ``tokenizers`` is the folder of the tokenizer files, ``TOKENIZER_DIR`` if
    not given.  Each document ends with id 1.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    path = work_dir(spark, "token-files")
    docs = load_table(spark, data_dir, "documents")
    write_tokens(docs, os.path.join(folder, "word_bpe_49k.json"), end_id=1, path=path)
    return with_checksums(read_tokens(spark, path))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that shares a passage with a benchmark item, and the item."""
    return benchmark_overlaps(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the group of equal and near-equal texts it belongs to."""
    return near_duplicates(load_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents have, and what was removed."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).withColumn(
        "first_doc_ids", F.array_distinct("removed.first_doc_id")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that earlier lines have, but for one word at most."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of all documents in varied segmentations, and the texts they decode to.

    ``tokenizers`` is the folder of the tokenizer files, ``TOKENIZER_DIR`` if
    not given.
    """
    return with_pieces(load_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizers)


def with_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Encode ``text`` as ``ids``, and replace it by what they decode to."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, model), model)


def acceptable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their probabilities of being junk or toxic."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return acceptable(docs, load_table(spark, data_dir, "labels")).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers."""
    return personal_data(load_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts, and draw one in twenty by it."""
    return importance_ranks(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
