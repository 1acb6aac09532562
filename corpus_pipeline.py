"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written to storage and read back as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.decontamination import benchmark_overlaps
from auditlake.llm.jobs import with_pieces
from auditlake.llm.near_lines import without_repeated_lines
from auditlake.llm.order_minhash import near_duplicates
from auditlake.llm.quality import acceptable
from auditlake.llm.storing import stored
from auditlake.sources.tables import load_table


def keep_acceptable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk and toxic documents."""
    return acceptable(docs, load_table(spark, data_dir, "labels")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that earlier documents have already; ``n_chars`` follows the new text."""
    cut = without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        shorter = F.size("removed") > 0
        cut = cut.withColumn("n_chars", F.when(shorter, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest ``doc_id``, of each group of near duplicates."""
    others = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    leaks = benchmark_overlaps(docs, load_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids, beside the texts that these decode to."""
    return with_pieces(docs)


STAGES = [
    ("quality", keep_acceptable),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each returns before the next begins."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
