"""Exact duplicates by grouping text digests level by level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.storing import stored

# Every run of white space other than a single blank.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one blank; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def exact_copies(docs: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """Group documents whose texts are equal but for white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    row's normalised text becomes a SHA-256 digest.  The rows are dealt to
    ``runs`` runs, and each level groups ``fan_in`` of them together, keeping
    per digest the smallest identifier and the count, until one run is left.
    Copies count as equal only if digest and length agree.  Each level is
    spread over all tasks by run and digest, and a text repeated
    a billion times enters a level as one row per run and task.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``text_sha256``.
    Null texts are equal to empty ones.  Rows without ``doc_id`` stay only if
    no copy has one, and of rows that repeat a ``doc_id`` one is kept.
    """
    text = normalised(F.col("text"))
    digests = stored(
        docs.select("doc_id", text.alias("text")).select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("length"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    # The least struct wins: rows with an identifier first, then by it.
    least = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    level = digests.select(
        F.pmod(F.xxhash64("row"), F.lit(runs)).alias("run"),
        "digest", "length", least.alias("least"), F.lit(1).cast("long").alias("copies"),
    )
    while True:
        level = level.groupBy("run", "digest", "length").agg(
            F.min("least").alias("least"), F.sum("copies").alias("copies")
        )
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in) if runs > 1 else F.lit(0))
    repeated = stored(
        level.where("copies > 1").select(
            "digest", "length", "copies",
            F.col("least.doc_id").alias("keep_id"), F.col("least.row").alias("keep_row"),
        ),
        "repeated-digests",
    )
    single = F.col("copies").isNull()
    return digests.join(repeated, ["digest", "length"], "left").select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
