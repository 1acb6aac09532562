"""Shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.storing import stored, with_positions


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Deal rows into ``shards`` shards, each with the same share of every source.

    Rows are shuffled by a seeded hash within their ``source`` and ranked
    there; a row's fractional rank says how far down its source it lies.
    Sorted by fractional rank the sources interleave in proportion, and equal
    cuts of that order are the shards: their row counts differ by one at most.
    Both sorts are spread over ranges, so a source with most rows is no task
    of its own.

    ``docs`` needs ``doc_id`` and ``source``; all its columns are returned,
    with ``shard`` (from 0) and ``slot`` (place within the shard, from 0) in
    place of any columns of these names.  Rows without ``source`` form a
    source of their own.  Rows that repeat a ``doc_id`` are separate rows.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(
        F.struct(*[docs[c] for c in own]).alias("doc"),
        docs["source"].alias("source"),
        F.xxhash64(F.lit(seed), docs["doc_id"]).alias("shuffled"),
        docs["doc_id"].alias("doc_id"),
    )
    by_source = [F.col("source"), F.col("shuffled"), F.col("doc_id")]
    ranked = stored(with_positions(rows, by_source, "place", "by-source"), "ranked")
    sources = ranked.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    sources = sources.withColumnRenamed("source", "of")
    fraction = (F.col("place") - F.col("first") + 0.5) / F.col("rows")
    mixed = (
        ranked.join(sources, F.col("source").eqNullSafe(F.col("of")))
        .select("doc", fraction.alias("fraction"), "place")
    )
    total = F.lit(ranked.count())
    placed = with_positions(mixed, [F.col("fraction"), F.col("place")], "at", "interleaved")
    shard = F.expr(f"at * {int(shards)} div total")
    return (
        placed.withColumn("total", total)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.expr(f"at - (shard * total + {int(shards) - 1}) div {int(shards)}"))
        .select("doc.*", "shard", "slot")
    )
