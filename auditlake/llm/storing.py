"""Intermediate tables and global row positions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditlake.session import work_dir

# monotonically_increasing_id() holds the partition above these bits, the row below them.
ROW_BITS = 33


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared working folder and read it back.

    Cuts the lineage: what follows reads files that survive a lost executor
    and does not repeat the work that made them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_positions(df: DataFrame, order: list[Column], position: str, name: str) -> DataFrame:
    """Add each row's 0-based place in the order of the whole table.

    Rows are dealt to ranges of ``order`` and sorted there; a row's place is
    the number of rows in earlier ranges plus its place in its own.  Only one
    count per range is gathered.  ``order`` should end in a unique column, so
    that a repeated task sorts its rows the same way.
    """
    ranged = stored(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()),
        name,
    )
    part = F.shiftright("_place", ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(part.alias("_part"))
        .count()
        .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    # One row for each range: as many as there are partitions.
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(position, F.col("_start") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1))
        .drop("_part", "_start", "_place")
    )
