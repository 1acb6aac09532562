"""Whether the configured log files of the fleet arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.tailing import USER_PLACEHOLDER


def expected_files(sources: DataFrame) -> DataFrame:
    """One row per file that an enabled source should deliver: ``(hostname, source_name, path)``."""
    per_user = F.col("path").contains(USER_PLACEHOLDER)
    users = F.array_compact(F.coalesce("users", F.array().cast("array<string>")))
    paths = F.when(
        per_user, F.transform(users, lambda u: F.replace(F.col("path"), F.lit(USER_PLACEHOLDER), u))
    ).otherwise(F.array("path"))
    return (
        sources.where("enabled")
        .select("hostname", F.col("name").alias("source_name"), F.explode(paths).alias("path"))
        .distinct()
    )


def source_coverage(sources: DataFrame, lines: DataFrame) -> DataFrame:
    """For each expected file, how many lines landed, when the last did, and how many are missing.

    Lines are counted by inode and number, so a line shipped twice counts
    once.  Missing are the numbers between the first and the last line of an
    inode that never came.
    """
    file = ["hostname", "source_name", "path"]
    by_inode = lines.groupBy(*file, "inode", "line_no").agg(F.max("landed_at").alias("landed_at")).groupBy(
        *file, "inode"
    ).agg(
        F.count("*").alias("lines"),
        F.max("landed_at").alias("last_landed"),
        (F.max("line_no") - F.min("line_no") + 1 - F.count("*")).alias("missing"),
    )
    landed = by_inode.groupBy(*file).agg(
        F.sum("lines").alias("lines"), F.max("last_landed").alias("last_landed"), F.sum("missing").alias("missing_lines")
    )
    return (
        expected_files(sources)
        .join(landed, file, "left")
        .select(*file, F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "last_landed",
                F.coalesce("missing_lines", F.lit(0)).cast("long").alias("missing_lines"))
    )
