"""Reloading event files that agents spilled while the store was unreachable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.event_table import append_events
from auditlake.session import work_dir
from auditlake.sources.documents import scan_spill_files


@dataclass
class SpillReload:
    events: DataFrame
    event_table: str
    quarantine: str


def spilled_event_id(file_path, element) -> F.Column:
    """128-bit hex id of a spilled event from its file and position; stable on re-runs."""
    key = F.concat(file_path, F.lit("\u0000"), element.cast("string"))
    return F.substring(F.sha2(key, 256), 1, 32)


def reload_spill_files(
    files: DataFrame, event_table: str | None = None, quarantine: str | None = None
) -> SpillReload:
    """Validate spill files whole, quarantine rejected ones, append accepted events.

    Returns the accepted events as ``(file_path, element, <nine fields>)``.
    The event table receives them with an ``_id`` made from the file and the
    place in it, so loading a file again adds nothing.  The accepted events are
    written to a staging folder first, from which both outputs are read.
    """
    spark = files.sparkSession
    event_table = event_table or work_dir(spark, "events")
    quarantine = quarantine or work_dir(spark, "spill-quarantine")
    scan = scan_spill_files(files)
    scan.rejected.write.mode("append").parquet(quarantine)
    staged = work_dir(spark, "spill-staged")
    scan.events.write.mode("errorifexists").parquet(staged)
    events = spark.read.parquet(staged)
    event_id = spilled_event_id(F.col("file_path"), F.col("element"))
    append_events(events.withColumn("_id", event_id).withColumnRenamed("file_path", "path"), event_table)
    return SpillReload(events, event_table, quarantine)
