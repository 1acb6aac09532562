"""Upkeep of the event table: moving old events to an archive, and parsing stored lines again."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.events import as_of_column, event_time
from auditlake.operators.event_table import append_events, not_in, write_version
from auditlake.operators.logs import clean_line, normalize
from auditlake.operators.reports import DEFAULT_AS_OF
from auditlake.schema import EVENT_COLUMNS
from auditlake.session import path_exists

ARCHIVE_DAY = "archived_day"
ARCHIVE_SCHEMA = ", ".join(f"{name} string" for name in EVENT_COLUMNS) + f", {ARCHIVE_DAY} date"

# What parsing a line works out; the rest of an event comes with the line.
PARSED_FIELDS = ("event_type", "severity", "user", "process", "command")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived events, with the UTC day under which each is kept."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)


@dataclass
class Archived:
    """The event table without its old events, and the archive that holds them."""

    events: DataFrame
    archive: DataFrame


def archive_events(
    events: DataFrame, table: str, archive: str, as_of: str | datetime = DEFAULT_AS_OF, keep_days: int = 7
) -> Archived:
    """Add events older than ``keep_days`` days to ``archive``, and write the others as the new ``table``.

    Events at the bound and those without a readable time are kept.  The
    archive takes an event once, and ``events`` is only read, so a run that
    stopped is repeated with another ``table``; readers go over to it once it
    is complete.  Only archived days that get events are looked at.
    """
    spark = events.sparkSession
    at = event_time("timestamp")
    old = F.coalesce(at < as_of_column(as_of) - F.make_dt_interval(F.lit(keep_days)), F.lit(False))
    due = events.where(old).select(*EVENT_COLUMNS, at.cast("date").alias(ARCHIVE_DAY))
    if path_exists(spark, archive):
        due = not_in(due, read_archive(spark, archive), ARCHIVE_DAY)
    due.hint("rebalance", F.col(ARCHIVE_DAY)).write.mode("append").partitionBy(ARCHIVE_DAY).parquet(archive)
    return Archived(append_events(events.where(~old), table), read_archive(spark, archive))


@dataclass
class Reparsed:
    """An event table written anew, with ``changed`` for each event, and how many have changed."""

    events: DataFrame
    changed: int


def reparse_events(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Work out PARSED_FIELDS anew from each event's line, by the rules that ingestion has now.

    All other columns stay as stored.  ``changed`` tells whether one of the
    fields differs from what was stored (null differs from "").  Events whose
    line is empty once cleaned have nothing to parse and stay whole.
    """
    blank = F.coalesce(clean_line(F.col("raw_log")) == "", F.lit(True))
    lines = events.select(
        F.struct("*").alias("stored"),
        blank.alias("blank"),
        F.col("source").alias("source_name"),
        "hostname",
        F.col("user").alias("username"),
        # Cleaning drops empty lines; any other text carries their events through.
        F.when(blank, F.lit("-")).otherwise(F.col("raw_log")).alias("line"),
    )
    parsed = normalize(lines, accounts, ingested_at="", keep=("stored", "blank"))
    new = {name: F.when(F.col("blank"), F.col(f"stored.{name}")).otherwise(F.col(name)) for name in PARSED_FIELDS}
    same = F.lit(True)
    for name, value in new.items():
        same = same & value.eqNullSafe(F.col(f"stored.{name}"))
    columns = [new.get(name, F.col("stored")[name]).alias(name) for name in events.columns]
    return parsed.select(*columns, (~same).alias("changed"))


def write_reparsed(events: DataFrame, accounts: DataFrame, table: str) -> Reparsed:
    """Write :func:`reparse_events` of ``events`` as the new table ``table``."""
    written = write_version(reparse_events(events, accounts), table)
    return Reparsed(written, written.where("changed").count())
