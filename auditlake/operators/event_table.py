"""The event table: what every path of ingestion writes and the reports read.

The table is a folder of Parquet files, partitioned by the date at the start
of each event's ``timestamp``.  Besides the event's own columns it keeps where
the event came from (``path, inode, line_no``, null where that has no meaning).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.functions.events import DATE_COLUMN, event_date
from auditlake.schema import EVENT_COLUMNS, EVENT_SCHEMA
from auditlake.session import path_exists

# Additions are looked for date by date up to so many dates.
MOST_DAYS = 1000

TABLE_SCHEMA = T.StructType(
    [
        *EVENT_SCHEMA.fields,
        T.StructField("path", T.StringType()),
        T.StructField("inode", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField(DATE_COLUMN, T.StringType()),
    ]
)


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """All events of a table, with ``event_date``, by which reports skip other days."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table)


def _as_stored(events: DataFrame, *others: str) -> DataFrame:
    """Events with the table's columns, null where they have none, and the ``others`` named."""
    columns = [
        (F.col(f.name) if f.name in events.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in TABLE_SCHEMA.fields
        if f.name != DATE_COLUMN
    ]
    return events.select(*columns, *others).withColumn(DATE_COLUMN, event_date("timestamp"))


def not_in(rows: DataFrame, stored: DataFrame, day: str, how: str = "left_anti") -> DataFrame:
    """Those of ``rows`` whose ``_id`` and ``day`` no row of ``stored``, a table partitioned by ``day``, has.

    With ``left_semi`` as ``how``, those that a row of ``stored`` has.

    Only the partitions of the rows' own days are read, and the one of events
    without a day if a row has none.  Rows of more than MOST_DAYS days are
    looked for between the first and the last.
    """
    days = [row[0] for row in rows.select(day).distinct().limit(MOST_DAYS + 1).collect()]
    if len(days) <= MOST_DAYS:
        dated = F.col(day).isin([value for value in days if value is not None])
    else:
        first, last = rows.agg(F.min(day), F.max(day)).first()
        dated = F.col(day).between(first, last)
        days.append(None)
    near = stored.where(dated | F.col(day).isNull() if None in days else dated)
    near = near.select(F.col("_id").alias("_stored"), F.col(day).alias("_day"))
    same = (F.col("_id") == F.col("_stored")) & F.col(day).eqNullSafe(F.col("_day"))
    return rows.join(near, same, how)


def not_held(rows: DataFrame, table: str) -> DataFrame:
    """Those of ``rows`` (with the table's columns) that the event table ``table`` does not hold."""
    return not_in(rows, read_events(rows.sparkSession, table), DATE_COLUMN)


def _held(rows: DataFrame, table: str) -> DataFrame:
    """Those of ``rows`` that the event table ``table`` holds."""
    return not_in(rows, read_events(rows.sparkSession, table), DATE_COLUMN, how="left_semi")


def append_events(events: DataFrame, table: str, ids: DataFrame | None = None, by_day: bool = False) -> DataFrame:
    """Add the events that ``table`` does not hold yet; returns the whole table.

    An event is held if one with its ``_id`` and date is stored, so writing
    the same events again adds nothing.  Rows of one day are brought together
    before they are written, large days in several files; ``by_day`` says that
    they already lie together.

    First only the ids are compared with the stored ones, and whole events are
    joined only if some are held.  ``ids`` gives each event's ``_id`` and
    ``timestamp`` where they cost less than the events (repeats do no harm).
    """
    rows = _as_stored(events)
    if path_exists(events.sparkSession, table):
        ids = (events if ids is None else ids).select("_id", event_date("timestamp").alias(DATE_COLUMN))
        if not _held(ids, table).isEmpty():
            rows, by_day = not_held(rows, table), False
    if not by_day:
        rows = rows.hint("rebalance", F.col(DATE_COLUMN))
    rows.write.mode("append").partitionBy(DATE_COLUMN).parquet(table)
    return read_events(events.sparkSession, table)


def write_version(events: DataFrame, table: str) -> DataFrame:
    """Write all ``events`` as the new table ``table``; columns that the table lacks are kept beside its own."""
    others = [name for name in events.columns if name not in TABLE_SCHEMA.names]
    rows = _as_stored(events, *others)
    rows.hint("rebalance", F.col(DATE_COLUMN)).write.partitionBy(DATE_COLUMN).parquet(table)
    return events.sparkSession.read.schema(rows.schema).parquet(table)


def drop_resent_events(events: DataFrame) -> DataFrame:
    """One event of each group that agrees in everything but ``_id``.

    An agent that gets no answer sends its batch again, and the store gives
    the copies new ids.  Null and "" are different values.
    """
    return events.select(*EVENT_COLUMNS).dropDuplicates(list(EVENT_COLUMNS[1:]))


@dataclass
class Cleaned:
    """An event table written anew, and how many events it no longer has."""

    events: DataFrame
    removed: int


def write_without_resent(events: DataFrame, table: str) -> Cleaned:
    """Write :func:`drop_resent_events` of ``events`` as the new table ``table``."""
    kept = append_events(drop_resent_events(events), table)
    # Counting stored rows reads the files' footers only.
    return Cleaned(kept, events.count() - kept.count())
