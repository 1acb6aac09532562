"""Structured Streaming jobs: continuous log ingestion, event delivery and
live dashboard panels.

* :func:`ingest_stream`  -- log lines as they land, normalised into events
  (the same parser as batch ingestion), added to the event table.
* :func:`deliver_stream` -- a stream of events added to the event table.
* :func:`live_event_counts`, :func:`live_agent_status` -- running aggregates
  for the dashboard, kept in the streaming state store.  After every
  micro-batch :func:`changes_stream` appends only the groups that changed,
  and :func:`current_view` reads the latest row of every group.

Every job keeps its progress in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch, and may repeat that one.  This
does no harm: the event table takes each event once, and of a panel's rows
only the latest of each group counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from auditlake.functions.events import event_time, with_defaults
from auditlake.operators.event_table import append_events
from auditlake.operators.logs import ingest_log_lines, line_event_ids
from auditlake.operators.reports import latest_event_columns
from auditlake.session import configure, path_exists

DEFAULT_INTERVAL = "30 seconds"
# Every so many batches a live panel is written whole, and readers need no older changes.
WHOLE_EVERY = 500
# Partition columns of a panel's changes.
BATCH_COLUMN = "batch_id"
WHOLE_COLUMN = "whole"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``.

    ``name_glob`` restricts the stream to matching file names;
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    configure(spark)
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _triggered(writer: DataStreamWriter, interval: str | None, available_now: bool) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or DEFAULT_INTERVAL)


def ingest_stream(
    lines: DataFrame,
    accounts: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Normalise a stream of landed log lines into events added to the event table ``table``.

    Each micro-batch goes through batch ingestion, which gives identical rows
    one event and one id, and the table takes an event only once.  So a line
    shipped again in a later batch, or a batch repeated after a failure, adds
    nothing, and lines may arrive in any order and however late.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_events(ingest_log_lines(batch, accounts), table, ids=line_event_ids(batch), by_day=True)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _triggered(writer, interval, available_now).start()


def deliver_stream(
    events: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Add a stream of events to the event table ``table``, beside the events it already holds.

    The table takes an ``_id`` once, so a batch repeated after a failed write
    or a restart adds only what is missing.  Batches start at most every
    ``interval``; the source's ``maxFilesPerTrigger`` bounds their size.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_events(batch, table)

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _triggered(writer, interval, available_now).start()


def live_event_counts(events: DataFrame) -> DataFrame:
    """Running event counts per (UTC hour, event type, severity), after defaults.

    No watermark is set, so late and future events are always counted;
    the state holds one row per hour, type and severity that occurs.
    Events whose time cannot be read count under a null hour.
    """
    d = with_defaults(events)
    return d.groupBy(
        F.date_trunc("hour", event_time("timestamp")).alias("window_start"),
        "event_type",
        "severity",
    ).agg(F.count(F.lit(1)).alias("event_count"))


def live_agent_status(events: DataFrame) -> DataFrame:
    """Running agent status per host: last activity, event count and latest event."""
    return events.groupBy(F.coalesce(F.col("hostname"), F.lit("unknown")).alias("hostname")).agg(
        *latest_event_columns()
    ).select(
        "hostname",
        "last_activity",
        "event_count",
        F.col("latest.event_type").alias("last_event_type"),
        F.col("latest.severity").alias("severity"),
    )


def changes_stream(
    aggregate: DataFrame,
    out: str,
    checkpoint: str,
    keys: list[str],
    interval: str | None = DEFAULT_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Append to ``out``, after every micro-batch, the groups of a streaming aggregate that changed.

    Update mode emits only the groups the batch touched, so the write grows
    with the batch, not with the whole result.  Every WHOLE_EVERY batches all
    groups are written, one row for each value of ``keys``, and
    :func:`current_view` reads what was written since.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id > 0 and batch_id % WHOLE_EVERY == 0
        rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
        if whole:
            earlier = _changes(batch.sparkSession, out, batch.schema).where(F.col(BATCH_COLUMN) < batch_id)
            rows = _latest(earlier.unionByName(rows), keys).withColumn(BATCH_COLUMN, F.lit(batch_id))
        rows.withColumn(WHOLE_COLUMN, F.lit(whole)).write.mode("append").partitionBy(WHOLE_COLUMN, BATCH_COLUMN).parquet(out)

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _triggered(writer, interval, available_now).start()


def _changes(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """What :func:`changes_stream` wrote since all groups were last written."""
    columns = StructType(schema.fields).add(WHOLE_COLUMN, "boolean").add(BATCH_COLUMN, "long")
    if not path_exists(spark, out):  # no batch yet
        return spark.createDataFrame([], columns).drop(WHOLE_COLUMN)
    written = spark.read.schema(columns).parquet(out)
    last_whole = written.where(WHOLE_COLUMN).agg(F.max(BATCH_COLUMN)).first()[0]
    return written.where(F.col(BATCH_COLUMN) >= (last_whole or 0)).drop(WHOLE_COLUMN)


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Every group's row of the latest batch that changed it, by partial aggregation."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def current_view(spark: SparkSession, out: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current result of an aggregate (with ``schema``) written by :func:`changes_stream`.

    A batch that was written twice has the same rows twice, which changes nothing.
    """
    return _latest(_changes(spark, out, schema), keys)
