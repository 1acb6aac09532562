"""Incremental file tailing over snapshots of watched log files.

Agents ship the current bytes of every watched file (``file_snapshots``)
and the collector keeps the byte offset it had read up to
(``file_positions``).  A run reads each file from its saved offset, cuts the
new bytes into lines, parses them by the source configured for the file and
saves the next offsets together with the events, so a later run resumes
where this one stopped.

Byte offsets are kept exact by reading the bytes as ISO-8859-1, where one
character is one byte; each line is then turned back into its bytes and
decoded as UTF-8, with every invalid byte sequence replaced by U+FFFD.
Everything is built from Spark column expressions: one join of snapshots
with positions (on ``hostname, path``), one shuffle of each file's unread
bytes by file, an explode into lines, and a running sum per file for the
offsets.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.operators.event_table import append_events
from auditlake.operators.logs import normalize
from auditlake.session import path_exists

FILE_KEY = ("hostname", "path")
HISTORY_SOURCE = "bash_history"
USER_PLACEHOLDER = "{USER}"


def start_offset(content: Column, inode: Column, saved_inode: Column, saved_position: Column) -> Column:
    """Where reading resumes: the saved offset when the file is the same one and not shorter, else 0."""
    same_file = saved_position.isNotNull() & (saved_inode == inode)
    fits = saved_position <= F.octet_length(content)
    return F.when(same_file & fits, saved_position).otherwise(F.lit(0)).cast("bigint")


def _latest_position(positions: DataFrame) -> DataFrame:
    # One saved position per file: a copied row must not emit a file's lines twice.
    return positions.dropDuplicates(list(FILE_KEY)).select(
        *FILE_KEY,
        F.col("inode").alias("_saved_inode"),
        F.col("position").alias("_saved_position"),
    )


def new_lines(snapshots: DataFrame, positions: DataFrame) -> DataFrame:
    """Lines written since the saved positions: ``(hostname, path, inode, offset, line)``.

    A file restarts at byte 0 when it has no saved position, a different
    inode (rotated) or fewer bytes than the saved offset (truncated).  Lines
    end at LF; the LF is dropped, a CR is kept, a final piece without LF is
    a line too, and empty pieces give nothing.  ``offset`` is the line's
    first byte within the file.
    """
    saved = _latest_position(positions)
    joined = snapshots.join(saved, list(FILE_KEY), "left")
    start = start_offset(F.col("content"), F.col("inode"), F.col("_saved_inode"), F.col("_saved_position"))
    # Only the unread bytes of each file move, as one row per file; the
    # lines cut from them keep this partitioning, so the running sum per
    # file below needs no further shuffle.
    tails = joined.select(
        *FILE_KEY,
        "inode",
        start.alias("_start"),
        F.substring(F.col("content"), start + 1, F.lit(2**31 - 1)).alias("_tail"),
    ).repartition(*FILE_KEY)
    # One character per byte, so string positions are byte offsets.
    pieces = tails.select(
        *FILE_KEY,
        "inode",
        "_start",
        F.posexplode(F.split(F.decode(F.col("_tail"), "ISO-8859-1"), "\n", -1)).alias("_pos", "_piece"),
    )
    per_file = Window.partitionBy(*FILE_KEY).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bytes_through = F.sum(F.length("_piece") + 1).over(per_file)
    offset = F.col("_start") + bytes_through - F.length("_piece") - 1
    line = F.make_valid_utf8(F.encode(F.col("_piece"), "ISO-8859-1").cast("string"))
    return (
        pieces.select(*FILE_KEY, "inode", offset.cast("bigint").alias("offset"), "_piece")
        .filter(F.length("_piece") > 0)
        .select(*FILE_KEY, "inode", "offset", line.alias("line"))
    )


def next_positions(snapshots: DataFrame, positions: DataFrame) -> DataFrame:
    """The positions table after a run: every snapshot read to its end, other files as saved."""
    read = snapshots.select(
        *FILE_KEY,
        "inode",
        F.octet_length("content").cast("bigint").alias("position"),
        F.col("modification").cast("bigint").alias("modification"),
    )
    untouched = (
        positions.dropDuplicates(list(FILE_KEY))
        .join(snapshots.select(*FILE_KEY), list(FILE_KEY), "left_anti")
        .select(*FILE_KEY, "inode", "position", "modification")
    )
    return read.unionByName(untouched)


def watched_files(sources: DataFrame) -> DataFrame:
    """Enabled sources expanded to one row per watched file: ``(hostname, path, source_name, username)``.

    Shell history names one file per listed user, with ``{USER}`` in the
    path replaced by the user name.  When several users would name the same
    file, the first name in sort order owns it.
    """
    enabled = sources.filter(F.col("enabled"))
    history = enabled.filter(F.col("name") == HISTORY_SOURCE).select(
        "hostname", "name", "path", F.explode("users").alias("username")
    )
    history = history.select(
        "hostname",
        F.replace(F.col("path"), F.lit(USER_PLACEHOLDER), F.col("username")).alias("path"),
        F.col("name").alias("source_name"),
        "username",
    )
    others = enabled.filter(F.col("name") != HISTORY_SOURCE).select(
        "hostname", "path", F.col("name").alias("source_name"), F.lit(None).cast("string").alias("username")
    )
    return (
        history.unionByName(others)
        .groupBy("hostname", "path", "source_name")
        .agg(F.min("username").alias("username"))
    )


def tail_events(
    snapshots: DataFrame,
    positions: DataFrame,
    sources: DataFrame,
    accounts: DataFrame,
    ingested_at: str | datetime,
) -> DataFrame:
    """New lines of watched files as security events, parsed by their configured source.

    Output: ``(hostname, path, offset, timestamp, source, event_type,
    severity, user, process, command, raw_log)``.  A file with no enabled
    source gives nothing; a file named by several sources gives each one's
    events.
    """
    files = watched_files(sources)
    lines = new_lines(snapshots, positions).join(files, list(FILE_KEY), "inner")
    events = normalize(
        lines.withColumn("line_no", F.col("offset")),
        accounts,
        ingested_at=ingested_at,
        keep=("path", "offset"),
    )
    return events.select(
        "hostname", "path", "offset", "timestamp", "source", "event_type", "severity",
        "user", "process", "command", "raw_log",
    )


@dataclass
class TailRun:
    """A committed collection run: its id, its events and the positions saved with them."""

    run_id: str
    events: DataFrame
    positions: DataFrame


def committed_runs(spark, state_dir: str) -> DataFrame | None:
    """The commit log of a state folder, or None before the first run."""
    if not path_exists(spark, f"{state_dir}/commits"):
        return None
    return spark.read.parquet(f"{state_dir}/commits")


def last_run(spark, state_dir: str) -> str | None:
    """The id of the latest committed run, or None before the first one."""
    commits = committed_runs(spark, state_dir)
    if commits is None:
        return None
    last = commits.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).first()
    return last and last["run_id"]


def saved_positions(spark, state_dir: str, initial: DataFrame) -> DataFrame:
    """Positions of the latest committed run, or ``initial`` before the first one."""
    last = last_run(spark, state_dir)
    return initial if last is None else spark.read.parquet(f"{state_dir}/positions/run_id={last}")


def committed_events(spark, state_dir: str) -> DataFrame:
    """Events of committed runs only; a run that stopped before its commit is never seen."""
    commits = committed_runs(spark, state_dir)
    events = spark.read.parquet(f"{state_dir}/events")
    if commits is None:
        return events.limit(0)
    return events.join(commits.select("run_id"), "run_id", "left_semi")


def tail_ingest(
    snapshots: DataFrame,
    initial_positions: DataFrame,
    sources: DataFrame,
    accounts: DataFrame,
    state_dir: str,
    ingested_at: str | datetime,
    event_table: str | None = None,
) -> TailRun:
    """One collection run: add new events to the event table and save the next positions.

    The events and the positions are written under a fresh run id; the run
    becomes visible only when its row is appended to the commit log, which
    happens last.  A run that stops earlier leaves folders no reader looks
    at, and the next run starts again from the last committed positions, so
    no line is emitted twice.  Committed events then go to ``event_table``
    (by default ``event_table`` in the state folder); a run that stopped
    before it got there is caught up by the next one.
    """
    spark = snapshots.sparkSession
    event_table = event_table or f"{state_dir}/event_table"
    last = last_run(spark, state_dir)
    if last is not None:
        append_events(spark.read.parquet(f"{state_dir}/events/run_id={last}"), event_table)
    positions = saved_positions(spark, state_dir, initial_positions)
    run_id = uuid.uuid4().hex
    events = tail_events(snapshots, positions, sources, accounts, ingested_at)
    event_id = F.expr("replace(uuid(), '-', '')")
    events.withColumn("_id", event_id).write.mode("errorifexists").parquet(
        f"{state_dir}/events/run_id={run_id}"
    )
    nxt = next_positions(snapshots, positions)
    nxt.write.mode("errorifexists").parquet(f"{state_dir}/positions/run_id={run_id}")
    commit = spark.range(1).select(
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("committed_at"),
    )
    commit.write.mode("append").parquet(f"{state_dir}/commits")
    written = spark.read.parquet(f"{state_dir}/events/run_id={run_id}")
    append_events(written, event_table)
    saved = spark.read.parquet(f"{state_dir}/positions/run_id={run_id}")
    return TailRun(run_id, written.drop("_id"), saved)
