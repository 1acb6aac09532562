"""Dashboard panels over stored security events.

Every panel is a grouped count with Spark's partial (map-side) aggregation,
so a hot host or user adds only one row per task to the shuffle.  Panels that
rank or page sort only the already-aggregated rows, or use a bounded top-k
(``TakeOrderedAndProject``) over the scan.
"""

from __future__ import annotations

from datetime import datetime
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.events import (
    DATE_COLUMN,
    as_of_column,
    event_time,
    prune_to_window,
    severity_label,
    severity_level,
    time_ago,
    with_defaults,
)
from auditlake.schema import AUTH_TYPES, CRITICAL_LEVELS, EVENT_COLUMNS

DEFAULT_AS_OF = "2026-03-20T00:00:00Z"


def _recency() -> list[Column]:
    return [F.col("timestamp").desc_nulls_last(), F.col("_id").desc_nulls_last()]


def events_by_type(events: DataFrame) -> DataFrame:
    """Number of events per event type (null read as ``unknown``)."""
    return (
        with_defaults(events)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("event_type"))
    )


def events_by_severity(events: DataFrame) -> DataFrame:
    """Number of events per severity value, case-sensitive and untrimmed."""
    return (
        with_defaults(events)
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("severity"))
    )


def events_by_host(events: DataFrame) -> DataFrame:
    """Number of events per host (null read as ``unknown``)."""
    return (
        with_defaults(events)
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("event_count").desc(), F.col("hostname"))
    )


def event_count(events: DataFrame) -> DataFrame:
    """Total number of stored events; no time filter applies."""
    return events.agg(F.count(F.lit(1)).alias("events"))


def critical_count(events: DataFrame, levels: Iterable[str] = CRITICAL_LEVELS) -> DataFrame:
    """Events whose severity equals one of ``levels`` exactly."""
    levels = list(levels)
    return with_defaults(events).agg(
        F.count_if(F.col("severity").isin(*levels)).cast("bigint").alias("critical_events")
    )


def unique_hosts(events: DataFrame) -> DataFrame:
    """Exact number of distinct host values (``unknown``, "" and others each count)."""
    return with_defaults(events).agg(F.count_distinct("hostname").alias("hosts"))


def approx_unique_hosts(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of :func:`unique_hosts` for very large stores."""
    return with_defaults(events).agg(
        F.approx_count_distinct("hostname", rsd).cast("double").alias("hosts")
    )


def approx_users_per_host(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate of distinct non-empty users per host, by a HyperLogLog sketch for each.

    The sketches are exact for few users, and within 2% or so for many.
    """
    return (
        with_defaults(events)
        .filter(F.col("user") != "")
        .groupBy("hostname")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user", F.lit(sketch_bits))).cast("double").alias("users"))
    )


def active_agents(events: DataFrame) -> DataFrame:
    """Per host: greatest timestamp text and event count, most recent first."""
    return (
        with_defaults(events)
        .groupBy("hostname")
        .agg(
            F.max("timestamp").alias("last_activity"),
            F.count(F.lit(1)).alias("event_count"),
        )
        .orderBy(F.col("last_activity").desc(), F.col("hostname"))
    )


def latest_event_columns() -> list[Column]:
    """Aggregates for a host's status; expects raw (not defaulted) event columns.

    The latest event is the one with the greatest timestamp text, ties broken
    by the greatest ``_id``.  Its type reads null as "" and its severity reads
    null as ``info``.
    """
    ts = F.coalesce(F.col("timestamp"), F.lit(""))
    latest = F.max_by(
        F.struct(
            F.coalesce(F.col("event_type"), F.lit("")).alias("event_type"),
            F.coalesce(F.col("severity"), F.lit("info")).alias("severity"),
        ),
        F.struct(ts.alias("ts"), F.col("_id").alias("id")),
    )
    return [
        F.max(ts).alias("last_activity"),
        F.count(F.lit(1)).alias("event_count"),
        latest.alias("latest"),
    ]


def agent_status(events: DataFrame) -> DataFrame:
    """Per host: last activity, event count, and type and severity of its latest event."""
    return (
        events.groupBy(F.coalesce(F.col("hostname"), F.lit("unknown")).alias("hostname"))
        .agg(*latest_event_columns())
        .select(
            "hostname",
            "last_activity",
            "event_count",
            F.col("latest.event_type").alias("last_event_type"),
            F.col("latest.severity").alias("severity"),
        )
        .orderBy(F.col("last_activity").desc(), F.col("hostname"))
    )


def agent_board(events: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Agent status with the age of the last activity and the normalised severity level."""
    return agent_status(events).select(
        "*",
        time_ago("last_activity", as_of).alias("age"),
        severity_level("severity").alias("level"),
    )


def with_age(df: DataFrame, column: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add ``age``, the human-readable age of timestamp text ``column``."""
    return df.withColumn("age", time_ago(column, as_of))


def agent_ages(events: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows of :func:`active_agents` with the age of each host's last activity."""
    return active_agents(events).select(
        "hostname", "last_activity", time_ago("last_activity", as_of).alias("age")
    )


def timeline(
    events: DataFrame, as_of: str | datetime = DEFAULT_AS_OF, hours: int = 24
) -> DataFrame:
    """Events of the last ``hours`` (future ones included) counted by UTC hour of day.

    Always 24 rows, ``00:00`` to ``23:00``, zero-filled.  The counts come
    from a grouped aggregate of at most 24 rows, right-joined to the fixed
    24-row hour list.
    """
    t = event_time("timestamp")
    cutoff = as_of_column(as_of) - F.make_interval(hours=F.lit(hours))
    # The time is read once per event: events outside the window still form
    # groups but count zero, and unreadable times fall into a null hour that
    # the 24-row hour list never matches.
    counts = (
        prune_to_window(events, as_of, hours)
        .select(t.alias("t"))
        .groupBy(F.hour("t").alias("h"))
        .agg(F.count_if(F.col("t") >= cutoff).alias("n"))
    )
    spark = events.sparkSession
    hours_of_day = spark.range(24).select(F.col("id").cast("int").alias("h"))
    return (
        F.broadcast(hours_of_day)
        .join(counts, "h", "left")
        .select(
            F.format_string("%02d:00", F.col("h")).alias("hour"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("hour")
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Counts per hour label read from the timestamp text, for hours that occur."""
    d = with_defaults(events).select("timestamp")
    rest = F.expr("substring(timestamp, instr(timestamp, 'T') + 1)")
    return (
        d.filter(F.col("timestamp").contains("T"))
        .groupBy(F.substring_index(rest, ":", 1).alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("hour")
    )


def recent_events(
    events: DataFrame, as_of: str | datetime = DEFAULT_AS_OF, hours: int = 24
) -> DataFrame:
    """Events strictly after ``as_of - hours``; future events stay, unreadable times go.

    On an event table partitioned by date only the partitions that can hold
    such events are read.
    """
    cutoff = as_of_column(as_of) - F.make_interval(hours=F.lit(hours))
    return prune_to_window(events, as_of, hours).filter(event_time("timestamp") > cutoff)


def recent_auth(
    events: DataFrame, k: int = 10, types: Iterable[str] = AUTH_TYPES
) -> DataFrame:
    """The ``k`` most recent authentication events, whole, after defaults.

    The type test runs on the stored column, before the defaults, so it
    reaches the Parquet scan as a pushed filter.
    """
    types = list(types)
    wanted = F.col("event_type").isin(*types)
    if "unknown" in types:
        wanted = wanted | F.col("event_type").isNull()
    return (
        with_defaults(events.filter(wanted))
        .orderBy(*_recency())
        .limit(k)
        .select(*EVENT_COLUMNS)
    )


def top_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest non-empty users with their last activity; ties by user."""
    return (
        with_defaults(events)
        .filter(F.col("user") != "")
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("count"), F.max("timestamp").alias("last_activity"))
        .orderBy(F.col("count").desc(), F.col("user"))
        .limit(k)
    )


def approx_top_users(events: DataFrame, k: int = 10, tracked: int = 100_000) -> DataFrame:
    """Estimate of the ``k`` busiest users, for stores with too many to count each.

    Every task keeps counters for at most ``tracked`` users, so what is sent on
    does not grow with the number of users.  Counts are exact while no task
    meets more; beyond that they err by a small part of all events divided by
    ``tracked``.
    """
    named = with_defaults(events).filter(F.col("user") != "")
    top = named.select(F.explode(F.expr(f"approx_top_k(user, {int(k)}, {int(tracked)})")).alias("top"))
    return top.select(F.col("top.item").alias("user"), F.col("top.count").cast("double").alias("count"))


def process_host_counts(events: DataFrame) -> DataFrame:
    """Events per (process, hostname) for non-empty processes, after defaults."""
    return (
        with_defaults(events)
        .filter(F.col("process") != "")
        .groupBy("process", "hostname")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def busiest_host() -> Column:
    """From (process, hostname, n) rows: the non-empty host with most events, ties by name."""
    return F.coalesce(
        F.min_by(
            F.col("hostname"),
            F.when(F.col("hostname") != "", F.struct((-F.col("n")).alias("neg"), F.col("hostname"))),
        ),
        F.lit("N/A"),
    )


def top_processes(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest processes, each with the host that runs it most."""
    return (
        process_host_counts(events)
        .groupBy("process")
        .agg(F.sum("n").cast("bigint").alias("count"), busiest_host().alias("most_active_host"))
        .orderBy(F.col("count").desc(), F.col("process"))
        .limit(k)
    )


def page(events: DataFrame, skip: int = 0, limit: int = 50) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + limit`` in recency order (timestamp, then _id, descending)."""
    ordered = events.orderBy(*_recency())
    if skip > 0:
        ordered = ordered.offset(skip)
    return ordered.limit(max(limit, 0))


def page_after(events: DataFrame, timestamp: str | None, _id: str | None, limit: int = 50) -> DataFrame:
    """The next ``limit`` rows in recency order after the event with this timestamp and ``_id``.

    However far the reader has come, only ``limit`` rows are sorted, and an
    event table partitioned by date is not read beyond the event's day.
    """
    at, own = F.col("timestamp"), F.col("_id")
    # Nulls come last: nothing but smaller ids follows an event without a timestamp.
    same = at.eqNullSafe(F.lit(timestamp)) & (F.lit(False) if _id is None else own.isNull() | (own < _id))
    later = F.lit(False) if timestamp is None else at.isNull() | (at < timestamp)
    rest = events.where(same | later)
    if DATE_COLUMN in events.columns and timestamp is not None:
        rest = rest.where(F.col(DATE_COLUMN).isNull() | (F.col(DATE_COLUMN) <= timestamp[:10]))
    return rest.orderBy(*_recency()).limit(max(limit, 0))


def page_info(events: DataFrame, skip: int = 0, limit: int = 50) -> DataFrame:
    """Paging counters: total, page size, current page and page count."""
    total = F.count(F.lit(1))
    if limit <= 0:
        page_no = F.lit(1).cast("bigint")
        pages = F.lit(1).cast("bigint")
    else:
        page_no = F.when(total == 0, F.lit(1)).otherwise(F.lit(skip // limit + 1)).cast("bigint")
        pages = F.when(total == 0, F.lit(1)).otherwise(F.ceil(total / F.lit(limit))).cast("bigint")
    return events.agg(
        total.alias("total"),
        F.lit(limit).cast("int").alias("page_size"),
        page_no.alias("page"),
        pages.alias("pages"),
    )


def search_type(events: DataFrame, s: str = "") -> DataFrame:
    """Events whose event type contains ``s``, ignoring case; "" keeps all."""
    if not s:
        return events
    return events.filter(F.lower(F.col("event_type")).contains(s.lower()))


def search_severity(events: DataFrame, s: str = "") -> DataFrame:
    """Events whose severity equals ``s``, ignoring case and not trimmed; "" keeps all."""
    if not s:
        return events
    return events.filter(F.lower(F.col("severity")) == s.lower())


def search_host(events: DataFrame, s: str = "") -> DataFrame:
    """Events whose host or source contains trimmed ``s``, ignoring case; "" keeps all."""
    needle = s.strip().lower()
    if not needle:
        return events
    return events.filter(
        F.lower(F.col("hostname")).contains(needle) | F.lower(F.col("source")).contains(needle)
    )


def search_events(
    events: DataFrame,
    type: str = "",
    severity: str = "",
    host: str = "",
    page_no: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """The event search page: all three filters, one page in recency order."""
    found = search_host(search_severity(search_type(events, type), severity), host)
    return page(found, skip=page_size * max(page_no - 1, 0), limit=page_size)


def severity_levels(events: DataFrame) -> DataFrame:
    """Each event's normalised level and display label."""
    return events.select(
        "_id",
        "severity",
        severity_level("severity").alias("level"),
        severity_label("severity").alias("label"),
    )


def event_times(events: DataFrame) -> DataFrame:
    """Each event's timestamp text and the UTC instant read from it."""
    return events.select("_id", "timestamp", event_time("timestamp").alias("event_time"))
