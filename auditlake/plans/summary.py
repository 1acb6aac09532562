"""One-row reports that hold every dashboard panel.

Both reports read the counted columns of the events once: a single
grouping-sets aggregation counts events per type, per severity, per host,
per user, per (process, host), per hour label (daily report) and in total,
with Spark's partial aggregation before the shuffle.  That grouped result
is checkpointed, so every panel reads it instead of the events.  Ranked
panels take a bounded top-k of the aggregated rows, and the latest
authentication events are a top-k over the events filtered by type.
The small panel results are tagged, unioned and folded into one row by a
global aggregate; lists are put in their panel's order with ``array_sort``.
No panel collects individual events, only aggregated rows: the longest list
is the agent list, one entry per host.
"""

from __future__ import annotations

from datetime import datetime
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.events import with_defaults
from auditlake.operators import reports as R
from auditlake.schema import AUTH_TYPES, CRITICAL_LEVELS, DAILY_AUTH_TYPES, EVENT_COLUMNS
from auditlake.session import ensure_checkpoint_dir

TOP_K = 10

# Bits of grouping_id() for the grouping columns, in this order.
GROUP_COLUMNS = ("event_type", "severity", "hostname", "user", "process", "hour")


def _gid(*present: str) -> int:
    """The grouping_id of a grouping set made of ``present`` columns."""
    gid = 0
    for i, c in enumerate(GROUP_COLUMNS):
        if c not in present:
            gid |= 1 << (len(GROUP_COLUMNS) - 1 - i)
    return gid


BY_TYPE = _gid("event_type")
BY_SEVERITY = _gid("severity")
BY_USER = _gid("user")
BY_PROCESS_HOST = _gid("process", "hostname")
BY_HOUR = _gid("hour")
TOTAL = _gid()

BASE_SETS = (("event_type",), ("severity",), ("user",), ("process", "hostname"), ())


def hour_label(ts: Column) -> Column:
    """Text between the first ``T`` and the next colon of a timestamp; null without ``T``."""
    rest = F.substring_index(F.substring(ts, F.instr(ts, "T") + 1, 1 << 30), ":", 1)
    return F.when(ts.contains("T"), rest)


def panel_groups(
    defaulted: DataFrame,
    critical_levels: Sequence[str],
    sets: Sequence[Sequence[str]] = BASE_SETS,
) -> DataFrame:
    """Counts of defaulted events for every grouping the panels need, from one scan.

    Columns: the grouping columns (null where not grouped), ``gid``,
    ``n`` (events) and ``critical`` (events whose severity is in
    ``critical_levels``).  These are numbers only, so the copies of an event
    are counted by hash, without a sort.  The result is checkpointed: it holds
    one row per group, and every panel reads it without scanning the events
    again.
    """
    d = defaulted.select(*GROUP_COLUMNS[:-1], hour_label(F.col("timestamp")).alias("hour"))
    groups = d.groupingSets([[F.col(c) for c in s] for s in sets], *GROUP_COLUMNS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("severity").isin(*critical_levels)).cast("bigint").alias("critical"),
    )
    ensure_checkpoint_dir(defaulted.sparkSession)
    return groups.checkpoint(eager=True)


def ordered(arr: Column, keys: Sequence[tuple[str, bool]]) -> Column:
    """Sort an array of structs by ``(field, descending)`` keys, first key first."""

    def compare(left: Column, right: Column) -> Column:
        out = F.lit(0)
        for field, desc in reversed(keys):
            a, b = left[field], right[field]
            out = (
                F.when(a < b, F.lit(1 if desc else -1))
                .when(a > b, F.lit(-1 if desc else 1))
                .otherwise(out)
            )
        return out

    return F.array_sort(arr, compare)


def _tagged(parts: dict[str, DataFrame]) -> DataFrame:
    """Union of one-struct-column panels; each row fills only its own panel's column."""
    out = None
    for name, df in parts.items():
        tagged = df.select(F.struct(*df.columns).alias(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def _top_users(groups: DataFrame, defaulted: DataFrame, k: int) -> DataFrame:
    """The ``k`` busiest users; their last activity is looked up for them alone."""
    top = (
        groups.filter((F.col("gid") == BY_USER) & (F.col("user") != ""))
        .select("user", F.col("n").alias("count"))
        .orderBy(F.col("count").desc(), F.col("user"))
        .limit(k)
    )
    theirs = defaulted.select("user", "timestamp").join(F.broadcast(top), "user")
    return theirs.groupBy("user", "count").agg(F.max("timestamp").alias("last_activity"))


def _top_processes(groups: DataFrame, k: int) -> DataFrame:
    per_host = groups.filter((F.col("gid") == BY_PROCESS_HOST) & (F.col("process") != ""))
    return (
        per_host.groupBy("process")
        .agg(F.sum("n").cast("bigint").alias("count"), R.busiest_host().alias("most_active_host"))
        .orderBy(F.col("count").desc(), F.col("process"))
        .limit(k)
    )


def _count_map(name: str) -> Column:
    return F.map_from_entries(F.collect_list(name))


def dashboard_summary(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """The dashboard's one-row summary over all events (after the report defaults).

    Columns: ``events_today``, ``total_events_analyzed`` (both the total;
    no time filter applies), ``critical_events`` (high or critical),
    ``unique_hosts``, ``events_by_type`` and ``events_by_severity`` (maps),
    ``active_agents`` (every host, latest first), ``auth_logs`` (latest
    ``k`` authentication events), ``top_users`` and ``top_processes``
    (``k`` each, busiest first).  Empty input gives zeros and empty lists.
    """
    defaulted = with_defaults(events)
    groups = panel_groups(defaulted, CRITICAL_LEVELS)
    parts = {
        "totals": groups.filter(F.col("gid") == TOTAL).select("n", "critical"),
        "by_type": groups.filter(F.col("gid") == BY_TYPE).select(
            F.col("event_type").alias("key"), F.col("n").alias("value")
        ),
        "by_severity": groups.filter(F.col("gid") == BY_SEVERITY).select(
            F.col("severity").alias("key"), F.col("n").alias("value")
        ),
        "agents": defaulted.groupBy("hostname").agg(
            F.max("timestamp").alias("last_activity"), F.count(F.lit(1)).alias("event_count")
        ),
        "auth": R.recent_auth(events, k, AUTH_TYPES),
        "users": _top_users(groups, defaulted, k),
        "processes": _top_processes(groups, k),
    }
    total = F.coalesce(F.max("totals.n"), F.lit(0)).cast("bigint")
    return _tagged(parts).agg(
        total.alias("events_today"),
        total.alias("total_events_analyzed"),
        F.coalesce(F.max("totals.critical"), F.lit(0)).cast("bigint").alias("critical_events"),
        F.count("agents").cast("bigint").alias("unique_hosts"),
        _count_map("by_type").alias("events_by_type"),
        _count_map("by_severity").alias("events_by_severity"),
        ordered(F.collect_list("agents"), [("last_activity", True), ("hostname", False)]).alias(
            "active_agents"
        ),
        ordered(F.collect_list("auth"), [("timestamp", True), ("_id", True)]).alias("auth_logs"),
        ordered(F.collect_list("users"), [("count", True), ("user", False)]).alias("top_users"),
        ordered(F.collect_list("processes"), [("count", True), ("process", False)]).alias(
            "top_processes"
        ),
    )


def daily_report(
    events: DataFrame, as_of: str | datetime = R.DEFAULT_AS_OF, k: int = TOP_K
) -> DataFrame:
    """The last-24-hours report: every panel over the events of the day before ``as_of``.

    The input is :func:`auditlake.operators.reports.recent_events` (24
    hours, future events kept) after the report defaults.  Columns:
    ``events_today``, ``critical_events`` (severity exactly ``high``),
    ``unique_hosts``, ``events_by_type``, ``events_by_severity`` (maps),
    ``agents`` (agent status rows), ``auth_logs`` (latest ``k`` of five
    login and privilege types), ``hosts`` (events per host), ``top_users``,
    ``top_processes`` (``k`` each, as ``event_count``) and ``timeline``
    (events per hour label of the timestamp text).
    """
    recent = with_defaults(R.recent_events(events, as_of, 24))
    groups = panel_groups(recent, ("high",), BASE_SETS + (("hour",),))
    parts = {
        "totals": groups.filter(F.col("gid") == TOTAL).select("n", "critical"),
        "by_type": groups.filter(F.col("gid") == BY_TYPE).select(
            F.col("event_type").alias("key"), F.col("n").alias("value")
        ),
        "by_severity": groups.filter(F.col("gid") == BY_SEVERITY).select(
            F.col("severity").alias("key"), F.col("n").alias("value")
        ),
        "agents": recent.groupBy("hostname")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.max(F.struct("timestamp", "_id", "event_type", "severity")).alias("latest"),
        )
        .select(
            "hostname",
            F.col("latest.timestamp").alias("last_activity"),
            "event_count",
            F.col("latest.event_type").alias("last_event_type"),
            F.col("latest.severity").alias("severity"),
        ),
        "auth": R.recent_auth(recent, k, DAILY_AUTH_TYPES).select(*EVENT_COLUMNS),
        "users": groups.filter((F.col("gid") == BY_USER) & (F.col("user") != ""))
        .select("user", F.col("n").alias("event_count"))
        .orderBy(F.col("event_count").desc(), F.col("user"))
        .limit(k),
        "processes": _top_processes(groups, k).select(
            "process", F.col("count").alias("event_count")
        ),
        "timeline": groups.filter((F.col("gid") == BY_HOUR) & F.col("hour").isNotNull()).select(
            "hour", F.col("n").alias("count")
        ),
    }
    host_rows = F.transform(
        ordered(F.collect_list("agents"), [("event_count", True), ("hostname", False)]),
        lambda a: F.struct(a["hostname"].alias("hostname"), a["event_count"].alias("event_count")),
    )
    return _tagged(parts).agg(
        F.coalesce(F.max("totals.n"), F.lit(0)).cast("bigint").alias("events_today"),
        F.coalesce(F.max("totals.critical"), F.lit(0)).cast("bigint").alias("critical_events"),
        F.count("agents").cast("bigint").alias("unique_hosts"),
        _count_map("by_type").alias("events_by_type"),
        _count_map("by_severity").alias("events_by_severity"),
        ordered(F.collect_list("agents"), [("last_activity", True), ("hostname", False)]).alias("agents"),
        ordered(F.collect_list("auth"), [("timestamp", True), ("_id", True)]).alias("auth_logs"),
        host_rows.alias("hosts"),
        ordered(F.collect_list("users"), [("event_count", True), ("user", False)]).alias("top_users"),
        ordered(F.collect_list("processes"), [("event_count", True), ("process", False)]).alias(
            "top_processes"
        ),
        ordered(F.collect_list("timeline"), [("hour", False)]).alias("timeline"),
    )
