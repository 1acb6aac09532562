"""Alerts over the stored events."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.events import event_time
from auditlake.functions.filters import compile_filter
from auditlake.operators.reports import DEFAULT_AS_OF, recent_events
from auditlake.schema import EVENT_COLUMNS

# Rules that share a filter are given its counts in groups of about so many rules.
RULES_AT_ONCE = 1000


@dataclass
class Alerts:
    """Raised alerts, and the enabled rules that cannot be applied."""

    alerts: DataFrame
    unusable_rules: DataFrame


def rule_alerts(
    rules: DataFrame, events: DataFrame, as_of: str | datetime = DEFAULT_AS_OF, hours: int = 24
) -> Alerts:
    """Count recent events by rule and host, and keep the counts that reach the rule's threshold.

    ``rules`` are documents (with ``_id`` and ``doc``) whose ``match`` is a
    filter of the store's query language.  Rules with equal filters share one
    count of the events by host, and all counts are made in one pass.  Each such
    rule may raise an alert for every host, so the rules of one filter are dealt
    into groups, which separate tasks compare with the counts.  Only the distinct
    filters are read to the driver: they are written by people, and become part
    of the query.
    """
    field = lambda name, kind: F.try_variant_get("doc", f"$.{name}", kind)
    kind = lambda name: F.coalesce(F.schema_of_variant(field(name, "variant")), F.lit(""))
    text = lambda name: F.when(kind(name) == "STRING", field(name, "string"))
    enabled = rules.where((kind("enabled") == "BOOLEAN") & field("enabled", "boolean")).select(
        F.col("_id").alias("rule_id"),
        text("name").alias("rule_name"),
        text("severity").alias("severity"),
        F.when(kind("threshold").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), field("threshold", "double")).alias("threshold"),
        F.to_json(field("match", "variant")).alias("match"),
    )
    usable = F.col("threshold").isNotNull() & F.coalesce(F.col("match") != "null", F.lit(False))
    applied = enabled.where(usable)
    groups = F.ceil(F.count("*") / RULES_AT_ONCE).cast("int").alias("groups")
    filters = applied.groupBy("match").agg(groups).collect()
    recent = recent_events(events, as_of, hours).select(*EVENT_COLUMNS)
    matches = [
        F.when(F.coalesce(compile_filter(json.loads(f.match), recent), F.lit(False)), F.lit(f.match)) for f in filters
    ]
    hits = (
        recent.select(
            F.coalesce("hostname", F.lit("unknown")).alias("hostname"),
            event_time("timestamp").alias("time"),
            F.explode(F.array_compact(F.array(*matches) if matches else F.array().cast("array<string>"))).alias("match"),
        )
        .groupBy("match", "hostname")
        .agg(F.count("*").alias("event_count"), F.max("time").alias("last_event"))
    )
    dealt = F.broadcast(events.sparkSession.createDataFrame(filters, "match string, groups int"))
    tasks = max(1, sum(f.groups for f in filters))
    hits = hits.join(dealt, "match").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    applied = applied.join(dealt, "match").withColumn(
        "group", F.pmod(F.xxhash64("rule_id"), F.col("groups")).cast("int")
    )
    keys = ["match", "group"]
    alerts = hits.repartition(tasks, *keys).join(applied.repartition(tasks, *keys), keys).where("event_count >= threshold").select(
        "rule_id", "rule_name", "severity", "hostname", "event_count", "last_event"
    )
    return Alerts(alerts, enabled.where(~usable))


def guessed_logins(events: DataFrame, min_failures: int = 3, hours: int = 24) -> DataFrame:
    """Successful ssh logins that follow failed ones of the same account on the same host.

    A login is reported if at least ``min_failures`` failures lie strictly
    within the ``hours`` before it.  Time is cut into spans of that length and
    each failure also counts in the next one, so a login finds all its
    failures in its own span, and an account under constant attack is spread
    over as many groups as there are spans.
    """
    span = hours * 3_600_000_000
    login = F.col("event_type") == "ssh_login"
    tried = (
        events.where(F.col("event_type").isin("ssh_login", "ssh_failed_login") & (F.col("user") != ""))
        .select(
            "_id", F.coalesce("hostname", F.lit("unknown")).alias("hostname"), "user", "event_type",
            event_time("timestamp").alias("login_time"),
        )
        .where("login_time IS NOT NULL")
        .withColumn("at", F.unix_micros("login_time"))
        .withColumn("own", F.floor(F.col("at") / span))
        .withColumn("span", F.explode(F.when(login, F.array("own")).otherwise(F.array("own", F.col("own") + 1))))
    )
    before = Window.partitionBy("hostname", "user", "span").orderBy("at").rangeBetween(1 - span, -1)
    failure = F.when(~login, F.col("login_time"))
    return (
        tried.withColumn("failures", F.count(failure).over(before))
        .withColumn("first_failure", F.min(failure).over(before))
        .where(login & (F.col("failures") >= min_failures))
        .select("_id", "hostname", "user", "login_time", "failures", "first_failure")
    )
