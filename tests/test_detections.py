"""Alerts and file coverage against plain-Python versions."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from auditlake.functions.events import event_time
from auditlake.operators.detections import rule_alerts
from auditlake.plans import runs
from auditlake.schema import EVENT_COLUMNS
from auditlake.sources.documents import read_documents
from tests.conftest import data_root

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_guessed_logins(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    events = spark.read.parquet(f"{data_dir}/siem_events.parquet").withColumn("t", event_time("timestamp"))
    failures, logins = defaultdict(list), []
    for e in events.collect():
        key = (e.hostname if e.hostname is not None else "unknown", e.user)
        if e.t and e.user and e.event_type == "ssh_failed_login":
            failures[key].append(e.t)
        if e.t and e.user and e.event_type == "ssh_login":
            logins.append((e._id, key, e.t))
    want = []
    for _id, key, t in logins:
        before = [f for f in failures[key] if t - timedelta(hours=24) < f < t]
        if len(before) >= 3:
            want.append((_id, *key, t, len(before), min(before)))
    assert sorted(want) == sorted(map(tuple, runs.guessed_logins(spark, data_dir).collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_source_coverage(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    numbers, last = defaultdict(lambda: defaultdict(set)), {}
    for r in spark.read.parquet(f"{data_dir}/log_lines.parquet").drop("line").collect():
        key = (r.hostname, r.source_name, r.path)
        numbers[key][r.inode].add(r.line_no)
        last[key] = max(last.get(key, r.landed_at), r.landed_at)
    want = set()
    for s in spark.read.parquet(f"{data_dir}/log_sources.parquet").where("enabled").collect():
        users = [u for u in s.users or [] if u is not None] if "{USER}" in s.path else [""]
        for path in {s.path.replace("{USER}", u) for u in users}:
            key = (s.hostname, s["name"], path)
            own = numbers.get(key, {}).values()
            missing = sum(max(n) - min(n) + 1 - len(n) for n in own)
            want.add((*key, sum(map(len, own)), last.get(key), missing))
    rows = runs.source_coverage(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {tuple(r) for r in rows} == want


def test_rule_alerts(spark):
    """Made-up rules and events."""
    now = "2026-03-10T12:00:00.000Z"
    event = dict.fromkeys(EVENT_COLUMNS, "") | {"timestamp": now}
    events = [
        event | {"_id": str(i), "hostname": host, "event_type": kind, "user": user}
        for i, (host, kind, user) in enumerate(
            [("a", "x", "u"), ("a", "x", None), ("b", "x", "u"), (None, "x", "u"), (None, "y", "u"), ("a", "y", "v")]
        )
    ]
    events.append(event | {"_id": "old", "hostname": "a", "event_type": "x", "timestamp": "2026-03-01T00:00:00Z"})
    schema = ", ".join(f"{c} string" for c in EVENT_COLUMNS)
    frame = spark.createDataFrame([tuple(e[c] for c in EVENT_COLUMNS) for e in events], schema)
    bodies = [
        '{"name": "two x", "enabled": true, "threshold": 1.5, "severity": "high", "match": {"event_type": "x"}}',
        '{"enabled": true, "threshold": 0, "match": {"$or": [{"user": "v"}, {"event_type": {"$like": "Y"}}]}, "name": 7}',
        '{"enabled": false, "threshold": 0, "match": {}}',
        '{"name": "no match", "enabled": true, "threshold": 1}',
        '{"name": "text", "enabled": true, "threshold": "1", "match": {}}',
    ]
    rules = read_documents(spark.createDataFrame(list(enumerate(bodies)), "_id string, body string"))
    result = rule_alerts(rules, frame, as_of="2026-03-10T13:00:00Z")
    got = {(r.rule_id, r.rule_name, r.severity, r.hostname, r.event_count) for r in result.alerts.collect()}
    assert got == {("0", "two x", "high", "a", 2), ("1", None, None, "unknown", 1), ("1", None, None, "a", 1)}
    assert {r.rule_id for r in result.unusable_rules.collect()} == {"3", "4"}
    none = rule_alerts(rules.limit(0), frame, as_of="2026-03-10T13:00:00Z")
    assert none.alerts.count() == none.unusable_rules.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_rule_alerts_run_on_stored_rules(spark, scale):
    alerts = runs.rule_alerts(spark, os.path.join(data_root(), scale))
    assert alerts.groupBy("rule_id", "hostname").count().where(F.col("count") > 1).count() == 0


def test_rules_of_one_filter_are_shared_among_tasks(spark):
    """Made-up rules, all with the same filter, and one event of each host; neither side is small enough to broadcast."""
    body = '{"enabled": true, "threshold": 1, "match": {"event_type": "x"}}'
    rules = read_documents(spark.range(9000).select(F.col("id").cast("string").alias("_id"), F.lit(body).alias("body")))
    event = {c: F.lit("x") for c in EVENT_COLUMNS} | {"timestamp": F.lit("2026-03-10T12:00:00Z"), "hostname": F.col("id").cast("string")}
    events = spark.range(20).select(*[value.alias(name) for name, value in event.items()])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        alerts = rule_alerts(rules, events, as_of="2026-03-10T13:00:00Z").alerts
        assert alerts.select("rule_id", "hostname").distinct().count() == alerts.count() == 9000 * 20
        assert max(r["count"] for r in alerts.groupBy(F.spark_partition_id()).count().collect()) <= 9000 * 20 / 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
