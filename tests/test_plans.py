"""Physical plans stay on the JVM and push work to the scan.

Every batch job is planned without Python evaluation nodes, and lookups on
stored columns reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import os
import re
import warnings

import pytest

from auditlake.operators import logs as L
from auditlake.operators import reports as R
from auditlake.operators.detections import rule_alerts
from auditlake.operators.documents import cluster_by, find_documents
from auditlake.operators.tailing import tail_events
from auditlake.plans import runs
from auditlake.schema import EVENT_COLUMNS
from auditlake.session import work_dir
from auditlake.sources.documents import read_documents
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BATCH_JOBS = [
    "event_defaults", "events_by_type", "events_by_severity", "events_by_host", "event_count",
    "critical_count", "unique_hosts", "active_agents", "agent_status", "agent_board", "time_ago",
    "timeline", "hourly_counts", "event_time", "severity_level", "recent_events", "recent_auth",
    "top_users", "top_processes", "page", "page_info", "search_type", "search_severity",
    "search_host", "search_events", "approx_unique_hosts", "approx_users_per_host", "approx_top_users",
    "clean_lines", "audit_fields", "audit_classify", "resolve_users", "audit_events",
    "syslog_classify", "syslog_events", "syslog_security_flag", "shell_events", "generic_events",
    "new_lines", "find", "find_eq", "find_like", "find_in", "import_collection",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, name):
    data_dir = os.path.join(data_root(), "sf0.001")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        plan = plan_of(getattr(runs, name)(spark, data_dir))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    # Every window is partitioned, so no window gathers all rows in one task.
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), plan


def test_filters_reach_the_scan(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    events = spark.read.parquet(os.path.join(data_dir, "siem_events.parquet"))
    plan = plan_of(R.recent_auth(events, 10))
    assert "PushedFilters: [In(event_type" in plan
    lines = os.path.join(data_dir, "log_lines.parquet")
    plan = plan_of(runs.audit_fields(spark, data_dir))
    assert "EqualTo(source_name,auditd)" in plan and lines.split("/")[-1] in plan


def test_columns_are_pruned(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_of(runs.events_by_type(spark, data_dir))
    assert "ReadSchema: struct<event_type:string>" in plan


def test_clustered_lookups_reach_the_scan(spark):
    from auditlake.operators.documents import cluster_by, find
    from auditlake.session import work_dir
    from auditlake.sources.documents import with_documents

    table = spark.read.parquet(os.path.join(data_root(), "sf0.001", "doc_store.parquet"))
    laid_out = with_documents(cluster_by(table, "port", work_dir(spark, "layout-plan")))
    assert "GreaterThan(_by_706f7274_num,1000.0)" in plan_of(find(laid_out, {"port": {"$gt": 1000}}))
    assert "EqualTo(_by_706f7274_num,22.0)" in plan_of(find(laid_out, {"port": 22}))


def _scans(df, column: str) -> int:
    """How often the plan reads the table that has this column."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return len([line for line in plan.split("\n") if "Relation [" in line and f"{column}#" in line])


def test_ingestion_reads_its_lines_once(spark, sf_tiny):
    read = lambda name: spark.read.parquet(f"{sf_tiny}/{name}.parquet")
    events = L.ingest_log_lines(read("log_lines"), read("accounts"))
    assert _scans(events, "landed_at") == 1
    tailed = tail_events(
        read("file_snapshots"), read("file_positions"), read("log_sources"), read("accounts"), "2026-03-31T12:00:00.000Z"
    )
    assert _scans(tailed, "content") == 1


def test_lookups_parse_each_document_once(spark, sf_small):
    for name in ("find_or", "find_range", "find_in"):
        plan = getattr(runs, name)(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson(") == 1, plan


def test_equal_rules_share_one_count(spark):
    """Made-up rules that differ in everything but their filter."""
    bodies = [f'{{"enabled": true, "threshold": {n}, "name": "r{n}", "match": {{"user": "ann"}}}}' for n in range(1, 40)]
    store = spark.createDataFrame([(str(i), "alert_rules", b) for i, b in enumerate(bodies)], "_id string, collection string, body string")
    event = {c: "x" for c in EVENT_COLUMNS} | {"user": "ann", "timestamp": "2026-03-20T00:00:00Z"}
    events = spark.createDataFrame([event | {"_id": str(i)} for i in range(20)])
    alerts = rule_alerts(read_documents(store), events).alerts
    assert alerts.count() == 20
    assert alerts._jdf.queryExecution().optimizedPlan().toString().count("= ann") == 1


def test_rare_values_skip_row_groups(spark):
    """Made-up documents with a value in one of many files."""
    rows = [(str(i), "c", f'{{"port": {i % 7}, "owner": "user{i}"}}') for i in range(4000)]
    docs = spark.createDataFrame(rows, "_id string, collection string, body string")
    table = cluster_by(docs, "port", work_dir(spark, "bloom"), partitions=8, lookups=["owner"])
    found = find_documents(table, {"owner": "user1234"})
    assert [r._id for r in found.collect()] == ["1234"]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < 1500


def test_lookups_on_either_of_two_fields_skip_row_groups(spark):
    """Made-up documents ordered by a number and a text that have nothing to do with each other."""
    rows = [(str(i), "c", f'{{"port": {i * 7919 % 4000}, "owner": "user{i * 104729 % 4000:04}"}}') for i in range(4000)]
    rows += [("odd1", "c", '{"port": "none"}'), ("odd2", "c", '{"owner": null}'), ("odd3", "c", "{}")]
    docs = spark.createDataFrame(rows, "_id string, collection string, body string")
    table = cluster_by(docs, "port", work_dir(spark, "two-fields"), partitions=64, second="owner")
    assert sorted(map(tuple, table.select("_id", "collection", "body").collect())) == sorted(rows)
    for flt in ({"port": 1234}, {"owner": "user0777"}, {"port": {"$gt": 3990}}, {"port": "none"}, {"port": 7919 % 4000, "owner": "user0729"}):
        found = find_documents(table, flt)
        assert sorted(r._id for r in found.collect()) == sorted(r._id for r in find_documents(docs, flt).collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        assert 0 < scan.metrics().apply("numOutputRows").value() < 1300, flt


def test_two_fields_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "_id string, collection string, body string")
    assert cluster_by(docs, "port", work_dir(spark, "two-fields"), second="owner").count() == 0
