"""One event table for every path of ingestion."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from auditlake.operators import reports as R
from auditlake.operators.event_table import append_events, not_held, read_events, write_without_resent
from auditlake.operators.logs import ingest_log_lines, line_event_ids
from auditlake.plans import runs
from auditlake.schema import EVENT_COLUMNS
from auditlake.session import work_dir
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_paths_fill_one_table_and_reruns_add_nothing(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    folder = work_dir(spark, "store")
    stored = spark.read.parquet(f"{data_dir}/siem_events.parquet")
    append_events(stored, f"{folder}/events")
    runs.add_new_events(spark, data_dir, folder)
    table = read_events(spark, f"{folder}/events")
    count = table.count()
    groups = (
        stored, runs.ingest_log_lines(spark, data_dir), runs.tail_ingest(spark, data_dir),
        runs.load_spill_files(spark, data_dir),
    )
    assert count == sum(g.count() for g in groups)
    assert table.select("_id").distinct().count() == stored.select("_id").distinct().count() + count - stored.count()
    assert R.event_count(table).first()[0] == count
    assert R.agent_status(table).agg(F.sum("event_count")).first()[0] == count
    runs.add_new_events(spark, data_dir, folder)
    assert read_events(spark, f"{folder}/events").count() == count


def test_event_dates_are_dates_only(spark):
    """Made-up timestamps, readable and not."""
    texts = ["2026-03-01T10:00:00Z", "1772748014", "N/A", "", None, "2026-03-02"]
    events = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "_id string, timestamp string")
    table = append_events(events, work_dir(spark, "dates"))
    assert {r._id: r.event_date for r in table.collect()} == {
        "0": "2026-03-01", "1": None, "2": None, "3": None, "4": None, "5": "2026-03-02"
    }


def test_additions_read_only_their_own_days(spark, monkeypatch):
    days = [f"2026-03-{day:02}" for day in range(1, 9)] + [None]
    row = lambda day, name: (f"{day}-{name}", day and f"{day}T10:00:00Z")
    table = work_dir(spark, "days")
    stored = append_events(spark.createDataFrame([row(day, "old") for day in days], "_id string, timestamp string"), table)

    def look_for(*asked):
        rows = stored.where(F.col("event_date").isin([d for d in asked if d]) | (F.lit(None in asked) & F.col("event_date").isNull()))
        rows = spark.createDataFrame(rows.collect() + rows.withColumn("_id", F.lit("new")).collect(), stored.schema)
        new = not_held(rows, table)
        assert [r._id for r in new.collect()] == ["new"] * len(asked)
        filters = [line for line in new._jdf.queryExecution().toString().splitlines() if "FileScan" in line]
        assert filters and all("PartitionFilters: []" not in line for line in filters)

    look_for("2026-03-02")
    look_for("2026-03-02", None)
    monkeypatch.setattr("auditlake.operators.event_table.MOST_DAYS", 1)
    look_for("2026-03-02", "2026-03-04", None)


def test_whole_events_are_joined_only_if_some_are_held(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(
        "auditlake.operators.event_table.not_held", lambda rows, table: joined.append(rows.columns) or not_held(rows, table)
    )
    data_dir = os.path.join(data_root(), "odd")
    lines, accounts = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("log_lines", "accounts"))
    table = work_dir(spark, "ids-first")
    add = lambda rows: append_events(ingest_log_lines(rows, accounts), table, ids=line_event_ids(rows), by_day=True)
    morning, rest = lines.where("hour(landed_at) < 12"), lines.where("hour(landed_at) >= 12")
    add(morning)
    add(rest)
    assert not joined
    count = add(lines).count()
    assert joined and count == ingest_log_lines(lines, accounts).count()


def test_number_of_resent_events(spark):
    rows = [("1", "t", "h"), ("2", "t", "h"), ("3", "t", None), ("4", None, "h")]
    events = spark.createDataFrame(rows, "_id string, timestamp string, hostname string")
    events = events.select(*[F.col(c) if c in events.columns else F.lit("").alias(c) for c in EVENT_COLUMNS])
    cleaned = write_without_resent(events, work_dir(spark, "cleaned"))
    assert (cleaned.removed, cleaned.events.count()) == (1, 3)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_resent_events_go(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    rows = spark.read.parquet(f"{data_dir}/siem_events.parquet").select(*EVENT_COLUMNS).collect()
    kept = runs.drop_resent_events(spark, data_dir)
    got = kept.collect()
    assert sorted(map(str, {tuple(r)[1:] for r in rows})) == sorted(str(tuple(r)[1:]) for r in got)
    assert {tuple(r) for r in got} <= {tuple(r) for r in rows}


def test_stamped_events_are_the_parsed_lines(spark):
    data_dir = os.path.join(data_root(), "odd")
    stamped = runs.stamp_events(spark, data_dir)
    columns = ["path", "line_no", "event_type", "severity", "user", "process", "command", "raw_log"]
    parsed = [
        tuple(r)
        for job in (runs.audit_events, runs.syslog_events, runs.shell_events, runs.generic_events)
        for r in job(spark, data_dir).select(*columns).collect()
    ]
    assert sorted(map(str, parsed)) == sorted(str(tuple(r)) for r in stamped.select(*columns).collect())
    assert stamped.where(" OR ".join(f"{c} IS NULL" for c in stamped.columns)).count() == 0
