"""Moving old events to the archive, and parsing stored lines again."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from auditlake.functions.events import event_time
from auditlake.operators.archive import archive_events, read_archive, reparse_events, write_reparsed
from auditlake.operators.logs import ingest_log_lines
from auditlake.plans import runs
from auditlake.schema import EVENT_COLUMNS, EVENT_FIELDS
from auditlake.session import work_dir
from tests.conftest import data_root

SCALES = ["sf0.001", "odd"]


def table(spark, scale, name):
    return spark.read.parquet(f"{os.path.join(data_root(), scale)}/{name}.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_archive_events(spark, scale):
    bound = datetime(2026, 3, 13)
    want = set()
    for e in table(spark, scale, "siem_events").withColumn("t", event_time("timestamp")).collect():
        want.add((*e[:10], e.t.date() if e.t and e.t < bound else None))
    rows = runs.archive_events(spark, os.path.join(data_root(), scale)).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_archive_takes_each_event_once(spark):
    """Stopped and later runs, and an event that comes late for a day archived before."""
    events = table(spark, "odd", "siem_events")
    base = work_dir(spark, "retention")
    late = events.where("_id > 'a'")
    first = archive_events(events.where("_id <= 'a'"), f"{base}/0", f"{base}/archive", "2026-03-15T00:00:00Z")
    # The run is repeated as if it had stopped after writing the archive.
    archive_events(events.where("_id <= 'a'"), f"{base}/1", f"{base}/archive", "2026-03-15T00:00:00Z")
    second = archive_events(
        first.events.select(*EVENT_COLUMNS).unionAll(late), f"{base}/2", f"{base}/archive", "2026-03-25T00:00:00Z"
    )
    both = second.events.select(*EVENT_COLUMNS).unionAll(second.archive.select(*EVENT_COLUMNS))
    assert both.count() == events.count() and both.exceptAll(events).count() == 0
    bound = datetime(2026, 3, 25) - timedelta(days=7)
    assert second.events.where(event_time("timestamp") < F.lit(bound)).count() == 0
    days = read_archive(spark, f"{base}/archive").where("archived_day = '2026-03-05'")
    assert "PartitionFilters: [isnotnull(archived_day" in days._jdf.queryExecution().toString()


@pytest.mark.parametrize("scale", SCALES)
def test_reparsing_ingested_events_changes_nothing(spark, scale):
    """Ingested audit, shell and other lines come out of parsing as they are stored."""
    accounts = table(spark, scale, "accounts")
    events = ingest_log_lines(table(spark, scale, "log_lines").where("hostname IS NOT NULL"), accounts)
    events = events.select("_id", *EVENT_FIELDS)
    assert reparse_events(events, accounts).where("changed").count() == 0
    # Fields spoilt for the test come back.
    spoilt = events.withColumn("severity", F.lit("?")).withColumn("event_type", F.lit(None).cast("string"))
    again = reparse_events(spoilt, accounts)
    assert again.where("NOT changed").count() == 0
    assert again.drop("changed").exceptAll(events).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_reparse_stored_events(spark, scale):
    events, accounts = table(spark, scale, "siem_events"), table(spark, scale, "accounts")
    result = write_reparsed(events, accounts, work_dir(spark, "events"))
    old = {e._id: e for e in events.collect()}
    new = result.events.collect()
    assert len(new) == len(old)
    for e in new:
        was = old[e._id]
        assert all(e[c] == was[c] for c in ("timestamp", "hostname", "source", "raw_log"))
        assert e.changed == any(e[c] != was[c] for c in EVENT_COLUMNS)
    assert result.changed == sum(e.changed for e in new)
    assert reparse_events(result.events.select(*EVENT_COLUMNS), accounts).where("changed").count() == 0


def test_events_without_a_line_stay_whole(spark):
    schema = ", ".join(f"{c} string" for c in EVENT_COLUMNS)
    rows = [("1", None, None, "auditd", None, "odd", None, "p", None, line) for line in (None, "", "\x01\x00")]
    events = spark.createDataFrame(rows, schema)
    got = reparse_events(events, spark.createDataFrame([], "hostname string, uid int, name string, entry_no int"))
    assert sorted(map(str, got.collect())) == sorted(map(str, events.withColumn("changed", F.lit(False)).collect()))
