"""Rolling activity from daily summaries, and pages that continue after the last row seen."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from auditlake.functions.events import event_time
from auditlake.operators import activity
from auditlake.operators.event_table import append_events
from auditlake.operators.reports import page, page_after
from auditlake.session import work_dir
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("days", [1, 7])
def test_rolling_activity(spark, scale, days):
    events = spark.read.parquet(f"{os.path.join(data_root(), scale)}/siem_events.parquet")
    by_day = defaultdict(list)
    for e in events.withColumn("t", event_time("timestamp")).collect():
        if e.t:
            by_day[e.t.date()].append((e.hostname if e.hostname is not None else "unknown", e.user or ""))
    table = work_dir(spark, "summaries")
    for batch, part in (("a", "_id < '8'"), ("b", "_id >= '8'"), ("b", "_id >= '8'")):
        activity.add_to_summaries(events.where(part), batch, table)
    got = {r.day: r for r in activity.rolling_activity(activity.read_summaries(spark, table), days).collect()}
    assert set(got) == set(by_day)
    for day, row in got.items():
        seen = [e for back in range(days) for e in by_day.get(day - timedelta(days=back), [])]
        assert row.events == len(seen)
        assert row.hosts == pytest.approx(len({host for host, _ in seen}), rel=0.1)
        assert row.users == pytest.approx(len({user for _, user in seen} - {""}), rel=0.1)


def test_no_events(spark):
    events = spark.read.parquet(f"{os.path.join(data_root(), 'odd')}/siem_events.parquet").limit(0)
    assert activity.rolling_activity(activity.daily_summaries(events)).count() == 0


def test_pages_continue_after_the_last_row(spark):
    events = spark.read.parquet(f"{os.path.join(data_root(), 'odd')}/siem_events.parquet")
    table = append_events(events, work_dir(spark, "paged"))
    want = [r._id for r in page(events, limit=10_000).collect()]
    size = len(want) // 6 + 1
    for source in (events, table):
        last, got = page(source, limit=size).collect(), []
        while last:
            got += [r._id for r in last]
            last = page_after(source, last[-1].timestamp, last[-1]._id, size).collect()
        assert got == want
    plan = page_after(table, "2026-03-05T00:00:00Z", "a")
    text = plan._jdf.queryExecution().toString()
    assert "TakeOrderedAndProject" in text and "event_date" in text.split("PartitionFilters: [")[1].split("]")[0]
    assert plan.agg(F.max("event_date")).first()[0] <= "2026-03-05"
