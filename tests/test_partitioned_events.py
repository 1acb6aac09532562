"""Time-window reports on a date-partitioned event table read only the days they need."""

from __future__ import annotations

import os

import pytest

from auditlake.operators import reports as R
from auditlake.operators.event_table import append_events
from auditlake.plans import summary
from auditlake.schema import EVENT_COLUMNS
from auditlake.session import work_dir
from tests.conftest import data_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_window_reports_on_partitioned_table(spark, scale):
    events = spark.read.parquet(os.path.join(data_root(), scale, "siem_events.parquet"))
    stored = append_events(events, work_dir(spark, "dated-events"))
    assert "event_date" in stored.columns
    as_of = "2026-03-20T00:00:00Z"
    recent = R.recent_events(stored, as_of, 24)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert _rows(recent.select(*EVENT_COLUMNS)) == _rows(R.recent_events(events, as_of, 24))
    assert _rows(R.timeline(stored, as_of)) == _rows(R.timeline(events, as_of))
    daily = summary.daily_report(stored, as_of).collect()[0]
    assert daily == summary.daily_report(events, as_of).collect()[0]
