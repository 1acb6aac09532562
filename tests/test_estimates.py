"""Estimated counts stay within their error bounds of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from auditlake.functions.events import with_defaults
from auditlake.operators import reports as R
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_estimates_within_bounds(spark, scale):
    ev = spark.read.parquet(os.path.join(data_root(), scale, "siem_events.parquet"))
    exact_hosts = R.unique_hosts(ev).first()[0]
    assert abs(R.approx_unique_hosts(ev).first()[0] - exact_hosts) <= 0.05 * exact_hosts

    exact_users = {
        r.hostname: r.n
        for r in with_defaults(ev)
        .filter(F.col("user") != "")
        .groupBy("hostname")
        .agg(F.count_distinct("user").alias("n"))
        .collect()
    }
    approx_users = {r.hostname: r.users for r in R.approx_users_per_host(ev).collect()}
    assert approx_users.keys() == exact_users.keys()
    for host, n in exact_users.items():
        assert abs(approx_users[host] - n) <= 0.05 * n, host

    exact_top = R.top_users(ev, 10).collect()
    approx_top = R.approx_top_users(ev, 10).collect()
    assert len(approx_top) <= 10
    counts = {r.user: r["count"] for r in with_defaults(ev).filter(F.col("user") != "").groupBy("user").count().collect()}
    kth = exact_top[-1]["count"] if exact_top else 0
    for r in approx_top:
        assert abs(r["count"] - counts[r.user]) <= 0.02 * counts[r.user]
    missing = {r.user for r in exact_top} - {r.user for r in approx_top}
    assert all(abs(counts[u] - kth) <= 0.02 * kth for u in missing)


def test_hosts_with_few_users_are_within_bounds(spark):
    """Made-up events of many hosts with 10 to 20 users each."""
    events = spark.range(20_000).selectExpr(
        "cast(id as string) as hostname", "explode(sequence(1, 10 + cast(id % 11 as int))) as n"
    ).selectExpr("hostname", "concat(hostname, '-', n) as user", "n")
    exact = events.groupBy("hostname").agg(F.max("n").alias("exact"))
    far = R.approx_users_per_host(events).join(exact, "hostname").where("abs(users - exact) > 0.05 * exact")
    assert far.count() == 0
