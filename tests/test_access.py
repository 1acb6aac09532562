"""Account review, attacking addresses and the reach of a breach against plain-Python versions."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from auditlake.functions.events import event_time
from auditlake.operators.access import attack_addresses, breach_reach
from auditlake.plans import runs
from auditlake.schema import EVENT_COLUMNS
from tests.conftest import data_root

SCALES = ["sf0.001", "sf0.01", "odd"]


def stored_events(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/siem_events.parquet").withColumn("t", event_time("timestamp")).collect()


def made_up(spark, rows):
    """Events with the given fields, the others empty; all invented for these tests."""
    blank = dict.fromkeys(EVENT_COLUMNS, "")
    schema = ", ".join(f"{c} string" for c in EVENT_COLUMNS)
    return spark.createDataFrame([tuple((blank | row)[c] for c in EVENT_COLUMNS) for row in rows], schema)


@pytest.mark.parametrize("scale", SCALES)
def test_account_review(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    uids, used = defaultdict(set), defaultdict(list)
    for a in spark.read.parquet(f"{data_dir}/accounts.parquet").collect():
        uids[a.hostname, a.name].add(a.uid)
    for e in stored_events(spark, data_dir):
        if e.user:
            used[e.hostname if e.hostname is not None else "unknown", e.user].append(e)
    latest = lambda events: max((e.t for e in events if e.t), default=None)
    want = {
        (*key, tuple(sorted(uids.get(key, ()))), len(used.get(key, ())), latest(used.get(key, ())),
         latest(e for e in used.get(key, ()) if e.event_type in ("ssh_login", "user_login")))
        for key in uids.keys() | used.keys()
    }
    rows = runs.account_review(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {(r.hostname, r.user, tuple(r.uids), r.events, r.last_used, r.last_login) for r in rows} == want


def login_origin(line):
    """Account and address of a line, found by plain text search."""
    end = len(line)
    while (end := line.rfind(" from ", 0, end)) >= 0:
        address = line[end + 6 :].split(" ")[0]
        if address and len(address.split()) == 1 and line.startswith(" port ", end + 6 + len(address)):
            start = line.find(" for ", 0, end)
            return None if start < 0 else (line[start + 5 : end].removeprefix("invalid user "), address)
        end += 5
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_attack_addresses(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    tries, logins = defaultdict(list), defaultdict(int)
    for e in stored_events(spark, data_dir):
        origin = login_origin(e.raw_log) if e.event_type in ("ssh_login", "ssh_failed_login") else None
        if origin and e.event_type == "ssh_login":
            logins[origin[1]] += 1
        elif origin:
            tries[origin[1]].append((origin[0], e.hostname if e.hostname is not None else "unknown", e.t))
    want = set()
    for address, found in tries.items():
        accounts, hosts, times = (set(column) for column in zip(*found))
        times -= {None}
        if len(accounts) >= 3:
            ends = (min(times, default=None), max(times, default=None))
            want.add((address, len(found), len(accounts), len(hosts), *ends, logins[address]))
    assert {tuple(r) for r in runs.attack_addresses(spark, data_dir).collect()} == want


def test_addresses_in_awkward_lines(spark):
    lines = [
        "sshd[1]: Failed password for invalid user a from 9.9.9.9 port 1 from 1.1.1.1 port 22 ssh2",
        "sshd[1]: Failed password for invalid user  from 1.1.1.1 port 22 ssh2",
        "sshd[1]: Failed password for b c from 1.1.1.1 port 22 ssh2",
        "sshd[1]: Failed password from 1.1.1.1 port 22 for d",
        "sshd[1]: Failed password for e from  port 22",
    ]
    events = made_up(spark, [{"_id": str(i), "event_type": "ssh_failed_login", "raw_log": x} for i, x in enumerate(lines)])
    (row,) = attack_addresses(events).collect()
    assert tuple(row) == ("1.1.1.1", 3, 3, 1, None, None, 0)
    assert attack_addresses(events, 4).count() == 0


def reached(logins, starts):
    """Repeat over all logins until nothing changes."""
    since = {}
    for t, _id, user, host in starts:
        for node in (("user", user), ("host", host)):
            since[node] = min(since.get(node, (t, _id)), (t, _id))
    changed = True
    while changed:
        changed = False
        for t, _id, user, host in logins:
            for by, node in ((("user", user), ("host", host)), (("host", host), ("user", user))):
                if by in since and since[by][0] < t and (node not in since or (t, _id) < since[node]):
                    since[node], changed = (t, _id), True
    return {(*node, *first) for node, first in since.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_breach_reach(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    guessed = {r._id for r in runs.guessed_logins(spark, data_dir).collect()}
    logins = [
        (e.t, e._id, e.user, e.hostname)
        for e in stored_events(spark, data_dir)
        if e.event_type == "ssh_login" and e.t and e.user and e.hostname not in (None, "", "unknown-host")
    ]
    rows = runs.breach_reach(spark, data_dir).collect()
    want = reached(logins, [login for login in logins if login[1] in guessed])
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_breach_follows_time(spark):
    """A chain of logins is followed forwards only, and equal times expose nothing."""
    at = lambda minute: f"2026-03-10T12:{minute:02}:00Z"
    event = lambda i, kind, user, host, minute: {
        "_id": i, "event_type": kind, "user": user, "hostname": host, "timestamp": at(minute)
    }
    events = [event(f"f{i}", "ssh_failed_login", "ann", "a", i) for i in range(3)] + [
        event("start", "ssh_login", "ann", "a", 5),
        event("early", "ssh_login", "ann", "never", 4),
        event("same", "ssh_login", "ann", "never", 5),
        event("z", "ssh_login", "ben", "a", 7),
        event("y", "ssh_login", "ben", "a", 7),
        event("x", "ssh_login", "ben", "b", 8),
        event("w", "ssh_login", "cem", "b", 9),
        event("v", "ssh_login", "cem", "unknown-host", 10),
    ]
    got = {(r.kind, r.name, r.exposed_from.minute, r.login_id) for r in breach_reach(made_up(spark, events)).collect()}
    assert got == {
        ("user", "ann", 5, "start"), ("host", "a", 5, "start"), ("user", "ben", 7, "y"),
        ("host", "b", 8, "x"), ("user", "cem", 9, "w"),
    }
    assert breach_reach(made_up(spark, events[:3])).count() == 0
