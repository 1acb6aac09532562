"""File tailing: new lines, next positions and committed collection runs.

New lines are checked against a plain Python reading of the same bytes.
"""

from __future__ import annotations

import os
import re

import pytest

from auditlake.operators import tailing
from auditlake.session import work_dir
from tests.conftest import data_root

SNAP_SCHEMA = "hostname string, path string, inode string, modification bigint, content binary"
POS_SCHEMA = "hostname string, path string, inode string, position bigint, modification bigint"


def expected_new_lines(snapshots, positions):
    saved = {(p["hostname"], p["path"]): p for p in positions}
    out = []
    for s in snapshots:
        content = bytes(s["content"])
        p = saved.get((s["hostname"], s["path"]))
        start = 0
        if p is not None and p["inode"] == s["inode"] and p["position"] <= len(content):
            start = p["position"]
        offset = start
        for piece in content[start:].split(b"\n"):
            if piece:
                out.append((s["hostname"], s["path"], s["inode"], offset, piece.decode("utf-8", "replace")))
            offset += len(piece) + 1
    return sorted(out)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# Made-up file contents: a CRLF file, invalid UTF-8, an unfinished last line,
# an offset inside a line, a rotated file, a truncated file and an empty file.
SNAPSHOTS = [
    ("h1", "/var/log/syslog", "10", 5, b"one\r\ntwo\n\nthree"),
    ("h1", "/var/log/auth.log", "11", 5, b"caf\xc3\xa9 \xff\xfe bad\nsshd[1]: Accepted password for bob\n"),
    ("h1", "/var/log/audit/audit.log", "12", 5, b"first line\nsecond line\n"),
    ("h2", "/var/log/syslog", "20", 5, b"rotated\n"),
    ("h2", "/var/log/auth.log", "21", 5, b"short\n"),
    ("h2", "/srv/empty.log", "22", 5, b""),
]
POSITIONS = [
    ("h1", "/var/log/syslog", "10", 5, 1),
    ("h1", "/var/log/audit/audit.log", "12", 14, 1),
    ("h2", "/var/log/syslog", "19", 3, 1),
    ("h2", "/var/log/auth.log", "21", 100, 1),
    ("h3", "/gone.log", "30", 7, 1),
]


def _frames(spark):
    return (
        spark.createDataFrame(SNAPSHOTS, SNAP_SCHEMA),
        spark.createDataFrame(POSITIONS, POS_SCHEMA),
    )


def test_new_lines_match_python(spark):
    snaps, pos = _frames(spark)
    got = _rows(tailing.new_lines(snaps, pos))
    assert got == expected_new_lines(snaps.collect(), pos.collect())
    assert ("h1", "/var/log/audit/audit.log", "12", 14, "ond line") in got
    assert ("h1", "/var/log/syslog", "10", 5, "two") in got


def test_next_positions(spark):
    snaps, pos = _frames(spark)
    got = {(r.hostname, r.path): (r.inode, r.position) for r in tailing.next_positions(snaps, pos).collect()}
    assert got[("h1", "/var/log/syslog")] == ("10", 15)
    assert got[("h2", "/srv/empty.log")] == ("22", 0)
    assert got[("h3", "/gone.log")] == ("30", 7)
    assert len(got) == 7


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_new_lines_on_stored_snapshots(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    snaps = spark.read.parquet(f"{data_dir}/file_snapshots.parquet")
    pos = spark.read.parquet(f"{data_dir}/file_positions.parquet")
    assert _rows(tailing.new_lines(snaps, pos)) == expected_new_lines(snaps.collect(), pos.collect())


def test_tail_runs_resume_without_repeats(spark):
    snaps, pos = _frames(spark)
    sources = spark.createDataFrame(
        [
            ("h1", "syslog", True, "/var/log/syslog", None),
            ("h1", "auth", True, "/var/log/auth.log", None),
            ("h1", "auditd", False, "/var/log/audit/audit.log", None),
            ("h2", "syslog", True, "/var/log/syslog", None),
        ],
        "hostname string, name string, enabled boolean, path string, users array<string>",
    )
    accounts = spark.createDataFrame([("h1", 0, "root", 1)], "hostname string, uid int, name string, entry_no int")
    state = work_dir(spark, "tail-test")
    first = tailing.tail_ingest(snaps, pos, sources, accounts, state, "2026-03-31T12:00:00.000Z")
    rows = first.events.collect()
    assert {(r.hostname, r.path) for r in rows} == {
        ("h1", "/var/log/syslog"), ("h1", "/var/log/auth.log"), ("h2", "/var/log/syslog")
    }
    assert all(r.timestamp == "2026-03-31T12:00:00.000Z" for r in rows)
    login = [r for r in rows if r.raw_log.startswith("sshd")][0]
    assert (login.event_type, login.user, login.source) == ("ssh_login", "bob", "syslog")
    # A second run over unchanged files finds nothing new.
    second = tailing.tail_ingest(snaps, pos, sources, accounts, state, "2026-03-31T12:01:00.000Z")
    assert second.events.count() == 0
    assert tailing.committed_events(spark, state).count() == len(rows)


def test_history_files_expand_per_user(spark):
    sources = spark.createDataFrame(
        [("h1", "bash_history", True, "/home/{USER}/.bash_history", ["ann", "bo"])],
        "hostname string, name string, enabled boolean, path string, users array<string>",
    )
    files = {(r.path, r.username) for r in tailing.watched_files(sources).collect()}
    assert files == {("/home/ann/.bash_history", "ann"), ("/home/bo/.bash_history", "bo")}
    snaps = spark.createDataFrame(
        [("h1", "/home/bo/.bash_history", "5", 1, b"sudo ls\nls\n")], SNAP_SCHEMA
    )
    pos = spark.createDataFrame([], POS_SCHEMA)
    accounts = spark.createDataFrame([], "hostname string, uid int, name string, entry_no int")
    ev = tailing.tail_events(snaps, pos, sources, accounts, "2026-03-31T12:00:00.000Z")
    got = sorted((r.offset, r.user, r.severity, r.source) for r in ev.collect())
    assert got == [(0, "bo", "high", "bash_history"), (8, "bo", "medium", "bash_history")]


CONTROL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")
LABELS = {"auditd": "auditd", "syslog": "syslog", "auth": "syslog", "bash_history": "bash_history"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tail_events_on_stored_tables(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    snaps, pos, sources, accounts = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("file_snapshots", "file_positions", "log_sources", "accounts")
    )
    watched = {}
    for s in sources.collect():
        if not s.enabled:
            continue
        if s.name == "bash_history":
            for user in s.users or []:
                key = (s.hostname, s.path.replace("{USER}", user), s.name)
                watched[key] = min(user, watched.get(key) or user)
        else:
            watched[(s.hostname, s.path, s.name)] = None
    want = set()
    for host, path, _inode, offset, line in expected_new_lines(snaps.collect(), pos.collect()):
        if not CONTROL.sub("", line):
            continue
        for (h, p, name), user in watched.items():
            if (h, p) == (host, path):
                label = LABELS.get(name, name)
                want.add((host, path, offset, label, user if name == "bash_history" else None))
    events = tailing.tail_events(snaps, pos, sources, accounts, "2026-03-31T12:00:00.000Z").collect()
    got = {(e.hostname, e.path, e.offset, e.source, e.user if e.source == "bash_history" else None) for e in events}
    assert len(events) == len(got)
    assert got == want
    assert all(e.timestamp == "2026-03-31T12:00:00.000Z" for e in events)


def test_copied_position_rows_do_not_repeat_lines(spark):
    snaps, pos = _frames(spark)
    doubled = pos.unionByName(pos)
    assert _rows(tailing.new_lines(snaps, doubled)) == _rows(tailing.new_lines(snaps, pos))
    assert _rows(tailing.next_positions(snaps, doubled)) == _rows(tailing.next_positions(snaps, pos))


def test_random_bytes_and_positions(spark):
    import random

    rng = random.Random(3)
    # Made-up file contents for the test: byte soup of text, line breaks,
    # multi-byte letters and invalid UTF-8.
    pieces = [b"a", b"bc ", b"\n", b"\r\n", b"\r", b"\xc3\xa9", b"\xe2\x82\xac", b"\xf0\x9f\x98\x80", b"\xff", b"\xe2\x82", b"\x00"]
    snaps, pos = [], []
    for f in range(60):
        content = b"".join(rng.choice(pieces) for _ in range(rng.randint(0, 40)))
        host, path = f"h{f % 7}", f"/var/log/f{f}"
        snaps.append((host, path, str(f), 1, content))
        roll = rng.random()
        if roll < 0.7:
            inode = str(f) if rng.random() < 0.85 else "rotated"
            pos.append((host, path, inode, rng.randint(0, len(content) + 3), 1))
    snap_df = spark.createDataFrame(snaps, SNAP_SCHEMA)
    pos_df = spark.createDataFrame(pos, POS_SCHEMA)
    assert _rows(tailing.new_lines(snap_df, pos_df)) == expected_new_lines(snap_df.collect(), pos_df.collect())
