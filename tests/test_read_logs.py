"""Landed log files are read line by line with their source, host and owner."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from auditlake.operators import logs as L
from auditlake.session import work_dir
from auditlake.sources.logs import read_logs


def _write(root: str, rel: str, data: bytes) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_read_landed_files(spark):
    root = work_dir(spark, "landed").replace("file:", "")
    # Made-up log lines for the test.
    _write(root, "source=syslog/host=h1/syslog.1", b"Mar  2 10:04:05 h1 sshd[9]: Accepted password for ann\r\nsecond\n")
    _write(root, "source=bash_history/host=h1/user=ann/history.log", b"sudo ls\n\nls -l")
    _write(root, "source=nginx/host=h2/access.log", b"GET /login failed\n")
    sources = spark.createDataFrame(
        [("h1", "syslog", True), ("h1", "bash_history", True), ("h2", "nginx", False)],
        "hostname string, name string, enabled boolean",
    )
    got = sorted(
        (r.source_name, r.hostname, r.username, os.path.basename(r.path), r.line_no, r.line)
        for r in read_logs(spark, root, sources).collect()
    )
    assert got == [
        ("bash_history", "h1", "ann", "history.log", 1, "sudo ls"),
        ("bash_history", "h1", "ann", "history.log", 2, ""),
        ("bash_history", "h1", "ann", "history.log", 3, "ls -l"),
        ("syslog", "h1", None, "syslog.1", 1, "Mar  2 10:04:05 h1 sshd[9]: Accepted password for ann\r"),
        ("syslog", "h1", None, "syslog.1", 2, "second"),
    ]
    split = sorted(
        (r.source_name, r.hostname, r.username, os.path.basename(r.path), r.line_no, r.line)
        for r in read_logs(spark, root, sources, whole_files=False).collect()
    )
    assert split == got
    lines = read_logs(spark, root).withColumn("inode", F.lit("0")).withColumn("landed_at", F.current_timestamp())
    accounts = spark.createDataFrame([], "hostname string, uid int, name string, entry_no int")
    events = {(r.source, r.event_type, r.user) for r in L.normalize(lines, accounts).collect()}
    assert ("syslog", "ssh_login", "ann") in events
    assert ("bash_history", "command_execution", "ann") in events
    assert ("nginx", "log_entry", "") in events


def test_hidden_root_is_refused(spark):
    import pytest

    with pytest.raises(ValueError):
        read_logs(spark, "/data/logs/.bash_history")


def test_lines_of_split_files_keep_their_numbers(spark):
    root = work_dir(spark, "split").replace("file:", "")
    # Made-up logs: lines of many lengths, empty ones, a last line with and without an end.
    for host, end in (("h1", b"\n"), ("h2", b"")):
        lines = [b"x" * (i * 7 % 90) for i in range(700)] + [b"last"]
        _write(root, f"source=syslog/host={host}/big.log", b"\n".join(lines) + end)
    _write(root, "source=syslog/host=h3/small.log", b"one\n")
    whole = sorted(map(tuple, read_logs(spark, root).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_logs(spark, root, whole_files=False)
        assert lines.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, lines.collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
