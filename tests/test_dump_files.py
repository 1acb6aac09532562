"""Dump files on storage are read like the stored dump tables."""

from __future__ import annotations

import json
import os

from auditlake.session import work_dir
from auditlake.sources.documents import read_collection_dumps, read_event_dumps


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_event_dump_files(spark):
    folder = work_dir(spark, "spills").replace("file:", "")
    # Made-up spilled events for the test.
    _write(folder, "ok.json", json.dumps([{"hostname": "h1", "severity": "high", "agent_id": 7}, {"user": "ann"}], indent=2))
    _write(folder, "bad.json", json.dumps([{"hostname": "h1", "user": 5}]))
    _write(folder, "cut.json", '[{"hostname": "h1"')
    scan = read_event_dumps(spark, folder)
    rows = sorted((os.path.basename(r.file_path), r.element, r.hostname, r.severity, r.user) for r in scan.events.collect())
    assert rows == [("ok.json", 0, "h1", "high", ""), ("ok.json", 1, "", "", "ann")]
    assert sorted(os.path.basename(r.file_path) for r in scan.rejected.collect()) == ["bad.json", "cut.json"]


def test_collection_dump_files(spark):
    folder = work_dir(spark, "dumps").replace("file:", "")
    # Made-up documents for the test.
    _write(folder, "assets-1.json", '{"a1": {"port": 22, "x": 1.0}, "a2": [1, 2], "a1": {"port": 23}}')
    _write(folder, "assets-2.json", '{"a1": {"port": 2')
    result = read_collection_dumps(spark, folder)
    got = {(os.path.basename(r.dump_name), r._id): json.loads(r.value) for r in result.documents.collect()}
    assert got == {("assets-1.json", "a1"): {"port": 23}, ("assets-1.json", "a2"): [1, 2]}
    assert [os.path.basename(r.dump_name) for r in result.failed.collect()] == ["assets-2.json"]
