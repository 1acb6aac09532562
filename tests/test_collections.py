"""Strict JSON reading, collections that change, restored dumps and landed files."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from auditlake.operators.collections import edit_collection
from auditlake.operators.documents import cluster_by, delete_documents, export_json, insert_documents
from auditlake.plans import runs
from auditlake.session import work_dir
from auditlake.sources.documents import import_collection, restore_collections, scan_documents, scan_spill_files
from tests.conftest import data_root

# Made-up bodies with something after the value.
TRAILING = ['{"a":1} {"b":2}', '{"a":1} junk }', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]']


def test_text_after_a_value_is_rejected(spark):
    good = ['{"a":1}', ' {"a": {"b": 2}}\n', "{}"]
    scan = scan_documents(spark.createDataFrame([(b,) for b in TRAILING + good], "body string"))
    assert {r.body for r in scan.rejected.collect()} == set(TRAILING)
    assert {r.body for r in scan.documents.collect()} == set(good)
    dumps = spark.createDataFrame([*enumerate(TRAILING), (9, '{"x":{"a":1.0}}')], "dump_name string, content string")
    result = import_collection(dumps)
    assert [tuple(r) for r in result.documents.collect()] == [("9", "x", '{"a":1.0}')]
    assert result.failed.count() == len(TRAILING)
    spills = spark.createDataFrame(
        [("bad", '[{"user":"a"}] junk ]'), ("good", '[{"user":"a"}]')], "file_path string, content string"
    )
    scan = scan_spill_files(spills)
    assert [r.file_path for r in scan.events.collect()] == ["good"]
    assert [r.file_path for r in scan.rejected.collect()] == ["bad"]


def test_only_strict_json_is_read(spark):
    """Made-up texts that Spark's own JSON reader would take."""
    objects = ["{'x':{'a':1}}", '{"x":{"a":NaN}}', '{"x":{"a":Infinity}}', '{"x":{"a":-INF}}', "{x:{}}"]
    dumps = spark.createDataFrame([*enumerate([*objects, '{"x":{"a":"it\'s"}}'])], "dump_name string, content string")
    result = import_collection(dumps)
    assert [r.dump_name for r in result.documents.collect()] == [str(len(objects))]
    assert result.failed.count() == len(objects)
    spills = spark.createDataFrame([(str(i), f"[{text}]") for i, text in enumerate(["{'user':'a'}", '{"n":NaN}'])], "file_path string, content string")
    assert scan_spill_files(spills).rejected.count() == 2
    old = [("2026-03-01T00:00:00Z-x.json", "2026-03-01", '{"k":{"n":1}}'), ("2026-03-02T00:00:00Z-x.json", "2026-03-02", "{'k':{'n':2}}")]
    dated = spark.createDataFrame(old, "dump_name string, dumped_at string, content string")
    restored = restore_collections(dated.withColumn("dumped_at", F.col("dumped_at").cast("timestamp")), "2026-03-20T00:00:00Z")
    assert [r.body for r in restored.documents.collect()] == ['{"n":1}']
    assert restored.unreadable.count() == 1


def test_numbers_keep_their_kind_when_the_id_is_replaced(spark):
    """A made-up body that brings its own id."""
    batch = spark.createDataFrame([("k", "c", '{"_id": "x", "n": 22.0, "i": 22, "t": "a\\"b"}')], "_id string, collection string, body string")
    inserted = insert_documents(batch, work_dir(spark, "kinds"), "b").inserted.first().body
    assert repr(json.loads(inserted)) == "{'n': 22.0, 'i': 22, 't': 'a\"b'}"
    exported = json.loads(export_json(batch, work_dir(spark, "kinds-out")).first().json)
    assert repr(exported) == "{'_id': 'k', 'n': 22.0, 'i': 22, 't': 'a\"b'}"


@pytest.mark.parametrize("change", ["delete", "cluster"])
def test_insert_into_a_rewritten_table(spark, change):
    batch = spark.createDataFrame([("k", "c", '{"n": 1}'), ("l", "c", '{"n": 2}')], "_id string, collection string, body string")
    table = work_dir(spark, "rewritten")
    delete_documents(batch, {"n": 2}, table) if change == "delete" else cluster_by(batch, "n", table)
    result = insert_documents(batch, table, "later")
    assert (result.count, result.inserted.count()) == (2, 2)


def test_collection_through_a_series_of_changes(spark):
    rows = [("a", "assets", '{"n": 1, "on": true}'), ("b", "assets", '{"n": 2, "on": false}'), ("c", "assets", "[1]")]
    store = spark.createDataFrame(rows, "_id string, collection string, body string")
    steps = [("insert", "assets"), ("delete", {"on": False}), ("cluster", "n"), ("insert", "assets"), ("delete", {})]
    for last, held in enumerate([[], [1, 2], [1], [1], [1, 1, 2], []]):
        result = edit_collection(store, steps[:last], work_dir(spark, "changes"))
        assert sorted(json.loads(r.body)["n"] for r in result.documents.collect()) == held
    assert [r.count for r in result.requests] == [2, 1, 0, 2, 3]
    assert [r.refused.count() for r in result.requests if r.refused] == [1, 1]
    ids = [r._id for request in result.requests if request.added for r in request.added.collect()]
    assert len(set(ids)) == 4


def test_edits_that_stopped_are_run_again(spark, monkeypatch):
    store = spark.createDataFrame([("a", "assets", '{"n": 1}')], "_id string, collection string, body string")
    steps = [("insert", "assets"), ("delete", {"n": 2}), ("insert", "assets")]

    def stops(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr("auditlake.operators.collections.delete_documents", stops)
        with pytest.raises(OSError):
            edit_collection(store, steps, work_dir(spark, "stopped"))
    assert edit_collection(store, steps, work_dir(spark, "stopped")).documents.count() == 2


def _object(text):
    try:
        value = json.loads(text)
        return value if isinstance(value, dict) else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_restored_collections(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    newest = {}
    for r in spark.read.parquet(f"{data_dir}/store_dumps.parquet").where("dumped_at <= '2026-03-20'").collect():
        name = re.sub(r"\.json$", "", r.dump_name.rsplit("-", 1)[-1])
        if (content := _object(r.content)) is not None:
            newest[name] = max(newest.get(name, (r.dumped_at, "", {})), (r.dumped_at, r.dump_name, content), key=lambda x: x[:2])
    want = {(name, _id, json.dumps(v, sort_keys=True)) for name, (*_, docs) in newest.items() for _id, v in docs.items()}
    rows = runs.restore_collections(spark, data_dir).collect()
    assert {(r.collection, r._id, json.dumps(json.loads(r.body), sort_keys=True)) for r in rows} == want
    assert len(rows) == len(want)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_landed_lines(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    sources = spark.read.parquet(f"{data_dir}/log_sources.parquet").where("enabled").collect()
    want = []
    for r in spark.read.parquet(f"{data_dir}/landed_files.parquet").collect():
        part = dict(p.split("=", 1) for p in r.file_path.split("/")[:-1])
        asked = any(
            (s.hostname, s["name"]) == (part["host"], part["source"])
            and (s["name"] != "bash_history" or part.get("user") in (s.users or []))
            for s in sources
        )
        lines = bytes(r.content).split(b"\n")
        for n, line in enumerate(lines[:-1] if lines[-1] == b"" else lines, 1):
            if asked:
                want.append((part["source"], part["host"], part.get("user"), r.file_path, n, line.decode("utf-8", "replace")))
    got = [tuple(r) for r in runs.read_logs(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert want


def test_edited_collection(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    docs = runs.read_documents(spark, data_dir).collect()
    by = lambda name: [json.loads(r.body) for r in docs if r.collection == name]
    old = lambda d: isinstance(d.get("age"), (int, float)) and not isinstance(d.get("age"), bool) and d["age"] > 40
    first = [d for d in by("assets") if d.get("enabled") is not False]
    want = [d for d in first + by("users") if not old(d)] + by("assets")
    for d in want:
        d.pop("_id", None)
    rows = runs.edit_collection(spark, data_dir)
    assert sorted(json.dumps(d, sort_keys=True) for d in want) == sorted(
        json.dumps(json.loads(r.body), sort_keys=True) for r in rows.collect()
    )
    assert rows.select(F.count_distinct("_id")).first()[0] == len(want)
