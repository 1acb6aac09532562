"""Inserting documents: validation before any write, stable ids, ids replaced."""

from __future__ import annotations

import json
import os

import pytest

from auditlake.operators.documents import InvalidBatch, insert_documents
from auditlake.session import work_dir

SCHEMA = "_id string, collection string, body string"
# Made-up documents for the test.
GOOD = [("k1", "assets", '{"name": "web-1", "_id": "old"}'), ("k2", "notes", '{"text": "hi"}')]
BAD = GOOD + [("k3", "notes", '["not", "an", "object"]')]


def test_invalid_batch_writes_nothing(spark):
    table = work_dir(spark, "insert-bad")
    with pytest.raises(InvalidBatch):
        insert_documents(spark.createDataFrame(BAD, SCHEMA), table, "b1", reject_invalid=True)
    assert not os.path.exists(table.replace("file:", ""))


def test_ids_are_new_stable_and_replace_supplied_ones(spark):
    batch = spark.createDataFrame(GOOD, SCHEMA)
    first = insert_documents(batch, work_dir(spark, "insert-a"), "b1")
    again = insert_documents(batch, work_dir(spark, "insert-b"), "b1")
    assert first.count == 2
    ids = sorted(r._id for r in first.inserted.collect())
    assert ids == sorted(r._id for r in again.inserted.collect())
    assert len(set(ids)) == 2 and not set(ids) & {"k1", "k2", "old"}
    bodies = sorted(json.dumps(json.loads(r.body), sort_keys=True) for r in first.inserted.collect())
    assert bodies == ['{"name": "web-1"}', '{"text": "hi"}']
    other = insert_documents(batch, work_dir(spark, "insert-c"), "b2")
    assert not set(ids) & {r._id for r in other.inserted.collect()}


def test_rerun_of_a_batch_adds_nothing(spark):
    batch = spark.createDataFrame(GOOD, SCHEMA)
    table = work_dir(spark, "insert-rerun")
    first = insert_documents(batch, table, "b1")
    again = insert_documents(batch, table, "b1")
    assert (first.count, again.count) == (2, 0)
    assert spark.read.parquet(table).count() == 2
    assert sorted(r._id for r in again.inserted.collect()) == sorted(r._id for r in first.inserted.collect())
