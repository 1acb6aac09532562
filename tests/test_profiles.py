"""Profiles and histories of collections against plain-Python versions."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest
from auditlake.plans import runs
from tests.conftest import data_root

SCALES = ["sf0.001", "sf0.01", "odd"]
TYPES = {int: "integer", float: "float", str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}


def same(value):
    """A text that is equal for equal JSON values: 22 and 22.0 are, true and 1 are not."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{same(v)}" for k, v in sorted(value.items())) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(same, value)) + "]"
    if isinstance(value, float):
        return json.dumps(int(value) if value.is_integer() else value)
    return json.dumps(value)


def as_object(text):
    def refuse(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def profile(rows):
    documents, found = defaultdict(int), defaultdict(list)
    for collection, body in rows:
        doc = as_object(body)
        if doc is None:
            continue
        documents[collection] += 1
        for key, value in doc.items():
            found[collection, key, TYPES[type(value)]].append(same(value))
    return {(*k, len(v), len(v) / documents[k[0]], len(set(v))) for k, v in found.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_profile_of_stored_collections(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    store = spark.read.parquet(f"{data_dir}/doc_store.parquet").select("collection", "body")
    rows = runs.profile_collections(spark, data_dir).collect()
    want = profile(map(tuple, store.collect()))
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def history(dumps):
    """Compare every readable dump with the one before it."""
    last, changes = defaultdict(dict), []
    for name, at, content in sorted(dumps, key=lambda d: (d[1], d[0])):
        now, collection = as_object(content), name.rsplit("-", 1)[-1].removesuffix(".json")
        if now is None:
            continue
        old, last[collection] = last[collection], now
        for key in old.keys() | now.keys():
            kind = "removed" if key not in now else "added" if key not in old else "changed"
            if kind != "changed" or same(old[key]) != same(now[key]):
                texts = (same(side[key]) if key in side else None for side in (old, now))
                changes.append((collection, name, at, key, kind, *texts))
    return changes


def plain(row):
    return (*row[:5], *(None if text is None else same(json.loads(text)) for text in row[5:]))


@pytest.mark.parametrize("scale", [*SCALES, "sf0.1"])
def test_history_of_stored_dumps(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    dumps = spark.read.parquet(f"{data_dir}/store_dumps.parquet").select("dump_name", "dumped_at", "content")
    got = [plain(r) for r in runs.collection_history(spark, data_dir).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, history(map(tuple, dumps.collect()))))
