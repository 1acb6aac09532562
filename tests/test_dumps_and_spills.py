"""Collection dumps and spilled event files, checked against Python's own JSON reader."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from auditlake.plans import runs
from auditlake.schema import EVENT_FIELDS
from tests.conftest import data_root


def _strict(text):
    return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def _same(a, b) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return type(a) is type(b) and a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return type(a) is type(b) and a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    return type(a) is type(b) and a == b


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_import_collection(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    want = {}
    for r in pq.read_table(os.path.join(data_dir, "store_dumps.parquet")).to_pylist():
        try:
            dump = _strict(r["content"])
        except ValueError:
            continue
        if isinstance(dump, dict):
            for k, v in dump.items():
                want[(r["dump_name"], k)] = v
    rows = runs.import_collection(spark, data_dir).collect()
    got = {(r.dump_name, r._id): _strict(r.value) for r in rows}
    assert len(rows) == len(got)
    assert got.keys() == want.keys()
    for key in want:
        assert _same(got[key], want[key]), key


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_load_spill_files(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    want = []
    for r in pq.read_table(os.path.join(data_dir, "spill_files.parquet")).to_pylist():
        try:
            items = _strict(r["content"])
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        ok = all(
            isinstance(e, dict) and all(isinstance(e.get(f, ""), str) for f in EVENT_FIELDS) for e in items
        )
        if ok:
            for i, e in enumerate(items):
                want.append((r["file_path"], i, *[e.get(f, "") for f in EVENT_FIELDS]))
    got = [tuple(r) for r in runs.load_spill_files(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)


def _random_value(rng, depth=0):
    roll = rng.random()
    if depth < 2 and roll < 0.2:
        return {rng.choice(["a", "b", "ключ", "x y"]): _random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))}
    if depth < 2 and roll < 0.35:
        return [_random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    return rng.choice([0, 1, -7, 2.5, 1e20, 1.0, "s", "é ", "", True, False, None, "22"])


def test_random_dumps_and_spills(spark):
    import random

    rng = random.Random(17)
    dumps, spills = [], []
    # Made-up dump and spill contents for the test, some cut off mid-write.
    for i in range(80):
        doc = {f"id{rng.randint(0, 9)}": _random_value(rng) for _ in range(rng.randint(0, 6))}
        text = json.dumps(doc, ensure_ascii=rng.random() < 0.5)
        if doc and rng.random() < 0.2:
            first = next(iter(doc))
            text = text[:-1] + f', "{first}": {json.dumps(_random_value(rng))}' + "}"
        if rng.random() < 0.1:
            text = text[: len(text) // 2]
        dumps.append((f"d{i}", text))
        events = [
            {k: (rng.choice(["x", "", "Ä"]) if rng.random() < 0.9 else _random_value(rng))
             for k in rng.sample(list(EVENT_FIELDS) + ["agent_id"], rng.randint(0, 10))}
            for _ in range(rng.randint(0, 4))
        ]
        body = json.dumps(events, indent=rng.choice([None, 2]))
        if rng.random() < 0.1:
            body = body[: len(body) // 2]
        spills.append((f"/spill/{i}.json", "h1", body))
    dump_df = spark.createDataFrame(dumps, "dump_name string, content string")
    spill_df = spark.createDataFrame(spills, "file_path string, hostname string, content string")

    from auditlake.sources.documents import import_collection, scan_spill_files

    want = {}
    for name, text in dumps:
        try:
            parsed = _strict(text)
        except ValueError:
            continue
        for k, v in parsed.items():
            want[(name, k)] = v
    rows = import_collection(dump_df).documents.collect()
    got = {(r.dump_name, r._id): _strict(r.value) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(_same(got[k], want[k]) for k in want)

    expected = []
    for path, _, body in spills:
        try:
            items = _strict(body)
        except ValueError:
            continue
        if all(isinstance(e, dict) and all(isinstance(e.get(f, ""), str) for f in EVENT_FIELDS) for e in items):
            expected += [(path, n, *[e.get(f, "") for f in EVENT_FIELDS]) for n, e in enumerate(items)]
    assert sorted(tuple(r) for r in scan_spill_files(spill_df).events.collect()) == sorted(expected)
