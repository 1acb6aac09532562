"""Every registered document lookup agrees with a plain-Python reading of the filter rules.

The Python evaluator below walks each parsed body, one document at a time,
and is used only as the expected result.
"""

from __future__ import annotations

import json
import os
import re
import warnings

import pytest

from auditlake.functions.filters import FilterWarning
from auditlake.plans import runs
from tests.conftest import data_root


def _number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def same(a, b) -> bool:
    """Type-strict deep equality: numbers by value, never equal to booleans."""
    if _number(a) and _number(b):
        return float(a) == float(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return isinstance(a, bool) and isinstance(b, bool) and a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if a is None or b is None:
        return a is None and b is None
    return type(a) is type(b) and a == b


def like(value: str, pattern: str) -> bool:
    rx = "".join("[^\n\r]*" if c == "%" else "[^\n\r]" if c == "_" else re.escape(c) for c in pattern)
    folded = value.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    pfold = rx.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return re.fullmatch(pfold, folded) is not None


def op_holds(v, op, arg) -> bool:
    if op == "$eq":
        return same(v, arg)
    if op == "$gt":
        return _number(v) and _number(arg) and v > arg
    if op == "$lt":
        return _number(v) and _number(arg) and v < arg
    if op == "$like":
        return isinstance(v, str) and isinstance(arg, str) and like(v, arg)
    if op == "$in":
        return isinstance(arg, list) and any(same(v, a) for a in arg)
    return False


def matches(doc: dict, flt) -> bool:
    if not isinstance(flt, dict):
        return False
    if "$or" in flt:
        items = flt["$or"]
        return isinstance(items, list) and any(matches(doc, q) for q in items)
    if "$and" in flt:
        items = flt["$and"]
        return isinstance(items, list) and all(matches(doc, q) for q in items)
    for key, cond in flt.items():
        if key not in doc:
            return False
        v = doc[key]
        if isinstance(cond, dict):
            if not all(op_holds(v, op, arg) for op, arg in cond.items()):
                return False
        elif not same(v, cond):
            return False
    return True


def documents(data_dir: str) -> list[tuple[str, str, str, dict]]:
    import pyarrow.parquet as pq

    out = []
    for r in pq.read_table(os.path.join(data_dir, "doc_store.parquet")).to_pylist():
        try:
            doc = json.loads(r["body"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if isinstance(doc, dict):
            out.append((r["_id"], r["collection"], r["body"], doc))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_read_documents(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    got = sorted(r._id for r in runs.read_documents(spark, data_dir).collect())
    assert got == sorted(d[0] for d in documents(data_dir))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(runs.FIND_FILTERS))
def test_find_matches_python(spark, scale, name):
    data_dir = os.path.join(data_root(), scale)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", FilterWarning)
        got = sorted(tuple(r) for r in getattr(runs, name)(spark, data_dir).collect())
    flt = runs.FIND_FILTERS[name]
    want = sorted((i, c, b) for i, c, b, d in documents(data_dir) if matches(d, flt))
    assert got == want
    if name == "find_unknown_operator":
        assert got == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delete_keeps_the_rest(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    got = sorted(tuple(r) for r in runs.delete_documents(spark, data_dir).collect())
    want = sorted((i, c, b) for i, c, b, d in documents(data_dir) if not matches(d, runs.DELETE_FILTER))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cluster_by_keeps_documents_and_lookups(spark, scale):
    from auditlake.operators.documents import cluster_by, find_documents
    from auditlake.session import work_dir

    data_dir = os.path.join(data_root(), scale)
    table = spark.read.parquet(os.path.join(data_dir, "doc_store.parquet"))
    laid_out = cluster_by(table, "port", work_dir(spark, "layout"))
    docs = sorted(tuple(r) for r in laid_out.select("_id", "collection", "body").collect())
    assert docs == sorted((i, c, b) for i, c, b, _ in documents(data_dir))
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", FilterWarning)
        for flt in ({"port": 22}, {"port": {"$gt": 1000}}, {"port": {"$lt": 100, "$gt": 20}}, {"port": "443"}):
            before = sorted(r._id for r in find_documents(table, flt).collect())
            from auditlake.operators.documents import find
            from auditlake.sources.documents import with_documents

            after = sorted(r._id for r in find(with_documents(laid_out), flt).collect())
            assert before == after, flt


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_round_trip(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    got = {r._id: json.loads(r.json) for r in runs.export_json(spark, data_dir).collect()}
    want = {i: {**d, "_id": i} for i, _, _, d in documents(data_dir)}
    assert got.keys() == want.keys()
    for k in want:
        assert same(got[k], want[k]), k


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_insert_gives_new_ids(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    docs = documents(data_dir)
    rows = runs.insert_documents(spark, data_dir).collect()
    assert len(rows) == len(docs)
    assert len({r._id for r in rows}) == len(rows)
    assert not ({r._id for r in rows} & {d[0] for d in docs})
    bodies = sorted(json.dumps({k: v for k, v in d.items() if k != "_id"}, sort_keys=True) for *_, d in docs)
    assert sorted(json.dumps(json.loads(r.body), sort_keys=True) for r in rows) == bodies


def test_export_keeps_pretty_printed_documents_on_one_line(spark):
    from auditlake.operators.documents import export_json
    from auditlake.session import work_dir

    # Made-up documents for the test, one stored pretty-printed.
    table = spark.createDataFrame(
        [("p1", "notes", '{\n  "text": "two\\nlines",\n  "n": 1.50\n}'), ("p2", "notes", "{}")],
        "_id string, collection string, body string",
    )
    rows = {r._id: json.loads(r.json) for r in export_json(table, work_dir(spark, "export-pretty")).collect()}
    assert rows == {"p1": {"_id": "p1", "text": "two\nlines", "n": 1.5}, "p2": {"_id": "p2"}}
