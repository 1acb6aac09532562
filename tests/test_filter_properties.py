"""Random filters over random documents agree with the plain-Python evaluator.

Documents and filters are made up for the test by a seeded generator; all
filters are evaluated in one Spark projection.
"""

from __future__ import annotations

import json
import random
import warnings

from auditlake.functions.filters import FilterWarning, compile_filter
from auditlake.sources.documents import read_documents
from tests.test_find_bruteforce import matches

KEYS = ["a", "b", "c.d", "B"]
SCALARS = [0, 1, 1.0, 2.5, -3, "x", "X", "1", "web-1", "Web-α", "", True, False, None]


def _value(rng: random.Random):
    roll = rng.random()
    if roll < 0.7:
        return rng.choice(SCALARS)
    if roll < 0.85:
        return [rng.choice(SCALARS) for _ in range(rng.randint(0, 2))]
    return {k: rng.choice(SCALARS) for k in rng.sample(["p", "q"], rng.randint(0, 2))}


def _document(rng: random.Random) -> dict:
    return {k: _value(rng) for k in KEYS if rng.random() < 0.7}


def _condition(rng: random.Random):
    roll = rng.random()
    if roll < 0.3:
        return _value(rng)
    if roll < 0.4:
        return {}
    ops = {}
    for _ in range(rng.randint(1, 2)):
        op = rng.choice(["$eq", "$gt", "$lt", "$like", "$in", "$ne"])
        if op == "$like":
            ops[op] = rng.choice(["web-%", "%", "_", "x", "%1", "W_b-%"])
        elif op == "$in":
            ops[op] = [rng.choice(SCALARS) for _ in range(rng.randint(0, 3))]
        elif op in ("$gt", "$lt"):
            ops[op] = rng.choice([0, 1, 1.5, -5])
        else:
            ops[op] = _value(rng)
    return ops


def _filter(rng: random.Random, depth: int = 0) -> dict:
    roll = rng.random()
    if depth < 2 and roll < 0.25:
        return {rng.choice(["$and", "$or"]): [_filter(rng, depth + 1) for _ in range(rng.randint(0, 3))]}
    return {k: _condition(rng) for k in rng.sample(KEYS, rng.randint(1, 2))}


def test_random_filters_match_python(spark):
    rng = random.Random(20260108)
    docs = [(f"d{i}", _document(rng)) for i in range(60)]
    filters = [_filter(rng) for _ in range(150)]
    table = spark.createDataFrame([(i, json.dumps(d)) for i, d in docs], "_id string, body string")
    parsed = read_documents(table)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", FilterWarning)
        columns = [compile_filter(f, parsed).alias(f"f{n}") for n, f in enumerate(filters)]
    rows = {r["_id"]: r for r in parsed.select("_id", *columns).collect()}
    for n, flt in enumerate(filters):
        for i, d in docs:
            got = bool(rows[i][f"f{n}"])
            assert got == matches(d, flt), (flt, d)


def test_typed_and_schemaless_forms_agree(spark):
    rng = random.Random(99)
    # One type per field, as a typed table needs; values made up for the test.
    pools = {"n": [0, 1, 5, 22, -3, 40], "x": [0.5, 1.0, 22.0, -2.5], "s": ["web-1", "WEB-2", "db", "", "x_y"],
             "flag": [True, False]}
    docs = []
    for i in range(60):
        d = {k: rng.choice(v) for k, v in pools.items() if rng.random() < 0.75}
        docs.append((f"t{i}", d))
    scalars = [v for pool in pools.values() for v in pool] + ["22", 7]

    def condition():
        roll = rng.random()
        if roll < 0.35:
            return rng.choice(scalars)
        if roll < 0.45:
            return {}
        op = rng.choice(["$eq", "$gt", "$lt", "$like", "$in"])
        if op == "$like":
            return {op: rng.choice(["web-%", "%", "_b", "x%y", "W%"])}
        if op == "$in":
            return {op: [rng.choice(scalars) for _ in range(rng.randint(0, 3))]}
        return {op: rng.choice([v for v in scalars if not isinstance(v, str)] + ["a"])}

    def flt(depth=0):
        if depth < 2 and rng.random() < 0.25:
            return {rng.choice(["$and", "$or"]): [flt(depth + 1) for _ in range(rng.randint(0, 3))]}
        return {k: condition() for k in rng.sample(list(pools) + ["missing"], rng.randint(1, 2))}

    filters = [flt() for _ in range(150)]
    table = spark.createDataFrame([(i, json.dumps(d)) for i, d in docs], "_id string, body string")
    schemaless = read_documents(table)
    typed = spark.createDataFrame(
        [(i, d.get("n"), d.get("x"), d.get("s"), d.get("flag")) for i, d in docs],
        "_id string, n bigint, x double, s string, flag boolean",
    )
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", FilterWarning)
        a_cols = [compile_filter(f, schemaless).alias(f"f{n}") for n, f in enumerate(filters)]
        b_cols = [compile_filter(f, typed).alias(f"f{n}") for n, f in enumerate(filters)]
    a = {r["_id"]: r for r in schemaless.select("_id", *a_cols).collect()}
    b = {r["_id"]: r for r in typed.select("_id", *b_cols).collect()}
    for n, f in enumerate(filters):
        for i, d in docs:
            assert bool(a[i][f"f{n}"]) == bool(b[i][f"f{n}"]) == matches(d, f), (f, d)
