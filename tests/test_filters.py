"""The filter language on hand-written documents with known matches."""

from __future__ import annotations

import json
import warnings

import pytest
from pyspark.sql import functions as F

from auditlake.functions.filters import FilterWarning, like_to_regex
from auditlake.operators.documents import delete_documents, find
from auditlake.sources.documents import read_documents

# Documents made up for the test.
DOCS = [
    ("d1", '{"name":"Alice","age":25,"tags":["a","b"],"addr":{"city":"Oslo","zip":1}}'),
    ("d2", '{"name":"alice","age":25.0}'),
    ("d3", '{"name":"Bob","age":"25"}'),
    ("d4", '{"name":"Bo\\nb","age":null}'),
    ("d5", '{"name":"C:\\\\tmp","age":40,"addr.city":"Oslo"}'),
    ("d6", '{"name":"Иван","age":true}'),
    ("d7", '{"test":"docker"}'),
]
ALL = ["d1", "d2", "d3", "d4", "d5", "d6", "d7"]

CASES = [
    ({}, ALL),
    ({"age": 25}, ["d1", "d2"]),
    ({"age": "25"}, ["d3"]),
    ({"age": True}, ["d6"]),
    ({"age": None}, ["d4"]),
    ({"age": {}}, ["d1", "d2", "d3", "d4", "d5", "d6"]),
    ({"Age": 25}, []),
    ({"age": {"$gt": 0}}, ["d1", "d2", "d5"]),
    ({"age": {"$lt": 40}}, ["d1", "d2"]),
    ({"age": {"$gt": 25, "$lt": 41}}, ["d5"]),
    ({"name": {"$gt": "A"}}, []),
    ({"age": {"$gte": 25}}, []),
    ({"age": {"$in": [40, "25", None, 40]}}, ["d3", "d4", "d5"]),
    ({"age": {"$in": []}}, []),
    ({"name": {"$like": "AL_CE"}}, ["d1", "d2"]),
    ({"name": {"$like": "b%"}}, ["d3"]),
    ({"name": {"$like": "c:\\t%"}}, ["d5"]),
    ({"name": {"$like": "иван"}}, []),
    ({"tags": "a"}, []),
    ({"tags": ["a", "b"]}, ["d1"]),
    ({"addr": {"city": "Oslo", "zip": 1}}, []),
    ({"addr": {"$eq": {"zip": 1.0, "city": "Oslo"}}}, ["d1"]),
    ({"addr.city": "Oslo"}, ["d5"]),
    ({"name": "Alice", "age": 25}, ["d1"]),
    ({"$or": [{"age": 40}, {"name": "Bob"}], "name": "Alice"}, ["d3", "d5"]),
    ({"$and": [{"age": 25}], "name": "Bob"}, ["d1", "d2"]),
    ({"$or": []}, []),
    ({"$and": []}, ALL),
    ([], []),
]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(DOCS, "_id string, body string").withColumn("collection", F.lit("c"))
    return read_documents(table).cache()


@pytest.mark.parametrize("flt,expected", CASES, ids=[json.dumps(c[0]) for c in CASES])
def test_filter_cases(docs, flt, expected):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", FilterWarning)
        got = sorted(r["_id"] for r in find(docs, flt).select("_id").collect())
    assert got == expected


def test_duplicate_keys_keep_last(spark):
    table = spark.createDataFrame([("x", '{"port": 1, "port": 22}')], "_id string, body string")
    assert find(read_documents(table), {"port": 22}).count() == 1


def test_rejected_bodies(spark):
    # Bodies made up for the test: array, bare string, cut-off object, trailing text.
    bodies = [("a", "[1,2]"), ("b", '"x"'), ("c", '{"a": 1'), ("d", '{"a":1} x'), ("e", ' {"a": 1} ')]
    table = spark.createDataFrame(bodies, "_id string, body string")
    assert [r["_id"] for r in read_documents(table).collect()] == ["e"]


def test_warnings(docs):
    with pytest.warns(FilterWarning):
        find(docs, {"$or": [{"age": 40}], "name": "x"})
    with pytest.warns(FilterWarning):
        find(docs, {"age": {"$ne": 3}})


def test_delete_partitions_input(spark, docs, tmp_path):
    table = spark.createDataFrame(DOCS, "_id string, body string").withColumn("collection", F.lit("c"))
    result = delete_documents(table, {"age": {"$gt": 0}}, str(tmp_path / "v2"))
    assert result.removed == 3
    assert sorted(r["_id"] for r in result.remaining.collect()) == ["d3", "d4", "d6", "d7"]


def test_typed_form(spark):
    typed = spark.createDataFrame(
        [("d1", "Alice", 25, ["a", "b"]), ("d2", "alice", 40, None), ("d3", "Bob", None, ["a"])],
        "_id string, name string, age bigint, tags array<string>",
    )

    def ids(flt):
        return sorted(r["_id"] for r in find(typed, flt).collect())

    assert ids({"age": 25}) == ["d1"]
    assert ids({"age": 25.0}) == ["d1"]
    assert ids({"age": "25"}) == []
    assert ids({"age": {"$gt": 30}}) == ["d2"]
    assert ids({"name": {"$like": "AL%"}}) == ["d1", "d2"]
    assert ids({"tags": ["a", "b"]}) == ["d1"]
    assert ids({"age": {}}) == ["d1", "d2"]
    assert ids({"age": None}) == []
    assert ids({"Name": "Alice"}) == []
    assert ids({"name": {"$in": ["Bob", "Alice"]}}) == ["d1", "d3"]


def test_like_regex_quotes_specials():
    assert like_to_regex("a.b%") == "(?i)\\Aa\\.b[^\\n\\r]*\\z"


def test_filters_given_as_json_text(docs):
    from auditlake.functions.filters import parse_filter

    flt = parse_filter('{"$or": [{"age": {"$gt": 30}}, {"name": {"$like": "bo_"}}]}')
    assert sorted(r["_id"] for r in find(docs, flt).collect()) == ["d3", "d5"]


def test_json_lines_in_both_forms(spark, tmp_path):
    from auditlake.sources.documents import read_json_documents

    # Made-up documents for the test.
    (tmp_path / "docs.json").write_text('{"port": 22, "name": "a"}\n{"port": "22"}\n[1, 2]\n')
    schemaless = read_json_documents(spark, str(tmp_path))
    assert [r.body for r in find(schemaless, {"port": 22}).collect()] == ['{"port": 22, "name": "a"}']
    typed = read_json_documents(spark, str(tmp_path), schema="port long, name string")
    assert [r.name for r in find(typed, {"port": 22}).collect()] == ["a"]
