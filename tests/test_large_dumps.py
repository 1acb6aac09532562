"""Dumps read in parts give what dumps read whole give."""

from __future__ import annotations

import json

import pytest

from auditlake.sources.documents import read_collection_dumps
from auditlake.sources.large_dumps import read_large_dumps

# Made up for the test, with braces, quotes and commas where they mean nothing.
GOOD = {
    "objects": '{"a":{"x":1},"b":{"y":{"z":[{},{"q":2.0}]}}}',
    "braces-in-strings": '{"a":{"x":"}{,\\"}"},"b}":{"y":"\\\\"},"c":{"z":"}}}}"}}',
    "scalars": '{"a":1,"b":"}","c":[1,{"d":2}],"e":null}',
    "scalar-last": '{"a":{"x":1},"b":5}',
    "spaces": ' {\n "a" : {"x": 1 } ,\n "b" : { "y" : "é}ü" }\n }\n\n',
    "empty": "{}",
    "no-objects": '{"a":1}',
    "repeated": '{"a":{"x":1},"b":{"x":2},"a":{"x":3}}',
}
BAD = {
    "cut-off": '{"a":{"x":1},"b":{"y":2}',
    "cut-off-scalar": '{"a":1',
    "comma-at-end": '{"a":{"x":1},}',
    "no-comma": '{"a":{"x":1}"b":{"y":2}}',
    "two-commas": '{"a":{"x":1},,"b":{"y":2}}',
    "more-after": '{"a":{"x":1}}{"b":{"x":1}}',
    "brace-after": '{"a":{"x":1}}}',
    "open-string": '{"a":{"x":"1},"b":{"y":2}}',
    "array": '[{"a":{"x":1}}]',
    "single-quotes": "{'a':{'x':1}}",
    "text": "no dump",
}


def _rows(result):
    name = lambda row: row.dump_name.rsplit("/", 1)[-1]
    documents = sorted((name(r), r._id, r.value) for r in result.documents.collect())
    return documents, sorted(name(r) for r in result.failed.collect())


@pytest.fixture
def small_parts(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_odd_dumps(spark, tmp_path, small_parts):
    for name, text in (GOOD | BAD).items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    whole = _rows(read_collection_dumps(spark, str(tmp_path)))
    assert whole[1] == sorted(BAD)
    small_parts("32b")
    assert _rows(read_large_dumps(spark, str(tmp_path))) == whole


def test_documents_across_parts(spark, tmp_path, small_parts):
    dump = {f"id{i}": {"n": i, "text": '}"{,' * (i % 50), "list": [{"m": i}]} for i in range(3000)}
    (tmp_path / "dump.json").write_text(json.dumps(dump))
    small_parts("60000b")
    result = read_large_dumps(spark, str(tmp_path))
    assert {r._id: json.loads(r.value) for r in result.documents.collect()} == dump
    assert result.failed.count() == 0
