"""Cutting units out of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.llm.storing import stored

REMOVED = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("first_doc_id", T.LongType()),
        ]
    )
)

# (text, {unit: document that has it first}) -> [(start, end, first document)]
Spans = Callable[[str, dict[int, int]], list[tuple[int, int, int]]]


def told_apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have both, but for ids that stand for several texts."""
    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    digest = F.xxhash64("text")
    texts = named.groupBy("doc_id").agg(F.min(digest).alias("a"), F.max(digest).alias("b"))
    return named.join(stored(texts.where("a != b").select("doc_id"), "repeated-ids"), "doc_id", "left_anti")


def cut_out(docs: DataFrame, units: DataFrame, spans: Spans) -> DataFrame:
    """Cut ``units`` out of their documents' texts.

    ``units`` has ``doc_id``, ``unit`` and ``first_doc_id``; ``spans`` says
    which characters of a text they are.  Returns all rows and columns of
    ``docs`` with the shortened ``text``, and ``removed``: what was cut out, by
    its start and end in the original text and the document that keeps it.  A
    column of ``docs`` of that name is replaced.
    """
    docs = docs.drop("removed")
    schema = T.StructType([*docs.schema.fields, T.StructField("removed", REMOVED)])
    text = docs.columns.index("text")
    by_doc = units.groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("unit", "first_doc_id")).alias("cut")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("doc").flatten()
            texts, removed = columns[text].to_pylist(), []
            for row, cut in enumerate(batch.column("cut").to_pylist()):
                gone = []
                if cut and texts[row]:
                    whole, parts, at = texts[row], [], 0
                    gone = spans(whole, {u["unit"]: u["first_doc_id"] for u in cut})
                    for start, end, _ in gone:
                        parts.append(whole[at:start])
                        at = end
                    texts[row] = "".join([*parts, whole[at:]])
                removed.append([{"start": a, "end": b, "first_doc_id": c} for a, b, c in gone])
            columns[text] = pa.array(texts, columns[text].type)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_doc_id", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, kind)], names=schema.names)

    joined = rows.join(by_doc, F.col("id") == F.col("of"), "left").select("doc", "cut")
    return joined.mapInArrow(run, schema)
