"""Document-store jobs over collection tables: find, insert, delete,
re-layout for data skipping, and bulk export.

A collection table holds ``(_id, collection, body)`` with the body as JSON
text.  Every job that changes a table writes a new folder (a new table
version) and leaves the input untouched, so readers never see a half-written
table and a failed job can simply be re-run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from auditlake.functions.filters import _Schemaless, compile_document_filter, compile_filter
from auditlake.session import configure, path_exists
from auditlake.sources.documents import is_object, members, object_text, parsed_object, read_documents

log = logging.getLogger(__name__)

DOC_COLUMNS = ("_id", "collection", "body")


def find(docs: DataFrame, flt: Any) -> DataFrame:
    """Documents matching filter ``flt``; ``{}`` matches all.

    ``docs`` is in the schemaless form (a ``doc`` variant column, as from
    :func:`auditlake.sources.documents.read_documents`) or the typed form.
    When the table was laid out by :func:`cluster_by`, conditions on its
    fields also filter their key columns so Parquet statistics can skip data;
    results are unchanged.
    """
    pred = compile_filter(flt, docs)
    hint = _layout_hint(docs, flt)
    if hint is not None:
        pred = hint & pred
    return docs.filter(pred)


def find_documents(table: DataFrame, flt: Any) -> DataFrame:
    """Rows ``(_id, collection, body)`` of a collection table matching ``flt``.

    Bodies are parsed once each, inside the filter; tables written by
    :func:`cluster_by` are read by their stored documents instead.
    """
    if "doc" in table.columns:
        return find(read_documents(table), flt).select(*DOC_COLUMNS)
    configure(table.sparkSession)
    matches = lambda doc: is_object(doc) & F.coalesce(compile_document_filter(flt, doc), F.lit(False))
    return table.where(F.exists(F.array(parsed_object(F.col("body"))), matches)).select(*DOC_COLUMNS)


def document_id(batch_id: str, key: Column) -> Column:
    """128-bit hex id from a batch id and a row key; stable across re-runs."""
    return F.substring(F.sha2(F.concat(F.lit(batch_id), F.lit("\u0000"), key.cast("string")), 256), 1, 32)


def without_id_member(body: Column, doc: Column) -> Column:
    """The body without a top-level ``_id`` member; unchanged text when it has none."""
    has_id = F.variant_get(doc, "$._id", "variant").isNotNull()
    others = F.filter(members(body), lambda m: m["key"] != "_id")
    return F.when(has_id, object_text(others)).otherwise(body)


class InvalidBatch(ValueError):
    """A batch of documents failed validation and nothing was written."""


def _of_batch(table: DataFrame, batch_id: str) -> DataFrame:
    """The documents that a batch wrote; none in a table that no batch has written to."""
    return table.filter(F.col("batch_id") == batch_id) if "batch_id" in table.columns else table.limit(0)


@dataclass
class InsertResult:
    inserted: DataFrame
    count: int


def insert_documents(
    batch: DataFrame,
    table: str,
    batch_id: str,
    key: str | None = "_id",
    reject_invalid: bool = False,
) -> InsertResult:
    """Append a batch of ``(collection, body)`` rows to the collection table at ``table``.

    Validation comes first: bodies that are not JSON objects are refused,
    and with ``reject_invalid`` any refusal stops the whole batch before
    anything is written.  Each document gets a new 128-bit id from
    ``batch_id`` and its ``key`` column (so re-running a batch gives the same
    ids; without a key, random ids), replacing any ``_id`` in the body.
    ``key`` must tell the rows of one batch apart.
    Re-running a keyed batch adds only the documents a failed earlier run
    did not store; ``count`` is the number written by this call.
    """
    spark = batch.sparkSession
    parsed = read_documents(batch) if "doc" not in batch.columns else batch
    if reject_invalid:
        from auditlake.sources.documents import scan_documents

        bad = scan_documents(batch).rejected.limit(1).count()
        if bad:
            raise InvalidBatch("batch holds rows that are not JSON objects; nothing was written")
    new_id = document_id(batch_id, F.col(key)) if key else F.expr("replace(uuid(), '-', '')")
    rows = parsed.select(
        new_id.alias("_id"),
        F.col("collection"),
        without_id_member(F.col("body"), F.col("doc")).alias("body"),
        F.lit(batch_id).alias("batch_id"),
    )
    if key and path_exists(spark, table):
        # Ids come from the batch id, so a batch written before can only
        # have rows under the same batch id: skip those, reading just them.
        earlier = _of_batch(spark.read.parquet(table), batch_id).select("_id")
        rows = rows.join(earlier, "_id", "left_anti")
    obs = Observation("insert")
    rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(table)
    count = int(obs.get["n"])
    inserted = _of_batch(spark.read.option("mergeSchema", True).parquet(table), batch_id).select(*DOC_COLUMNS)
    return InsertResult(inserted, count)


@dataclass
class DeleteResult:
    remaining: DataFrame
    removed: int


def delete_documents(table: DataFrame, flt: Any, out: str) -> DeleteResult:
    """Write the documents that ``flt`` does not match to ``out`` as the new table version.

    ``{}`` removes everything.  A filter with ``$or`` beside other keys
    removes by the ``$or`` alone (with a warning).  The removed count is
    observed during the same write, in one pass over the table.
    """
    docs = read_documents(table)
    if flt == {}:  # nothing is left to observe the rest of
        docs.limit(0).select(*DOC_COLUMNS).write.mode("errorifexists").parquet(out)
        return DeleteResult(table.sparkSession.read.parquet(out), docs.count())
    match = F.coalesce(compile_filter(flt, docs), F.lit(False))
    obs = Observation("delete")
    observed = docs.observe(obs, F.count_if(match).alias("removed"))
    observed.filter(~match).select(*DOC_COLUMNS).write.mode("errorifexists").parquet(out)
    removed = int(obs.get["removed"] or 0)
    log.info("removed %d documents", removed)
    return DeleteResult(table.sparkSession.read.parquet(out), removed)


# --- layout for data skipping ------------------------------------------------


def _layout_columns(field: str) -> tuple[str, str, str]:
    tag = field.encode("utf-8").hex()
    return f"_by_{tag}_kind", f"_by_{tag}_num", f"_by_{tag}_str"


def _layout_hint(docs: DataFrame, flt: Any) -> Column | None:
    """What the key columns can tell of ``flt``, if anything."""
    if not isinstance(flt, dict) or any(field.startswith("$") for field in flt):
        return None
    hints = [hint for hint in (_field_hint(docs, *item) for item in flt.items()) if hint is not None]
    return reduce(and_, hints) if hints else None


def _field_hint(docs: DataFrame, field: str, cond: Any) -> Column | None:
    _, num, text = _layout_columns(field)
    if num not in docs.columns or text not in docs.columns:
        return None
    if isinstance(cond, bool) or cond is None:
        return None
    if isinstance(cond, (int, float)):
        return F.col(num) == F.lit(float(cond))
    if isinstance(cond, str):
        return F.col(text) == F.lit(cond)
    if isinstance(cond, dict) and cond and set(cond) <= {"$gt", "$lt", "$eq"}:
        parts = []
        for op, arg in cond.items():
            if isinstance(arg, bool) or not isinstance(arg, (int, float)):
                return None
            c = F.col(num)
            parts.append(c > arg if op == "$gt" else c < arg if op == "$lt" else c == float(arg))
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out
    return None


def _typed_value(doc: Column, field: str) -> tuple[Column, Column, Column]:
    """A field's kind, its number and its text."""
    value = _Schemaless(doc).field(field)
    kind = F.schema_of_variant(value)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (
        F.when(value.isNull(), F.lit("MISSING")).otherwise(kind),
        F.when(is_number, F.try_variant_get(value, "$", "double")),
        F.when(kind == "STRING", F.try_variant_get(value, "$", "string")),
    )


# Two fields are interleaved by which of this many ranges their values fall in;
# the ranges come from about so many documents.
RANGE_BITS = 8
SAMPLED_DOCUMENTS = 10_000
# Longer texts are told apart by their beginnings.
CUT_LENGTH = 64


def _range_cuts(table: DataFrame, fields: list[str]) -> list[tuple[list, list]]:
    """For each field the numbers, and the texts, that cut a sample of its values into equal ranges."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(table.count(), 1))
    docs = read_documents(table.sample(share, seed=1))
    typed = [_typed_value(F.col("doc"), field)[1:] for field in fields]
    rows = docs.select(*[c for num, text in typed for c in (num, F.substring(text, 1, CUT_LENGTH))]).collect()

    def cuts(values: list) -> list:
        ranges = 1 << RANGE_BITS
        return [values[len(values) * i // ranges] for i in range(1, ranges)] if values else []

    # UTF-8 order is Spark's order of strings.
    columns = [sorted((v for v in column if v is not None), key=_byte_order) for column in zip(*rows)]
    columns = columns or [[]] * (2 * len(fields))
    return [(cuts(columns[i]), cuts(columns[i + 1])) for i in range(0, len(columns), 2)]


def _byte_order(value: float | str) -> float | bytes:
    return value.encode("utf-8") if isinstance(value, str) else value


def _range_of(value: Column, cuts: list) -> Column:
    """How many of ``cuts`` are not above ``value``, by binary search; 0 for no value."""
    if not cuts:
        return F.lit(0)
    steps = F.lit([1 << bit for bit in reversed(range(RANGE_BITS))])
    listed = F.lit(cuts)
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(listed[n + step - 1] <= value, n + step).otherwise(n))


def _interleaved(first: Column, second: Column) -> Column:
    """A number with the bits of both, in turns, so that rows near in it are near in both."""
    bit = lambda number, i, to: F.shiftleft(F.shiftright(number, i).bitwiseAND(F.lit(1)), to)
    return reduce(add, [bit(first, i, 2 * i + 1) + bit(second, i, 2 * i) for i in range(RANGE_BITS)])


def cluster_by(
    table: DataFrame,
    field: str,
    out: str,
    partitions: int | None = None,
    lookups: Iterable[str] = (),
    second: str | None = None,
) -> DataFrame:
    """Rewrite a collection table ordered by ``field`` so lookups on it skip data.

    The field's value is copied to typed key columns (kind, number, text);
    rows are range-partitioned and sorted on them, with ``_id`` as the last
    key so a value shared by many documents still spreads over partitions.
    Parquet keeps min/max statistics per row group, which :func:`find` uses
    for conditions on the field.  With a ``second`` field the rows are ordered
    by both at once, so that lookups on either skip data, though each skips less
    than lookups on a field that orders the table alone.  The values of
    ``lookups``, further fields, are copied too and get Parquet bloom filters, so that looking for a value that
    few documents have skips the row groups without it, wherever they lie.  The
    parsed document is stored too (as a ``variant``), so lookups on the new
    table do not parse the bodies again.
    Document content is unchanged.
    """
    docs = read_documents(table)
    ordered = [field] if second in (None, field) else [field, second]
    fields = [*ordered, *(other for other in lookups if other not in ordered)]
    copied = [
        column.alias(name) for f in fields for name, column in zip(_layout_columns(f), _typed_value(F.col("doc"), f))
    ]
    keyed = docs.select(*DOC_COLUMNS, "doc", *copied)
    keys = [*_layout_columns(field), "_id"]
    if len(ordered) == 2:
        ranges = []
        for name, (numbers, texts) in zip(ordered, _range_cuts(table, ordered)):
            _, num, text = _layout_columns(name)
            ranges.append(_range_of(F.col(num), numbers) + _range_of(F.col(text), texts))
        keyed = keyed.withColumn("_cell", _interleaved(*ranges))
        keys.insert(0, "_cell")
    # Without a partition count the session's shuffle partitions apply and
    # adaptive execution may merge small ranges.
    ranged = keyed.repartitionByRange(partitions, *keys) if partitions else keyed.repartitionByRange(*keys)
    laid_out = ranged.sortWithinPartitions(*keys).drop("_cell")
    writer = laid_out.write.mode("errorifexists")
    for other in fields[len(ordered) :]:
        for name in _layout_columns(other)[1:]:
            writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    writer.parquet(out)
    return table.sparkSession.read.parquet(out)


# --- export ------------------------------------------------------------------


def with_id_member(id_col: Column, body: Column, doc: Column) -> Column:
    """JSON text of the document with an ``_id`` member holding ``id_col``.

    The body's own text is kept (numbers keep their notation) unless it
    already has an ``_id``, which is then replaced.  Line breaks in valid
    JSON text can only be white space between tokens, so they become
    spaces and every document stays on one line.
    """
    body = F.regexp_replace(body, "[\r\n]+", " ")
    head = F.to_json(F.struct(id_col.alias("_id")))
    prefix = F.substring(head, 1, F.length(head) - 1)
    empty = body.rlike("^[ \\t\\n\\r]*\\{[ \\t\\n\\r]*\\}[ \\t\\n\\r]*\\z")
    inserted = F.when(empty, F.concat(prefix, F.lit("}"))).otherwise(
        F.concat(prefix, F.lit(","), F.regexp_replace(body, "^[ \\t\\n\\r]*\\{", ""))
    )
    has_id = F.variant_get(doc, "$._id", "variant").isNotNull()
    others = F.filter(members(body), lambda m: m["key"] != "_id")
    own = F.struct(F.lit("_id").alias("key"), F.regexp_replace(F.to_json(F.array(id_col)), r"^\[|\]$", "").alias("value"))
    return F.when(has_id, object_text(F.concat(F.array(own), others))).otherwise(inserted)


def export_json(table: DataFrame, out: str, flt: Any = None) -> DataFrame:
    """Write matching documents, each with its ``_id``, as JSON lines under ``out``.

    Returns ``(_id, json)`` read back from the written files.
    """
    docs = read_documents(table)
    if flt is not None:
        docs = find(docs, flt)
    lines = docs.select(with_id_member(F.col("_id"), F.col("body"), F.col("doc")).alias("value"))
    lines.write.mode("errorifexists").text(out)
    back = table.sparkSession.read.text(out)
    parsed = F.try_parse_json(F.col("value"))
    return back.select(
        F.try_variant_get(parsed, "$._id", "string").alias("_id"), F.col("value").alias("json")
    )

