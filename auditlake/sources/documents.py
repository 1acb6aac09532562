"""Reading schemaless JSON documents, collection dumps and spilled event files.

Document bodies are parsed once into a ``variant`` column named ``doc``; the
filter language (:mod:`auditlake.functions.filters`) reads fields from it.
A body is a document only when it is exactly one JSON object.  A key given
twice keeps its later value.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.schema import EVENT_FIELDS
from auditlake.session import configure

log = logging.getLogger(__name__)

OBJECT_START = "^[ \\t\\n\\r]*\\{"

# What Spark's reader takes by default and JSON does not have.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def marked(text: Column, before: str = '"', after: str = '"') -> Column:
    """``text`` in a JSON array, before an element that holds its MD5 digest.

    Spark's parser stops after the first JSON value and ignores what follows.
    In the array, anything after the value breaks the array or moves the
    digest, so text that parses with the digest in second place is one value.
    ``before`` and ``after`` make the digest an element of the kind expected.
    """
    return F.concat(F.lit("["), text, F.lit("," + before), F.md5(text), F.lit(after + "]"))


def parsed_object(text: Column) -> Column:
    """``text`` as a variant if it is exactly one JSON value, else null."""
    whole = lambda both: F.try_variant_get(both, "$[1]", "string") == F.md5(text)
    # A function over one element parses it once, however often it reads the result.
    return F.transform(
        F.array(F.try_parse_json(marked(text))), lambda both: F.when(whole(both), F.variant_get(both, "$[0]", "variant"))
    )[0]


def members(text: Column) -> Column:
    """The members of a JSON object as ``array<struct<key, value>>``, each value as JSON text.

    Values keep the way they are written (22.0 stays 22.0), and of a key given
    twice the last value stays.  Null if ``text`` is not exactly one object.
    """
    objects = F.from_json(marked(text, '{"', '":0}'), "array<map<string,variant>>", STRICT)
    whole = (F.size(objects) == 2) & F.map_contains_key(F.element_at(objects, 2), F.md5(text))
    # Parsed maps keep every entry of a key given twice; rebuilding them from
    # their entries applies the session's last-value-wins rule.
    rebuilt = lambda entries: F.map_from_entries(F.map_entries(entries))
    variants = rebuilt(F.element_at(objects, 1))
    texts = rebuilt(F.from_json(text, "map<string,string>", STRICT))
    entries = F.arrays_zip(
        F.map_keys(variants).alias("key"), F.map_values(variants).alias("v"), F.map_values(texts).alias("t")
    )
    value = lambda e: F.when(F.schema_of_variant(e["v"]) == "STRING", F.to_json(e["v"])).otherwise(
        F.coalesce(e["t"], F.lit("null"))
    )
    listed = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), value(e).alias("value")))
    return F.when(whole & text.rlike(OBJECT_START), listed)


def object_text(entries: Column) -> Column:
    """The JSON object with these members (see :func:`members`)."""
    quoted = lambda key: F.regexp_replace(F.to_json(F.array(key)), r"^\[|\]$", "")
    pairs = F.transform(entries, lambda e: F.concat(quoted(e["key"]), F.lit(":"), e["value"]))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def is_object(doc: Column) -> Column:
    """Whether a parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def with_documents(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed body, a variant) and ``is_document``.

    A table that already stores ``doc`` (as :func:`auditlake.operators.documents.cluster_by`
    writes it) holds only accepted documents, and its stored variant is
    used as it is, so the bodies are not parsed again.
    """
    configure(df.sparkSession)
    stored = next((f for f in df.schema.fields if f.name == "doc"), None)
    if stored is not None and isinstance(stored.dataType, T.VariantType):
        return df.withColumn("is_document", F.col("doc").isNotNull())
    return df.withColumn("doc", parsed_object(F.col(body))).withColumn("is_document", is_object(F.col("doc")))


# Spark's limit for one parsed value.
LARGEST_DOCUMENT = 128 << 20


@dataclass
class DocumentScan:
    """Accepted documents (with ``doc``) and rejected rows (with a reason)."""

    documents: DataFrame
    rejected: DataFrame


def scan_documents(df: DataFrame, body: str = "body") -> DocumentScan:
    """Split rows into JSON-object documents and rejected rows."""
    parsed = with_documents(df, body)
    documents = parsed.filter(F.col("is_document")).drop("is_document")
    reason = (
        F.when(F.octet_length(body) >= LARGEST_DOCUMENT, F.lit("too large to parse"))
        .when(F.col("doc").isNull(), F.lit("not valid JSON"))
        .otherwise(F.lit("not a JSON object"))
    )
    rejected = (
        parsed.filter(~F.col("is_document"))
        .withColumn("reason", reason)
        .drop("doc", "is_document")
    )
    return DocumentScan(documents, rejected)


def read_documents(df: DataFrame, quarantine: str | None = None, body: str = "body") -> DataFrame:
    """Documents of ``df`` whose body is a JSON object, with ``doc`` added.

    When ``quarantine`` names a folder, rejected rows are written there with
    their id and the reason, as Parquet.
    """
    scan = scan_documents(df, body)
    if quarantine is not None:
        scan.rejected.write.mode("append").parquet(quarantine)
    return scan.documents


def read_json_documents(spark, path: str, schema=None) -> DataFrame:
    """Documents from JSON-lines files.

    With a ``schema`` the typed form is read directly; otherwise each line
    becomes ``(body, doc)`` in the schemaless form.
    """
    configure(spark)
    if schema is not None:
        return spark.read.schema(schema).json(path)
    lines = spark.read.text(path).withColumnRenamed("value", "body")
    return read_documents(lines)


# --- collection dumps --------------------------------------------------------


@dataclass
class ImportResult:
    """One row per dumped document, and the dumps that failed to parse."""

    documents: DataFrame
    failed: DataFrame


def import_collection(dumps: DataFrame, content: str = "content") -> ImportResult:
    """Rows ``(dump_name, _id, value)`` of whole-collection dumps ``{id: document}``.

    ``value`` is compact JSON text.  Nested numbers keep their written kind
    (integer or float); a name given twice in one dump keeps its last value.
    A dump that is not exactly one JSON object gives no rows and is listed in
    ``failed``.  Each dump is parsed by one task; documents are separate
    values, so no single value has to hold a whole dump.
    """
    configure(dumps.sparkSession)
    parsed = dumps.withColumn("_members", members(F.col(content)))
    failed = parsed.filter(F.col("_members").isNull()).drop("_members", content)
    documents = parsed.select("dump_name", F.explode("_members").alias("_m")).select(
        "dump_name", F.col("_m.key").alias("_id"), F.col("_m.value").alias("value")
    )
    return ImportResult(documents, failed)


def collection_of(dump_name: str) -> Column:
    """The collection that a dump holds: what follows the last hyphen of its name, without ``.json``."""
    return F.regexp_replace(F.substring_index(dump_name, "-", -1), r"\.json$", "")


@dataclass
class Restored:
    """Documents of the newest readable dumps; dumps passed over; collections without a readable dump."""

    documents: DataFrame
    unreadable: DataFrame
    lost: DataFrame


def restore_collections(dumps: DataFrame, as_of: str) -> Restored:
    """Take each collection's newest dump, not later than ``as_of``, that is one JSON object.

    A dump's collection is what follows the last hyphen of ``dump_name``,
    without ``.json``.  Of dumps made at the same time the greatest name wins.
    Documents of older dumps are gone on purpose and stay gone.
    """
    configure(dumps.sparkSession)
    due = dumps.where(F.col("dumped_at") <= F.lit(as_of).cast("timestamp")).select(
        "dump_name", "dumped_at", "content", collection_of("dump_name").alias("collection")
    )
    readable = members(F.col("content")).isNotNull()
    checked = due.select("dump_name", "dumped_at", "collection", readable.alias("readable"))
    newest = checked.groupBy("collection").agg(
        F.max(F.when(F.col("readable"), F.struct("dumped_at", "dump_name")))["dump_name"].alias("dump_name")
    )
    taken = due.join(newest.where("dump_name IS NOT NULL"), ["dump_name", "collection"])
    documents = taken.select("collection", F.explode(members(F.col("content"))).alias("m")).select(
        "collection", F.col("m.key").alias("_id"), F.col("m.value").alias("body")
    )
    return Restored(
        documents,
        checked.where("NOT readable").drop("readable"),
        newest.where("dump_name IS NULL").select("collection"),
    )


# --- spilled event files -----------------------------------------------------


@dataclass
class SpillScan:
    """Events of accepted spill files, and the rejected files with a reason."""

    events: DataFrame
    rejected: DataFrame


def _string_or_missing(element: Column, name: str) -> Column:
    v = F.variant_get(element, "$." + name, "variant")
    return v.isNull() | (F.schema_of_variant(v) == "STRING")


def scan_spill_files(files: DataFrame, content: str = "content") -> SpillScan:
    """Validate spill files (JSON arrays of events) whole, then list their events.

    A file is rejected when it is not a JSON array, when an element is not an
    object, or when an element holds null or a non-string under one of the
    nine event fields.  Accepted files give one row per element in array
    order; missing fields become "" and other fields are dropped.  Validation
    runs inside each file's row with array functions, so no shuffle is needed.
    """
    configure(files.sparkSession)
    text = F.col(content)
    both = F.from_json(marked(text, '["', '"]'), "array<array<variant>>", STRICT)
    whole = (F.size(both) == 2) & (F.try_variant_get(both[1][0], "$", "string") == F.md5(text))
    parsed = files.withColumn("_e", F.when(whole, both[0]))

    def element_ok(e: Column) -> Column:
        ok = F.schema_of_variant(e).startswith("OBJECT")
        for name in EVENT_FIELDS:
            ok = ok & _string_or_missing(e, name)
        return ok

    array_ok = F.col("_e").isNotNull()
    checked = parsed.withColumn("_ok", array_ok & F.forall(F.col("_e"), element_ok))
    reason = F.when(~array_ok, F.lit("not a JSON array")).otherwise(
        F.lit("an element is not an event object with string fields")
    )
    rejected = checked.filter(~F.col("_ok")).select(
        *[c for c in files.columns if c != content], reason.alias("reason")
    )
    exploded = checked.filter(F.col("_ok")).select(
        "file_path", F.posexplode("_e").alias("element", "_ev")
    )
    fields = [
        F.coalesce(F.try_variant_get(F.col("_ev"), "$." + n, "string"), F.lit("")).alias(n)
        for n in EVENT_FIELDS
    ]
    events = exploded.select("file_path", F.col("element").cast("int").alias("element"), *fields)
    return SpillScan(events, rejected)


# --- reading dump files from storage ------------------------------------------


def _whole_files(spark, path: str, name_column: str, content_column: str) -> DataFrame:
    configure(spark)
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias(name_column), F.col("value").alias(content_column)
    )


def read_event_dumps(spark, path: str) -> SpillScan:
    """Event files (JSON arrays of events) under ``path``, validated file by file.

    Each file is read whole by one task; see :func:`scan_spill_files` for
    the rules.  ``file_path`` is the file's full path.
    """
    return scan_spill_files(_whole_files(spark, path, "file_path", "content"))


def read_collection_dumps(spark, path: str) -> ImportResult:
    """Whole-collection dump files under ``path``, one row per stored document.

    ``dump_name`` is the file's full path; see :func:`import_collection`.
    """
    return import_collection(_whole_files(spark, path, "dump_name", "content"))
