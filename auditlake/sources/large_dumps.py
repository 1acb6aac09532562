"""Collection dumps of any size, read in parts by several tasks.

A dump is one JSON object of documents, often on a single line.  It is cut
after every closing brace, whatever the brace means there.  Counting quotes and
braces from the start of the file tells which of these cuts end a document, and
the text between two such cuts is parsed on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.session import configure, ensure_checkpoint_dir, work_dir
from auditlake.sources.documents import LARGEST_DOCUMENT, ImportResult, members

PART = ["dump_name", "begin"]
FIRST = Window.unboundedPreceding


def _count(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, ""))


def _nesting(text: Column) -> Column:
    """By how much ``text``, which begins outside of strings, goes deeper."""
    code = F.regexp_replace(text, r'"[^"]*("|\z)', "")
    return _count(code, r"[^{\[]") - _count(code, r"[^}\]]")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text before each closing brace, with its quotes and nesting.

    The nesting takes the closing brace into account.  It is given for text
    that begins outside of a string (``outside``) and inside one (``inside``).
    """
    text = F.regexp_replace("text", r"(?s)\\.", "")  # an escape never holds a brace
    quotes = _count(text, '[^"]')
    closes = lambda even: F.when(quotes % 2 == (0 if even else 1), 1).otherwise(0)
    pieces = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_path").alias("dump_name"),
        F.col("_metadata.file_block_start").alias("begin"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("text"),
    )
    return pieces.select(
        "*",
        (F.octet_length("text") + 1).cast("long").alias("bytes"),
        quotes.alias("quotes"),
        (_nesting(text) - closes(True)).alias("outside"),
        (_nesting(F.concat(F.lit('"'), text)) - closes(False)).alias("inside"),
    )


def _with_earlier(pieces: DataFrame, amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all earlier pieces of the same file.

    Sums run within each part of a file, and over the parts' totals.
    """
    before = Window.partitionBy(*PART).orderBy("row").rowsBetween(FIRST, -1)
    earlier = Window.partitionBy("dump_name").orderBy("begin").rowsBetween(FIRST, -1)
    parts = pieces.groupBy(*PART).agg(F.sum(amount).alias("total"))
    parts = parts.select(*PART, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("of_parts"))
    of_part = F.coalesce(F.sum(amount).over(before), F.lit(0))
    summed = pieces.withColumn("of_part", of_part).join(parts, PART)
    return summed.withColumn(name, F.col("of_part") + F.col("of_parts")).drop("of_part", "of_parts").checkpoint()


def _runs(pieces: DataFrame) -> DataFrame:
    """Number the runs of pieces that end with a document of the dump: ``(dump_name, begin, row, run)``."""
    state = _with_earlier(pieces.select(*PART, "row", "quotes", "outside", "inside"), "quotes", "quoted")
    within = F.col("quoted") % 2 == 1
    state = state.withColumn("deeper", F.when(within, F.col("inside")).otherwise(F.col("outside")))
    state = _with_earlier(state, "deeper", "depth")
    in_code = (F.col("quoted") + F.col("quotes")) % 2 == 0
    ends = in_code & (F.col("depth") + F.col("deeper") == 1)
    return _with_earlier(state.withColumn("ends", F.when(ends, 1).otherwise(0)), "ends", "run").select(*PART, "row", "run")


def read_large_dumps(spark: SparkSession, path: str) -> ImportResult:
    """Documents of the dump files under ``path``, which may be larger than one row can be.

    The result is that of :func:`auditlake.sources.documents.read_collection_dumps`:
    rows ``(dump_name, _id, value)``, the last value of a repeated id, and no
    rows of a file that is not exactly one JSON object, which is listed in
    ``failed``.  So is a file with a document of LARGEST_DOCUMENT bytes or more,
    or with a fault that leaves as much text without an end.  Empty files are
    passed over.  Files must not be compressed.
    """
    configure(spark)
    ensure_checkpoint_dir(spark)
    folder = work_dir(spark, "large-dumps")
    # Written once, as a file might be split differently when it is read again.
    _pieces(spark, path).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    runs = _runs(pieces)

    sizes = pieces.select(*PART, "row", "bytes", "file_size").join(runs, [*PART, "row"])
    sizes = sizes.groupBy("dump_name", "run").agg(F.sum("bytes").alias("bytes"), F.max("file_size").alias("file_size"))
    files = sizes.groupBy("dump_name").agg(
        F.max("run").alias("last"),
        (F.max("bytes") >= LARGEST_DOCUMENT).alias("too_large"),
        # The reader does not tell whether a brace follows the last piece, but the size does.
        (F.sum("bytes") == F.max("file_size")).alias("closed"),
    ).checkpoint()

    texts = pieces.select(*PART, "row", "text").join(runs, [*PART, "row"]).join(files.where("NOT too_large"), "dump_name")
    listed = F.array_sort(F.collect_list(F.struct("begin", "row", "text")))
    texts = texts.groupBy("dump_name", "run", "last", "closed").agg(F.array_join(listed["text"], "}").alias("text"))
    first, last = F.col("run") == 0, F.col("run") == F.col("last")
    whole = F.concat("text", F.when(~last | F.col("closed"), "}").otherwise(""))
    # A run begins with the comma after the document before, and all but the last lack the dump's own brace.
    whole = F.when(first, whole).otherwise(F.regexp_replace(whole, r"\A[ \t\n\r]*,", "{"))
    only_end = ~first & last & whole.rlike(r"\A[ \t\n\r]*\}[ \t\n\r]*\z")
    whole = F.when(only_end, "{}").when(last, whole).otherwise(F.concat(whole, F.lit("}")))
    parsed = texts.select("dump_name", "run", only_end.alias("only_end"), (first & last).alias("single"), whole.alias("text"))
    parsed = parsed.withColumn("found", members(F.col("text")))
    # Only a dump without documents, and the end of one, may hold none.
    fine = F.col("found").isNotNull() & (F.col("only_end") | F.col("single") | (F.size("found") > 0))
    parsed.select("dump_name", "run", fine.alias("fine"), F.explode_outer("found").alias("m")).select(
        "dump_name", "run", "fine", F.col("m.key").alias("_id"), F.col("m.value").alias("value")
    ).write.parquet(f"{folder}/members")
    found = spark.read.parquet(f"{folder}/members")

    failed = found.where("NOT fine").select("dump_name").unionAll(files.where("too_large").select("dump_name")).distinct()
    documents = found.where("_id IS NOT NULL").join(failed, "dump_name", "left_anti")
    documents = documents.groupBy("dump_name", "_id").agg(F.max_by("value", "run").alias("value"))
    return ImportResult(documents, failed)
