"""Reading raw log files landed on shared storage.

Agents land each file under a folder that names where it came from::

    <root>/source=<source name>/host=<hostname>/<file>
    <root>/source=bash_history/host=<hostname>/user=<owner>/<file>

Shell history is landed under a visible file name: Spark skips files whose
names start with a dot, so a ``.bash_history`` copied as is would be read
as empty.  Each file is read whole, so line numbers are exact and a lone CR
never splits a line; files are read in parallel, one task per file.  Very
large files can be read by several tasks each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.session import configure

LOG_LINE_COLUMNS = ("source_name", "hostname", "username", "path", "line_no", "line")


def _folder_value(path, key: str):
    return F.nullif(F.regexp_extract(path, f"(?:^|/){key}=([^/]+)/", 1), F.lit(""))


def _origin(path):
    return [
        _folder_value(path, "source").alias("source_name"),
        _folder_value(path, "host").alias("hostname"),
        _folder_value(path, "user").alias("username"),
        path.alias("path"),
    ]


def _whole_file_lines(spark: SparkSession, root: str) -> DataFrame:
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True).select(
        "value", F.col("_metadata.file_path").alias("path")
    )
    pieces = files.select(
        *_origin(F.col("path")),
        F.size(F.split("value", "\n", -1)).alias("_n"),
        F.posexplode(F.split("value", "\n", -1)).alias("_pos", "line"),
    )
    last_is_empty = (F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")
    return pieces.filter(~last_is_empty).select(
        "source_name",
        "hostname",
        "username",
        "path",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _split_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of files that several tasks may read a part of each, numbered through the whole file."""
    part = ["path", "begin"]
    lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("begin"),
        # Rises by one from line to line of a part.
        F.monotonically_increasing_id().alias("row"),
    )
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy(*part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.select(*part, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("row") - F.col("first") + F.col("before") + 1
    return lines.join(parts, part).select(*_origin(F.col("path")), number.alias("line_no"), "line")


def read_logs(
    spark: SparkSession, root: str, sources: DataFrame | None = None, whole_files: bool = True
) -> DataFrame:
    """Lines of every landed log file: ``(source_name, hostname, username, path, line_no, line)``.

    ``line_no`` is 1-based within the file.  Lines end at LF; a CR before
    it is kept, and a file's final LF does not start another line.  With
    ``sources`` (the agents' configuration: ``hostname, name, enabled``),
    only files of enabled sources of their host are kept.

    Each file is one row when read whole, which bounds a file by Spark's
    row size.  With ``whole_files=False`` large files are read in parts by
    several tasks, still cut only at LF.  The lines of each part are counted
    first, so that line numbers are the same.
    """
    name = root.rstrip("/").rsplit("/", 1)[-1]
    if name.startswith((".", "_")):
        raise ValueError(
            f"{root!r} is hidden from Spark's file readers (its name starts with {name[0]!r}); "
            "land logs under a visible name"
        )
    configure(spark)
    if whole_files:
        lines = _whole_file_lines(spark, root)
    else:
        lines = _split_file_lines(spark, root)
    if sources is not None:
        enabled = sources.filter(F.col("enabled")).select(
            "hostname", F.col("name").alias("source_name")
        ).distinct()
        lines = lines.join(enabled, ["hostname", "source_name"], "left_semi")
    return lines.select(*LOG_LINE_COLUMNS)


def landed_lines(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Lines of landed files held in a table of ``(file_path, content)``.

    Like :func:`read_logs`, for files of sources that their host has enabled;
    a shell history is read if the source lists its owner.  Bytes that are
    not UTF-8 become U+FFFD.
    """
    configure(files.sparkSession)
    enabled = sources.where("enabled").select("hostname", F.col("name").alias("source_name"), "users")
    history = F.col("source_name") == "bash_history"
    others = enabled.where(~history).select("hostname", "source_name", F.lit(None).cast("string").alias("owner"))
    owners = enabled.where(history).select("hostname", "source_name", F.explode("users").alias("owner"))
    wanted = files.select(*_origin(F.col("file_path")), "content").withColumn(
        "owner", F.when(history, F.col("username"))
    )
    configured = others.unionAll(owners.where("owner IS NOT NULL")).distinct().toDF("_host", "_source", "_owner")
    same = (
        (F.col("hostname") == F.col("_host"))
        & (F.col("source_name") == F.col("_source"))
        & F.col("owner").eqNullSafe(F.col("_owner"))
    )
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "\n\\z", "")
    return (
        wanted.where(F.octet_length("content") > 0)
        .join(configured, same, "left_semi")
        .select(
            "source_name", "hostname", "username", "path",
            F.posexplode(F.split(text, "\n", -1)).alias("_pos", "line"),
        )
        .select(
            "source_name", "hostname", "username", "path",
            (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line",
        )
    )
