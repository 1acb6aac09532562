"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.session import configure


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``) with the job settings applied."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))
