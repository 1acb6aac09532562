"""Session settings and working folders shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the jobs rely on:
# * UTC session time zone: event times are stored and reported in UTC.
# * duplicate JSON keys are accepted and the later value wins, as in the store.
# * maps built from JSON keep the last value of a repeated key.
# * Python functions get few rows at a time, as one row may hold a long text.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, giving a local session without one a scratch folder."""
    base = _checkpoint_dir(spark)
    if not base:
        work_dir(spark, "checkpoints")
        base = _checkpoint_dir(spark)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables, under the cluster's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; every call
    returns a new sub-folder so runs never overwrite each other.  Only a local
    session without that setting gets a private temporary folder.
    """
    base = _checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output"
            )
        base = tempfile.mkdtemp(prefix="auditlake-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return f"{base.rstrip('/')}/auditlake/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """``path`` as Hadoop names it, and the file system that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the existing ``path`` is a folder rather than one file."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())
