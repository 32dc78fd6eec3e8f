"""Session helpers: a tuned local session, and the shared work folder.

Jobs that cut lineage or keep intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``; it must be visible to every
executor.  Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


_fresh: set[str] = set()


def build_session(master: str = "local[*]", app: str = "shoplytics",
                  shuffle_partitions: "int | None" = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.
    The cluster's own number of shuffle partitions holds unless one is given."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def session_copy(spark: SparkSession, conf: "dict[str, str] | None" = None) -> SparkSession:
    """A session with the settings, views and functions of ``spark``, in which
    further ones change nothing for others.  Catalog tables are shared."""
    copy = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in (conf or {}).items():
        copy.conf.set(key, value)
    return copy


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a private folder is created and registered as
    the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shoplytics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder, for one run of a job."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _fresh.add(path)
    return path


def claim_dir(spark: SparkSession, path: str) -> None:
    """Note that this process makes the folder ``path``, unless it is there already."""
    if not path_exists(spark, path):
        _fresh.add(path)


def remove_fresh_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made (``fresh_dir``, ``claim_dir``); no other path is touched."""
    if path in _fresh:
        _fresh.discard(path)
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder, on any file system Hadoop can reach."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def path_signature(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of a file or folder, so cached
    results keyed by it are not reused after the data changes."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return f"{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}"


def table_names(spark: SparkSession, folder: str) -> "list[str]":
    """The names of a folder's ``<name>.parquet`` tables, on any file system Hadoop can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().getName()[:-len(".parquet")] for f in found if f.getPath().getName().endswith(".parquet"))
