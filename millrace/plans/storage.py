"""Helpers for the shared checkpoint directory and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_COMMIT_MARKER = "_COMMITTED"

# Once a task has this many open files, it falls back to sorting its remaining rows before writing.
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8

# Each session's original value for that setting, with one entry per in-flight write across threads.
_conf_overrides: dict[SparkSession, list[str]] = {}
_conf_overrides_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    A local session without the setting gets a temporary folder. A cluster must name one,
    because a machine-local folder would be lost with its machine.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="millrace-")
    if active_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/millrace-{app_id}/{name}-{uuid.uuid4().hex}"


def store(
    rows: DataFrame, path: str, *partition_by: str, mode: str = "overwrite"
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting by default, and return the stored table."""
    rows.write.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def store_apart(rows: DataFrame, path: str, label: str) -> DataFrame:
    """Write ``rows`` with :func:`store`, partitioned by the low-cardinality column ``label``.

    By default, Spark sorts each task's rows by the partition column before writing. Concurrent
    writers keep one file open per value, skipping the sort however many rows a task produces.
    """
    spark = rows.sparkSession
    with _conf_overrides_lock:
        saved_values = _conf_overrides.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_MAX_OPEN_FILES_KEY)
        )
        spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
    try:
        return store(rows, path, label)
    finally:
        with _conf_overrides_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _conf_overrides[spark]
                spark.conf.set(_MAX_OPEN_FILES_KEY, original_value)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` as Spark would, for code that has no default file system."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    file_system, glob = locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the files at or under ``path``."""
    file_system, glob = locate(spark, path)
    summaries = [
        file_system.getContentSummary(s.getPath())
        for s in file_system.globStatus(glob) or []
    ]
    return sum(s.getFileCount() for s in summaries), sum(
        s.getLength() for s in summaries
    )


def commit(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``rows`` to ``folder/name``, then add a commit marker."""
    rows.write.parquet(f"{folder}/{name}", mode="overwrite")
    write_text(rows.sparkSession, f"{folder}/{name}/{_COMMIT_MARKER}", "")


def list_committed(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` written by :func:`commit`, excluding incomplete writes."""
    markers = glob_paths(spark, f"{folder}/{pattern}/{_COMMIT_MARKER}")
    return [path.split("/")[-2] for path in markers]


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
