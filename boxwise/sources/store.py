"""Writing and reusing Parquet tables in shared storage.

A table folder counts as complete only when Spark's job commit has written
its ``_SUCCESS`` marker; a stop during writing leaves no marker, so partial
output is never mistaken for a finished table.  Existence checks go through
the Hadoop FileSystem of the session, so they work the same on HDFS, object
stores and local disks.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


# Starts the name of a source that is a database of stored tables instead of a folder.
CATALOG = "catalog:"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (``_SUCCESS`` present)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate subfolders of ``path`` (empty when it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def source_tag(spark: SparkSession, source: str) -> str:
    """Short tag of an input folder or database and its files, to key outputs derived from it.

    It changes when a file is added, removed or replaced.  What follows a
    ``#`` in ``source`` names a part of the source's rows.
    """
    folder, _, part = source.partition("#")
    if folder.startswith(CATALOG):
        folder = spark.catalog.getDatabase(folder.removeprefix(CATALOG)).locationUri
    fs, hpath = _fs_path(spark, folder)
    state, pending = [part], [hpath]
    while pending:
        for entry in fs.listStatus(pending.pop()):
            if entry.isDirectory():
                pending.append(entry.getPath())
            else:
                state.append(f"{entry.getPath()} {entry.getLen()} {entry.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(state)).encode()).hexdigest()[:12]


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed ``attempt=...`` subfolder of ``folder``, if any."""
    for name in list_subfolders(spark, folder):
        if name.startswith("attempt=") and is_complete(spark, f"{folder.rstrip('/')}/{name}"):
            return f"{folder.rstrip('/')}/{name}"
    return None


def new_attempt_path(folder: str) -> str:
    """A fresh attempt subfolder name; attempts sort by creation time."""
    return f"{folder.rstrip('/')}/attempt={time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt under ``folder``; returns its path."""
    path = new_attempt_path(folder)
    df.write.parquet(path)
    return path


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` under ``folder`` unless a committed copy is already there; read it back.

    Each write goes to a new attempt folder and readers take the first
    committed one, so concurrent or interrupted writers never clash and
    nothing is overwritten.
    """
    spark = df.sparkSession
    path = complete_attempt(spark, folder)
    if path is None:
        write_attempt(df, folder)
        path = complete_attempt(spark, folder)
    return spark.read.parquet(path)
