"""Idempotent micro-batch sinks in plain Parquet folders.

Each micro-batch writes into ``<root>/epoch=<n>/attempt=<id>``: a new folder
per attempt, so a replayed batch (after a stop between writing and the
checkpoint's commit) writes a second, identical copy instead of touching the
first.  Readers take the newest epoch that has a committed attempt.  The
streaming checkpoint records which epochs are done, so a restart resumes at
the first unfinished one: nothing is lost and nothing counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxwise.sources.store import is_complete, list_subfolders


def epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch:012d}"


def new_attempt(root: str, epoch: int) -> str:
    return f"{epoch_path(root, epoch)}/attempt={uuid.uuid4().hex[:12]}"


def snapshot_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each batch's full result."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.parquet(new_attempt(root, epoch))
    return write


def _committed_attempt(spark: SparkSession, folder: str) -> str | None:
    for attempt in list_subfolders(spark, folder):
        path = f"{folder}/{attempt}"
        if is_complete(spark, path):
            return path
    return None


def _epoch_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    return sorted((int(n[len("epoch="):]), f"{root.rstrip('/')}/{n}")
                  for n in list_subfolders(spark, root) if n.startswith("epoch="))


def committed_epochs(spark: SparkSession, root: str, after: int = -1) -> list[tuple[int, str]]:
    """(epoch, committed attempt path) for every epoch above ``after`` with a complete attempt."""
    out = []
    for epoch, folder in _epoch_folders(spark, root):
        if epoch > after:
            path = _committed_attempt(spark, folder)
            if path is not None:
                out.append((epoch, path))
    return out


def latest_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The result stored by the newest committed epoch (empty before the first).

    Epochs are checked newest first, so a long-running stream's history is
    not scanned on every read.
    """
    for _, folder in reversed(_epoch_folders(spark, root)):
        path = _committed_attempt(spark, folder)
        if path is not None:
            return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
