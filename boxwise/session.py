"""Spark session settings and the shared folder that written tables live in."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every boxwise job relies on: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for any pandas fallback.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "boxwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` so one shuffle partition stays around 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, taking it from the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting (tests, a laptop) gets a fresh private folder; a
    cluster session without it is refused rather than writing to a
    machine-local folder that executors cannot share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; boxwise needs a shared folder "
                "for checkpoints and written tables on a cluster")
        configured = tempfile.mkdtemp(prefix="boxwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """Folder for boxwise outputs: a ``boxwise`` folder beside the checkpoints.

    ``setCheckpointDir`` appends a per-application subfolder, so the root is
    taken from the configured parent when one is set.
    """
    ensure_checkpoint_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = configured or os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    return base.rstrip("/") + "/boxwise"


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder private to this Spark application, for one job's outputs."""
    app = spark.sparkContext.applicationId
    return "/".join([shared_root(spark), "runs", app, *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder below this application's run folder."""
    return run_folder(spark, *parts, uuid.uuid4().hex[:12])
