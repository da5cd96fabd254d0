"""Session settings the jobs rely on, and the shared folder for materialised tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC days and hours, the last duplicate JSON key wins,
# AQE re-plans joins and partition counts from runtime sizes, and rows cross to Python in
# batches that stay small when each holds a page or two long texts.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``JOB_SETTINGS`` to the session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local session with no
    setting gets a fresh folder of its own, which is then registered on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="leadforge-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A folder for one run's tables: ``out_dir`` if given, else a new one under the checkpoint root."""
    if out_dir:
        return out_dir
    return os.path.join(checkpoint_root(spark), "leadforge", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the checkpoint folder.

    The rows are cached while the checkpoint is written, so the plan runs once, not twice;
    the cache is released as soon as the checkpoint files exist.
    """
    checkpoint_root(df.sparkSession)
    cached = df.cache()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
