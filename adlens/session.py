"""Session settings and the shared work folder.

Jobs that write managed tables, models or checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir`` (or in
``spark.adlens.workRoot`` when a deployment sets one).  Nothing here falls back
to a machine-local temporary folder: a session without either setting is a
configuration error.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "spark.adlens.workRoot"

# Settings the jobs are designed for.  Image jobs move whole frames through
# Arrow; Spark closes a batch at whichever comes first of the record and byte
# limits, so the byte limit bounds a Python worker's memory whatever the image
# sizes.  AQE picks join strategies and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.session.timeZone": "UTC",
}


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Rows of queries that run meanwhile travel to Python workers in batches of ``size`` (or one row)."""
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of the session, if one is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the folder it writes to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Shared folder for managed tables, quarantine tables and models."""
    explicit = spark.conf.get(WORK_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"set {WORK_ROOT_CONF} or spark.checkpoint.dir to a shared folder for managed tables"
        )
    return base.rstrip("/") + "/adlens"


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work root for one run of a writing job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"
