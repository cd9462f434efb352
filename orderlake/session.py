"""Session settings and the shared work folder every job writes under."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs rely on.  All can be changed on a live session.
JOB_CONF = {
    # Every timestamp in the order domain is UTC.
    "spark.sql.session.timeZone": "UTC",
    # A repeated member of a JSON payload is legal; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Re-plan at runtime: coalesce small shuffles, split skewed join partitions
    # (one customer or product may hold a large share of the rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # No broadcast from file-size estimates (compressed Parquet understates
    # memory size).  Adaptive execution broadcasts a side once its shuffle is
    # finished and its measured size is small.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to ``spark`` and make sure a reliable
    checkpoint folder is registered for ``DataFrame.checkpoint``.

    The settings stay on the session, its UTC time zone included: results are
    computed only when the caller reads them, and need them then."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables, topic segments and stream checkpoints are written below it, so it
    must be storage every executor can reach (HDFS, object store, NFS).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the whole cluster before running orderlake jobs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/orderlake/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
