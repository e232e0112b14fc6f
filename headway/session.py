"""Session settings and the shared folder jobs write to.

Jobs that write (warehouse, export, streams) put their output under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every executor. It is read from
the session and never invented here.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from measured sizes
# (broadcasting only sides measured under the threshold) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Checkpointed static sides and pinned stop patterns are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "headway", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; jobs that write need one."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return found


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(shared_dir(spark), "headway", job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def job_dir(spark: SparkSession, job: str, landed: str) -> str:
    """The folder that every run of ``job`` over the landed tables of ``landed`` publishes to."""
    source = landed.rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "headway", job, f"{os.path.basename(source)}-{digest}")


def local_path(path: str) -> str:
    """A path for Python file APIs: drops a ``file:`` scheme; other schemes are returned unchanged."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path
