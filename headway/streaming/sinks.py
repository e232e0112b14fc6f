"""Micro-batch output folders that never overwrite or remove anything.

Every attempt at a micro-batch writes to its own folder, ``batch_id=<n>/attempt=<id>``. An attempt cut
off halfway stays beside the one that replaces it, so the readers of these sinks are idempotent: they
drop equal rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from headway.plans import storage

SINK_PARTITIONS = ("batch_id", "attempt")


def _batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id:012d}"


def attempt_path(out_dir: str, batch_id: int) -> str:
    return f"{_batch_path(out_dir, batch_id)}/attempt={uuid.uuid4().hex}"


def is_written(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    """True when some attempt at the batch has written all its files."""
    return storage.any_match(spark, f"{_batch_path(out_dir, batch_id)}/attempt=*/_SUCCESS")
