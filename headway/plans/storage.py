"""Versioned table sets that are replaced all together or not at all.

A table set lives under a root folder: each write goes to ``versions/<version>/<table>``, and only
after every table is written does a commit marker ``_commits/<time>-<version>`` appear. Readers use
the newest commit, so they see either the previous set or the new one, never a mix. Markers are
created through the Hadoop FileSystem of the session, so the same code works on HDFS, object
stores and local disks.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
VERSIONS = "versions"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def new_version() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{VERSIONS}/{version}"


def commit(spark: SparkSession, root: str, version: str) -> None:
    """Publish ``version`` as the current table set of ``root``."""
    marker = f"{root.rstrip('/')}/{COMMITS}/{int(time.time() * 1000):015d}-{version}"
    fs, path = file_system(spark, marker)
    out = fs.create(path, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as the next version of ``root``, commit it, and return the version's folder."""
    version = new_version()
    target = version_path(root, version)
    for name, df in tables.items():
        df.write.parquet(f"{target}/{name}")
    commit(spark, root, version)
    return target


def stamp(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when the files under any of ``paths`` are replaced or added to."""
    seen = []
    for path in paths:
        fs, hpath = file_system(spark, path)
        held = fs.getContentSummary(hpath)
        seen.append((held.getLength(), held.getFileCount(), fs.getFileStatus(hpath).getModificationTime()))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The most recently committed version of ``root``, or None before the first commit."""
    fs, path = file_system(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(path):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(path))
    if not names:
        return None
    return names[-1].split("-", 1)[1]


def require_version(spark: SparkSession, root: str) -> str:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed table set under {root}")
    return version


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{version_path(root, require_version(spark, root))}/{table}")


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly under ``path``, none if it is not there."""
    fs, hpath = file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """True when a file or folder matches the glob ``pattern``."""
    fs, hpath = file_system(spark, pattern)
    return bool(fs.globStatus(hpath))
