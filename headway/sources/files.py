"""File listing through the session's Hadoop FileSystem, so the same code serves HDFS, object stores
and local disks."""

from __future__ import annotations

from pyspark.sql import SparkSession


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly under ``folder`` whose names end with ``suffix``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(
        s.getPath().toString()
        for s in fs.listStatus(path)
        if s.isFile() and s.getPath().getName().endswith(suffix)
    )
