"""Read landed tables from a folder of Parquet files.

Each feed file has been landed as one table of all feeds: every CSV field as text, plus
``line_no`` (position of the line in the landed data) and ``feed`` (feed code).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
