"""Choice of the way in which two tables are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles both sides.

    Trips and predictions take a few bytes a row in Parquet and a hundred in memory. Going by their
    files, Spark takes millions of them for a small table, sends them all through the driver and keeps
    them whole in every task of the join.
    """
    return df.hint("merge")
