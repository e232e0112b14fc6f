"""Order-dependent numbering without a window over all rows.

A window ordered over a whole table (or over one hot partition key) runs in a single task. Instead,
rows are cut into fixed-width buckets of the order column, numbered inside each bucket, and shifted
by the running total of the bucket sizes before them. Only the per-bucket summary – one row per
``bucket_width`` values of the order column – is ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of an order-column bucket; a bucket holds at most this many rows when the column is unique.
DEFAULT_BUCKET_WIDTH = 1 << 20


def _grouping(df: DataFrame, partition_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """One struct column standing for the partition columns (null fields compare equal in joins)."""
    if not partition_cols:
        return df, []
    return df.withColumn("_group", F.struct(*partition_cols)), ["_group"]


def ordered_positions(
    df: DataFrame,
    order_col: str,
    partition_cols: Sequence[str] = (),
    name: str = "pos",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``partition_cols`` in ``order_col`` order.

    ``order_col`` must be an integral column, unique within each partition (as ``line_no`` is).
    Bucket sizes come from a partial aggregate, so only one row per bucket and input partition is
    shuffled for the summary.
    """
    grouped, group = _grouping(df, partition_cols)
    bucketed = grouped.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(order_col)
    ranked = bucketed.withColumn("_rank", F.row_number().over(in_bucket))
    sizes = bucketed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranked.join(offsets, [*group, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_group", "_bucket", "_rank", "_offset")
    )


def previous_in_order(
    df: DataFrame,
    order_col: str,
    value_col: str,
    partition_cols: Sequence[str] = (),
    name: str = "previous",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name``: ``value_col`` of the previous row in ``order_col`` order within the partition.

    The first row of each bucket takes the last value of the nearest earlier non-empty bucket, found
    on the per-bucket summary (a partial aggregate: one row per bucket and input partition is
    shuffled for it). ``order_col`` must be unique within each partition; partition columns may be
    null (null keys form their own partition, as in a window).
    """
    grouped, group = _grouping(df, partition_cols)
    bucketed = grouped.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(order_col)
    lagged = bucketed.withColumn("_prev", F.lag(value_col).over(in_bucket)).withColumn(
        "_first", F.row_number().over(in_bucket) == 1
    )
    last_of_bucket = bucketed.groupBy(*group, "_bucket").agg(F.max_by(value_col, order_col).alias("_last"))
    before = Window.partitionBy(*group).orderBy("_bucket")
    carried = last_of_bucket.select(*group, "_bucket", F.lag("_last").over(before).alias("_carry"))
    return (
        lagged.join(carried, [*group, "_bucket"])
        .withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
        .drop("_group", "_bucket", "_prev", "_first", "_carry")
    )
