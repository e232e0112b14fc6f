"""Export conversions and sampling.

Exported tables use three column types only: whole numbers, decimals and text. Floats go through
their shortest decimal text on the way to double, so a 32-bit 45.501 exports as 45.501 rather than
45.500999450683594.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_INTEGER, EXPORT_REAL, EXPORT_TEXT = "INTEGER", "REAL", "TEXT"


def export_type(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)):
        return EXPORT_INTEGER
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return EXPORT_REAL
    return EXPORT_TEXT


def export_types(df: DataFrame) -> DataFrame:
    """Reduce every column to bigint, double or string; null stays null; names and order kept."""
    columns = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = export_type(field.dataType)
        if kind == EXPORT_INTEGER:
            converted = c.cast("bigint")
        elif isinstance(field.dataType, T.FloatType):
            converted = c.cast("string").cast("double")
        elif kind == EXPORT_REAL:
            converted = c.cast("double")
        else:
            converted = c.cast("string")
        columns.append(converted.alias(field.name))
    return df.select(*columns)


def export_schema(df: DataFrame) -> list[tuple[str, str]]:
    """(column, export type) pairs of a table as it will be exported."""
    return [(f.name, export_type(f.dataType)) for f in df.schema.fields]


# Width of the value ranges a single integral sample order is counted in.
SAMPLE_BUCKET_WIDTH = 1 << 16
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (nulls first; ties broken arbitrarily).

    With one integral order column (a line number), the cutoff is found from counts per value range,
    so no task ever merges the best ``n`` rows of every partition: see :func:`first_rows_by_ranges`.
    Composite orders are cut by groups of their leading columns: see :func:`first_rows_by_groups`.
    """
    if len(order) == 1 and isinstance(df.schema[order[0]].dataType, _INTEGRAL):
        return first_rows_by_ranges(df, order[0], n)
    return first_rows_by_groups(df, order, n)


def first_rows_by_groups(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in a composite ``order`` (nulls first, ties broken arbitrarily).

    Rows are counted per group of the leading order columns, and a running total over the groups finds
    the one that holds the n-th row. Groups before it are kept whole; only that one is cut, by a top-k.
    """
    group = list(order[: min(2, len(order) - 1)])
    first = [F.col(c).asc_nulls_first() for c in order]
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(*first[: len(group)]).rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    edge = totals.where((F.col("_before") < n) & (F.col("_before") + F.col("_size") >= n)).first()
    if edge is None:
        return df.orderBy(*first) if n else df.limit(0)
    place = F.struct(*group)
    cut = F.struct(*[F.lit(edge[c]).cast(df.schema[c].dataType).alias(c) for c in group])
    last = df.where(place == cut).orderBy(*first).limit(n - edge["_before"])
    return df.where(place < cut).unionByName(last).orderBy(*first)


def first_rows_by_ranges(df: DataFrame, order_col: str, n: int, bucket_width: int = SAMPLE_BUCKET_WIDTH) -> DataFrame:
    """The first ``n`` rows in ``order_col`` order, for an integral, (nearly) unique column.

    Rows are counted per range of ``bucket_width`` values (a partial aggregate: one row per range and
    input partition is shuffled); a running total over the ranges, one row each, tells which ranges
    start before the n-th row. Those ranges (at most ``n`` of them, each holding a row) are
    broadcast, their rows numbered within their range, and the row kept when the rows of earlier
    ranges plus its number do not pass ``n``. Nulls sort first, as their own range.
    """
    bucket = F.coalesce(F.floor(F.col(order_col) / F.lit(bucket_width)), F.lit(-(1 << 62)).cast("bigint"))
    bucketed = df.withColumn("_range", bucket)
    sizes = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")).where(
        F.col("_before") < n
    )
    in_range = Window.partitionBy("_range").orderBy(F.col(order_col).asc_nulls_first())
    return (
        bucketed.join(F.broadcast(wanted), "_range")
        .withColumn("_rank", F.row_number().over(in_range))
        .where(F.col("_before") + F.col("_rank") <= n)
        .drop("_range", "_before", "_rank")
    )


def sample_tables(tables: dict[str, DataFrame], n: int, order_col: str = "line_no") -> DataFrame:
    """Per table, the ``order_col`` of its first ``n`` rows; tables are capped independently."""
    frames = [
        first_rows(df.select(order_col), [order_col], n).select(F.lit(name).alias("table_name"), order_col)
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
