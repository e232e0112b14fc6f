"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.session import new_run_dir

#: ASCII capital letters to small ones, other bytes unchanged; safe on UTF-8.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def pin(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and return a reader of it.

    Cuts the lineage like a reliable checkpoint, but runs the last stage only once. The table
    outlives the job, because results are read lazily; the folder's owner clears old runs.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str) -> F.Column:
    """The column's text as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def along(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]], block: int = 128) -> Column:
    """What ``step`` gives for each item while a position runs over the array, as one array of ``kind``.

    ``step(at, item)`` returns the next position and an array of results. They are gathered by blocks of
    items, because appending to an array copies it.
    """
    none = F.array().cast(f"array<{kind}>")

    def add(done: Column, item: Column) -> Column:
        at, found = step(done["at"], item)
        return F.struct(at.cast("int").alias("at"), F.concat(done["found"], found).alias("found"))

    def next_block(done: Column, items: Column) -> Column:
        start = F.struct(F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0)).alias("at"), none.alias("found"))
        return F.concat(done, F.array(F.aggregate(items, start, add)))

    def gather(items: Column) -> Column:
        last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / block)
        blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, (k * block + 1).cast("int"), F.lit(block)))
        done = F.aggregate(blocks, F.array().cast(f"array<struct<at: int, found: array<{kind}>>>"), next_block)
        return F.flatten(F.transform(done, lambda d: d["found"]))

    return bind(items, gather)


def runs_of_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``key`` into tables that hold whole groups.

    A table ends at the last complete group of a batch, so at most one batch and one group are held.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        if held and held[-1].column(key)[-1] == last and keys[0] == last:
            held.append(batch)
            continue
        cut = batch.num_rows - 1
        column = keys.to_numpy(zero_copy_only=False)
        while cut and column[cut - 1] == column[-1]:
            cut -= 1
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)
