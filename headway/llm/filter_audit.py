"""How document filters interact: what each one removes in every order of applying them.

A document's failures form a set, so a handful of counts per set of failures holds all that any order
could show. The subsets of filters are walked in Gray-code order, which toggles one filter at a time:
each set of failures keeps the number of active filters that it fails, and the running survivors
change by those sets whose number leaves or returns to zero. Every step of every order is then the
difference of two of the stored states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import utf8

#: Bytes of a text whose words are held at once while distinct ones are counted.
BLOCK = 1 << 20
MEASURES = ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: bytes) -> tuple[int, int]:
    """Number of words and of distinct words; the words of one block are held at a time."""
    if len(text) <= BLOCK:
        words = text.split()
        return len(words), len(set(words))
    n, seen, carried = 0, set(), b""
    for at in range(0, len(text), BLOCK):
        block = carried + text[at : at + BLOCK]
        words = block.split()
        # A word at the end of a block may go on in the next one.
        carried = words.pop() if words and not block[-1:].isspace() else b""
        n += len(words)
        seen.update(words)
    return (n + 1, len(seen | {carried})) if carried else (n, len(seen))


def measure_texts(text_col: str = "text", symbols: str = "#$%&*|") -> Column:
    """Per text, whole: words, distinct words, capitals A-Z, ``symbols`` and code points; null is empty."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in MEASURES) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py()
            without = lambda letters: len(text) - len(text.translate(None, letters))
            rows.append((*_words(text), without(CAPITALS), without(symbols.encode()), len(text.decode())))
        columns = zip(*rows) if rows else [[]] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))

    return measure.asNondeterministic()(utf8(text_col))


def mark_later_copies(docs: DataFrame, digest_col: str, id_col: str, name: str) -> DataFrame:
    """Add ``name``: whether a row with a smaller id has an equal digest; rows without an id have none.

    The first id of each digest is joined back on digest and id together, so a text with very many
    copies spreads over all tasks.
    """
    first = docs.groupBy(F.col(digest_col).alias("_digest")).agg(F.min(id_col).alias("_first"))
    joined = docs.join(first, (F.col(digest_col) == F.col("_digest")) & (F.col(id_col) == F.col("_first")), "left")
    return joined.withColumn(name, F.col("_first").isNull() & F.col(id_col).isNotNull()).drop("_digest", "_first")


def subset_survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every subset of filters.

    Row ``m`` of ``cells`` sums the documents that fail exactly the filters in the bits of ``m``; row
    ``s`` of the result sums those that fail none of the filters in the bits of ``s``.
    """
    masks = np.arange(len(cells))
    active = np.zeros(len(cells), dtype=np.int64)
    left = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = left
    subset = 0
    for step in range(1, len(cells)):
        toggled = step & -step
        subset ^= toggled
        failing = (masks & toggled) != 0
        if subset & toggled:
            left = left - cells[failing & (active == 0)].sum(axis=0)
            active[failing] += 1
        else:
            active[failing] -= 1
            left = left + cells[failing & (active == 0)].sum(axis=0)
        states[subset] = left
    return states


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, lost: dict[str, Column] | None = None) -> DataFrame:
    """One row per part, order of the filters and step: what is kept and removed there.

    ``failures`` says for each filter, under a short name, whether a document fails it; ``lost`` names
    further properties to count among the removed. Null conditions are false. A filter's ``redundant``
    documents fail it but went earlier, ``unique_fails`` fail no other filter, and ``shapley`` sums its
    removals over all orders. Documents are counted row by row, repeated ones too; an empty table has no
    parts. The number of orders is the factorial of the number of filters, so give few of them.
    """
    names, sums = list(failures), ["documents", *(lost or {})]
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures.values())), F.lit(0))
    counted = [F.lit(1).cast("long"), *(F.when(has, 1).otherwise(0).cast("long") for has in (lost or {}).values())]
    flat = docs.select(part.alias("part"), mask.alias("mask"), *(c.alias(f"s{k}") for k, c in enumerate(counted)))
    cells = flat.groupBy("part", "mask").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(len(sums))))
    # At most one entry per set of failures.
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", F.array(*(f"s{k}" for k in range(len(sums)))).alias("sums"))).alias("cells"))

    orders = list(permutations(range(len(names))))
    before = np.array([[sum(1 << f for f in order[:k]) for k in range(len(order))] for order in orders]).ravel()
    filters = np.array(orders).ravel()
    labels = ["".join(names[f] for f in order) for order in orders for _ in order]
    steps = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))
    numbers = ["kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in sums[1:]), "shapley"]
    schema = f"part {flat.schema['part'].dataType.simpleString()}, filter_order string, step int, " + ", ".join(f"{n} long" for n in numbers)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 1 << np.arange(len(names))
        everything = (1 << len(names)) - 1
        for batch in batches:
            parts = batch.column(0)
            for at, entries in enumerate(batch.column(1).to_pylist()):
                table = np.zeros((everything + 1, len(sums)), dtype=np.int64)
                for entry in entries:
                    table[entry["mask"]] = entry["sums"]
                states = subset_survivors(table)
                removed = states[before] - states[before | bits[filters]]
                fails = (states[0] - states[bits])[:, 0]
                unique = (states[everything ^ bits] - states[everything])[:, 0]
                shapley = np.bincount(filters, removed[:, 0], len(names)).astype(np.int64)
                columns = [
                    states[before | bits[filters]][:, 0], removed[:, 0], fails[filters] - removed[:, 0], unique[filters],
                    *removed[:, 1:].T, shapley[filters],
                ]
                same = pa.repeat(parts[at], len(steps))
                yield pa.RecordBatch.from_arrays([same, pa.array(labels), pa.array(steps), *map(pa.array, columns)], names=["part", "filter_order", "step", *numbers])

    return by_part.mapInArrow(walk, schema)
