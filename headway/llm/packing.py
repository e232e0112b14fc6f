"""Pack documents into fixed-length token sequences with exact-complement hashing.

Only the number of pieces of each length matters for the plan, and lengths are bounded by the
capacity. So the plan is made from a histogram: single, pair and triple sums of the lengths are indexed, and
for the longest length left, what fills its gap exactly is looked up, fewest pieces first, and taken as
often as the counts allow. What has no exact complement goes to
the fullest sequence it fits, longest first. Spark encodes the texts, counts the lengths and gives
every piece its place; the driver sees the histogram only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import bind, pin
from headway.llm.tokens import word_encoder

PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, nth long"


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first fill a sequence."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


class _Sums:
    """Combinations of one to three lengths by their sum, as long as enough pieces of each are left.

    Pieces only become fewer, so a combination that has run out is passed over for good.
    """

    def __init__(self, left: np.ndarray):
        self.left = left
        capacity = len(left) - 1
        self.sizes = np.flatnonzero(left)[::-1]
        # All pairs in the order of their sums, the one with the longest piece first.
        at, other = np.triu_indices(len(self.sizes))
        longest, total = self.sizes[at], self.sizes[at] + self.sizes[other]
        order = np.lexsort((-longest, total))
        self.longest = longest[order].tolist()
        bounds = np.searchsorted(total[order], np.arange(capacity + 2)).tolist()
        self.pair_at, self.pair_end = bounds[:-1], bounds[1:]
        self.triple_at = [0] * (capacity + 1)

    def _pair(self, total: int) -> tuple[int, int] | None:
        left = self.left
        for at in range(self.pair_at[total], self.pair_end[total]):
            a = self.longest[at]
            if left[a] > (2 * a == total) and left[total - a]:
                return a, total - a
        return None

    def find(self, total: int) -> tuple[int, ...] | None:
        """The fewest lengths that sum to ``total``, with the longest piece possible."""
        if self.left[total]:
            return (total,)
        pair = self._pair(total)
        if pair:
            while self.longest[self.pair_at[total]] != pair[0]:
                self.pair_at[total] += 1
            return pair
        self.pair_at[total] = self.pair_end[total]
        # A triple is a length and a pair for what it leaves.
        while self.triple_at[total] < len(self.sizes):
            a = int(self.sizes[self.triple_at[total]])
            if 3 * a < total:
                break
            if a < total and self.left[a]:
                self.left[a] -= 1
                pair = self._pair(total - a)
                self.left[a] += 1
                if pair:
                    return (a, *pair)
            self.triple_at[total] += 1
        return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences), using every piece that ``counts`` has."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    rest, sums = np.zeros_like(left), _Sums(left)
    for size in range(capacity - 1, 0, -1):
        while left[size]:
            left[size] -= 1
            found = sums.find(capacity - size)
            left[size] += 1
            if found is None:
                rest[size], left[size] = left[size], 0
                break
            lengths = (size, *found)
            times = min(int(left[x]) // lengths.count(x) for x in set(lengths))
            plan.append((lengths, times))
            for x in lengths:
                left[x] -= times
    # Best fit, longest first: open sequences by their gap, as (lengths, number of them).
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    gaps = np.zeros(capacity + 1, dtype=np.int64)
    for size in np.flatnonzero(rest)[::-1].tolist():
        todo = int(rest[size])
        while todo:
            fits = np.flatnonzero(gaps[size:])
            gap = int(fits[0]) + size if len(fits) else capacity
            lengths, there = open_[gap].pop() if len(fits) else ((), todo)
            times = min(todo, there)
            if len(fits):
                gaps[gap] -= times
                if there > times:
                    open_[gap].append((lengths, there - times))
            # A new sequence takes as many of the same length as fit, while they last.
            take = 1 if lengths else max(1, min(capacity // size, todo))
            times = times if lengths else todo // take
            open_[gap - size * take].append(((*lengths, *[size] * take), times))
            gaps[gap - size * take] += times
            todo -= times * take
    return plan + [entry for entries in open_.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, list[tuple[int, int, int]]]:
    """The plan by length: from which piece of the length on, in which sequence and where."""
    used: dict[int, int] = defaultdict(int)
    places, sequence = defaultdict(list), 0
    for lengths, times in plan:
        offset = 0
        for size in lengths:
            places[size].append((used[size], sequence, offset))
            used[size] += times
            offset += size
        sequence += times
    return places


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """Every piece with its ids; ``nth`` counts the pieces of its length that its task made before."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, task = word_encoder(tokenizer, end_id), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py())
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id.as_py(), piece, start, length, ids[4 * start : 4 * (start + length)], task, seen[length]))
                    seen[length] += 1
                held += len(ids)
                if held > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        pa.default_memory_pool().release_unused()  # the worker lives on

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text).mapInArrow(encode, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Pieces with their ids (little-endian unsigned 32-bit), sequence and offset in it.

    A document is its ids and the end id; a null text is empty. Only documents longer than the
    capacity are cut, and only their first piece may be shorter than a sequence. Rows are packed
    one by one, so repeated rows and null ids keep a place each. An empty table packs to nothing.
    """
    pieces = pin(encode_pieces(docs, tokenizer, capacity, id_col, text_col, end_id), "packing-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # At most one row per length and task: running totals within a length number its pieces.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    offsets = pin(by_task.select("length", "task", "n", before.alias("before")), "packing-offsets")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    # One row per length, so it is small whatever the input.
    places = docs.sparkSession.createDataFrame(
        list(_places(plan_sequences(counts, capacity)).items()), "length int, places array<struct<first: long, sequence: long, offset: long>>"
    )
    # One task's numbers as an array by length, so that a piece finds its own at once.
    listed = F.map_from_entries(F.collect_list(F.struct("length", "before")))
    dense = bind(listed, lambda numbers: F.transform(F.sequence(F.lit(0), F.lit(capacity)), lambda length: F.try_element_at(numbers, length)))
    by_task = pin(offsets.groupBy("task").agg(dense.alias("before")), "packing-numbers")
    number = F.col("nth") + F.get("before", F.col("length"))
    place = F.element_at(F.filter("places", lambda p: p["first"] <= number), -1)
    placed = pieces.join(by_task, "task").join(F.broadcast(places), "length").select("doc_id", "piece", "start", "length", "ids", number.alias("number"), place.alias("place"))
    sequence = F.col("place.sequence") + F.col("number") - F.col("place.first")
    return placed.select("doc_id", "piece", "start", "length", "ids", sequence.alias("sequence_id"), "place.offset")
