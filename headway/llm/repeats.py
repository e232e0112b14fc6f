"""Remove long passages that occur more than once, byte by byte, across a whole collection.

A position is removed if it lies in a string of ``length`` bytes that also starts anywhere else.
Suffixes are compared where they can matter only:

1. Every window of ``length`` bytes chooses an anchor, the gram in it with the lowest hash. Equal
   windows choose equal anchors, so suffixes need comparing only with those of the same anchor.
   Consecutive windows with the same anchor form a span.
2. Anchors that occur once are done. A span whose whole text occurs again is repeated as a whole.
3. What is left are the ends of repeated passages. The spans of an anchor are sorted by what follows
   the anchor (a sparse suffix array with common-prefix lengths) and a stack scan builds the tree of
   common-prefix intervals from below. When two intervals meet, their members are compared by what
   precedes the anchor: each member's best partner is its neighbour in that order, so every occurrence
   of a maximal repeat is found without looking at all pairs.

An anchor with more distinct spans than one task should hold is settled by counting windows instead.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import pin, runs_of_groups, utf8

LENGTH = 400
GRAM = 64
#: Distinct spans of one anchor that a task compares at once, about 600 bytes each.
MAX_SPANS = 65_536
#: Window starts that are hashed at once, which bounds memory for very long texts.
CHUNK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPANS = "text_key binary, anchor long, span long, lo int, hi int, at int"


class _Powers:
    """Powers of the hash's base and of its inverse modulo 2^64, as far as needed yet."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(2 * n, _BASE, dtype=np.uint64), np.full(2 * n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
            for step in steps:
                step[0] = 1
            self.up, self.down = (np.multiply.accumulate(step) for step in steps)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` consecutive ones."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def spans_of(text: bytes, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (anchor hash, position, first and last window start) of a text's spans, by chunks."""
    for base in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - base), base)
        up, down = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        hashes = _mixed((sums[gram:] - sums[:-gram]) * down[: len(part) - gram + 1])
        # The position in the low bits makes the leftmost of equal grams the smallest.
        low = np.uint64((1 << 21) - 1)
        marked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        at = (_window_minima(marked, length - gram + 1) & low).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
        last = np.concatenate((first[1:] - 1, [len(at) - 1]))
        yield hashes[at[first]], at[first] + base, first + base, last + base


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def repeated_parts(spans: list[tuple[bytes, int]], length: int) -> list[tuple[int, int] | None]:
    """For spans (text, position of the anchor in it): the part of each that repeats in another.

    All parts hold the anchor, so what repeats in several others is one part as well.
    """
    right = [text[at:] for text, at in spans]
    left = [text[:at][::-1] for text, at in spans]
    reach = [[0, 0] for _ in spans]
    order = sorted(range(len(spans)), key=right.__getitem__)

    def meet(depth: int, a: list[tuple[bytes, int]], b: list[tuple[bytes, int]]) -> list[tuple[bytes, int]]:
        """Join two intervals' members, sorted by what precedes the anchor."""
        large, small = (a, b) if len(a) >= len(b) else (b, a)
        for member in small:
            place = bisect_left(large, member)
            for other in large[max(0, place - 1) : place + 1]:
                before = common_prefix(member[0], other[0])
                if before + depth >= length:
                    for i in (member[1], other[1]):
                        reach[i] = [max(reach[i][0], before), max(reach[i][1], depth)]
            large.insert(place, member)
        return large

    # Open intervals from the root down: common-prefix length with the next one, and members.
    stack: list[tuple[int, list[tuple[bytes, int]]]] = []
    for n, i in enumerate(order):
        depth = common_prefix(right[order[n - 1]], right[i]) if n else 0
        members = stack.pop()[1] if stack else []
        while stack and stack[-1][0] > depth:
            joined, earlier = stack.pop()
            members = meet(joined, earlier, members)
        if members:
            stack.append((depth, members))
        stack.append((0, [(left[i], i)]))
    if stack:
        members = stack.pop()[1]
        while stack:
            joined, earlier = stack.pop()
            members = meet(joined, earlier, members)
    return [(at - before, at + after) if after else None for (_, at), (before, after) in zip(spans, reach, strict=True)]


def _all_spans(docs: DataFrame, length: int, gram: int) -> DataFrame:
    schema = pa.schema([("text_key", pa.binary()), ("anchor", pa.int64()), ("span", pa.int64()), ("lo", pa.int32()), ("hi", pa.int32()), ("at", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            keys, found, spans = [], [], []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if len(value.as_buffer()) < length:
                    continue
                text = value.as_py()
                for anchor, at, lo, hi in spans_of(text, length, gram):
                    found.append((anchor, at, lo, hi))
                    keys += [key] * len(at)
                    spans += [digest(text[a : b + length], c - a) for a, b, c in zip(lo.tolist(), hi.tolist(), at.tolist())]
            if found:
                anchor, at, lo, hi = (np.concatenate(column) for column in zip(*found))
                columns = [pa.array(keys, pa.binary()), pa.array(anchor.view(np.int64)), pa.array(np.array(spans, dtype=np.uint64).view(np.int64))]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c.astype(np.int32)) for c in (lo, hi, at))], schema=schema)

    return docs.select("text_key", "text").mapInArrow(find, _SPANS)


def _texts_of(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The wanted spans with their text, one row per anchor and span."""
    lists = wanted.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "span", "lo", "hi", "at", "single")).alias("spans"))
    cut = F.transform(
        "spans", lambda s: F.struct(s["anchor"], s["span"], s["lo"], s["at"], s["single"], F.expr("text").substr(s["lo"] + 1, s["hi"] - s["lo"] + length).alias("piece"))
    )
    found = docs.join(pin(lists, "repeats-wanted"), "text_key").select("text_key", F.explode(cut).alias("s")).select("text_key", "s.*")
    # Copies of a text give the same spans again.
    return found.groupBy("anchor", "span", "text_key", "lo", "at", "single").agg(F.first("piece").alias("piece"))


def _compare_ends(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated parts of single spans, one anchor at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_groups(batches, "anchor"):
            anchors = table.column("anchor").to_numpy()
            cuts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), len(anchors)]
            keys, lo, at = (table.column(c).to_pylist() for c in ("text_key", "lo", "at"))
            texts, single = table.column("piece").to_pylist(), table.column("single").to_pylist()
            out = []
            for a, b in zip(cuts, cuts[1:]):
                found = repeated_parts([(texts[i], at[i] - lo[i]) for i in range(a, b)], length)
                out += [(keys[i], lo[i] + part[0], lo[i] + part[1]) for i, part in zip(range(a, b), found, strict=True) if part and single[i]]
            if out:
                types = (pa.binary(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["text_key", "start", "end"])

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "text_key binary, start int, end int")


def _count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated parts of single spans, by counting every window of an anchor with very many spans."""
    window = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)).alias("i")
    rows = pieces.select("anchor", "text_key", "lo", "at", "single", "piece", window)
    rows = rows.withColumn("window", F.sha2(F.col("piece").substr(F.col("i") + 1, F.lit(length)), 256))
    place = (F.col("at") - F.col("lo") - F.col("i")).alias("place")
    rows = rows.select("anchor", "text_key", "single", (F.col("lo") + F.col("i")).alias("start"), place, "window")
    twice = rows.groupBy("anchor", "place", "window").count().filter("count > 1").drop("count")
    return rows.filter("single").join(twice, ["anchor", "place", "window"], "left_semi").select("text_key", "start", (F.col("start") + length).alias("end"))


def find_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, max_spans: int = MAX_SPANS) -> DataFrame:
    """(text_key, start, end) of repeated passages; they may overlap. ``docs`` has ``text_key`` and ``text``."""
    spans = pin(_all_spans(docs, length, gram), "repeats-spans")
    # Written first: a join can split a busy anchor only if neither side comes from a grouping by it.
    anchors = spans.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("mixed"))
    anchors = pin(anchors.filter("n > 1"), "repeats-anchors")
    shared = pin(spans.join(anchors, "anchor"), "repeats-shared")
    mixed = shared.filter("mixed")
    one = F.min(F.struct("text_key", "lo", "hi", "at")).alias("one")
    distinct = pin(mixed.groupBy("anchor", "span").agg(F.count("*").alias("times"), one, F.max("n").alias("n")), "repeats-distinct")
    whole = shared.filter("not mixed").select("text_key", "lo", "hi").unionByName(
        mixed.join(distinct.filter("times > 1").select("anchor", "span"), ["anchor", "span"]).select("text_key", "lo", "hi")
    )
    whole = whole.select("text_key", F.col("lo").alias("start"), (F.col("hi") + length).alias("end")).distinct()
    wanted = distinct.select("anchor", "span", "one.*", (F.col("times") == 1).alias("single"))
    sizes = distinct.filter(F.col("n") > max_spans).groupBy("anchor").count().filter(F.col("count") > max_spans).select("anchor")
    pieces = pin(_texts_of(docs, wanted, length), "repeats-pieces")
    many = _count_windows(pieces.join(sizes, "anchor", "left_semi"), length)
    few = _compare_ends(pieces.join(sizes, "anchor", "left_anti"), length)
    return whole.unionByName(few).unionByName(many)


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH, gram: int = GRAM, max_spans: int = MAX_SPANS) -> DataFrame:
    """(row, removed, kept) per document: the input row, the removed byte ranges and the bytes left.

    Every occurrence goes, the first too. Texts are UTF-8 bytes and null is empty; passages may end
    inside a character, so ``kept`` is binary. Texts shorter than ``length`` stay whole.
    """
    rows = docs.select(F.struct("*").alias("row"), utf8(text_col).alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    parts = find_repeats(rows.select("text_key", "text"), length, gram, max_spans)
    # Written first, so that the join can split a text with very many copies.
    ranges = pin(parts.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "repeats-ranges")

    @F.arrow_udf("struct<removed: array<struct<start: int, end: int>>, kept: binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, parts in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            removed: list[list[int]] = []
            for start, end in sorted((part["start"], part["end"]) for part in parts or ()):
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(end, removed[-1][1])
                else:
                    removed.append([start, end])
            edges = [0, *(edge for part in removed for edge in part), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if removed else text
            out.append({"removed": [{"start": a, "end": b} for a, b in removed], "kept": kept})
        part = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(out, pa.struct([("removed", part), ("kept", pa.binary())]))

    joined = rows.join(ranges, "text_key", "left").select("row", cut("text", "ranges").alias("result"))
    return joined.select("row", "result.removed", "result.kept")
