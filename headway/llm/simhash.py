"""SimHash near-duplicates: exact comparison of fingerprints in tiles.

Distinct fingerprints are compared with exclusive-or and bit counts, tile against tile. Tiles are
sorted by the number of set bits, and tile pairs whose counts differ beyond the radius are skipped.
To keep the work from growing with the square of the input, tiles are formed within groups that
agree on some of the fingerprint's bits: of ``radius + k`` blocks of bits, two fingerprints within the
radius agree on ``k`` at least, so trying every choice of ``k`` blocks misses no pair.

Comparisons return a spanning forest of each tile pair's links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import ASCII_LOWER, pin, runs_of_groups, utf8
from headway.llm.components import connected_components

SEED = 42
TILE = 1024
#: Fingerprints compared in one group; larger groups are dealt out as pairs of parts.
MAX_GROUP = 16 * TILE


def fingerprint(text: bytes, size: int) -> int:
    """A bit is set if it is set in over half of the hashes of the text's shingles, repeats included."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= size:
        return digest(joined, SEED)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-size])).tolist()
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from nodes 0..size-1 to the smallest node of their component."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(size))
            return moved, label[moved]
        label = new


def links_within(prints: np.ndarray, radius: int, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every two of the distinct fingerprints that a chain of near ones joins."""
    bits = np.bitwise_count(prints)
    order = np.argsort(bits, kind="stable")
    prints, bits = prints[order], bits[order].astype(np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(0, len(prints), tile):
        left = prints[i : i + tile]
        most = bits[min(i + tile, len(bits)) - 1]
        for j in range(i, len(prints), tile):
            if bits[j] - most > radius:
                break
            near = np.bitwise_count(left[:, None] ^ prints[None, j : j + tile]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            a, b = a[a < b], b[a < b]
            if len(a) > 4 * tile:  # a dense group: keep its forest only
                nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
                a, b = _forest(ends[: len(a)], ends[len(a) :], len(nodes))
                a, b = nodes[a], nodes[b]
            found.append((prints[a], prints[b]))
    if not found:
        return prints[:0], prints[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _shared_blocks(count: int, radius: int) -> int:
    """The fewest agreeing blocks for which a group of random fingerprints fits a few tiles."""
    k = 1
    while k < 4 and count > TILE << (64 * k // (radius + k)):
        k += 1
    return k


def near_links(prints: DataFrame, radius: int, blocks: int | None = None, max_group: int = MAX_GROUP) -> DataFrame:
    """Links ``(a, b)`` among distinct fingerprints (column ``print``) within the radius.

    Chains of links join exactly the fingerprints that chains of near pairs join.
    """
    k = blocks or _shared_blocks(prints.count(), radius)
    m = radius + k
    edges = [64 * i // m for i in range(m + 1)]
    part = [F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << hi - lo) - 1)) for lo, hi in zip(edges, edges[1:])]
    choices = [F.xxhash64(F.lit(i), *(part[c] for c in choice)) for i, choice in enumerate(combinations(range(m), k))]
    keyed = prints.select("print", F.explode(F.array(*choices)).alias("group"))
    # Large groups are cut into parts and every two parts meet in a group of their own.
    large = keyed.groupBy("group").count().filter(F.col("count") > max_group)
    parts = F.ceil(2 * F.col("count") / max_group).cast("long")
    sized = keyed.join(large.select("group", parts.alias("parts")), "group", "left")
    mine = F.pmod(F.xxhash64("print", F.lit(1)), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    dealt = sized.filter("parts is not null").select("print", "group", mine.alias("mine"), other)
    dealt = dealt.select("print", F.xxhash64("group", F.least("mine", "other"), F.greatest("mine", "other")).alias("group"))
    groups = sized.filter("parts is null").select("print", "group").unionByName(dealt)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of_groups(batches, "group"):
            keys = table.column("group").to_numpy()
            values = table.column("print").to_numpy().view(np.uint64)
            cuts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            found = [links_within(values[a:b], radius) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
            found = [(a, b) for a, b in found if len(a)]
            if found:
                columns = [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long").distinct()


def simhash_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text", max_group: int = MAX_GROUP
) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) of every document.

    Documents link when their fingerprints differ in ``radius`` bits or fewer; ``component_id`` is
    the smallest id that links reach, null if no row of the group has an id. Unlike groups can share an
    id, so ``component``, the group's smallest fingerprint as a number, is what tells them apart. Texts without words,
    null ones too, have fingerprint zero and link like any other. Repeated rows are all returned.
    """

    @F.arrow_udf("long")
    def print_of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(text.as_py(), shingle) for text in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    hashed = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    marked = pin(docs.select(F.col(id_col).alias("doc_id"), hashed.alias("text_hash"), print_of(utf8(text_col)).alias("print")), "simhash")
    prints = pin(marked.groupBy("print").agg(F.min("doc_id").alias("low")), "simhash-distinct")
    members = connected_components(near_links(prints, radius, max_group=max_group))
    linked = members.withColumnRenamed("node", "print").join(prints, "print")
    lowest = linked.groupBy("component").agg(F.min("low").alias("component_id"))
    joined = linked.join(lowest, "component").select("print", "component", "component_id")
    alone = prints.join(joined.select("print"), "print", "left_anti").select("print", F.col("print").alias("component"), F.col("low").alias("component_id"))
    return marked.join(joined.unionByName(alone), "print", "left").select(
        "doc_id", "text_hash", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component", "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group: the one with the smallest id, and of equal ids the smallest text hash.

    Rows that are equal in id and text are one document. Groups without any id keep one text.
    """
    groups = simhash_groups(docs, shingle, radius, id_col, text_col)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = groups.groupBy("component").agg(F.min(order).alias("first"))
    chosen = first.select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_hash").alias("chosen_hash"))
    times = groups.groupBy("doc_id", "text_hash").agg(F.count("*").alias("times"))
    chosen = pin(chosen.join(times, F.col("chosen_id").eqNullSafe(times.doc_id) & (F.col("chosen_hash") == times.text_hash)).select("chosen_id", "chosen_hash", "times"), "simhash-chosen")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id_key"), F.xxhash64(text).alias("hash_key"))
    same = F.col("id_key").eqNullSafe(F.col("chosen_id")) & (F.col("hash_key") == F.col("chosen_hash"))
    kept = rows.join(chosen, same)
    once = kept.filter("times = 1").select("row")
    repeated = kept.filter("times > 1").groupBy("id_key", "hash_key").agg(F.first("row").alias("row")).select("row")
    return once.unionByName(repeated).select("row.*")
