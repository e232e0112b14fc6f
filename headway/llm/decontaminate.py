"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words of letters, digits and everything beyond ASCII. The
automaton holds every window of consecutive words of every item and reads a normalised text once.
Hits are kept as word ranges and mapped back to offsets in the original text. A benchmark too large for
one automaton is read in blocks, one after another, each with a pass of its own over the documents.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import pin, utf8

WINDOW = 10
#: Benchmark text that one automaton holds, in bytes; only one is in memory at a time.
MAX_ITEM_BYTES = 400_000
_RANGES = "array<struct<start: long, end: long>>"
RESULT = f"struct<n_words: long, n_hit: long, items: array<string>, words: {_RANGES}, spans: {_RANGES}>"

#: Capital letters to small ones, other ASCII but digits and letters to a space.
NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class Windows:
    """The windows of some items; the automaton is built where it is first used."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        found: dict[str, set[str | None]] = defaultdict(set)
        self.sizes: dict[str, int] = {}
        for item_id, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                key = f" {b' '.join(words[at : at + size]).decode()} "
                found[key].add(item_id)
                self.sizes[key] = size
        self.items = dict(found)

    @functools.cached_property
    def automaton(self):
        import ahocorasick

        machine = ahocorasick.Automaton()
        for key, ids in self.items.items():
            machine.add_word(key, (self.sizes[key], ids))
        machine.make_automaton()
        return machine

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Number of words, word ranges of the windows found, and their items."""
        words = words_of(text)
        if not self.items or not words:
            return len(words), [], set()
        normal = f" {b' '.join(words).decode()} "
        hits = list(self.automaton.iter(normal))
        if not hits:
            return len(words), [], set()
        # A hit ends at the space after its last word; the k-th space after the first closes word k.
        spaces = np.cumsum([len(word) + 1 for word in normal[1:-1].split(" ")])
        last = np.searchsorted(spaces, [end for end, _ in hits])
        ranges = sorted({(int(k) - size + 1, int(k) + 1) for k, (_, (size, _)) in zip(last, hits, strict=True)})
        return len(words), ranges, set().union(*(ids for _, (_, ids) in hits))


def merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, with those that touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def original_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges as code point offsets of the original text, end exclusive."""
    raw = np.frombuffer(text, dtype=np.uint8)
    inside = np.frombuffer(text.translate(NORMAL), dtype=np.uint8) != 0x20
    edges = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    letters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [{"start": int(letters[starts[a]]), "end": int(letters[ends[b - 1]])} for a, b in ranges]


def _blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Windows]:
    """The items in blocks of bounded size, read one after another."""
    held, size = [], 0
    for row in items.select(F.col(id_col).cast("string").alias("id"), utf8(text_col).alias("text")).toLocalIterator():
        text = bytes(row["text"])
        if held and size + len(text) > MAX_ITEM_BYTES:
            yield Windows(held, window)
            held, size = [], 0
        held.append((row["id"], text))
        size += len(text)
    yield Windows(held, window)


def _finder(shared: Broadcast):
    """Adds what the shared block finds in each text to what earlier blocks found."""

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for value, before in zip(texts, earlier.to_pylist(), strict=True):
            text = value.as_py()
            n_words, ranges, ids = shared.value.scan(text)
            if before:
                ranges = ranges + [(part["start"], part["end"]) for part in before["words"]]
                ids = ids | set(before["items"])
            merged = merge(ranges)
            spans = original_spans(text, merged) if merged else []
            words = [{"start": a, "end": b} for a, b in merged]
            out.append({"n_words": n_words, "n_hit": sum(b - a for a, b in merged), "items": sorted(ids - {None}), "words": words, "spans": spans})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kind = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("words", span), ("spans", span)]
        return pa.array(out, pa.struct(kind))

    return find.asNondeterministic()


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """(row, found) per document: the input row as a struct, and the benchmark text in it.

    ``found`` has the number of words, of words inside any window found (``n_hit``), the sorted ids
    of the items found as text, and the merged hits as ``words`` from and to, and as spans in the original text. Null texts have no words;
    an item without words is never found; an item with fewer words than a window is one window.
    Items without an id count for ``n_hit`` and the spans only. Items that share an id are one.
    """
    context = docs.sparkSession.sparkContext
    found = docs.select(F.struct("*").alias("row"), utf8(text_col).alias("text"), F.lit(None).cast(RESULT).alias("found"))
    blocks = _blocks(items, item_id_col, item_text_col, window)
    block = next(blocks)
    while block is not None:
        shared, block = context.broadcast(block), next(blocks, None)
        found = found.withColumn("found", _finder(shared)("text", "found"))
        if block is not None:  # written before the next block is sent out, so that this one can go
            found = pin(found, "benchmark-hits")
            shared.unpersist()
    return found.select("row", "found")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark window; all columns keep their names."""
    return find_benchmark_text(docs, items, text_col).filter("found.n_hit = 0").select("row.*")
