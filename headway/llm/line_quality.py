"""Line-first quality rules: judge and remove single lines, then reject texts that lose too much.

Rules for a line:

* punctuation: symbols or exclamation marks after most words, or a long line with no sentence mark;
* navigation: short items between separators, as in menus and breadcrumbs;
* shared: a short line that many documents have amid otherwise different text;
* boilerplate: wordings of cookie banners, rights and licence lines that are known beforehand;
* repetition: one word makes up most of a long line.

Shared lines are taken out without being held against a text: how much it loses is judged by the rest of
it. A text also needs a minimum of words and may not repeat itself too much. Counts are exact and cover
the whole text; words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import utf8

WINDOW = 5
#: A line of at most so many bytes is shared if it stands between different neighbours in this share of
#: all documents, and in so many at least. Copied texts share lines too, but then the neighbours are equal
#: as well, so most of a line's places must differ.
SHORT_LINE = 300
SHARED_BY, LEAST_SHARED, MOSTLY_DIFFERENT = 0.001, 10, 0.4
BLANKS = " \t\r\x0b\x0c"
SEPARATORS = {b"|", b">", b"/", b"\xc2\xbb", b"\xe2\x80\xba", b"\xc2\xb7", b"\xe2\x80\xa2"}
SYMBOLS = b"#*$%&|<>"
SENTENCE_MARKS = (b".", b",", b"?", b"!", b":", b";", b"\xe3\x80\x82", b"\xe2\x80\xa6")
NOTICES = (
    b"accept cookies", b"all rights reserved", b"click here", b"cookie policy", b"enable javascript",
    b"is licensed under", b"licensed under the", b"lorem ipsum", b"privacy policy", b"sign up for our",
    b"terms of service", b"terms of use",
)
#: Documents that are judged before their results are handed on.
PART = 500
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
RESULT = f"struct<{MEASURES.replace(' long', ': long')}, base_failed: boolean, lost: double, kept: boolean, text: string>"


def shared_lines(docs: DataFrame, text_col: str = "text") -> set[int]:
    """XXH64 (seed 42) of the lines that count as shared in these documents.

    Each has its share of all lines, so there are at most a thousand times as many as a document has lines
    on average, however many documents there are.
    """
    lines = F.filter(F.transform(F.split(F.col(text_col).cast("string"), "\n"), lambda line: F.btrim(line, F.lit(BLANKS))), lambda line: line != "")
    hashes = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("line"), F.octet_length(line).alias("size")))
    told = docs.select(hashes.alias("l")).filter(F.size("l") > 0).select("l", F.col("l.line").alias("h"), F.size("l").alias("n"))
    edge = F.array(F.lit(0).cast("long"))
    before, after = F.concat(edge, F.slice("h", F.lit(1), F.col("n") - 1)), F.concat(F.slice("h", F.lit(2), F.col("n") - 1), edge)
    places = told.select(F.explode(F.arrays_zip("l", before.alias("before"), after.alias("after"))).alias("p")).filter(F.col("p.l.size") <= SHORT_LINE)
    counted = places.groupBy(F.col("p.l.line").alias("line"), F.xxhash64("p.before", "p.after").alias("place")).agg(F.count("*").alias("n"))
    per_line = counted.groupBy("line").agg(F.count("*").alias("places"), F.sum("n").alias("n"))
    least = max(LEAST_SHARED, SHARED_BY * docs.count())
    return {row["line"] & (1 << 64) - 1 for row in per_line.filter((F.col("places") >= least) & (F.col("places") >= MOSTLY_DIFFERENT * F.col("n"))).collect()}


def failed_rule(line: bytes, shared: Collection[int] = ()) -> str | None:
    """The first rule that the line fails; ``shared`` are the hashes of lines that many documents have."""
    words = line.split()
    n = len(words)
    if not n:
        return None
    if shared:
        bare = line.strip(BLANKS.encode())
        if len(bare) <= SHORT_LINE and xxhash.xxh64_intdigest(bare, 42) in shared:
            return "shared"
    separators = sum(map(SEPARATORS.__contains__, words))
    if separators >= 3 and separators * 4 >= n:
        return "navigation"
    if n >= 4:
        ends = [word[-1:] for word in words]
        if 2 * sum(end in b"#*$%&<>!" for end in ends) > n:
            return "punctuation"
        if n >= 40 and not any(mark in line for mark in SENTENCE_MARKS):
            return "punctuation"
        if n >= 10 and 2 * Counter(words).most_common(1)[0][1] > n:
            return "repetition"
    if n < 40:
        small = line.lower()
        if any(notice in small for notice in NOTICES):
            return "boilerplate"
    return None


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    if len(numbers) == len(words):
        return 0
    # Windows are numbered exactly: one word is added at a time, renumbered before it could overflow.
    codes, size = ids[:n], len(numbers)
    for k in range(1, window):
        if size * len(numbers) >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
            size = int(codes.max()) + 1
        codes, size = codes * len(numbers) + ids[k : n + k], size * len(numbers)
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n + 1, dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(twice)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def judge(text: bytes, max_loss: float, shared: Collection[int] = ()) -> tuple:
    """Measures, verdict and the text without its failing lines."""
    words = text.split()
    seen: set[bytes] = set()
    duplicates, lost, shared_size, kept_lines = 0, 0, 0, []
    for line in text.split(b"\n"):
        if not line or line.isspace():
            kept_lines.append(line)
            continue
        duplicates += line in seen
        seen.add(line)
        rule = failed_rule(line, shared)
        if rule is None:
            kept_lines.append(line)
        elif rule == "shared":
            shared_size += len(line)
        else:
            lost += len(line)
    letters = b"".join(words)
    repeats = repeated_words(words)
    base_failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    own = len(text) - shared_size
    share = lost / own if own else float(bool(text))
    return (
        len(words), len(letters.decode()), len(text) - len(text.translate(None, SYMBOLS)), duplicates, repeats,
        base_failed, share, not base_failed and share <= max_loss, b"\n".join(kept_lines),
    )


def judge_lines(docs: DataFrame, text_col: str = "text", max_loss: float = 0.5, cleaned: bool = True) -> DataFrame:
    """(row, quality) per document: the input row as a struct, and what was found in its text.

    ``quality`` has the counts, ``base_failed``, the share of the text ``lost`` with failing lines,
    ``kept`` and, if wanted, the ``cleaned`` text. A null text has no words and fails. Rows are judged one by
    one, so repeated rows get equal results; an empty table gives an empty result. The documents are read
    twice: first for the lines that many of them share.
    """
    shared = shared_lines(docs, text_col)

    kinds = [*[pa.int64()] * 5, pa.bool_(), pa.float64(), pa.bool_(), pa.binary()]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost", "kept", "text"]

    @F.arrow_udf(RESULT)
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # A batch goes back in small parts, so its cleaned texts are never held together.
            for at in range(0, max(len(batch), 1), PART):
                found = [judge(text.as_py(), max_loss, shared) for text in batch.slice(at, PART)]
                if not cleaned:
                    found = [(*measures, None) for *measures, _ in found]
                *measures, kept = (pa.array(c, kind) for c, kind in zip(zip(*found) if found else [[]] * len(kinds), kinds, strict=True))
                yield pa.StructArray.from_arrays([*measures, kept.view(pa.string())], names=names)
        pa.default_memory_pool().release_unused()

    return docs.select(F.struct("*").alias("row"), quality.asNondeterministic()(utf8(text_col)).alias("quality"))


def clean_documents(docs: DataFrame, text_col: str = "text", max_loss: float = 0.5) -> DataFrame:
    """The documents that pass, with their failing lines removed; all columns keep their names."""
    judged = judge_lines(docs, text_col, max_loss).filter("quality.kept")
    return judged.select(*(F.col("quality.text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns))
