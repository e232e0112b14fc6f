"""Fill-in-the-middle transformation over seekable compressed texts.

A text is stored as independent zstandard frames, each with the number of units and of code points
before it; a unit is a run of ASCII letters or any other single character. Two cuts split a text into
prefix, middle and suffix. Only the frames that hold a cut are decompressed and compressed again; all
others go into the output as they are. Digests and restored texts are read frame by frame, so no more
than a frame of a text is decompressed at once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import pin, utf8

#: Bytes of text in a frame; a longer unit makes its frame longer.
FRAME = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: In which order the parts come, by form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

STORED = "struct<n_units: long, n_chars: long, marked: boolean, frames: array<struct<units: long, chars: long, data: binary>>>"
OUTPUT = "struct<form: string, prefix_chars: long, middle_chars: long, frames: array<binary>>"


def unit_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which the units begin."""
    raw = np.frombuffer(text, dtype=np.uint8)
    letters = LETTERS[raw]
    starts = (raw & 0xC0) != 0x80
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return np.flatnonzero(starts)


def count_chars(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))


def to_frames(text: bytes, compress, frame: int = FRAME) -> dict:
    """The text as frames that begin at units, with the counts before each."""
    starts = unit_starts(text)
    first = np.unique(np.searchsorted(starts, np.arange(0, len(text), frame)))
    first = first[first < len(starts)]
    edges = [*starts[first].tolist(), len(text)]
    frames, chars = [], 0
    for units, a, b in zip(first.tolist(), edges, edges[1:]):
        part = text[a:b]
        frames.append({"units": units, "chars": chars, "data": compress(part)})
        chars += count_chars(part)
    return {"n_units": len(starts), "n_chars": chars, "marked": any(m in text for m in (PREFIX, SUFFIX, MIDDLE)), "frames": frames}


def store_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, stored): all other columns as a struct, and the text as frames, in a table of its own.

    A null text is empty and has no frames. Rows are stored one by one; an empty table stays empty.
    """
    frame = pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])
    kind = pa.struct([("n_units", pa.int64()), ("n_chars", pa.int64()), ("marked", pa.bool_()), ("frames", pa.list_(frame))])

    @F.arrow_udf(STORED)
    def store(texts: pa.Array) -> pa.Array:
        import zstandard

        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([to_frames(text.as_py(), compress) for text in texts], kind)

    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return pin(docs.select(F.struct(*others).alias("row"), store.asNondeterministic()(utf8(text_col)).alias("stored")), "framed-texts")


class _Cut:
    """A place between two units: its frame, and the text of that frame on either side."""

    def __init__(self, stored: dict, unit: int, decompress):
        frames = stored["frames"]
        if unit == stored["n_units"]:
            self.frame, self.at, self.text, self.chars = len(frames), 0, b"", stored["n_chars"]
            return
        self.frame = bisect_right(frames, unit, key=lambda f: f["units"]) - 1
        found = frames[self.frame]
        self.text = decompress(found["data"])
        self.at = int(unit_starts(self.text)[unit - found["units"]])
        self.chars = found["chars"] + count_chars(self.text[: self.at])


def rearrange(stored: dict, first: int, second: int, form: str, compress, decompress) -> dict:
    """The text cut at two units, as frames in the order of the form, each part behind its marker."""
    frames = stored["frames"]
    a, b = _Cut(stored, first, decompress), _Cut(stored, second, decompress)

    def between(start: _Cut | None, end: _Cut | None) -> Iterator[bytes | dict]:
        """Texts of cut frames as bytes, whole frames as they are stored."""
        at, last = (start.frame if start else 0), (end.frame if end else len(frames))
        if start and end and start.frame == end.frame:
            yield start.text[start.at : end.at]
            return
        if start and start.text:
            yield start.text[start.at :]
            at += 1
        yield from frames[at:last]
        if end and end.text:
            yield end.text[: end.at]

    parts = {PREFIX: (None, a), MIDDLE: (a, b), SUFFIX: (b, None)}
    out, loose = [], b""
    for marker in FORMS[form]:
        loose += marker
        for piece in between(*parts[marker]):
            if isinstance(piece, bytes):
                loose += piece
                continue
            if loose:
                out.append(compress(loose))
                loose = b""
            out.append(piece["data"])
    if loose:
        out.append(compress(loose))
    return {"form": form, "prefix_chars": a.chars, "middle_chars": b.chars - a.chars, "frames": out}


def fill_in_middle(stored: DataFrame, id_col: str = "doc_id", seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """(row, n_units, output) per stored text: its form, part lengths and the new text as frames.

    Cuts and form are drawn from the SHA-256 of ``seed:id`` (nothing stands for a null id), so repeated
    ids are treated alike. ``percent`` of the texts are rearranged, ``suffix_first`` percent of these with
    the suffix before the prefix. Empty texts and texts that hold a marker stay plain, with null lengths.
    """
    kind = pa.struct([("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("frames", pa.list_(pa.binary()))])

    @F.arrow_udf(OUTPUT)
    def transform(texts: pa.Array, draws: pa.Array) -> pa.Array:
        import zstandard

        compress, decompress = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
        rows = []
        for text, draw in zip(texts, draws, strict=True):
            text, (h1, h2, h3, h4) = text.as_py(), draw.as_py()
            n = text["n_units"]
            if not n or text["marked"] or h3 % 100 >= percent:
                rows.append({"form": "plain", "frames": [f["data"] for f in text["frames"]]})
                continue
            first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
            rows.append(rearrange(text, first, second, "spm" if h4 % 100 < suffix_first else "psm", compress, decompress))
        return pa.array(rows, kind)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"row.`{id_col}`").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))
    return stored.select("row", F.col("stored.n_units").alias("n_units"), transform.asNondeterministic()("stored", draws).alias("output"))


def read_frames(frames: list[bytes], start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """The text from one byte to another, frame by frame; frames outside are not decompressed."""
    import zstandard

    decompress, at = zstandard.ZstdDecompressor().decompress, 0
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if at + size > start and (end is None or at < end):
            yield decompress(frame)[max(0, start - at) : None if end is None else end - at]
        at += size


def restore(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text, in pieces, from the output and its form alone."""
    if form == "plain":
        yield from read_frames(frames)
        return
    # No part holds a marker, so each is found by reading on from the one before.
    found, at, tail = {}, 0, b""
    markers = list(FORMS[form])
    for text in read_frames(frames):
        text = tail + text
        place = 0
        while markers and (hit := text.find(markers[0], place)) >= 0:
            place = hit + len(markers[0])
            found[markers.pop(0)] = (at + hit, at + place)
        tail = text[max(place, len(text) - 2) :]
        at += len(text) - len(tail)
    ends = dict(zip(FORMS[form], [*(found[m][0] for m in FORMS[form][1:]), None]))
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from read_frames(frames, found[marker][1], ends[marker])


def digests(frames: str, form: str) -> Column:
    """SHA-256 of each output and of the text restored from it, read frame by frame."""

    def digest(pieces: Iterator[bytes]) -> str:
        state = hashlib.sha256()
        for piece in pieces:
            state.update(piece)
        return state.hexdigest()

    @F.arrow_udf("struct<output_sha256: string, restored_sha256: string>")
    def both(frames: pa.Array, forms: pa.Array) -> pa.Array:
        rows = [(f.as_py(), form.as_py()) for f, form in zip(frames, forms, strict=True)]
        found = [digest(read_frames(f)) for f, _ in rows], [digest(restore(f, form)) for f, form in rows]
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in found], names=["output_sha256", "restored_sha256"])

    return both(frames, form)
