"""Token files: one zstandard frame per document, with an index and a seek table at the end.

A file holds the documents of one range of ids in order. Each document's token ids (little-endian,
16 or 32 bits wide) are a zstandard frame of their own, so a reader decompresses only what it is
asked for. Two skippable frames follow, which ordinary zstandard tools pass over:

* the index: per document its id and the number of tokens;
* the seek table in the layout of the seekable format: per frame its compressed and decompressed
  size and the low 32 bits of the XXH64 of its content, then the number of frames, a flag byte and
  a magic number.

Writers give each attempt a file of its own and the catalog names the files of the attempts that
ended, so a task that runs twice after a lost executor changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import pin, utf8
from headway.llm.tokens import word_encoder
from headway.session import new_run_dir

SKIPPABLE_MAGIC = 0x184D2A5E
INDEX_MAGIC = 0x184D2A50
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
INDEX_ENTRY = np.dtype([("has_id", "u1"), ("doc_id", "<i8"), ("n_tokens", "<u8")])

#: A writer holds an index entry for each of its documents until the file ends.
DOCUMENTS_PER_FILE = 100_000
CATALOG = "path string, file_no int, width int, n_documents long, n_tokens long"
DOCUMENTS = "file_no int, position long, doc_id long, start long, n_tokens long, ids binary"


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:/") else f"file://{uri}")


def write_file(out, documents: Iterable[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write documents (id, ids as 32-bit bytes) to the open file; returns how many, and their tokens."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=1, write_checksum=False).compress
    entries, index = [], []
    for doc_id, ids in documents:
        body = ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
        frame = compress(body)
        out.write(frame)
        entries.append((len(frame), len(body), xxhash.xxh64_intdigest(body) & 0xFFFFFFFF))
        index.append((doc_id is not None, doc_id or 0, len(ids) // 4))
    listed = np.array(index, dtype=INDEX_ENTRY)
    frame = INDEX_MAGIC.to_bytes(4, "little") + listed.nbytes.to_bytes(4, "little") + listed.tobytes()
    out.write(frame)
    table = np.array(entries, dtype=ENTRY).tobytes()
    footer = len(entries).to_bytes(4, "little") + bytes([HAS_CHECKSUMS]) + SEEKABLE_MAGIC.to_bytes(4, "little")
    size = len(table) + len(footer)
    out.write(SKIPPABLE_MAGIC.to_bytes(4, "little") + size.to_bytes(4, "little") + table + footer)
    return len(index), int(listed["n_tokens"].sum())


def read_file(source, width: int, wanted: set[int] | None = None) -> Iterator[tuple[int, int | None, int, int, bytes]]:
    """(position, doc_id, start, n_tokens, ids as 32-bit bytes) of each document, or of the wanted ones.

    Only the footer, the index and the wanted frames are read. A damaged frame raises ValueError.
    """
    import zstandard

    size = source.size()
    source.seek(size - 9)
    footer = source.read(9)
    if int.from_bytes(footer[5:], "little") != SEEKABLE_MAGIC:
        raise ValueError("not a token file: the seek table is missing")
    n = int.from_bytes(footer[:4], "little")
    table_at = size - 9 - n * ENTRY.itemsize
    index_at = table_at - 8 - n * INDEX_ENTRY.itemsize
    source.seek(index_at)
    block = source.read(size - 9 - index_at)
    index = np.frombuffer(block, INDEX_ENTRY, n)
    entries = np.frombuffer(block, ENTRY, n, n * INDEX_ENTRY.itemsize + 8)
    starts = np.cumsum(index["n_tokens"], dtype=np.int64) - index["n_tokens"].astype(np.int64)
    at = np.cumsum(entries["compressed"], dtype=np.int64) - entries["compressed"]
    decompress = zstandard.ZstdDecompressor().decompress
    for i in range(n):
        doc_id = int(index["doc_id"][i]) if index["has_id"][i] else None
        if wanted is not None and doc_id not in wanted:
            continue
        source.seek(int(at[i]))
        body = decompress(source.read(int(entries["compressed"][i])), max_output_size=int(entries["size"][i]))
        if xxhash.xxh64_intdigest(body) & 0xFFFFFFFF != entries["checksum"][i]:
            raise ValueError(f"document {doc_id}: the frame does not match its checksum")
        ids = body if width == 4 else np.frombuffer(body, "<u2").astype("<u4").tobytes()
        yield i, doc_id, int(starts[i]), int(index["n_tokens"][i]), ids


def write_token_files(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, files: int | None = None
) -> DataFrame:
    """Encode every text and write token files in ascending id order; returns their catalog.

    A null text is empty and holds the end id only. Null ids come first; rows that share an id are
    all kept, in the order of their texts' hashes. An empty table gives an empty catalog.
    ``files`` defaults to one for 100,000 documents, and to the session's shuffle partitions at least.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-files")
    files = files or max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // DOCUMENTS_PER_FILE)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ordered = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = word_encoder(tokenizer, end_id)
        width = 2 if len(encoder.parts.ids) <= 1 << 16 else 4

        def documents():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    yield doc_id, encoder.encode(text)

        found = documents()
        first = next(found, None)
        if first is None:
            return
        number = TaskContext.get().partitionId()
        path = f"{folder}/part-{number:06d}-{uuid.uuid4().hex}.tokens"
        store, inner = _filesystem(path)
        store.create_dir(inner.rpartition("/")[0])

        def all_documents():
            yield first
            yield from found

        with store.open_output_stream(inner) as out:
            n_documents, n_tokens = write_file(out, all_documents(), width)
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "file_no": number, "width": width, "n_documents": n_documents, "n_tokens": n_tokens}],
            schema=pa.schema([("path", pa.string()), ("file_no", pa.int32()), ("width", pa.int32()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]),
        )

    return pin(ordered.select("doc_id", "text").mapInArrow(write, CATALOG), "token-catalog")


def read_token_files(catalog: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the cataloged files, or those asked for: file, position, id, start and ids.

    ``start`` counts the ids of all documents before it in the whole set. ``ids`` holds
    little-endian unsigned 32-bit integers. Each task reads its own files frame by frame.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file_no", pa.int32()), ("position", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                store, inner = _filesystem(row["path"])
                with store.open_input_file(inner) as source:
                    held, size = [], 0
                    for position, doc_id, start, n_tokens, ids in read_file(source, row["width"], wanted):
                        held.append((row["file_no"], position, doc_id, row["before"] + start, n_tokens, ids))
                        size += len(ids)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)

    # One row per file, so the running total over the whole set is small.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = catalog.select("path", "file_no", "width", before.alias("before"))
    return files.repartition(max(1, catalog.count()), "file_no").mapInArrow(read, DOCUMENTS)
