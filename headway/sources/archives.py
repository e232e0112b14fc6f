"""Unpack landed feed archives (zip) into one folder per feed, on the executors.

Archives are spread over tasks, which open them through pyarrow's filesystem layer (local, HDFS or
object store), copy every member to ``<out>/<feed>/<member>`` piece by piece, and count each
member's CSV records after the header. An archive that cannot be opened gives one ``corrupt`` row; a
listed feed with no archive gives one ``missing`` row; neither stops the other archives.
"""

from __future__ import annotations

import sys
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.session import local_path
from headway.sources.files import list_files

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
STATUS_OK, STATUS_CORRUPT, STATUS_MISSING = "ok", "corrupt", "missing"


#: Bytes of a member that are held at once.
CHUNK = 1 << 20


def _copy(source, out) -> int:
    """Write ``source`` to ``out`` piece by piece; returns its CSV records after the header row.

    Counted on the bytes, so the encoding and the length of fields do not matter; quoted line breaks
    stay inside their record.
    """
    ends, quoted, last = 0, False, b""
    while chunk := source.read(CHUNK):
        out.write(chunk)
        data = np.frombuffer(chunk, dtype=np.uint8)
        inside = np.bitwise_xor.accumulate(data == ord('"')) ^ quoted
        ends += int(np.count_nonzero((data == ord("\n")) & ~inside))
        quoted, last = bool(inside[-1]), chunk[-1:]
    return max(ends + (last not in (b"", b"\n")) - 1, 0)


def _unpacker(out_dir: str):
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(out_dir)
        for feed, path in (row for batch in batches for row in zip(batch["feed"], batch["path"])):
            rows = []
            store, inner = pafs.FileSystem.from_uri(path)
            # The archive is read where it lies, so neither it nor a member has to fit in memory.
            with store.open_input_file(inner) as landed:
                try:
                    archive = zipfile.ZipFile(landed)
                    # Every member is read once before any is written, so a damaged archive leaves no files.
                    if archive.testzip() is not None:
                        raise zipfile.BadZipFile
                except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, ValueError):
                    yield pd.DataFrame([(feed, None, None, STATUS_CORRUPT)], columns=RESULT_SCHEMA.names)
                    continue
                target = f"{root.rstrip('/')}/{feed}"
                filesystem.create_dir(target, recursive=True)
                for member in archive.infolist():
                    if member.is_dir():
                        continue
                    name = member.filename.rsplit("/", 1)[-1]
                    with archive.open(member) as packed, filesystem.open_output_stream(f"{target}/{name}") as out:
                        rows.append((feed, name, _copy(packed, out), STATUS_OK))
            yield pd.DataFrame(rows, columns=RESULT_SCHEMA.names)

    return unpack


def unpack_feed_archives(spark: SparkSession, archive_dir: str, feeds: list[str], out_dir: str) -> DataFrame:
    """Unpack ``<archive_dir>/<feed>.zip`` for every listed feed into ``<out_dir>/<feed>/``.

    Returns one row per member of each good archive (status ok, data lines counted), one corrupt row
    per unreadable archive and one missing row per listed feed without an archive. ``out_dir`` must
    not exist yet: a run only ever writes (and, when a task is retried, rewrites) its own files.
    """
    from headway.plans.storage import exists

    if exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} already exists; unpack each run into a new folder")
    # Ship this module's task code by value, so executors need no copy of the package.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    present = [(path.rsplit("/", 1)[-1].removesuffix(".zip"), local_path(path)) for path in list_files(spark, archive_dir, ".zip")]
    wanted = [(feed, path) for feed, path in present if feed in set(feeds)]
    found = spark.createDataFrame(wanted, "feed string, path string")
    unpacked = found.repartition(max(1, len(wanted)), "path").mapInPandas(_unpacker(out_dir), RESULT_SCHEMA)
    listed = spark.createDataFrame([(f,) for f in feeds], "feed string")
    missing = listed.join(found, "feed", "left_anti").select(
        "feed",
        F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("bigint").alias("lines"),
        F.lit(STATUS_MISSING).alias("status"),
    )
    return unpacked.unionByName(missing)
