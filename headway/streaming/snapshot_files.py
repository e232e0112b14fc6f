"""Stream landed Parquet snapshot files into flattened updates, and report the files that cannot be read.

What is streamed is the list of landed files. Each micro-batch reads its files together; only when that
fails are they read in halves, until the damaged ones are found. A damaged file changes nothing, not even
by its sound rows, and gives one row in the errors folder. Every batch attempt writes to folders of its own
(:mod:`headway.streaming.sinks`), so a batch replayed after a restart loses and repeats nothing.
"""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from headway.operators.realtime import flatten_trip_updates
from headway.streaming.feed_files import BINARY_FILE_SCHEMA
from headway.streaming.sinks import attempt_path
from headway.streaming.trip_updates import POLL_TRIGGER


def _read_error(action) -> str | None:
    """Run ``action``; what went wrong if a file could not be read. Other errors are raised."""
    try:
        action()
    except (PySparkException, Py4JJavaError) as error:
        told = re.search(r"\[(FAILED_READ_FILE|CANNOT_READ_FILE)[^\n]*", str(error))
        if told is None:
            raise
        return told[0]
    return None


def start_snapshot_file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    updates_dir: str,
    errors_dir: str,
    checkpoint: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Updates and errors are read back with :func:`~headway.streaming.feed_files.read_updates` and
    :func:`~headway.streaming.feed_files.read_errors`."""

    def updates(paths: list[str]) -> DataFrame:
        reader = spark.read.schema(schema).option("ignoreCorruptFiles", False)
        landed = reader.parquet(*paths) if paths else spark.createDataFrame([], schema)
        return flatten_trip_updates(landed, dedupe=False)

    def damaged(paths: list[str]) -> list[tuple[str, str]]:
        error = _read_error(lambda: updates(paths).write.format("noop").mode("append").save())
        if error is None:
            return []
        half = len(paths) // 2
        return damaged(paths[:half]) + damaged(paths[half:]) if half else [(paths[0], error)]

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]  # the names of newly landed files
        write = lambda paths: updates(paths).write.parquet(attempt_path(updates_dir, batch_id))
        errors = damaged(paths) if _read_error(lambda: write(paths)) else []
        if errors:
            bad = {path for path, _ in errors}
            write([path for path in paths if path not in bad])
        spark.createDataFrame(errors, "path string, error string").write.parquet(attempt_path(errors_dir, batch_id))

    files = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = files.load(folder).select("path").writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_TRIGGER)
    return writer.start()
