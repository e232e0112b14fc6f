"""Stream GTFS-Realtime feed files (protobuf) as they land into flattened trip updates.

Each landed file is read once (a streaming de-duplication on its path drops a file listed again),
decoded on the executors, and split per micro-batch: decoded snapshots are flattened into the
updates folder, undecodable files are reported in the errors folder, each batch attempt in a folder
of its own (:mod:`headway.streaming.sinks`). A failed file changes nothing else. A batch replayed
after a restart writes equal rows again, which :func:`read_updates` and :func:`read_errors` drop, so
nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headway.operators.realtime import flatten_trip_updates
from headway.sources.realtime_pb import decode_feed_messages, decoded, failed
from headway.streaming.sinks import SINK_PARTITIONS, attempt_path
from headway.streaming.trip_updates import POLL_TRIGGER

# The fixed schema of the binaryFile source, which streaming readers must be given.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def feed_file_stream(spark: SparkSession, landing_dir: str, glob: str = "*.pb") -> DataFrame:
    """Decoded snapshot rows (with ``error``) of feed files as they land, each path once."""
    payloads = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .load(landing_dir)
    )
    return decode_feed_messages(payloads.dropDuplicates(["path"]))


def start_feed_file_stream(
    spark: SparkSession,
    landing_dir: str,
    updates_dir: str,
    errors_dir: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        flatten_trip_updates(decoded(batch), dedupe=False).write.parquet(attempt_path(updates_dir, batch_id))
        failed(batch).write.parquet(attempt_path(errors_dir, batch_id))
        batch.unpersist()

    writer = feed_file_stream(spark, landing_dir).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_TRIGGER)
    return writer.start()


def read_updates(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Flattened updates of every decoded file, once each."""
    return spark.read.parquet(updates_dir).drop(*SINK_PARTITIONS).distinct()


def read_errors(spark: SparkSession, errors_dir: str) -> DataFrame:
    """One row per file that could not be decoded."""
    return spark.read.parquet(errors_dir).drop(*SINK_PARTITIONS).distinct()
