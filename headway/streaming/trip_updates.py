"""Stream landed snapshots into flattened stop-time updates, once each.

A snapshot file listed twice is dropped by a streaming de-duplication on its path (one state entry
per file). The file sink commits each micro-batch through its own metadata log, so a restart from
the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from headway.operators.realtime import flatten_trip_updates

POLL_TRIGGER = "20 seconds"


def trip_update_stream(snapshots: DataFrame) -> DataFrame:
    """Flattened updates of each distinct snapshot path of a streaming snapshot DataFrame."""
    return flatten_trip_updates(snapshots.dropDuplicates(["snapshot_path"]), dedupe=False)


def start_trip_update_stream(
    snapshots: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    writer = (
        trip_update_stream(snapshots)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_TRIGGER)
    return writer.start()
