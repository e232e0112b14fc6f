"""Watch the realtime feed as its files land: polls, missed polls and late files per five minutes.

Files are grouped by when they were polled and by when they landed, both in five-minute windows. Files land
in the order of their landing time, so a group is complete soon after its landing window, and the
watermark then drops its state. A file listed twice adds nothing to the group's set. Every micro-batch
writes the groups that it changed; the newest state of each group counts, so a batch replayed after a
restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.functions.clock import epoch_seconds
from headway.schemas import POLL_INTERVAL_SECONDS
from headway.streaming.sinks import attempt_path
from headway.streaming.trip_updates import POLL_TRIGGER

WINDOW_SECONDS = 300
#: Files that took longer to land tell nothing about the feed's health.
MOST_LAG_SECONDS = 7200
#: By how much files may be read out of the order in which they landed.
DISORDER = "1 hour"


def poll_health_stream(snapshots: DataFrame) -> DataFrame:
    """Groups of files by poll window and landing window, each with its set of files."""
    feed_ts = F.coalesce(F.col("header.timestamp"), epoch_seconds("landed_at"))
    files = snapshots.select("snapshot_path", "landed_at", feed_ts.alias("feed_ts"), (epoch_seconds("landed_at") - feed_ts).alias("lag"))
    polled = F.timestamp_seconds(F.floor(F.col("feed_ts") / WINDOW_SECONDS) * WINDOW_SECONDS)
    return (
        files.where(F.col("lag") <= MOST_LAG_SECONDS)
        .withWatermark("landed_at", DISORDER)
        .groupBy(F.window("landed_at", f"{WINDOW_SECONDS} seconds").alias("landed"), polled.alias("window_start"))
        .agg(F.collect_set(F.struct("snapshot_path", "feed_ts", "lag")).alias("files"))
    )


def start_poll_health_stream(snapshots: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(attempt_path(out_dir, batch_id))

    writer = poll_health_stream(snapshots).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_TRIGGER)
    return writer.start()


def read_poll_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, files, polls, missed, late, max_lag) of every window polled so far."""
    groups = spark.read.parquet(out_dir).groupBy("window_start", "landed").agg(F.max_by("files", "batch_id").alias("files"))
    windows = groups.groupBy("window_start").agg(F.flatten(F.collect_list("files")).alias("f"))
    polls = F.size(F.array_distinct("f.feed_ts"))
    due = WINDOW_SECONDS // POLL_INTERVAL_SECONDS
    counts = {
        "files": F.size("f"),
        "polls": polls,
        "missed": F.greatest(F.lit(0), due - polls),
        "late": F.size(F.filter("f.lag", lambda lag: lag > POLL_INTERVAL_SECONDS)),
        "max_lag": F.array_max("f.lag"),
    }
    return windows.select("window_start", *(c.cast("bigint").alias(n) for n, c in counts.items()))
