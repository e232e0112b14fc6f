"""How soon fresher predictions landed after each lookup.

Lookup messages and landed files are both streamed and joined on time: a file matches the messages that
arrived in the minute before it. Both sides carry watermarks, so what can match no more is dropped. The
join needs equal keys, so each message stands in its own minute and the next, and a file in its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.streaming.sinks import attempt_path
from headway.streaming.trip_updates import POLL_TRIGGER

WAIT_SECONDS = 60
#: By how much messages and files may be read out of the order of their times.
DISORDER = "10 minutes"


def next_poll_stream(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(request_id, landed): one row per message with null, and one per file that lands in its minute."""
    asked = messages.select("request_id", "received_at").withWatermark("received_at", DISORDER)
    landed = snapshots.select("snapshot_path", "landed_at").withWatermark("landed_at", DISORDER)
    minute = lambda ts: F.floor(F.unix_micros(ts) / F.lit(WAIT_SECONDS * 1_000_000))
    first = minute("received_at")
    pairs = asked.withColumn("minute", F.explode(F.array(first, first + 1))).join(
        landed.withColumn("_minute", minute("landed_at")),
        F.expr(f"minute = _minute AND landed_at > received_at AND landed_at <= received_at + INTERVAL {WAIT_SECONDS} SECONDS"),
    )
    found = F.struct("landed_at", "snapshot_path")
    return pairs.select("request_id", found.alias("landed")).unionByName(
        asked.select("request_id", F.lit(None).cast("struct<landed_at: timestamp, snapshot_path: string>").alias("landed"))
    )


def start_next_poll_stream(messages: DataFrame, snapshots: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("request_id").agg(F.min("landed").alias("landed")).write.parquet(attempt_path(out_dir, batch_id))

    writer = next_poll_stream(messages, snapshots).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_TRIGGER)
    return writer.start()


def read_next_polls(spark: SparkSession, out_dir: str) -> DataFrame:
    """(request_id, landed_at, snapshot_path): the first file after each message, null if none came in time.

    A message delivered twice, or a batch replayed after a restart, gives the same first file again.
    """
    return spark.read.parquet(out_dir).groupBy("request_id").agg(F.min("landed").alias("landed")).select("request_id", "landed.*")
