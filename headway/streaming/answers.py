"""Answer lookup messages as they arrive, each from the predictions landed by its arrival time.

Messages stream in from landed files; a message delivered twice is dropped by a streaming
de-duplication on request_id. Each micro-batch reads the snapshots that have landed by then, so a
snapshot that lands while the stream runs is used by the next lookups. Answers go to a folder per
batch attempt (:mod:`headway.streaming.sinks`); a batch whose answers are already written in full is
not answered again after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headway.operators.lookups import parse_lookup_messages
from headway.streaming.sinks import attempt_path, is_written

MESSAGE_TRIGGER = "20 seconds"


def start_answer_stream(
    messages: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the stream; ``answer`` turns a batch's parsed messages into (request_id, response) rows
    and is called anew for every batch."""
    unique = messages.select("request_id", "session_id", "received_at", "body").dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        if is_written(batch.sparkSession, out_dir, batch_id):
            return
        held = batch.persist()  # the answers' plan reads the batch several times
        answer(parse_lookup_messages(held)).write.parquet(attempt_path(out_dir, batch_id))
        held.unpersist()

    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=MESSAGE_TRIGGER)
    return writer.start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """One response per message; an attempt cut off while it was written may have left some twice."""
    return spark.read.parquet(out_dir).select("request_id", "response").dropDuplicates(["request_id"])
