"""Keep one current prediction per city map key as snapshots land.

Each micro-batch is reduced to the last update per key, checked against the trip/stop map from the
updates' side, and merged into the stored predictions: the greatest (feed_ts, entity_pos, update_pos,
snapshot_path) stays. The merged table is written as a new version and then committed
(:mod:`headway.plans.storage`), so readers see all of a snapshot or none of it, and a refresh costs
what the current predictions cost, however many snapshots came before.

The merge gives the same rows for any order, grouping or repetition of snapshots, so a batch replayed
after a restart changes nothing. A key missing from later snapshots keeps its last value. The map's
keys change when the schedule is rebuilt: start the stream with a fresh store and checkpoint then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.operators.realtime import KEY, flatten_trip_updates, latest_updates
from headway.plans import storage
from headway.streaming.trip_updates import POLL_TRIGGER

TABLE = "predictions"
_WINNER = ("feed_ts", "entity_pos", "update_pos", "snapshot_path", "arrival_time")


def merge_predictions(spark: SparkSession, store: str, updates: DataFrame) -> None:
    """Publish the stored predictions with ``updates`` (rows of latest_updates) merged in."""
    merged = updates.select(*KEY, *_WINNER)
    if storage.current_version(spark, store) is not None:
        merged = merged.unionByName(storage.read_current(spark, store, TABLE))
    best = merged.groupBy(*KEY).agg(F.max(F.struct(*_WINNER)).alias("w"))
    storage.publish(spark, store, {TABLE: best.select(*KEY, "w.*")})


def read_predictions(spark: SparkSession, store: str) -> DataFrame:
    """Current prediction per map key, as of the last committed micro-batch."""
    return storage.read_current(spark, store, TABLE).select(*KEY, "arrival_time", "feed_ts", "entity_pos", "update_pos")


def start_live_map_stream(
    snapshots: DataFrame,
    on_map: Callable[[DataFrame], DataFrame],
    store: str,
    checkpoint: str,
    available_now: bool = False,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start the stream; ``on_map`` keeps the updates whose key is on the trip/stop map, and
    ``after_batch()`` runs once a batch's predictions are published."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_updates(flatten_trip_updates(batch, dedupe=False))
        merge_predictions(batch.sparkSession, store, on_map(latest))
        if after_batch is not None:
            after_batch()

    writer = snapshots.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_TRIGGER)
    return writer.start()
