"""The store from which lookups are answered as of their arrival, fed by each snapshot once.

Snapshots are reduced to one winning update per map key and landing time as they land, and filed by the hour.
Once an hour the winners of all that came before are written as a base. A lookup needs the last base before it
and what was filed since, so its cost does not grow with the history.

What lands late, behind a base that is there already, is filed under that base's hour with its true landing
time, so every reader of that base or an earlier one still finds it. All steps take the greatest update, and a
batch filed twice after a restart changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.functions.clock import epoch_seconds
from headway.operators.asof import landing_winners
from headway.operators.realtime import KEY
from headway.plans import storage
from headway.streaming.trip_updates import POLL_TRIGGER

HOUR = 3600
LANDINGS = (
    "trip_id int, route_id string, direction_id int, stop_id string, landed_at timestamp, "
    "w struct<feed_ts: bigint, entity_pos: int, update_pos: int, snapshot_path: string, arrival_time: bigint>"
)


def _hours(spark: SparkSession, folder: str) -> dict[int, str]:
    """Complete folders by hour."""
    return {int(name.removeprefix("hour=").partition("-")[0]): f"{folder}/{name}" for name in storage.folders(spark, folder) if name.startswith("hour=")}


def _bases(spark: SparkSession, store: str) -> dict[int, str]:
    return {hour: path for hour, path in _hours(spark, f"{store}/bases").items() if storage.exists(spark, f"{path}/_SUCCESS")}


def start_filing_stream(
    spark: SparkSession, snapshots: DataFrame, on_map: Callable[[DataFrame], DataFrame], store: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """File the winners of newly landed snapshots; ``on_map`` keeps the rows whose KEY is on the trip/stop map."""

    def file(batch: DataFrame, batch_id: int) -> None:
        newest = max(_bases(spark, store), default=0)
        hour = F.greatest(F.floor(epoch_seconds("landed_at") / HOUR) * HOUR, F.lit(newest))
        landing_winners(batch, on_map).withColumn("hour", hour).write.mode("append").partitionBy("hour").parquet(f"{store}/landings")

    writer = snapshots.writeStream.foreachBatch(file).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_TRIGGER)
    return writer.start()


def landings_since(spark: SparkSession, store: str, moment: int) -> DataFrame:
    """(KEY, landed_at, w): all that can decide a prediction at or after ``moment``, in epoch seconds.

    What the last base before that moment holds counts as landed at its hour.
    """
    bases = {hour: path for hour, path in _bases(spark, store).items() if hour <= moment}
    start = max(bases, default=0)
    filed = [path for hour, path in _hours(spark, f"{store}/landings").items() if hour >= start]
    columns = [*KEY, "landed_at", "w"]
    parts = [spark.read.parquet(*filed).select(*columns)] if filed else []
    if bases:
        parts.append(spark.read.parquet(bases[start]).withColumn("landed_at", F.timestamp_seconds(F.lit(start))).select(*columns))
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], LANDINGS))


def add_base(spark: SparkSession, store: str) -> None:
    """Write the winners of all hours before the newest one, unless they are there."""
    newest, last = max(_hours(spark, f"{store}/landings"), default=0), max(_bases(spark, store), default=0)
    if newest <= last:
        return
    earlier = landings_since(spark, store, last).where(epoch_seconds("landed_at") < newest)
    winners = earlier.groupBy(*KEY).agg(F.max("w").alias("w"))
    winners.write.parquet(f"{store}/bases/hour={newest}-{uuid.uuid4().hex[:12]}")
