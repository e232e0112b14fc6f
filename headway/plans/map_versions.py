"""Hourly versions of the live map, of which only the newest stay in storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.clock import epoch_seconds
from headway.functions.parse import parse_int
from headway.operators.realtime import KEY, flatten_trip_updates
from headway.plans import storage
from headway.session import new_run_dir

_ORDER = ("feed_ts", "entity_pos", "update_pos", "snapshot_path")


def _hour(at: str) -> Column:
    """Epoch second at which the hour began."""
    return F.floor(epoch_seconds(at) / 3600) * 3600


def hourly_predictions(snapshots: DataFrame, on_map: Callable[[DataFrame], DataFrame], hours: list[int]) -> DataFrame:
    """(hour, KEY, arrival_time and its order): what the live map held at the end of each of the ``hours``.

    Updates are first reduced to one winner per key and hour; a key's winner then stays for all later hours
    until a greater one lands. ``on_map`` keeps the rows whose KEY is a key of the trip/stop map.
    """
    flat = flatten_trip_updates(snapshots, dedupe=False, keep=("landed_at",)).withColumn("trip_id", parse_int("trip_id"))
    winner = F.max(F.struct(*_ORDER, "arrival_time")).alias("w")
    per_hour = on_map(flat.where("trip_id IS NOT NULL").groupBy(*KEY, _hour("landed_at").alias("hour")).agg(winner))
    by_key = per_hour.groupBy(*KEY).agg(F.collect_list(F.struct("hour", "w")).alias("held"))  # one entry per hour
    versions = by_key.select(*KEY, "held", F.explode(F.array(*map(F.lit, hours)).cast("array<bigint>")).alias("hour"))
    best = F.array_max(F.transform(F.filter("held", lambda h: h["hour"] <= F.col("hour")), lambda h: h["w"]))
    return versions.withColumn("w", best).where("w IS NOT NULL").select("hour", *KEY, "w.arrival_time", *(f"w.{c}" for c in _ORDER[:3]))


def publish_and_retire(spark: SparkSession, snapshots: DataFrame, on_map: Callable[[DataFrame], DataFrame], keep: int) -> tuple[str, DataFrame]:
    """Store the live map of every hour in which a snapshot landed, then remove all but the newest ``keep``.

    Returns the store, with a folder ``hour=<epoch second>`` per version, and (version, predictions, kept).
    Only versions that this very run has stored are removed, the newest never.
    """
    store = new_run_dir(spark, "map-versions")
    hours = sorted(row["hour"] for row in snapshots.select(_hour("landed_at").alias("hour")).distinct().collect())
    hourly_predictions(snapshots, on_map, hours).write.partitionBy("hour").parquet(store)
    sizes = {row["hour"]: row["n"] for row in spark.read.parquet(store).groupBy("hour").agg(F.count(F.lit(1)).alias("n")).collect()}
    newest = set(hours[-max(keep, 1) :])
    for hour in sizes.keys() - newest:
        files, folder = storage.file_system(spark, f"{store}/hour={hour}")
        files.delete(folder, True)
    left = [(hour, sizes.get(hour, 0), hour in newest) for hour in hours]
    return store, spark.createDataFrame(left, "hour bigint, predictions bigint, kept boolean").select(
        F.timestamp_seconds("hour").alias("version"), "predictions", "kept"
    )
