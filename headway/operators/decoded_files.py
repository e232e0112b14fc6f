"""Every field of decoded realtime files, one row per stop-time update, and files that cannot be decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_OK, STATUS_UNDECODABLE = "ok", "undecodable"


def feed_file_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of decoded files (:func:`~headway.sources.realtime_pb.decode_feed_messages`) with all fields as sent.

    A field that was not sent is null, not its default. A trip update without stops gives one row with the
    stop columns null, an undecodable file one row with a status only.
    """
    entities = snapshots.select(F.col("snapshot_path").alias("file_path"), "error", "header", F.posexplode_outer("entity").alias("entity_pos", "e"))
    told = entities.where("error IS NOT NULL OR e.trip_update IS NOT NULL")
    updates = told.select("*", F.posexplode_outer("e.trip_update.stop_time_update").alias("update_pos", "u"))
    return updates.select(
        "file_path",
        F.when(F.col("error").isNull(), STATUS_OK).otherwise(STATUS_UNDECODABLE).alias("status"),
        F.col("header.timestamp").alias("feed_ts"),
        "entity_pos",
        "update_pos",
        F.col("e.trip_update.trip.trip_id").alias("trip_id"),
        F.col("e.trip_update.trip.route_id").alias("route_id"),
        F.col("e.trip_update.trip.direction_id").alias("direction_id"),
        F.col("e.trip_update.trip.schedule_relationship").alias("trip_relationship"),
        F.col("u.stop_sequence").alias("stop_sequence"),
        F.col("u.stop_id").alias("stop_id"),
        F.col("u.arrival.time").alias("arrival_time"),
        F.col("u.arrival.delay").alias("arrival_delay"),
        F.col("u.departure.time").alias("departure_time"),
        F.col("u.departure.delay").alias("departure_delay"),
        F.col("u.schedule_relationship").alias("stop_relationship"),
    )
