"""The history of predictions, and lookups answered from what had landed when they arrived.

A map key's winning prediction only changes when a snapshot lands, so its history is a list of
stretches of landing time, each with one predicted arrival. A lookup at time t needs the stretches of
its (route, headsign, stop name) that contain t. That range join is made an equi-join by cutting time
into fixed buckets; a stretch is listed only under buckets in which its stop was asked for, so a
prediction that stays fresh for hours, or holds an absurd time, costs no more than the lookups do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import epoch_seconds
from headway.functions.parse import parse_int
from headway.operators.lookups import LOOKUP_FIELDS, TRIPLE, render_responses, with_status
from headway.operators.realtime import KEY, flatten_trip_updates
from headway.schemas import LOOKBACK_SECONDS, STATUS_OK

BUCKET_SECONDS = 300
#: 9999-12-31 23:59:59 UTC, the last second a timestamp is read as; later arrivals count as then.
LAST_SECOND = 253_402_300_799
_WINNER = ("feed_ts", "entity_pos", "update_pos", "snapshot_path", "arrival_time")


def landing_winners(snapshots: DataFrame, on_map: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(KEY, landed_at, w): the last update of each map key in what landed at one moment.

    ``on_map`` keeps the rows whose KEY is a key of the trip/stop map.
    """
    flat = flatten_trip_updates(snapshots.where(F.col("landed_at").isNotNull()), dedupe=False, keep=("landed_at",))
    accepted = flat.withColumn("trip_id", parse_int("trip_id")).where(F.col("trip_id").isNotNull())
    return on_map(accepted.groupBy(*KEY, "landed_at").agg(F.max(F.struct(*_WINNER)).alias("w")))


def prediction_history(snapshots: DataFrame, on_map: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(KEY, valid_from, valid_to, arrival_time): each key's predicted arrival over landing time."""
    return history_of_landings(landing_winners(snapshots, on_map))


def history_of_landings(per_landing: DataFrame) -> DataFrame:
    """(KEY, valid_from, valid_to, arrival_time) from one winner (KEY, landed_at, w) per key and landing time.

    One row per longest stretch in which the arrival stays the same; 0, an erased prediction, is a
    value like any other. valid_to is null in a key's last row. The ordered pass over a key is bounded by
    the number of landings.
    """
    landings = Window.partitionBy(*KEY).orderBy("landed_at")
    running = per_landing.select(
        *KEY,
        F.col("landed_at").alias("valid_from"),
        F.max("w").over(landings.rowsBetween(Window.unboundedPreceding, Window.currentRow))["arrival_time"].alias("arrival_time"),
    )
    stretches = Window.partitionBy(*KEY).orderBy("valid_from")
    changed = running.withColumn("_before", F.lag("arrival_time").over(stretches)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("arrival_time"))
    )
    return changed.select(*KEY, "valid_from", F.lead("valid_from").over(stretches).alias("valid_to"), "arrival_time")


def fresh_stretches(history: DataFrame) -> DataFrame:
    """(KEY, valid_from, valid_until, arrival_time): the part of each stretch in which a lookup may use
    its prediction, which ends 180 seconds after the predicted arrival at the latest."""
    stale_at = F.timestamp_seconds(F.least("arrival_time", F.lit(LAST_SECOND - LOOKBACK_SECONDS)) + LOOKBACK_SECONDS)
    return history.where(F.col("arrival_time") > 0).select(
        *KEY, "valid_from", F.least("valid_to", stale_at).alias("valid_until"), "arrival_time"
    ).where(F.col("valid_from") < F.col("valid_until"))


def _bucket(ts) -> F.Column:
    return F.floor(epoch_seconds(ts) / F.lit(BUCKET_SECONDS))


def arrivals_as_of_arrival(statused: DataFrame, trip_map: DataFrame, stretches: DataFrame) -> DataFrame:
    """Per ok lookup: sorted arrivals of its triple fresh and landed at its received_at."""
    asked = statused.where(F.col("status") == STATUS_OK).select(
        "request_id", "pos", *TRIPLE, "received_at", _bucket("received_at").alias("bucket")
    )
    asked_buckets = asked.groupBy(*TRIPLE).agg(F.collect_set("bucket").alias("_buckets"))
    first, last = _bucket("valid_from"), _bucket("valid_until")
    live_rows = trip_map.select(*TRIPLE, *KEY).join(asked_buckets, TRIPLE).join(stretches, KEY).select(
        *TRIPLE,
        "valid_from",
        "valid_until",
        "arrival_time",
        F.explode(F.filter("_buckets", lambda b: b.between(first, last))).alias("bucket"),
    )
    hits = asked.join(live_rows, [*TRIPLE, "bucket"]).where(
        (F.col("valid_from") <= F.col("received_at")) & (F.col("received_at") < F.col("valid_until"))
    )
    return hits.groupBy("request_id", "pos").agg(F.sort_array(F.collect_list("arrival_time")).alias("_found"))


def answer_as_of_arrival(
    parsed_messages: DataFrame, map_routes: DataFrame, trip_map: DataFrame, stretches: DataFrame
) -> DataFrame:
    """One response per message, each lookup answered from predictions landed by its arrival.

    ``stretches`` are rows of :func:`fresh_stretches`; ``trip_map`` needs to hold at least the map rows
    of their trips.
    """
    statused = with_status(parsed_messages, map_routes)
    found = arrivals_as_of_arrival(statused, trip_map, stretches)
    answered = statused.join(found, ["request_id", "pos"], "left").withColumn(
        "arrival_times",
        F.when(F.col("status") == STATUS_OK, F.coalesce(F.col("_found"), F.array().cast("array<bigint>"))),
    )
    return render_responses(answered.select("request_id", "is_array", "pos", *LOOKUP_FIELDS, "status", "arrival_times"))
