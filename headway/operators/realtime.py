"""GTFS-Realtime trip updates: flatten, last write wins, apply to the trip/stop map, and report.

Realtime predictions are never written into the map itself. They are kept apart, one row per update
KEY (trip_id, route_id, direction_id, stop_id), and joined to the immutable map when read. The winner
for a KEY is the update with the greatest ORD (feed_ts, entity_pos, update_pos), then the greatest
snapshot path; a max over that struct is order-independent and idempotent, so snapshots may arrive
late, twice, or in any grouping and the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import clock_seconds, epoch_seconds
from headway.functions.parse import parse_int
from headway.operators.joins import never_broadcast
from headway.operators.ordering import previous_in_order
from headway.schemas import LOOKBACK_SECONDS, POLL_INTERVAL_SECONDS, UPDATE_KEY

KEY = list(UPDATE_KEY)
FLAT_COLUMNS = (
    "snapshot_path",
    "feed_ts",
    "entity_pos",
    "update_pos",
    "trip_id",
    "route_id",
    "direction_id",
    "stop_id",
    "arrival_time",
)


def flatten_trip_updates(snapshots: DataFrame, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per stop-time update of each entity that has a trip update with a trip.

    feed_ts is the poll time from the header, else the landing time in whole seconds. Absent ids
    read as '', an absent direction as 0 and an absent arrival as 0. With ``dedupe`` a snapshot
    landed twice under the same path gives its rows once (copies flatten to equal rows, so a
    plain distinct suffices and pre-aggregates map-side). ``keep`` carries further snapshot
    columns (such as landed_at) through to every update row.
    """
    # Trips and stop updates are taken out as parallel arrays before the generator, so the Parquet
    # scan reads only those branches of each entity (not ids, flags, delays or alerts). A missing
    # trip update has no trip either, so one null test on the trip covers both.
    zipped = snapshots.select(
        *keep,
        "snapshot_path",
        F.coalesce(F.col("header.timestamp"), epoch_seconds("landed_at")).alias("feed_ts"),
        F.arrays_zip(
            F.col("entity.trip_update.trip").alias("trip"),
            F.col("entity.trip_update.stop_time_update").alias("updates"),
        ).alias("entities"),
    )
    entities = zipped.select(
        *keep, "snapshot_path", "feed_ts", F.posexplode("entities").alias("entity_pos", "e")
    ).where(F.col("e.trip").isNotNull())
    updates = entities.select(
        *keep,
        "snapshot_path",
        "feed_ts",
        "entity_pos",
        F.col("e.trip.trip_id").alias("trip_text"),
        F.col("e.trip.route_id").alias("route_text"),
        F.col("e.trip.direction_id").alias("direction"),
        F.posexplode("e.updates").alias("update_pos", "u"),
    )
    flat = updates.select(
        *keep,
        "snapshot_path",
        F.col("feed_ts").cast("bigint").alias("feed_ts"),
        F.col("entity_pos").cast("int").alias("entity_pos"),
        F.col("update_pos").cast("int").alias("update_pos"),
        F.coalesce("trip_text", F.lit("")).alias("trip_id"),
        F.coalesce("route_text", F.lit("")).alias("route_id"),
        F.coalesce("direction", F.lit(0)).cast("int").alias("direction_id"),
        F.coalesce(F.col("u.stop_id"), F.lit("")).alias("stop_id"),
        F.coalesce(F.col("u.arrival.time"), F.lit(0)).cast("bigint").alias("arrival_time"),
    )
    return flat.distinct() if dedupe else flat


def rejected_updates(flat: DataFrame) -> DataFrame:
    """Updates whose trip id text is not a 32-bit decimal integer, with snapshot and positions."""
    return flat.where(parse_int("trip_id").isNull()).select(
        "snapshot_path", "feed_ts", "entity_pos", "update_pos", "trip_id"
    )


def latest_updates(flat: DataFrame) -> DataFrame:
    """Last write wins per KEY, across and within snapshots.

    Updates with a non-numeric trip id are dropped here (see :func:`rejected_updates`) without
    affecting the others. The max over the ORD struct pre-aggregates map-side, so a hot key costs
    one row per partition in the shuffle.
    """
    accepted = flat.withColumn("trip_id", parse_int("trip_id")).where(F.col("trip_id").isNotNull())
    winner = F.max(F.struct("feed_ts", "entity_pos", "update_pos", "snapshot_path", "arrival_time")).alias("w")
    return accepted.groupBy(*KEY).agg(winner).select(
        *KEY,
        F.col("w.arrival_time").alias("arrival_time"),
        F.col("w.feed_ts").alias("feed_ts"),
        F.col("w.entity_pos").alias("entity_pos"),
        F.col("w.update_pos").alias("update_pos"),
        F.col("w.snapshot_path").alias("snapshot_path"),
    )


def apply_updates(trip_map: DataFrame, predictions: DataFrame) -> DataFrame:
    """The map with each row's arrival_time taken from the prediction of its KEY, else 0.

    Same row count as the map; unmatched predictions add nothing. Applying again gives the same rows.
    """
    new = never_broadcast(predictions.select(*KEY, F.col("arrival_time").alias("_new")))
    joined = trip_map.drop("arrival_time").join(new, KEY, "left")
    return joined.select(
        "trip_id",
        "trip_headsign",
        "route_id",
        "stop_name",
        "stop_id",
        "stop_seq",
        "direction_id",
        F.coalesce(F.col("_new"), F.lit(0)).cast("bigint").alias("arrival_time"),
    )


def fresh_predictions(predictions: DataFrame, now: int) -> DataFrame:
    """Predictions later than ``now - 180`` (strictly); with a realistic ``now`` these are the only
    ones a lookup can return, since unpredicted map rows hold 0."""
    return predictions.where(F.col("arrival_time") > F.lit(now - LOOKBACK_SECONDS))


def fresh_live_rows(trip_map: DataFrame, predictions: DataFrame, now: int) -> DataFrame:
    """Map rows whose current arrival_time is later than ``now - 180`` (strictly).

    Unpredicted rows hold 0, so only predicted keys can be fresh: the fresh predictions are filtered
    first and inner-joined, which keeps the join small. A ``now`` in the first 180 seconds of the
    epoch would make unpredicted rows fresh and is refused.
    """
    cutoff = now - LOOKBACK_SECONDS
    if cutoff < 0:
        raise ValueError(f"now must be at least {LOOKBACK_SECONDS} seconds after the epoch, not {now}")
    fresh = predictions.where(F.col("arrival_time") > F.lit(cutoff)).select(*KEY, "arrival_time")
    return trip_map.drop("arrival_time").join(fresh, KEY)


def next_arrivals_board(trip_map: DataFrame, predictions: DataFrame, now: int) -> DataFrame:
    """Sorted fresh arrivals per (route_id, trip_headsign, stop_name); repeats kept."""
    live = fresh_live_rows(trip_map, predictions, now)
    return live.groupBy("route_id", "trip_headsign", "stop_name").agg(
        F.sort_array(F.collect_list("arrival_time")).alias("arrivals")
    )


def upcoming_arrivals(
    trip_map: DataFrame, predictions: DataFrame, route_id: str, trip_headsign: str, stop_name: str, now: int
) -> DataFrame:
    """Fresh arrival times of one route, headsign and stop name, ascending; duplicates stay."""
    wanted = trip_map.where(
        (F.col("route_id") == F.lit(route_id))
        & (F.col("trip_headsign") == F.lit(trip_headsign))
        & (F.col("stop_name") == F.lit(stop_name))
    )
    return fresh_live_rows(wanted, predictions, now).select("arrival_time").orderBy("arrival_time")


def landed_by(snapshots: DataFrame, as_of_epoch_seconds: int) -> DataFrame:
    """Snapshots that had landed at or before the given moment."""
    return snapshots.where(F.col("landed_at") <= F.timestamp_seconds(F.lit(as_of_epoch_seconds)))


def prediction_coverage(key_counts: DataFrame, predictions: DataFrame, now: int) -> DataFrame:
    """Per route: distinct map keys, those with any prediction, and those with a fresh one.

    ``key_counts`` has the route's number of map keys; ``predictions`` one row per predicted map key.
    """
    fresh = F.count(F.when(F.col("arrival_time") > F.lit(now - LOOKBACK_SECONDS), 1))
    predicted = predictions.groupBy("route_id").agg(F.count("arrival_time").alias("predicted"), fresh.alias("fresh"))
    return key_counts.join(predicted, "route_id", "left").na.fill(0, ["predicted", "fresh"])


def unmatched_updates(latest: DataFrame, keys: DataFrame, city_trips: DataFrame) -> DataFrame:
    """Latest predictions whose KEY reaches no map row, flagged by whether the trip is scheduled."""
    missing = latest.join(keys.select(*KEY), KEY, "left_anti")
    known = city_trips.select("trip_id").where(F.col("trip_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    return missing.join(known, "trip_id", "left").select(
        *KEY, "arrival_time", F.coalesce(F.col("_known"), F.lit(False)).alias("trip_known")
    )


def delays(latest: DataFrame, city_stop_times: DataFrame, service_day_epoch: int) -> DataFrame:
    """(route_id, stop_id, hour, delay): each latest prediction minus its scheduled arrival, in seconds.

    Each prediction with an arrival matches the stop-time line of its trip and stop with a well-formed
    clock time and the smallest stop_seq (then line_no). Unmatched predictions are left out. ``hour``
    is the hours part of the scheduled clock time, 24 and more after midnight.
    """
    predicted = latest.where(F.col("arrival_time") > 0).select(*KEY, "arrival_time")
    scheduled = city_stop_times.select(
        "trip_id",
        "stop_id",
        "line_no",
        "stop_seq",
        clock_seconds("arrival_time").alias("clock"),
        F.substring_index("arrival_time", ":", 1).alias("hour"),
    ).where(F.col("clock").isNotNull() & F.col("trip_id").isNotNull())
    matched = predicted.join(scheduled, ["trip_id", "stop_id"])
    best = matched.groupBy(*KEY).agg(
        F.min(
            F.struct(
                F.col("stop_seq").isNull().alias("no_seq"),
                F.col("stop_seq").alias("seq"),
                F.col("line_no").alias("line"),
                F.col("clock").alias("clock"),
                F.col("arrival_time").alias("arrival"),
                F.col("hour").alias("hour"),
            )
        ).alias("m")
    )
    return best.select(
        "route_id",
        "stop_id",
        F.col("m.hour").cast("int").alias("hour"),
        (F.col("m.arrival") - (F.lit(service_day_epoch) + F.col("m.clock"))).alias("delay"),
    )


def delay_by_route(delayed: DataFrame) -> DataFrame:
    """Per city route: predictions compared with the schedule, their mean and largest delay."""
    return delayed.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.avg("delay").cast("double").alias("mean_delay"),
        F.max("delay").cast("bigint").alias("max_delay"),
    )


def delay_by_stop_hour(delayed: DataFrame) -> DataFrame:
    """Per city stop and hour of the service day: updates, mean delay, and the smallest delay that at
    least 90% of them do not exceed.

    Equal delays are counted before they are put in order, so a busy stop and hour is one row per
    distinct delay.
    """
    counted = delayed.groupBy("stop_id", "hour", "delay").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("stop_id", "hour")
    up_to = F.sum("n").over(group.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumn("_up_to", up_to).withColumn("_all", F.sum("n").over(group))
    return ranked.groupBy("stop_id", "hour").agg(
        F.sum("n").alias("updates"),
        (F.sum(F.col("delay") * F.col("n")) / F.sum("n")).cast("double").alias("mean_delay"),
        F.min(F.when(F.col("_up_to") * 10 >= F.col("_all") * 9, F.col("delay"))).cast("bigint").alias("p90_delay"),
    )


def snapshot_lateness(snapshots: DataFrame) -> DataFrame:
    """Per landed file: poll time, landing lag, entity and update counts, and copies of its poll."""
    # Counted from single branches of the entities (their ids; their stop-update arrays, null when
    # the trip update is missing), so the scan reads nothing else of them.
    updates_in = F.aggregate(
        F.col("entity.trip_update.stop_time_update"),
        F.lit(0).cast("bigint"),
        lambda acc, updates: acc + F.coalesce(F.size(updates), F.lit(0)),
    )
    files = snapshots.select(
        "snapshot_path",
        F.col("header.timestamp").alias("poll_ts"),
        epoch_seconds("landed_at").alias("landed_s"),
        F.coalesce(F.size(F.col("entity.id")), F.lit(0)).cast("int").alias("entities"),
        updates_in.alias("updates"),
    ).distinct()
    copies = (
        files.where(F.col("poll_ts").isNotNull())
        .groupBy("poll_ts")
        .agg(F.countDistinct("snapshot_path").alias("copies"))
    )
    return files.join(copies, "poll_ts", "left").select(
        "snapshot_path",
        "poll_ts",
        (F.col("landed_s") - F.col("poll_ts")).alias("lag_seconds"),
        "entities",
        "updates",
        F.coalesce(F.col("copies"), F.lit(1)).cast("bigint").alias("copies"),
    )


def poll_gaps(snapshots: DataFrame, interval: int = POLL_INTERVAL_SECONDS) -> DataFrame:
    """Stretches between consecutive distinct poll times longer than the poll interval."""
    polls = snapshots.select(F.col("header.timestamp").alias("poll_ts")).where(F.col("poll_ts").isNotNull()).distinct()
    paired = previous_in_order(polls, "poll_ts", "poll_ts", name="prev_ts")
    gaps = paired.where(F.col("prev_ts").isNotNull() & ((F.col("poll_ts") - F.col("prev_ts")) > interval))
    return gaps.select(
        F.col("prev_ts").alias("gap_start"),
        F.col("poll_ts").alias("gap_end"),
        (F.floor((F.col("poll_ts") - F.col("prev_ts")) / F.lit(interval)) - 1).cast("bigint").alias("missed"),
    )


def prediction_lead_quantiles(flat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route: count of predictions with an arrival, and approximate median and p90 lead time.

    ``percentile_approx`` keeps a mergeable sketch per route, so a hot route is combined map-side;
    with ``accuracy`` 10,000 the rank error is at most 1/10,000 of the route's count.
    """
    leads = flat.where(F.col("arrival_time") > 0).select(
        "route_id", (F.col("arrival_time") - F.col("feed_ts")).alias("lead")
    )
    q = F.percentile_approx("lead", [0.5, 0.9], accuracy)
    return leads.groupBy("route_id").agg(F.count(F.lit(1)).alias("updates"), q.alias("q")).select(
        "route_id", "updates", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )



def prediction_churn(flat: DataFrame) -> DataFrame:
    """Per KEY: how often its predicted arrival changed from one poll to the next, and by how much.

    Only updates that carry an arrival (arrival_time > 0) and a numeric trip id are predictions.
    Each poll (feed_ts) gives a KEY one value, the last write of that poll by message order, so
    copies of a snapshot, or one poll landed under two paths, count once. Per KEY: polls with a
    prediction, changes between consecutive polls, summed and largest absolute change in seconds,
    and the first and last predicted arrival. The last equals latest_updates' arrival whenever the
    latest update carries one.

    The first aggregation combines map-side, so a KEY repeated within or across copies of snapshots
    shuffles one row per poll and partition, and afterwards holds at most one row per poll: the one
    ordered pass per KEY that pairs consecutive polls is bounded by the number of polls in the
    input (4,320 a day at the 20-second interval), not by how many updates name the KEY.
    """
    accepted = flat.withColumn("trip_id", parse_int("trip_id")).where(
        F.col("trip_id").isNotNull() & (F.col("arrival_time") > 0)
    )
    per_poll = accepted.groupBy(*KEY, "feed_ts").agg(
        F.max(F.struct("entity_pos", "update_pos", "snapshot_path", "arrival_time")).alias("w")
    ).select(*KEY, "feed_ts", F.col("w.arrival_time").alias("arrival_time"))
    paired = per_poll.withColumn("previous", F.lag("arrival_time").over(Window.partitionBy(*KEY).orderBy("feed_ts")))
    change = F.abs(F.col("arrival_time") - F.col("previous"))
    return paired.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(change > 0, 1)).alias("changes"),
        F.coalesce(F.sum(change), F.lit(0)).cast("bigint").alias("total_change"),
        F.coalesce(F.max(change), F.lit(0)).cast("bigint").alias("max_change"),
        F.min_by("arrival_time", "feed_ts").alias("first_arrival"),
        F.max_by("arrival_time", "feed_ts").alias("last_arrival"),
    )


def prediction_accuracy(flat: DataFrame) -> DataFrame:
    """Per city route and lead time in steps of five minutes: how far predictions were off.

    A KEY's arrival counts as observed when its latest update was made at most 180 seconds before the
    arrival it names, or later. Its earlier predictions, one for each poll, are compared with it,
    unless they name no arrival or were made after the observed one.
    """
    accepted = flat.withColumn("trip_id", parse_int("trip_id")).where(F.col("trip_id").isNotNull())
    per_poll = accepted.groupBy(*KEY, "feed_ts").agg(
        F.max(F.struct("entity_pos", "update_pos", "snapshot_path", "arrival_time"))["arrival_time"].alias("arrival_time")
    )
    last = F.max(F.struct("feed_ts", "arrival_time")).over(Window.partitionBy(*KEY))
    judged = per_poll.withColumn("_last", last).where(
        (F.col("_last.arrival_time") > 0)
        & (F.col("_last.feed_ts") >= F.col("_last.arrival_time") - LOOKBACK_SECONDS)
        & (F.col("feed_ts") < F.col("_last.feed_ts"))
        & (F.col("arrival_time") != 0)
        & (F.col("feed_ts") <= F.col("_last.arrival_time"))
    )
    error = F.col("arrival_time") - F.col("_last.arrival_time")
    lead = F.floor((F.col("_last.arrival_time") - F.col("feed_ts")) / F.lit(300)) * 5
    return judged.groupBy("route_id", lead.cast("bigint").alias("lead_minutes")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.max(F.abs(error)).alias("max_abs_error"),
    )
