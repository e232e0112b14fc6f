"""What the schedule offers on one service date: its timetable and the gaps between arrivals.

The service-day timetable is the schedule fallback of a lookup that has no live prediction: every
stop visit of the trips whose service runs on the date, with its clock time turned into an epoch
second. Scheduled headways summarise it per route, headsign and stop, to find bunched or thinly
served stops in the schedule before any realtime data arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import clock_seconds
from headway.operators.joins import never_broadcast

# Gaps between arrivals at one stop of at most this many seconds count as bunched.
SHORT_GAP_SECONDS = 120

HEADWAY_KEY = ["route_id", "trip_headsign", "stop_id", "stop_name"]


def midnight_epoch(service_date: str) -> int:
    """Epoch seconds of 00:00 UTC on ``service_date`` (yyyy-mm-dd), where schedule clock times start."""
    day = dt.date.fromisoformat(service_date)
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def running_services(days: DataFrame, feed: str, service_date: str) -> DataFrame:
    """Service ids of ``feed`` that run on ``service_date``, from service_days output (one row each)."""
    return days.where(
        (F.col("feed") == F.lit(feed)) & (F.col("service_date") == F.lit(service_date).cast("date"))
    ).select("service_id")


def service_day_timetable(
    stop_times: DataFrame, trips: DataFrame, services: DataFrame, stops: DataFrame, service_date: str
) -> DataFrame:
    """Every stop visit of the trips whose service runs on the date, with its scheduled epoch second.

    Inner joins on trip_id, service_id and stop_id as in the timetable, but the services are those
    running that day (weekly pattern and exceptions), not every service of the calendar. Nothing is
    deduplicated. ``scheduled_at`` is midnight UTC of the date plus the clock time (which may pass
    24:00:00), null when the clock text is malformed.
    """
    midnight = midnight_epoch(service_date)
    st = stop_times.select("trip_id", "stop_id", "stop_seq", "arrival_time")
    t = never_broadcast(trips.select("trip_id", "route_id", "trip_headsign", "direction_id", "service_id"))
    s = stops.select("stop_id", "stop_name")
    return (
        st.join(t, "trip_id")
        .join(services, "service_id")
        .join(s, "stop_id")
        .select(
            "trip_id",
            "route_id",
            "trip_headsign",
            "direction_id",
            "service_id",
            "stop_id",
            "stop_name",
            "stop_seq",
            "arrival_time",
            (F.lit(midnight) + clock_seconds("arrival_time")).cast("bigint").alias("scheduled_at"),
        )
    )


def day_visits(
    stop_times: DataFrame, trips: DataFrame, services: DataFrame, stops: DataFrame, service_date: str
) -> DataFrame:
    """(trip_id, stop_seq, stop_name, arrives_at, departs_at) of the trips running on the date.

    Times are epoch seconds, null when the clock text is malformed. Repeated trip lines add no visits.
    """
    running = trips.join(services, "service_id", "left_semi").select("trip_id")
    midnight = midnight_epoch(service_date)
    return (
        stop_times.join(running, "trip_id", "left_semi")
        .join(stops.select("stop_id", "stop_name"), "stop_id")
        .select(
            "trip_id",
            "stop_seq",
            "stop_name",
            (F.lit(midnight) + clock_seconds("arrival_time")).alias("arrives_at"),
            (F.lit(midnight) + clock_seconds("departure_time")).alias("departs_at"),
        )
    )


def stop_headways(timetable: DataFrame, short_gap: int = SHORT_GAP_SECONDS) -> DataFrame:
    """Scheduled gaps between consecutive arrivals per route, headsign, stop id and stop name.

    A visit is one trip calling at a well-formed clock time, however often the feed repeats the line;
    two trips at the same second make a gap of 0. Per group: visits, first and last clock second, the
    smallest, largest and mean gap (null with fewer than two visits) and the number of gaps of at
    most ``short_gap`` seconds.

    Visits are first collapsed to one row per distinct clock second with its multiplicity (a
    partial aggregate, so repeated lines and busy stops shuffle one row per second and partition).
    A group then holds at most the distinct seconds of one service day (under 100 hours of clock
    text, so fewer than 360,000 rows) however many trips share the stop, which bounds the one
    ordered pass per group that finds each second's predecessor.
    """
    visits = timetable.select(*HEADWAY_KEY, "trip_id", clock_seconds("arrival_time").alias("clock")).where(
        F.col("clock").isNotNull()
    ).distinct()
    per_second = visits.groupBy(*HEADWAY_KEY, "clock").agg(F.count(F.lit(1)).alias("times"))
    in_group = Window.partitionBy(*HEADWAY_KEY).orderBy("clock")
    paired = per_second.withColumn("previous", F.lag("clock").over(in_group))
    gap = F.col("clock") - F.col("previous")
    summary = paired.groupBy(*HEADWAY_KEY).agg(
        F.sum("times").alias("visits"),
        F.min("clock").alias("first_clock"),
        F.max("clock").alias("last_clock"),
        F.sum(F.col("times") - 1).alias("repeats"),
        F.min(gap).alias("min_step"),
        F.max(gap).alias("max_step"),
        F.count(F.when(gap <= short_gap, 1)).alias("short_steps"),
    )
    several = F.col("visits") > 1
    return summary.select(
        *HEADWAY_KEY,
        F.col("visits").cast("bigint").alias("visits"),
        F.col("first_clock").cast("bigint").alias("first_clock"),
        F.col("last_clock").cast("bigint").alias("last_clock"),
        F.when(several, F.when(F.col("repeats") > 0, F.lit(0)).otherwise(F.col("min_step")))
        .cast("bigint")
        .alias("min_gap"),
        F.when(several, F.coalesce(F.col("max_step"), F.lit(0))).cast("bigint").alias("max_gap"),
        F.when(several, (F.col("last_clock") - F.col("first_clock")) / (F.col("visits") - 1))
        .cast("double")
        .alias("mean_gap"),
        (F.col("repeats") + F.col("short_steps")).cast("bigint").alias("short_gaps"),
    )


def _first_calls(timetable: DataFrame) -> DataFrame:
    """Each trip's first scheduled call at a stop, which its one live prediction there stands for."""
    call = ["trip_id", "route_id", "direction_id", "stop_id", "stop_name"]
    scheduled = timetable.where(F.col("scheduled_at").isNotNull())
    return scheduled.groupBy(*call).agg(F.min("scheduled_at").alias("scheduled_at"))


# A predicted arrival more than this many seconds after the scheduled time counts as late.
LATE_SECONDS = 300


def stop_reliability(timetable: DataFrame, latest: DataFrame, late_after: int = LATE_SECONDS) -> DataFrame:
    """Per route, stop id and stop name: how many scheduled visits of the day have a live prediction.

    A visit (a trip's first scheduled call at the stop) is predicted when the latest update
    of its KEY – trip, route as text, direction and stop – carries an arrival. Per group: visits,
    predicted visits, their share, the mean of predicted minus scheduled time, and the predicted
    visits later than ``late_after`` seconds. Each visit matches at most one latest update (one per
    KEY), so the left join adds no rows, and the group sums combine map-side.
    """
    visits = _first_calls(timetable).select(
        "trip_id",
        F.col("route_id").cast("string").alias("_route_text"),
        "route_id",
        "direction_id",
        "stop_id",
        "stop_name",
        "scheduled_at",
    )
    predicted = never_broadcast(latest).where(F.col("arrival_time") > 0).select(
        F.col("trip_id").alias("_p_trip"),
        F.col("route_id").alias("_p_route"),
        F.col("direction_id").alias("_p_dir"),
        F.col("stop_id").alias("_p_stop"),
        F.col("arrival_time").alias("_predicted"),
    )
    joined = visits.join(
        predicted,
        (F.col("trip_id") == F.col("_p_trip"))
        & (F.col("_route_text") == F.col("_p_route"))
        & (F.col("direction_id") == F.col("_p_dir"))
        & (F.col("stop_id") == F.col("_p_stop")),
        "left",
    )
    lateness = F.col("_predicted") - F.col("scheduled_at")
    summary = joined.groupBy("route_id", "stop_id", "stop_name").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("_predicted").alias("predicted"),
        F.avg(lateness).alias("mean_lateness"),
        F.count(F.when(lateness > late_after, 1)).alias("late"),
    )
    return summary.select(
        "route_id",
        "stop_id",
        "stop_name",
        F.col("visits").cast("bigint").alias("visits"),
        F.col("predicted").cast("bigint").alias("predicted"),
        (F.col("predicted") / F.col("visits")).cast("double").alias("predicted_share"),
        F.col("mean_lateness").cast("double").alias("mean_lateness"),
        F.col("late").cast("bigint").alias("late"),
    )


# Consecutive predicted arrivals at most this many seconds apart are bunched ...
BUNCHED_SECONDS = 60
# ... when their scheduled times were at least this many seconds apart.
SCHEDULED_APART_SECONDS = 300

BUNCHING_KEY = ["route_id", "direction_id", "stop_id", "stop_name"]


def live_bunching(
    timetable: DataFrame,
    latest: DataFrame,
    bunched: int = BUNCHED_SECONDS,
    apart: int = SCHEDULED_APART_SECONDS,
) -> DataFrame:
    """Per route, direction and stop: live predictions arriving together that the schedule spread out.

    Each trip's first scheduled call at a stop is joined to the latest update of their KEY that carries
    an arrival (a visit matches at most one). Per group, in predicted order (then scheduled time,
    then trip), each visit is paired with the one before it: a pair is bunched when the predicted
    gap is at most ``bunched`` seconds and the scheduled times are at least ``apart`` seconds apart
    (either way round, so an overtaking bus counts). Output: predicted visits, bunched pairs and the
    smallest predicted gap (null with one visit). A group holds one day's predicted visits at one
    stop, bounded by the trips of the route, so one ordered pass per group is safe.
    """
    visits = _first_calls(timetable).select(
        "trip_id",
        F.col("route_id").cast("string").alias("_route_text"),
        *BUNCHING_KEY,
        "scheduled_at",
    )
    predicted = never_broadcast(latest).where(F.col("arrival_time") > 0).select(
        F.col("trip_id").alias("_p_trip"),
        F.col("route_id").alias("_p_route"),
        F.col("direction_id").alias("_p_dir"),
        F.col("stop_id").alias("_p_stop"),
        F.col("arrival_time").alias("predicted_at"),
    )
    live = visits.join(
        predicted,
        (F.col("trip_id") == F.col("_p_trip"))
        & (F.col("_route_text") == F.col("_p_route"))
        & (F.col("direction_id") == F.col("_p_dir"))
        & (F.col("stop_id") == F.col("_p_stop")),
    )
    in_stop = Window.partitionBy(*BUNCHING_KEY).orderBy("predicted_at", "scheduled_at", "trip_id")
    paired = live.select(
        *BUNCHING_KEY,
        (F.col("predicted_at") - F.lag("predicted_at").over(in_stop)).alias("gap"),
        F.abs(F.col("scheduled_at") - F.lag("scheduled_at").over(in_stop)).alias("planned_gap"),
    )
    return paired.groupBy(*BUNCHING_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("predicted_visits"),
        F.count(F.when((F.col("gap") <= bunched) & (F.col("planned_gap") >= apart), 1)).cast("bigint").alias(
            "bunched_pairs"
        ),
        F.min("gap").cast("bigint").alias("min_predicted_gap"),
    )
