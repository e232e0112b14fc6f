"""Compare two editions of a schedule trip by trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DETAILS = ("route_id", "service_id", "trip_headsign", "direction_id")


def _clock(name: str) -> F.Column:
    """The time as text; hours written with one digit get a zero, as they mean the same."""
    return F.when(F.col(name).rlike("^[0-9]:[0-9]{2}:[0-9]{2}$"), F.concat(F.lit("0"), name)).otherwise(F.col(name)).alias(name)


def schedule_edition(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """(trip_id, details, visits, digest): one row per trip of the typed tables, to be stored.

    ``details`` and ``visits`` are sorted sets, so repeated lines and their order do not matter. Equal
    digests mean that both are equal.
    """
    details = trips.where("trip_id IS NOT NULL").groupBy("trip_id").agg(F.sort_array(F.collect_set(F.struct(*DETAILS))).alias("details"))
    visit = F.struct("stop_seq", "stop_id", _clock("arrival_time"), _clock("departure_time"))
    visits = stop_times.where("trip_id IS NOT NULL").groupBy("trip_id").agg(F.sort_array(F.collect_set(visit)).alias("visits"))
    joined = details.join(visits, "trip_id", "left").withColumn("visits", F.coalesce("visits", F.array()))
    return joined.withColumn("digest", F.sha2(F.to_json(F.struct("details", "visits")), 256))


def schedule_changes(current: DataFrame, following: DataFrame) -> DataFrame:
    """(trip_id, change, visits_changed) for every trip in which two stored editions differ.

    The first that applies: added, removed, details (route, service, headsign or direction), rerouted
    (other stops or positions), retimed. Trips are told apart by digest first, so only the details and
    visits of those that differ are joined.
    """
    before, after = (e.select("trip_id", F.col("digest").alias(n)) for e, n in ((current, "_a"), (following, "_b")))
    differing = before.join(after, "trip_id", "full").where(~F.col("_a").eqNullSafe(F.col("_b"))).select("trip_id")
    sides = [e.select("trip_id", F.struct("details", "visits").alias(n)) for e, n in ((current, "a"), (following, "b"))]
    both = differing.join(sides[0], "trip_id", "left").join(sides[1], "trip_id", "left")
    stops = lambda side: F.array_distinct(F.transform(f"{side}.visits", lambda v: F.struct(v["stop_seq"], v["stop_id"])))
    change = (
        F.when(F.col("a").isNull(), "added")
        .when(F.col("b").isNull(), "removed")
        .when(F.col("a.details") != F.col("b.details"), "details")
        .when(stops("a") != stops("b"), "rerouted")
        .otherwise("retimed")
    )
    only = lambda one, other: F.size(F.array_except(F.coalesce(f"{one}.visits", F.array()), F.coalesce(f"{other}.visits", F.array())))
    return both.select("trip_id", change.alias("change"), (only("a", "b") + only("b", "a")).cast("bigint").alias("visits_changed"))
