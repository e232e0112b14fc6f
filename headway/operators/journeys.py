"""How soon a rider can reach every stop of the city network, and with how many changes."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earliest_arrivals(visits: DataFrame, start: str, ready_at: int) -> DataFrame:
    """(stop_name, arrival_time): the earliest time of getting to each reachable stop name.

    ``visits`` has trip_id, stop_seq, stop_name, departs_at and arrives_at in epoch seconds (null where
    unknown). A rider who is at a stop by a visit's departure may board there and alight at any later
    visit of the trip that arrives no earlier than that departure. Changing takes no time.

    Each round rides one more trip: it finds where every trip can be boarded, and carries the earliest
    boarding along the trip. Rounds end when no stop is reached sooner, so there are as many as the
    longest best journey has trips, plus one. What passes from round to round is one row per stop name.
    """
    spark = visits.sparkSession
    usable = visits.where("trip_id IS NOT NULL AND stop_seq IS NOT NULL AND stop_name IS NOT NULL")
    # A trip's visits stay together, so the rounds need not shuffle them again.
    visits = usable.repartition("trip_id").distinct().checkpoint()
    earlier = Window.partitionBy("trip_id").orderBy("stop_seq").rangeBetween(Window.unboundedPreceding, -1)
    reached = spark.createDataFrame([(start, ready_at)], "stop_name string, arrival_time bigint")
    total = (1, ready_at)
    while True:
        boardable = F.when(F.col("departs_at") >= F.col("arrival_time"), F.col("departs_at"))
        ridden = (
            visits.join(reached, "stop_name", "left")
            .withColumn("_boarded", F.min(boardable).over(earlier))
            .where(F.col("arrives_at") >= F.col("_boarded"))
            .select("stop_name", F.col("arrives_at").alias("arrival_time"))
        )
        reached = reached.unionByName(ridden).groupBy("stop_name").agg(F.min("arrival_time").alias("arrival_time")).checkpoint()
        # Stops are only added and times only fall, so equal sums mean that nothing changed.
        found = reached.agg(F.count(F.lit(1)), F.sum("arrival_time")).first()
        if tuple(found) == total:
            return reached
        total = tuple(found)


def fewest_changes(visits: DataFrame, start: str, ready_at: int) -> DataFrame:
    """(stop_name, changes, arrival_time): per stop, every journey that no other beats on both counts.

    ``visits`` and the rules of riding are those of :func:`earliest_arrivals`. A journey of one ride has
    no changes; one with more changes is listed only if it arrives earlier than all with fewer.

    Each round adds a ride, boarding only where the round before arrived earlier than any other: a later
    arrival with more changes cannot lead to a journey worth listing. Rounds end when none improves.
    """
    usable = visits.where("trip_id IS NOT NULL AND stop_seq IS NOT NULL AND stop_name IS NOT NULL")
    visits = usable.repartition("trip_id").distinct().checkpoint()
    earlier = Window.partitionBy("trip_id").orderBy("stop_seq").rangeBetween(Window.unboundedPreceding, -1)
    boardable = F.when(F.col("departs_at") >= F.col("ready_at"), F.col("departs_at"))
    frontier = visits.sparkSession.createDataFrame([(start, ready_at)], "stop_name string, ready_at bigint")
    best, rounds = frontier.withColumnRenamed("ready_at", "best"), []
    while True:
        ridden = (
            visits.join(frontier, "stop_name", "left")
            .withColumn("_boarded", F.min(boardable).over(earlier))
            .where(F.col("arrives_at") >= F.col("_boarded"))
            .groupBy("stop_name")
            .agg(F.min("arrives_at").alias("ready_at"))
        )
        better = ridden.join(best, "stop_name", "left").where("best IS NULL OR ready_at < best").drop("best").checkpoint()
        if better.isEmpty():
            break
        rounds.append(better.select("stop_name", F.lit(len(rounds)).alias("changes"), F.col("ready_at").alias("arrival_time")))
        frontier = better
        best = best.unionByName(better.withColumnRenamed("ready_at", "best")).groupBy("stop_name").agg(F.min("best").alias("best")).checkpoint()
    empty = visits.sparkSession.createDataFrame([], "stop_name string, changes int, arrival_time bigint")
    listed = functools.reduce(DataFrame.unionByName, rounds, empty)
    return listed.where(F.col("stop_name") != start)
