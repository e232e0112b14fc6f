"""Lookups for regional buses and trains, which have no live data, answered from their schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clock import clock_seconds, epoch_seconds
from headway.operators.lookups import TRIPLE
from headway.schemas import CITY_FEED, LOOKBACK_SECONDS

RAIL_FEED, RAIL_AGENCY, BUS_AGENCY = "rail", "REG_TRAIN", "REG_BUS"


def answer_regional_lookups(
    lookups: DataFrame, services: DataFrame, trips: DataFrame, stops: DataFrame, stop_times: DataFrame, filled: DataFrame, midnight: int
) -> DataFrame:
    """(request_id, pos, arrival_times): scheduled arrivals that are still of use at the lookup's time.

    ``lookups`` are those for agencies without live data; ``services`` are (feed, service_id) running on
    the day that begins at ``midnight``; ``filled`` has times for landed lines that lack one. Only trips
    and stops that are asked for are joined. Two trips at the same time give two entries, repeated lines none.
    """
    asked = lookups.select("agency", *TRIPLE).distinct()
    agency = F.when(F.col("feed") == RAIL_FEED, RAIL_AGENCY).otherwise(BUS_AGENCY).alias("agency")
    regional = lambda table: table.where(F.col("feed") != CITY_FEED)
    running = regional(trips).join(services, ["feed", "service_id"], "left_semi").select("feed", agency, "trip_id", "route_id", "trip_headsign").distinct()
    wanted = running.join(asked, ["agency", "route_id", "trip_headsign"])
    places = regional(stops).select("feed", "stop_id", "stop_name").distinct()
    time = F.coalesce(clock_seconds("arrival_time"), clock_seconds("filled"))
    timed = regional(stop_times).select("line_no", "feed", "trip_id", "stop_id", "arrival_time")
    timed = timed.join(filled.select("line_no", F.col("arrival_time").alias("filled")), "line_no", "left").select("feed", "trip_id", "stop_id", (midnight + time).alias("time"))
    visits = wanted.join(timed.where("time IS NOT NULL"), ["feed", "trip_id"]).join(places, ["feed", "stop_id", "stop_name"])
    calls = visits.select("agency", *TRIPLE, "feed", "trip_id", "time").distinct()
    # A day's calls at one stop of one route and headsign.
    boards = calls.groupBy("agency", *TRIPLE).agg(F.sort_array(F.collect_list("time")).alias("times"))
    answered = lookups.join(boards, ["agency", *TRIPLE], "left")
    since = epoch_seconds("received_at") - LOOKBACK_SECONDS
    usable = F.filter(F.coalesce("times", F.array().cast("array<bigint>")), lambda t: t > since)
    return answered.select("request_id", "pos", usable.alias("arrival_times"))
