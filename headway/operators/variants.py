"""The stop sequences that routes really run, and how much each shares with the main one."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.parse import parse_int

GROUP = ("feed", "route_id", "direction_id")


def common_length(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit per element of ``a``.

    A zero bit marks where the length grows; adding carries each match to the next place free for it.
    """
    places: dict[str, int] = {}
    for at, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << at
    everything = (1 << len(a)) - 1
    row = everything
    for item in b:
        matches = row & places.get(item, 0)
        row = (row + matches | row - matches) & everything
    return len(a) - row.bit_count()


def _common_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([common_length(a.as_py(), b.as_py()) for a, b in zip(left, right, strict=True)], pa.int32())


def route_variants(raw_trips: DataFrame, raw_stop_times: DataFrame) -> DataFrame:
    """(feed, route_id, direction_id, stops, trips, common, main): each distinct stop sequence.

    Takes landed tables of any feeds. A trip that is listed under several routes or directions counts
    for each. The main sequence has most trips, then most stops, then comes first in order; ``common``
    counts the stops that a sequence has in the same order as the main one. Trips without stops are left
    out; missing routes and directions form groups of their own.
    """
    visit = F.struct(parse_int("stop_sequence").alias("seq"), F.col("stop_id").alias("stop_id"))
    visits = raw_stop_times.select("feed", "trip_id", visit.alias("v")).where("trip_id IS NOT NULL AND v.seq IS NOT NULL AND v.stop_id IS NOT NULL")
    sequences = visits.groupBy("feed", "trip_id").agg(F.sort_array(F.collect_set("v"))["stop_id"].alias("stops"))
    running = raw_trips.select(*GROUP, "trip_id").distinct().join(sequences, ["feed", "trip_id"])
    group = F.struct(*GROUP).alias("group")
    # Three reads: the variants, their main ones, and the join of both.
    variants = running.groupBy(group, "stops").agg(F.count(F.lit(1)).alias("trips")).checkpoint()
    order = F.struct((-F.col("trips")).alias("trips"), (-F.size("stops")).alias("size"), F.col("stops").alias("stops"))
    main = variants.groupBy("group").agg(F.min(order)["stops"].alias("_main"))
    common = F.arrow_udf(_common_lengths, "int")("_main", "stops")
    return variants.join(main, "group").select("group.*", "stops", "trips", common.alias("common"), (F.col("stops") == F.col("_main")).alias("main"))
