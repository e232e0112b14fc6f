"""Timetable, stop patterns and the trip/stop map, plus shape and calendar derivations.

The trip/stop map is the table live predictions are written into. It is deliberately wider than the
real timetable: every trip gets every stop pattern of its route and headsign, times every stop that
carries the pattern's stop name. Its size is trips x patterns x same-name stops per route and
headsign, so the map is built with the small sides (patterns, stops) broadcast when their measured
size allows, and the functions here that only need its keys, routes or sizes avoid building it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.joins import never_broadcast
from headway.operators.ordering import ordered_positions

MAP_COLUMNS = ("trip_id", "trip_headsign", "route_id", "stop_name", "stop_id", "stop_seq", "direction_id", "arrival_time")


# ---------------------------------------------------------------- city timetable and map


def stops_info(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, stops: DataFrame) -> DataFrame:
    """Every scheduled stop visit with stop name, route, headsign, service and clock time.

    Inner joins on trip_id, service_id and stop_id, fact table first; nothing is deduplicated, so a
    trip id on two trip lines gives two rows and a visit with no trip, service or stop vanishes.
    ``calendar`` must already be restricted to the profile's feed.
    """
    st = stop_times.select("trip_id", "stop_id", "arrival_time", "stop_seq")
    t = never_broadcast(trips.select("trip_id", "route_id", "trip_headsign", "service_id"))
    c = calendar.select("service_id")
    s = stops.select("stop_id", "stop_name")
    return (
        st.join(t, "trip_id")
        .join(c, "service_id")
        .join(s, "stop_id")
        .select("stop_name", "route_id", "trip_headsign", "service_id", "arrival_time", "stop_seq")
    )


def stop_patterns(info: DataFrame) -> DataFrame:
    """Distinct (stop_name, route_id, trip_headsign, stop_seq) of a timetable."""
    return info.select("stop_name", "route_id", "trip_headsign", "stop_seq").distinct()


def pattern_counts(info: DataFrame) -> DataFrame:
    """Stop patterns with ``visits``, their number of timetable rows (nulls group together)."""
    return info.groupBy("stop_name", "route_id", "trip_headsign", "stop_seq").agg(F.count(F.lit(1)).alias("visits"))


def trip_stop_map(patterns: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Each trip crossed with its route's stop patterns and every stop of the pattern's name.

    route_id becomes text (lookups compare it as text) and arrival_time starts at 0.
    """
    t = trips.select("trip_id", "route_id", "trip_headsign", "direction_id")
    s = stops.select("stop_name", "stop_id")
    return (
        t.join(patterns, ["route_id", "trip_headsign"])
        .join(s, "stop_name")
        .select(
            "trip_id",
            "trip_headsign",
            F.col("route_id").cast("string").alias("route_id"),
            "stop_name",
            "stop_id",
            "stop_seq",
            "direction_id",
            F.lit(0).cast("bigint").alias("arrival_time"),
        )
    )


def map_keys_by_route(patterns: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Per route (as text): the number of distinct trip/stop map keys, counted without listing them.

    A trip has one key per stop id that its headsigns reach. Trips are counted per set of headsigns
    (nearly always a single one) and each set's stop ids are counted once.
    """
    names = patterns.select("route_id", "trip_headsign", "stop_name").distinct()
    stop_ids = names.join(stops.select("stop_name", "stop_id").distinct(), "stop_name")
    reached = stop_ids.select("route_id", "trip_headsign", "stop_id").distinct()
    # Headsigns without a pattern have no place on the map and would only split the sets.
    running = trips.join(reached.select("route_id", "trip_headsign").distinct(), ["route_id", "trip_headsign"])
    headsigns = F.sort_array(F.collect_set("trip_headsign")).alias("headsigns")
    sets = running.groupBy("route_id", "trip_id", "direction_id").agg(headsigns).groupBy("route_id", "headsigns")
    counted = sets.agg(F.count(F.lit(1)).alias("trips"))
    stops_of_set = (
        counted.select("*", F.explode("headsigns").alias("trip_headsign"))
        .join(reached, ["route_id", "trip_headsign"])
        .select("route_id", "headsigns", "trips", "stop_id")
        .distinct()
    )
    # One row per set and stop id, so summing the set's trips counts its keys.
    return stops_of_set.groupBy(F.col("route_id").cast("string").alias("route_id")).agg(F.sum("trips").alias("map_keys"))


def keys_in_map(candidates: DataFrame, patterns: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """The rows of ``candidates`` whose KEY (trip_id, route_id text, direction_id, stop_id) is a map key.

    A KEY is in the map when a trip line has its trip, route and direction, a stop line has its stop
    id, and a pattern of that trip's route and headsign carries that stop's name. The candidates are
    read once and never multiplied: trip lines are reduced to one row per (trip, route, direction)
    holding the (route, headsign) pairs it runs under, and the schedule to one row per stop id
    holding the (route, headsign) pairs whose patterns reach a stop of its name; a candidate joins at
    most one row of each and is kept when the two sets meet. Work grows with the candidates (live
    predictions) and the schedule's trips and stops, never with the map's trips x stops.
    """
    heads = F.struct(F.col("route_id").alias("r"), F.col("trip_headsign").alias("h"))
    # Equality of the two sets is tested on (route, headsign) structs, so pairs with a null part,
    # which an equi-join would never match, are left out on both sides.
    runs_under = (
        trips.where(F.col("route_id").isNotNull() & F.col("trip_headsign").isNotNull())
        .groupBy(
            F.col("trip_id").alias("_t_trip"),
            F.col("route_id").cast("string").alias("_t_route_text"),
            F.col("direction_id").alias("_t_dir"),
        )
        .agg(F.collect_set(heads).alias("_runs_under"))
    )
    served_names = patterns.where(F.col("route_id").isNotNull() & F.col("trip_headsign").isNotNull()).select(
        "route_id", "trip_headsign", "stop_name"
    ).distinct()
    served_by = (
        served_names.join(stops.select("stop_name", "stop_id").distinct(), "stop_name")
        .groupBy(F.col("stop_id").alias("_s_stop"))
        .agg(F.collect_set(heads).alias("_served_by"))
    )
    return (
        candidates.join(
            runs_under,
            (F.col("trip_id") == F.col("_t_trip"))
            & (F.col("route_id") == F.col("_t_route_text"))
            & (F.col("direction_id") == F.col("_t_dir")),
        )
        .join(served_by, F.col("stop_id") == F.col("_s_stop"))
        .where(F.arrays_overlap("_runs_under", "_served_by"))
        .select(*candidates.columns)
    )


def live_trip_stop_map(patterns: DataFrame, trips: DataFrame, stops: DataFrame, predictions: DataFrame) -> DataFrame:
    """The trip/stop map restricted to trips that have a prediction, with repeats kept.

    Trip lines are semi-joined to the predicted (trip_id, route_id, direction_id) before the fan-out
    over patterns and same-name stops, so the rows built grow with live trips, not the timetable.
    Every map row whose KEY has a prediction is among the result.
    """
    predicted = predictions.select(
        F.col("trip_id").alias("_p_trip"), F.col("route_id").alias("_p_route"), F.col("direction_id").alias("_p_dir")
    ).distinct()
    live = trips.join(
        predicted,
        (F.col("trip_id") == F.col("_p_trip"))
        & (F.col("route_id").cast("string") == F.col("_p_route"))
        & (F.col("direction_id") == F.col("_p_dir")),
        "left_semi",
    )
    return trip_stop_map(patterns, live, stops)


def _run_headsigns(trips: DataFrame) -> DataFrame:
    """Distinct (route_id, trip_headsign) of the trips.

    Millions of equal pairs compress to a few megabytes, so Spark would broadcast them all as they are.
    """
    return trips.select("route_id", "trip_headsign").distinct()


def served_stops(patterns: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Distinct (route_id as text, trip_headsign, stop_name) that have a trip/stop map row."""
    served = patterns.join(stops.select("stop_name").distinct(), "stop_name", "left_semi")
    named = served.select("route_id", "trip_headsign", "stop_name").distinct()
    run = named.join(_run_headsigns(trips), ["route_id", "trip_headsign"], "left_semi")
    return run.select(F.col("route_id").cast("string").alias("route_id"), "trip_headsign", "stop_name")


def map_route_ids(patterns: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Distinct route ids (as text) that have at least one trip/stop map row."""
    served = patterns.join(stops.select("stop_name").distinct(), "stop_name", "left_semi")
    pairs = served.select("route_id", "trip_headsign").distinct()
    routes = pairs.join(_run_headsigns(trips), ["route_id", "trip_headsign"], "left_semi")
    return routes.select(F.col("route_id").cast("string").alias("route_id")).distinct()


def map_size_by_route(patterns: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Per route: map rows, distinct trips and distinct patterns of the map, from counts alone.

    map rows of a route = sum over its headsigns of (trip lines) x (sum over patterns of the number
    of stop lines with the pattern's name); nothing of the map's size is materialised.
    """
    stops_per_name = stops.where(F.col("stop_name").isNotNull()).groupBy("stop_name").agg(
        F.count(F.lit(1)).alias("name_stops")
    )
    served = patterns.join(stops_per_name, "stop_name")
    per_headsign_patterns = served.groupBy("route_id", "trip_headsign").agg(
        F.sum("name_stops").alias("stops_per_trip"), F.count(F.lit(1)).alias("patterns")
    )
    t = trips.select("trip_id", "route_id", "trip_headsign")
    per_headsign_trips = t.groupBy("route_id", "trip_headsign").agg(F.count(F.lit(1)).alias("trip_lines"))
    sized = per_headsign_patterns.join(per_headsign_trips, ["route_id", "trip_headsign"])
    rows = sized.groupBy("route_id").agg(
        F.sum(F.col("trip_lines") * F.col("stops_per_trip")).cast("bigint").alias("map_rows"),
        F.sum("patterns").cast("bigint").alias("patterns"),
    )
    trip_ids = (
        t.join(sized.select("route_id", "trip_headsign"), ["route_id", "trip_headsign"], "left_semi")
        .groupBy("route_id")
        .agg(F.countDistinct("trip_id").alias("trips"))
    )
    return rows.join(trip_ids, "route_id").select(
        F.col("route_id").cast("string").alias("route_id"), "map_rows", "trips", "patterns"
    )


# ---------------------------------------------------------------- regional timetable and map


def regional_stops_info(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, stops: DataFrame) -> DataFrame:
    """The timetable of merged regional feeds; every join also requires the same feed."""
    st = stop_times.select("feed", "trip_id", "stop_id", "arrival_time", "stop_seq")
    t = trips.select("feed", "trip_id", "route_id", "trip_headsign", "service_id")
    c = calendar.select("feed", "service_id")
    s = stops.select("feed", "stop_id", "stop_name")
    return (
        st.join(t, ["feed", "trip_id"])
        .join(c, ["feed", "service_id"])
        .join(s, ["feed", "stop_id"])
        .select("feed", "stop_name", "route_id", "trip_headsign", "service_id", "arrival_time", "stop_seq")
    )


def regional_trip_stop_map(info: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """The trip/stop map of merged regional feeds: string ids, stop names matched within a feed."""
    patterns = info.select("feed", "stop_name", "route_id", "trip_headsign", "stop_seq").distinct()
    t = trips.select("feed", "trip_id", "route_id", "trip_headsign", "direction_id")
    s = stops.select("feed", "stop_name", "stop_id")
    return (
        t.join(patterns, ["feed", "route_id", "trip_headsign"])
        .join(s, ["feed", "stop_name"])
        .select(
            "feed",
            "trip_id",
            "trip_headsign",
            "route_id",
            "stop_name",
            "stop_id",
            "stop_seq",
            "direction_id",
            F.lit(0).cast("bigint").alias("arrival_time"),
        )
    )


# ---------------------------------------------------------------- stops, shapes, ids, calendars


def stop_name_fanout(raw_stops: DataFrame) -> DataFrame:
    """Stop names shared by more than one stop id within a feed: the map's multiplication factor."""
    named = raw_stops.where(F.col("stop_name").isNotNull() & F.col("stop_id").isNotNull())
    return (
        named.groupBy("feed", "stop_name")
        .agg(F.countDistinct("stop_id").alias("stops"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("stops") > 1)
    )


def shape_forms(city_shapes: DataFrame, regional_shapes: DataFrame, city_feed: str) -> DataFrame:
    """Distinct shape ids per feed (the forms table); an id used by two feeds gives two rows."""
    city = city_shapes.where(F.col("shape_id").isNotNull()).select(
        F.lit(city_feed).alias("feed"), F.col("shape_id").cast("string").alias("shape_id")
    )
    regional = regional_shapes.where(F.col("shape_id").isNotNull()).select("feed", "shape_id")
    return city.unionByName(regional).distinct()


def shape_runs(raw_shapes: DataFrame) -> DataFrame:
    """Runs of adjacent lines of one shape id in each feed's file order.

    Classic gaps-and-islands: position in the feed minus position within the shape is constant along
    a run. Both positions come from :func:`ordered_positions`, so no single task orders a whole feed.
    """
    lines = raw_shapes.select("feed", "line_no", "shape_id")
    in_feed = ordered_positions(lines, "line_no", ["feed"], name="feed_pos")
    named = in_feed.where(F.col("shape_id").isNotNull())
    in_shape = ordered_positions(named, "line_no", ["feed", "shape_id"], name="shape_pos")
    runs = in_shape.groupBy("feed", "shape_id", (F.col("feed_pos") - F.col("shape_pos")).alias("island")).agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).alias("points"),
    )
    order = Window.partitionBy("feed", "shape_id").orderBy("first_line")
    return runs.select(
        "feed",
        "shape_id",
        F.row_number().over(order).cast("int").alias("run"),
        "first_line",
        "last_line",
        "points",
    )


def surrogate_ids(df: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Dense ids 1..N over the whole table in ``order_col`` order, continuing across feeds."""
    return ordered_positions(df.select(order_col), order_col, name="id").select(order_col, "id")


# Letters of the weekdays as numbered by dayofweek(): 1 = Sunday ... 7 = Saturday.
_DAYOFWEEK_LETTERS = "dmtwyfs"
_DATE_TEXT = r"^[0-9]{8}$"


def _yyyymmdd(text_col) -> F.Column:
    """A real calendar date from yyyyMMdd text, else null."""
    return F.when(text_col.rlike(_DATE_TEXT), F.try_to_date(text_col, "yyyyMMdd"))


def service_days(calendar: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Dates each service runs: weekly pattern within its date range, plus added, minus removed dates.

    ``calendar`` is calendar_days output (days letters, integer dates), ``exceptions`` is
    calendar_exceptions output. Removal wins over addition and over the weekly pattern.
    """
    ranged = calendar.select(
        "feed",
        "service_id",
        "days",
        _yyyymmdd(F.col("start_date").cast("string")).alias("start"),
        _yyyymmdd(F.col("end_date").cast("string")).alias("end"),
    ).where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") >= F.col("start")))
    weekly = (
        ranged.select("feed", "service_id", "days", F.explode(F.sequence("start", "end")).alias("service_date"))
        .where(F.instr(F.col("days"), F.lit(_DAYOFWEEK_LETTERS).substr(F.dayofweek("service_date"), F.lit(1))) > 0)
        .select("feed", "service_id", "service_date", F.lit(1).alias("runs"), F.lit(0).alias("removed"))
    )
    dated = exceptions.select(
        "feed", "service_id", "exception_type", _yyyymmdd(F.col("date")).alias("service_date")
    ).where(F.col("service_date").isNotNull() & F.col("exception_type").isin(1, 2))
    changes = dated.select(
        "feed",
        "service_id",
        "service_date",
        (F.col("exception_type") == 1).cast("int").alias("runs"),
        (F.col("exception_type") == 2).cast("int").alias("removed"),
    )
    return (
        weekly.unionByName(changes)
        .groupBy("feed", "service_id", "service_date")
        .agg(F.max("runs").alias("runs"), F.max("removed").alias("removed"))
        .where((F.col("runs") == 1) & (F.col("removed") == 0))
        .select("feed", "service_id", "service_date")
    )


def seeded_map_row(routes: DataFrame, patterns: DataFrame, trips: DataFrame, stops: DataFrame, seed: int) -> DataFrame:
    """One trip/stop map row per route of ``routes`` (route_id as text), chosen by a seeded hash.

    A map row is a trip, a stop pattern of its route and headsign, and a stop of the pattern's name,
    so the row is picked level by level without building the route's map: the trip (among trips
    whose route and headsign have a pattern with a stop), then a pattern of that trip's route and
    headsign, then a stop of that name, each the smallest seeded hash in its group. Each choice is a
    min that pre-aggregates map-side; routes without map rows give no row. Columns as the map,
    without arrival_time.
    """
    wanted = routes.select(F.col("route_id").alias("_route_text")).distinct()
    in_routes = F.col("route_id").cast("string") == F.col("_route_text")
    served = (
        patterns.join(stops.select("stop_name").distinct(), "stop_name", "left_semi")
        .join(wanted, in_routes, "left_semi")
        .select("route_id", "trip_headsign", "stop_name", "stop_seq")
    )
    served_pairs = served.select("route_id", "trip_headsign").distinct()
    trip = (
        trips.join(served_pairs, ["route_id", "trip_headsign"], "left_semi")
        .groupBy("route_id")
        .agg(
            F.min(
                F.struct(
                    F.xxhash64(F.lit(seed), "trip_id", "trip_headsign", "direction_id").alias("h"),
                    "trip_id",
                    "trip_headsign",
                    "direction_id",
                )
            ).alias("t")
        )
        .select("route_id", "t.trip_id", "t.trip_headsign", "t.direction_id")
    )
    pattern = (
        served.join(trip, ["route_id", "trip_headsign"])
        .groupBy("route_id")
        .agg(
            F.min(F.struct(F.xxhash64(F.lit(seed), "stop_name", "stop_seq").alias("h"), "stop_name", "stop_seq")).alias(
                "p"
            )
        )
        .select("route_id", "p.stop_name", "p.stop_seq")
    )
    stop = (
        pattern.join(stops.select("stop_name", "stop_id"), "stop_name")
        .groupBy("route_id")
        .agg(F.min(F.struct(F.xxhash64(F.lit(seed), "stop_id").alias("h"), "stop_id")).alias("s"))
        .select("route_id", "s.stop_id")
    )
    return (
        trip.join(pattern, "route_id")
        .join(stop, "route_id")
        .select(
            "trip_id",
            "trip_headsign",
            F.col("route_id").cast("string").alias("route_id"),
            "stop_name",
            "stop_id",
            "stop_seq",
            "direction_id",
        )
    )
