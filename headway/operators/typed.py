"""Typed schedule tables for the city and regional profiles.

Every function takes one landed table (text columns plus ``line_no`` and ``feed``) and returns the
typed table of its profile, one row per landed line with repeats kept. Integer and float columns use
the strict parsers of :mod:`headway.functions.parse`; text columns stay exactly as written. Only route
and stop ids get a feed prefix in the regional profile; service, trip and shape ids are expected to be
unique across feeds already, which :mod:`headway.operators.quality` checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.parse import day_letters, feed_prefixed, parse_float, parse_int
from headway.schemas import CITY_FEED


def city_rows(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    return raw.where(F.col("feed") == city_feed)


def regional_rows(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    return raw.where(F.col("feed") != city_feed)


def calendar_days(raw: DataFrame) -> DataFrame:
    """Service calendars of all feeds with the weekday flags packed into day letters."""
    return raw.select(
        "line_no",
        "feed",
        "service_id",
        day_letters().alias("days"),
        parse_int("start_date").alias("start_date"),
        parse_int("end_date").alias("end_date"),
    )


def calendar_exceptions(raw: DataFrame) -> DataFrame:
    """Service exceptions of all feeds; the date stays text as written."""
    return raw.select("line_no", "feed", "service_id", "date", parse_int("exception_type").alias("exception_type"))


def city_routes(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    return city_rows(raw, city_feed).select(
        "line_no",
        parse_int("route_id").alias("route_id"),
        "route_long_name",
        parse_int("route_type").alias("route_type"),
        "route_color",
    )


def regional_routes(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    return regional_rows(raw, city_feed).select(
        "line_no",
        "feed",
        feed_prefixed("feed", "route_id").alias("route_id"),
        "route_long_name",
        parse_int("route_type").alias("route_type"),
        "route_color",
        "route_text_color",
    )


def city_shapes(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    return city_rows(raw, city_feed).select(
        "line_no",
        parse_int("shape_id").alias("shape_id"),
        parse_float("shape_pt_lat").alias("lat"),
        parse_float("shape_pt_lon").alias("long"),
        parse_int("shape_pt_sequence").alias("sequence"),
    )


def regional_shapes(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    return regional_rows(raw, city_feed).select(
        "line_no",
        "feed",
        "shape_id",
        parse_float("shape_pt_lat").alias("lat"),
        parse_float("shape_pt_lon").alias("long"),
        parse_int("shape_pt_sequence").alias("sequence"),
    )


def city_trips(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    return city_rows(raw, city_feed).select(
        "line_no",
        parse_int("trip_id").alias("trip_id"),
        parse_int("route_id").alias("route_id"),
        "service_id",
        "trip_headsign",
        parse_int("direction_id").alias("direction_id"),
        parse_int("shape_id").alias("shape_id"),
        parse_int("wheelchair_accessible").alias("wheelchair_accessible"),
    )


def regional_trips(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    return regional_rows(raw, city_feed).select(
        "line_no",
        "feed",
        "trip_id",
        feed_prefixed("feed", "route_id").alias("route_id"),
        "service_id",
        "trip_headsign",
        parse_int("direction_id").alias("direction_id"),
        "shape_id",
        parse_int("wheelchair_accessible").alias("wheelchair"),
    )


def city_stops(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    """City stops; stations stay in (no line is filtered)."""
    return city_rows(raw, city_feed).select(
        "line_no",
        "stop_id",
        parse_int("stop_code").alias("stop_code"),
        "stop_name",
        parse_float("stop_lat").alias("lat"),
        parse_float("stop_lon").alias("long"),
        parse_int("wheelchair_boarding").alias("wheelchair"),
    )


def regional_stops(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    """Bus and rail stops of the regional feeds under one schema, with a text stop code.

    Bus and rail files differ in layout; once landed by header name both are the same columns, so
    one projection serves both.
    """
    return regional_rows(raw, city_feed).select(
        "line_no",
        "feed",
        feed_prefixed("feed", "stop_id").alias("stop_id"),
        "stop_name",
        parse_float("stop_lat").alias("lat"),
        parse_float("stop_lon").alias("long"),
        "stop_code",
        parse_int("wheelchair_boarding").alias("wheelchair"),
    )


def city_stop_times(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    """City stop times; clock times stay text (hours may pass 24)."""
    return city_rows(raw, city_feed).select(
        "line_no",
        parse_int("trip_id").alias("trip_id"),
        "arrival_time",
        "departure_time",
        "stop_id",
        parse_int("stop_sequence").alias("stop_seq"),
    )


def regional_stop_times(raw: DataFrame, city_feed: str = CITY_FEED) -> DataFrame:
    return regional_rows(raw, city_feed).select(
        "line_no",
        "feed",
        "trip_id",
        "arrival_time",
        "departure_time",
        feed_prefixed("feed", "stop_id").alias("stop_id"),
        parse_int("stop_sequence").alias("stop_seq"),
    )
