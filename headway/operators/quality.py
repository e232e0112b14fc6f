"""Integrity checks that the typed tables' keys and references hold, reported as violation rows.

Parquet enforces no constraint, so each check is a job returning the lines that break it:

* columns – a required raw value is null, or present but not a number where one is expected;
* unique – a key value found on more than one line (for shape forms: in more than one feed);
* foreign keys – a reference with no match in the same profile.

Profiles are checked separately. Every check is a single scan or an anti join against a distinct
parent key set; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.parse import parse_float, parse_int
from headway.schemas import CITY_FEED, CITY_LAYOUTS, PROFILE_CITY, PROFILE_REGIONAL, REGIONAL_LAYOUTS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _problems(layout) -> tuple[Column, Column]:
    """The problem of each column of a layout, null where there is none, and whether there is any."""
    found, any_problem = [], F.lit(False)
    for column, kind in layout:
        value = F.col(column)
        bad_type = {"int": parse_int, "float": parse_float, "text": F.col}[kind](column).isNull()
        problem = F.when(value.isNull(), F.lit("null")).when(bad_type, F.lit("type"))
        found.append(F.struct(F.lit(column).alias("column_name"), problem.alias("problem")))
        any_problem = any_problem | bad_type
    return F.array(*found), any_problem


def column_problems(raw: DataFrame, table_name: str, city_feed: str) -> DataFrame:
    """One row per line and checked column with a problem: ``null`` or ``type``."""
    is_city = F.col("feed") == city_feed
    city, any_city = _problems(CITY_LAYOUTS[table_name])
    regional, any_regional = _problems(REGIONAL_LAYOUTS[table_name])
    # Only lines with some problem are expanded into one row per checked column.
    suspects = raw.where((is_city & any_city) | (~is_city & any_regional))
    profile = F.when(is_city, F.lit(PROFILE_CITY)).otherwise(F.lit(PROFILE_REGIONAL)).alias("profile")
    found = suspects.select(profile, "line_no", F.explode(F.when(is_city, city).otherwise(regional)).alias("c"))
    return found.where(F.col("c.problem").isNotNull()).select("profile", F.lit(table_name).alias("table_name"), "line_no", "c.*")


def check_columns(raw: dict[str, DataFrame], city_feed: str = CITY_FEED) -> DataFrame:
    """Missing or mistyped values in every raw column the typed tables read, for both profiles.

    ``raw`` maps table names to all feeds' landed lines; each table is scanned once.
    Columns: profile, table_name, line_no, column_name, problem.
    """
    return _union([column_problems(lines, name, city_feed) for name, lines in raw.items()])


def repeated_keys(df: DataFrame, key_cols: list[str], table_name: str, profile: str) -> DataFrame:
    """Key values found on more than one line; lines with a null key part are skipped."""
    present = df
    for c in key_cols:
        present = present.where(F.col(c).isNotNull())
    counted = present.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1)
    return counted.select(
        F.lit(profile).alias("profile"),
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]).alias("key_value"),
        "lines",
    )


def check_unique(profile: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys of one profile's typed tables.

    ``tables`` holds typed DataFrames under: calendar, calendar_dates, routes, forms, stops and,
    for the regional profile, trips. Forms are (feed, shape_id) rows, so a repeated shape id means
    one used by several feeds.
    """
    frames = [
        repeated_keys(tables["calendar"], ["service_id"], "gtfs_calendar", profile),
        repeated_keys(tables["calendar_dates"], ["service_id", "date"], "gtfs_calendar_dates", profile),
        repeated_keys(tables["routes"], ["route_id"], "gtfs_routes", profile),
        repeated_keys(tables["forms"], ["shape_id"], "forms", profile),
        repeated_keys(tables["stops"], ["stop_id"], "gtfs_stops", profile),
    ]
    if "trips" in tables:
        frames.append(repeated_keys(tables["trips"], ["trip_id"], "gtfs_trips", profile))
    return _union(frames)


def orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, table_name: str, profile: str
) -> DataFrame:
    """Child lines whose non-null ``column`` matches no ``parent_column`` value."""
    keys = parent.select(F.col(parent_column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    refs = child.select("line_no", F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
    missing = refs.join(keys, "_ref", "left_anti")
    return missing.select(
        F.lit(profile).alias("profile"),
        F.lit(table_name).alias("table_name"),
        "line_no",
        F.lit(column).alias("column_name"),
        F.col("_ref").cast("string").alias("value"),
    )


def check_foreign_keys(profile: str, tables: dict[str, DataFrame]) -> DataFrame:
    """References with no match in the same profile; a match may come from any of its feeds.

    ``tables`` holds typed DataFrames under: calendar, calendar_dates, routes, forms, trips, stops,
    stop_times. Regional stop times also reference trips; city stop times do not.
    """
    cal, trips = tables["calendar"], tables["trips"]
    frames = [
        orphans(tables["calendar_dates"], "service_id", cal, "service_id", "gtfs_calendar_dates", profile),
        orphans(trips, "service_id", cal, "service_id", "gtfs_trips", profile),
        orphans(trips, "route_id", tables["routes"], "route_id", "gtfs_trips", profile),
        orphans(
            trips.withColumn("shape_id", F.col("shape_id").cast("string")),
            "shape_id",
            tables["forms"],
            "shape_id",
            "gtfs_trips",
            profile,
        ),
        orphans(tables["stop_times"], "stop_id", tables["stops"], "stop_id", "gtfs_stop_times", profile),
    ]
    if profile == PROFILE_REGIONAL:
        frames.append(orphans(tables["stop_times"], "trip_id", trips, "trip_id", "gtfs_stop_times", profile))
    return _union(frames)
