"""Rebuild a profile's schedule warehouse: check every line first, then replace all tables or none.

The city warehouse holds calendar, calendar_dates, routes, forms, shapes, trips, stops, stops_info
and the trip/stop map (stop times are checked and counted but not kept: stops_info replaces them).
The regional warehouse holds the eight merged tables, each partitioned by feed; it has no map.

Checks run before anything is written. Every violation is written to ``<root>/checks/<version>``;
any violation means nothing is replaced and the previous committed table set stays current.
Otherwise the tables are written to a new version folder and committed as one unit
(see :mod:`headway.plans.storage`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators import quarantine, timetable
from headway.plans import storage
from headway.plans.context import FeedTables
from headway.plans.jobs import column_violations, foreign_key_violations, unique_violations
from headway.schemas import PROFILE_CITY, PROFILE_REGIONAL

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("violations", T.LongType()),
        T.StructField("written", T.BooleanType()),
    ]
)

# Stored tables are laid out for lookups by route and stop name. The columns after those two only
# break ties, so that the range partitioner can split a busy route and stop name over several files
# while the stored order stays by route, then stop name.
LOOKUP_ORDER = ("route_id", "stop_name")
STORED_ORDER = {
    "stops_info": (*LOOKUP_ORDER, "trip_headsign", "stop_seq", "arrival_time", "service_id"),
    "map": (*LOOKUP_ORDER, "trip_headsign", "stop_seq", "trip_id", "stop_id"),
}


def city_tables(t: FeedTables) -> dict[str, DataFrame]:
    return {
        "calendar": t.city_calendar,
        "calendar_dates": t.city_calendar_dates,
        "routes": t.city_routes,
        "forms": t.city_forms,
        "shapes": t.city_shapes,
        "trips": t.city_trips,
        "stops": t.city_stops,
        "stop_times": t.city_stop_times,
        "stops_info": t.stops_info,
        "map": t.trip_stop_map,
    }


def regional_tables(t: FeedTables) -> dict[str, DataFrame]:
    return {
        "calendar": t.regional_calendar,
        "calendar_dates": t.regional_calendar_dates,
        "routes": t.regional_routes,
        "forms": t.regional_forms,
        "shapes": t.regional_shapes,
        "trips": t.regional_trips,
        "stops": t.regional_stops,
        "stop_times": t.regional_stop_times,
    }


def profile_violations(t: FeedTables, profile: str) -> DataFrame:
    """Every violation of one profile: (check, table_name, detail)."""
    cols = column_violations(t).where(F.col("profile") == profile).select(
        F.lit("columns").alias("check"),
        "table_name",
        F.concat_ws(" ", F.col("line_no").cast("string"), "column_name", "problem").alias("detail"),
    )
    unique = unique_violations(t, profile).select(
        F.lit("unique").alias("check"),
        "table_name",
        F.concat_ws(" ", "key_value", F.col("lines").cast("string")).alias("detail"),
    )
    refs = foreign_key_violations(t, profile).select(
        F.lit("foreign_keys").alias("check"),
        "table_name",
        F.concat_ws(" ", F.col("line_no").cast("string"), "column_name", "value").alias("detail"),
    )
    return cols.unionByName(unique).unionByName(refs)


def _row_counts(tables: dict[str, DataFrame], overrides: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of every table in one job."""
    frames = [
        (overrides.get(name) or df.agg(F.count(F.lit(1)).alias("n"))).select(
            F.lit(name).alias("table_name"), F.col("n").cast("bigint").alias("n")
        )
        for name, df in tables.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b), frames).collect()
    return {r["table_name"]: r["n"] for r in rows}


def _violation_counts(violations: DataFrame) -> dict[str, int]:
    rows = violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["table_name"]: r["n"] for r in rows}


def _table_of(gtfs_name: str) -> str:
    return gtfs_name[len("gtfs_") :] if gtfs_name.startswith("gtfs_") else gtfs_name


def _replace_tables(spark: SparkSession, root: str, version: str, tables: dict[str, DataFrame], profile: str) -> None:
    """Write a profile's stored tables as ``version`` and make them the current ones."""
    target = storage.version_path(root, version)
    for name, df in tables.items():
        if profile == PROFILE_CITY and name in STORED_ORDER:
            order = STORED_ORDER[name]
            df = df.repartitionByRange(*order).sortWithinPartitions(*order)
            df.write.parquet(f"{target}/{name}")
        elif profile == PROFILE_REGIONAL:
            # Rebalance (not repartition) by feed: adaptive execution splits a feed too big for one
            # task and merges small ones, so each feed still gets few files.
            df.hint("rebalance", "feed").write.partitionBy("feed").parquet(f"{target}/{name}")
        else:
            df.write.parquet(f"{target}/{name}")
    storage.commit(spark, root, version)


def rebuild(
    spark: SparkSession,
    t: FeedTables,
    root: str,
    profile: str,
) -> DataFrame:
    """Check a profile, then replace its stored tables as one unit or leave them as they were."""
    version = storage.new_version()
    tables = city_tables(t) if profile == PROFILE_CITY else regional_tables(t)
    overrides = {}
    if profile == PROFILE_CITY:
        sizes = timetable.map_size_by_route(t.stop_patterns, t.city_trips, t.city_stops)
        overrides["map"] = sizes.agg(F.coalesce(F.sum("map_rows"), F.lit(0)).alias("n"))
        overrides["stops_info"] = t.pattern_counts.agg(F.coalesce(F.sum("visits"), F.lit(0)).alias("n"))
    counts = _row_counts(tables, overrides)
    # Every violation is written once to the run's report; the decision reads the report back.
    report = f"{root.rstrip('/')}/checks/{version}"
    profile_violations(t, profile).write.parquet(report)
    violations = spark.read.parquet(report)
    by_table = {_table_of(k): v for k, v in _violation_counts(violations).items()}
    clean = sum(by_table.values()) == 0
    kept = [name for name in tables if not (profile == PROFILE_CITY and name == "stop_times")]
    if clean:
        _replace_tables(spark, root, version, {name: tables[name] for name in kept}, profile)
    summary = [
        (name, counts[name], by_table.get(name, 0), clean and name in kept) for name in tables
    ]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def rebuild_city_warehouse(spark: SparkSession, t: FeedTables, root: str) -> DataFrame:
    return rebuild(spark, t, root, PROFILE_CITY)


def rebuild_regional_warehouse(spark: SparkSession, t: FeedTables, root: str) -> DataFrame:
    return rebuild(spark, t, root, PROFILE_REGIONAL)


class JudgedLines(FeedTables):
    """City tables of the kept lines among those that :func:`load_with_quarantine` judged and stored."""

    def __init__(self, spark: SparkSession, base_dir: str, city_feed: str):
        super().__init__(spark, base_dir, city_feed)
        self.schemas: dict[str, T.StructType] = {}

    def judged(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.base_dir}/{name}")

    def raw(self, name: str) -> DataFrame:
        return self.judged(name).where("reason IS NULL").drop("reason")

    def store(self, name: str, lines: DataFrame) -> None:
        """Lines are stored apart by reason, so readers of kept lines skip the others' files."""
        self.schemas[name] = lines.schema
        lines.write.partitionBy("reason").parquet(f"{self.base_dir}/{name}")


def load_with_quarantine(spark: SparkSession, t: FeedTables, root: str) -> DataFrame:
    """Replace the city warehouse with what the sound lines give; return the rejected ones.

    All landed lines are stored whole under ``<root>/lines/<version>``, with the reason for which a
    line was rejected (see :mod:`headway.operators.quarantine`). Columns: table_name, line_no, reason.
    """
    version = storage.new_version()
    lines = JudgedLines(spark, f"{root.rstrip('/')}/lines/{version}", t.city_feed)
    for name in quarantine.KEYS:
        kept = {parent: lines.raw(parent) for parent in quarantine.REFERENCES.get(name, {}).values()}
        lines.store(name, quarantine.judge_lines(t.city_raw(name), name, kept))
    tables = city_tables(lines)
    del tables["stop_times"]
    _replace_tables(spark, root, version, tables, PROFILE_CITY)
    rejected = [
        lines.judged(name).where("reason IS NOT NULL").select(F.lit(name).alias("table_name"), "line_no", "reason")
        for name in quarantine.KEYS
    ]
    return reduce(DataFrame.unionByName, rejected)
