"""All typed and derived tables of one folder of landed tables, built lazily on first use.

Each property is a DataFrame plan, not data: nothing is computed until a job runs an action, and
Catalyst still prunes columns and pushes filters down to the Parquet scans through every layer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import lookups, realtime, service_day, timetable, typed
from headway.plans import storage
from headway.schemas import CITY_FEED, REQUESTS_TABLE, SERVICE_DAY_EPOCH, SNAPSHOTS_TABLE
from headway.sources.landed import read_table


# Stop times take about 13 bytes a line in Parquet, so a scan task may read ten million of them.
PARTS_PER_SCAN_TASK = 16


class FeedTables:
    """Typed schedule tables, the trip/stop map, predictions and lookups of one landed folder."""

    def __init__(self, spark: SparkSession, base_dir: str, city_feed: str = CITY_FEED):
        self.spark = spark
        self.base_dir = base_dir
        self.city_feed = city_feed

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def city_raw(self, name: str) -> DataFrame:
        return typed.city_rows(self.raw(name), self.city_feed)

    def regional_raw(self, name: str) -> DataFrame:
        return typed.regional_rows(self.raw(name), self.city_feed)

    # ------------------------------------------------------------ typed tables, both profiles

    @cached_property
    def calendar(self) -> DataFrame:
        return typed.calendar_days(self.raw("gtfs_calendar"))

    @cached_property
    def calendar_dates(self) -> DataFrame:
        return typed.calendar_exceptions(self.raw("gtfs_calendar_dates"))

    @property
    def city_calendar(self) -> DataFrame:
        return self.calendar.where(F.col("feed") == self.city_feed)

    @property
    def regional_calendar(self) -> DataFrame:
        return self.calendar.where(F.col("feed") != self.city_feed)

    @property
    def city_calendar_dates(self) -> DataFrame:
        return self.calendar_dates.where(F.col("feed") == self.city_feed)

    @property
    def regional_calendar_dates(self) -> DataFrame:
        return self.calendar_dates.where(F.col("feed") != self.city_feed)

    @cached_property
    def city_routes(self) -> DataFrame:
        return typed.city_routes(self.raw("gtfs_routes"), self.city_feed)

    @cached_property
    def regional_routes(self) -> DataFrame:
        return typed.regional_routes(self.raw("gtfs_routes"), self.city_feed)

    @cached_property
    def city_shapes(self) -> DataFrame:
        return typed.city_shapes(self.raw("gtfs_shapes"), self.city_feed)

    @cached_property
    def regional_shapes(self) -> DataFrame:
        return typed.regional_shapes(self.raw("gtfs_shapes"), self.city_feed)

    @cached_property
    def city_trips(self) -> DataFrame:
        return typed.city_trips(self.raw("gtfs_trips"), self.city_feed)

    @cached_property
    def regional_trips(self) -> DataFrame:
        return typed.regional_trips(self.raw("gtfs_trips"), self.city_feed)

    @cached_property
    def city_stops(self) -> DataFrame:
        return typed.city_stops(self.raw("gtfs_stops"), self.city_feed)

    @cached_property
    def regional_stops(self) -> DataFrame:
        return typed.regional_stops(self.raw("gtfs_stops"), self.city_feed)

    @cached_property
    def city_stop_times(self) -> DataFrame:
        return typed.city_stop_times(self.raw("gtfs_stop_times"), self.city_feed)

    @cached_property
    def stop_times_by_trip(self) -> DataFrame:
        """City stop times dealt out by trip, for joins and counts that keep all lines of a task in memory.

        Left to itself Spark sizes such tasks by compressed bytes, of which stop times need so few that
        one task gets millions of lines. The number of parts grows with the landed files instead.
        """
        parts = PARTS_PER_SCAN_TASK * self.raw("gtfs_stop_times").rdd.getNumPartitions()
        return self.city_stop_times.where(F.col("trip_id").isNotNull()).repartition(parts, "trip_id")

    @cached_property
    def regional_stop_times(self) -> DataFrame:
        return typed.regional_stop_times(self.raw("gtfs_stop_times"), self.city_feed)

    @cached_property
    def shape_forms(self) -> DataFrame:
        return timetable.shape_forms(self.city_shapes, self.regional_shapes, self.city_feed)

    @property
    def city_forms(self) -> DataFrame:
        return self.shape_forms.where(F.col("feed") == self.city_feed)

    @property
    def regional_forms(self) -> DataFrame:
        return self.shape_forms.where(F.col("feed") != self.city_feed)

    # ------------------------------------------------------------ timetable and map

    @cached_property
    def stops_info(self) -> DataFrame:
        return timetable.stops_info(self.stop_times_by_trip, self.city_trips, self.city_calendar, self.city_stops)

    @cached_property
    def pattern_counts(self) -> DataFrame:
        """Distinct stop patterns with how many timetable rows each has: one pass gives both."""
        return timetable.pattern_counts(self.stops_info)

    @cached_property
    def stop_patterns(self) -> DataFrame:
        return self.pattern_counts.drop("visits")

    def pin_patterns(self) -> FeedTables:
        """Materialize the stop patterns once, for reports that need them three times.

        The patterns are small (one row per route, headsign, stop name and position) but derived
        from every stop time; the map's routes, its membership test and the live map each need them,
        and their plans differ too much for Spark to share the work. A reliable checkpoint under the
        session's checkpoint folder computes them once. It costs a job of its own, which only pays
        off when the stop times would otherwise be joined three times or the schedule is large.
        Without a checkpoint folder nothing changes.
        """
        if self.spark.sparkContext.getCheckpointDir():
            self.__dict__["stop_patterns"] = self.stop_patterns.checkpoint()
        return self

    @cached_property
    def trip_stop_map(self) -> DataFrame:
        return timetable.trip_stop_map(self.stop_patterns, self.city_trips, self.city_stops)

    @cached_property
    def map_keys_by_route(self) -> DataFrame:
        return timetable.map_keys_by_route(self.stop_patterns, self.city_trips, self.city_stops)

    @cached_property
    def map_routes(self) -> DataFrame:
        return timetable.map_route_ids(self.stop_patterns, self.city_trips, self.city_stops)

    @cached_property
    def served_stops(self) -> DataFrame:
        return timetable.served_stops(self.stop_patterns, self.city_trips, self.city_stops)

    @cached_property
    def delays(self) -> DataFrame:
        """Latest predictions against the schedule of the landed service day."""
        return realtime.delays(self.latest, self.city_stop_times, SERVICE_DAY_EPOCH)

    @cached_property
    def service_days(self) -> DataFrame:
        return timetable.service_days(self.calendar, self.calendar_dates)

    def service_day_timetable(self, service_date: str) -> DataFrame:
        """City stop visits of the services running on ``service_date`` (yyyy-mm-dd)."""
        services = service_day.running_services(self.service_days, self.city_feed, service_date)
        return service_day.service_day_timetable(
            self.stop_times_by_trip, self.city_trips, services, self.city_stops, service_date
        )

    def day_visits(self, service_date: str) -> DataFrame:
        """Stop visits of the city trips running on ``service_date``, with epoch times."""
        services = service_day.running_services(self.service_days, self.city_feed, service_date)
        return service_day.day_visits(self.city_stop_times, self.city_trips, services, self.city_stops, service_date)

    @cached_property
    def regional_stops_info(self) -> DataFrame:
        return timetable.regional_stops_info(
            self.regional_stop_times, self.regional_trips, self.regional_calendar, self.regional_stops
        )

    @cached_property
    def regional_trip_stop_map(self) -> DataFrame:
        return timetable.regional_trip_stop_map(self.regional_stops_info, self.regional_trips, self.regional_stops)

    # ------------------------------------------------------------ realtime

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.raw(SNAPSHOTS_TABLE)

    @cached_property
    def flat_updates(self) -> DataFrame:
        return realtime.flatten_trip_updates(self.snapshots)

    @cached_property
    def latest(self) -> DataFrame:
        # Copies of a snapshot flatten to equal rows, which cannot change a max: skip the distinct.
        return realtime.latest_updates(realtime.flatten_trip_updates(self.snapshots, dedupe=False))

    def on_map(self, updates: DataFrame) -> DataFrame:
        """The updates whose KEY is a key of the city trip/stop map (checked from the updates' side)."""
        return timetable.keys_in_map(updates, self.stop_patterns, self.city_trips, self.city_stops)

    @cached_property
    def predictions(self) -> DataFrame:
        return self.on_map(self.latest).select(*realtime.KEY, "arrival_time", "feed_ts", "entity_pos", "update_pos")

    def live_map(self, predictions: DataFrame) -> DataFrame:
        """Map rows of the trips that have one of ``predictions`` (repeats kept)."""
        return timetable.live_trip_stop_map(self.stop_patterns, self.city_trips, self.city_stops, predictions)

    def fresh_predictions(self, now: int) -> DataFrame:
        """Fresh latest updates; joining them to the live map leaves out those that are not on it."""
        return realtime.fresh_predictions(self.latest, now)

    def board(self, now: int) -> DataFrame:
        fresh = self.fresh_predictions(now)
        return realtime.next_arrivals_board(self.live_map(fresh), fresh, now)

    # ------------------------------------------------------------ lookups

    @cached_property
    def messages(self) -> DataFrame:
        return lookups.distinct_messages(self.raw(REQUESTS_TABLE))

    @cached_property
    def parsed_messages(self) -> DataFrame:
        return lookups.parse_lookup_messages(self.messages)

    @cached_property
    def lookups(self) -> DataFrame:
        return lookups.parse_requests(self.parsed_messages)


class StoredSchedule(FeedTables):
    """The city schedule as the warehouse under ``warehouse`` holds it, with the landed predictions and lookups.

    Its timetable is joined already and its faulty lines are left out, so reports that need the stop
    patterns read one stored table instead of joining all landed stop times again.
    """

    def __init__(self, spark: SparkSession, base_dir: str, warehouse: str, city_feed: str = CITY_FEED):
        super().__init__(spark, base_dir, city_feed)
        self.version = storage.version_path(warehouse, storage.require_version(spark, warehouse))

    def stored(self, name: str) -> DataFrame:
        """A table of the version that was current when this schedule was opened."""
        return self.spark.read.parquet(f"{self.version}/{name}")

    @property
    def city_calendar(self) -> DataFrame:
        return self.stored("calendar")

    @cached_property
    def city_trips(self) -> DataFrame:
        return self.stored("trips")

    @cached_property
    def city_stops(self) -> DataFrame:
        return self.stored("stops")

    @cached_property
    def stops_info(self) -> DataFrame:
        return self.stored("stops_info")


def feed_tables(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> FeedTables:
    """The tables of a landed folder, with the schedule from a warehouse if one is named."""
    return FeedTables(spark, base_dir) if warehouse is None else StoredSchedule(spark, base_dir, warehouse)
