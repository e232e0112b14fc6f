"""One job per named report: each takes a session and the folder of landed tables.

These are the entry points a scheduler calls. Each reads the landed tables of ``base_dir`` through
:class:`~headway.plans.context.FeedTables` and returns the report as a DataFrame plan (jobs that
write – warehouse, export, streams, archives – live in their own modules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import (
    client_visits,
    decoded_files,
    delay_summaries,
    editions,
    estimates,
    journeys,
    lookups,
    nearby,
    quality,
    realtime,
    regional_lookups,
    service_day,
    shape_positions,
    timetable,
    typed,
    variants,
)
from headway.operators.joins import never_broadcast
from headway.plans.context import FeedTables, feed_tables
from headway.plans import map_versions, schedule_update, storage
from headway.schemas import GTFS_TABLES, LIVE_AGENCY, PROFILE_CITY, PROFILE_REGIONAL, SERVICE_DAY_EPOCH, STATUS_UNSUPPORTED
from headway.session import job_dir, new_run_dir
from headway.sources import realtime_pb

# Report parameters for the landed service day, Monday 2026-03-02 (UTC).
SERVICE_DATE = "2026-03-02"  # the same service day as a date, for the schedule of the day
BOARD_NOW = 1772470800  # 2026-03-02 17:00:00 UTC: the moment the arrival board and lookups are evaluated at
AS_OF_EPOCH = 1772452800  # 2026-03-02 12:00:00 UTC: the moment the live map is reconstructed at
# The single lookup answered by upcoming_arrivals: the hub stop on route 10, northbound.
PROBE_ROUTE, PROBE_HEADSIGN, PROBE_STOP = "10", "Nord", "Terminus Centre-Ville"
PROBE_SEED = 7
PROBE_ROUTES = 2
TOP_REQUESTED = 20
# The journeys of earliest_arrivals start at the central terminus at 08:00 UTC.
JOURNEY_START, JOURNEY_READY_AT = "Terminus Centre-Ville", 1772438400
WALKING_METRES = 300


def _stored(spark: SparkSession, job: str, base_dir: str, result: DataFrame) -> DataFrame:
    """Publish a job's result at its own place, replacing the last one for readers, and read it back."""
    return spark.read.parquet(f"{storage.publish(spark, job_dir(spark, job, base_dir), {job: result})}/{job}")


# ---------------------------------------------------------------- typed tables


def calendar_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).calendar


def calendar_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).calendar_dates


def city_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).city_routes


def regional_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).regional_routes


def city_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).city_shapes


def regional_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).regional_shapes


def city_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).city_trips


def regional_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).regional_trips


def city_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).city_stops


def regional_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).regional_stops


def city_stop_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).city_stop_times


def regional_stop_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).regional_stop_times


# ---------------------------------------------------------------- shapes, ids, calendars, stops


def shape_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).shape_forms


def shape_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return timetable.shape_runs(FeedTables(spark, base_dir).raw("gtfs_shapes"))


def surrogate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return timetable.surrogate_ids(FeedTables(spark, base_dir).raw("gtfs_stop_times"))


def route_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).city_routes.agg(F.count(F.lit(1)).alias("n"))


def service_days(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return timetable.service_days(t.calendar, t.calendar_dates)


def service_day_timetable(spark: SparkSession, base_dir: str, service_date: str = SERVICE_DATE) -> DataFrame:
    """The city timetable of the services running on ``service_date``, with scheduled epoch seconds."""
    t = FeedTables(spark, base_dir)
    return t.service_day_timetable(service_date)


def stop_headways(spark: SparkSession, base_dir: str, service_date: str = SERVICE_DATE) -> DataFrame:
    """Scheduled gaps between arrivals per city route, headsign and stop on ``service_date``."""
    return service_day.stop_headways(FeedTables(spark, base_dir).service_day_timetable(service_date))


def stop_reliability(spark: SparkSession, base_dir: str, service_date: str = SERVICE_DATE) -> DataFrame:
    """Per city route and stop on ``service_date``: scheduled visits, the share with a live
    prediction, and how late the predictions run against the schedule."""
    t = FeedTables(spark, base_dir)
    return service_day.stop_reliability(t.service_day_timetable(service_date), t.latest)


def live_bunching(spark: SparkSession, base_dir: str, service_date: str = SERVICE_DATE) -> DataFrame:
    """Per city route, direction and stop on ``service_date``: predicted arrivals bunched together
    although the schedule spread them out."""
    t = FeedTables(spark, base_dir)
    return service_day.live_bunching(t.service_day_timetable(service_date), t.latest)


def earliest_arrivals(
    spark: SparkSession,
    base_dir: str,
    start: str = JOURNEY_START,
    ready_at: int = JOURNEY_READY_AT,
    service_date: str = SERVICE_DATE,
) -> DataFrame:
    """When a rider ready at ``start`` can be at every other city stop, with any number of changes."""
    return journeys.earliest_arrivals(FeedTables(spark, base_dir).day_visits(service_date), start, ready_at)


def fewest_changes(
    spark: SparkSession,
    base_dir: str,
    start: str = JOURNEY_START,
    ready_at: int = JOURNEY_READY_AT,
    service_date: str = SERVICE_DATE,
) -> DataFrame:
    """A rider's real choices for every other city stop: to arrive earlier, or to change less often."""
    return journeys.fewest_changes(FeedTables(spark, base_dir).day_visits(service_date), start, ready_at)


def walking_transfers(spark: SparkSession, base_dir: str, metres: float = WALKING_METRES) -> DataFrame:
    """All pairs of stops within walking distance, across feeds."""
    return nearby.walking_transfers(FeedTables(spark, base_dir).raw("gtfs_stops"), metres)


def stop_positions_on_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far along its drawn path each city trip reaches each stop."""
    t = FeedTables(spark, base_dir)
    return shape_positions.stop_positions_on_shape(t.city_trips, t.city_shapes, t.city_stops, t.city_stop_times)


def route_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop sequences that each route of every feed runs, compared with its main one."""
    t = FeedTables(spark, base_dir)
    return variants.route_variants(t.raw("gtfs_trips"), t.raw("gtfs_stop_times"))


def stop_name_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return timetable.stop_name_fanout(FeedTables(spark, base_dir).raw("gtfs_stops"))


def schedule_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips that the next city schedule adds, removes, reroutes or retimes against the current one.

    Each edition is published as a version of its own; the stored versions are compared.
    """
    t, root = FeedTables(spark, base_dir), job_dir(spark, "schedule-editions", base_dir)

    def stored(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
        edition = editions.schedule_edition(typed.city_trips(trips), typed.city_stop_times(stop_times))
        return spark.read.parquet(f"{storage.publish(spark, root, {'trips': edition})}/trips")

    current = stored(t.raw("gtfs_trips"), t.raw("gtfs_stop_times"))
    return editions.schedule_changes(current, stored(t.raw("gtfs_next_trips"), t.raw("gtfs_next_stop_times")))


def export_schedule_update(spark: SparkSession, base_dir: str, overwrite: bool = True) -> DataFrame:
    """What users of the exported city tables need to bring their copy to the next edition."""
    t = FeedTables(spark, base_dir)
    trips, times = typed.city_trips(t.raw("gtfs_next_trips")), typed.city_stop_times(t.raw("gtfs_next_stop_times"))
    tables = {
        "trips": (t.city_trips.drop("line_no"), trips.drop("line_no")),
        "stops_info": (t.stops_info, timetable.stops_info(times, trips, t.city_calendar, t.city_stops)),
    }
    return schedule_update.export_update(spark, job_dir(spark, "schedule-update", base_dir), tables, overwrite)


def fill_missing_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated times for the schedule lines of all feeds that lack one."""
    return estimates.fill_missing_times(FeedTables(spark, base_dir).raw("gtfs_stop_times"))


# ---------------------------------------------------------------- timetable and map


def stops_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).stops_info


def stop_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).stop_patterns


def trip_stop_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).trip_stop_map


def regional_trip_stop_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).regional_trip_stop_map


def map_size_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return timetable.map_size_by_route(t.stop_patterns, t.city_trips, t.city_stops)


# ---------------------------------------------------------------- realtime


def flatten_trip_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).flat_updates


def latest_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).latest


def rejected_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return realtime.rejected_updates(FeedTables(spark, base_dir).flat_updates)


def apply_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return realtime.apply_updates(t.trip_stop_map, t.latest)


def refresh_live_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the current prediction of every map key, apart from the map."""
    return _stored(spark, "predictions", base_dir, FeedTables(spark, base_dir).predictions)


def next_arrivals_board(spark: SparkSession, base_dir: str, now: int = BOARD_NOW, warehouse: str | None = None) -> DataFrame:
    return feed_tables(spark, base_dir, warehouse).board(now)


def upcoming_arrivals(spark: SparkSession, base_dir: str, now: int = BOARD_NOW, warehouse: str | None = None) -> DataFrame:
    t = feed_tables(spark, base_dir, warehouse)
    # Only the asked route's updates are reduced to the latest ones.
    updates = realtime.flatten_trip_updates(t.snapshots, dedupe=False).where(F.col("route_id") == PROBE_ROUTE)
    fresh = realtime.fresh_predictions(realtime.latest_updates(updates), now)
    return realtime.upcoming_arrivals(t.live_map(fresh), fresh, PROBE_ROUTE, PROBE_HEADSIGN, PROBE_STOP, now)


def live_map_as_of(spark: SparkSession, base_dir: str, as_of: int = AS_OF_EPOCH) -> DataFrame:
    t = FeedTables(spark, base_dir)
    landed = realtime.landed_by(t.snapshots, as_of)
    latest = realtime.latest_updates(realtime.flatten_trip_updates(landed, dedupe=False))
    return t.on_map(latest).select(*realtime.KEY, "arrival_time", "feed_ts", "entity_pos", "update_pos")


def prediction_coverage(spark: SparkSession, base_dir: str, now: int = BOARD_NOW) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return realtime.prediction_coverage(t.map_keys_by_route, t.predictions, now)


def unmatched_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return realtime.unmatched_updates(t.latest, t.on_map(t.latest).select(*realtime.KEY), t.city_trips)


def delay_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return realtime.delay_by_route(FeedTables(spark, base_dir).delays)


def expected_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each city trip with a live prediction is expected at its later stops."""
    t = FeedTables(spark, base_dir)
    return estimates.expected_arrivals(t.latest, t.city_stop_times, SERVICE_DAY_EPOCH)


def decode_feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All trip updates of the raw realtime files as sent; undecodable files are stored whole, apart from the rest."""
    files = FeedTables(spark, base_dir).raw("rt_files").dropDuplicates(["file_path"])
    decoded = realtime_pb.decode_feed_messages(files.selectExpr("file_path AS path", "landed_at AS modificationTime", "payload AS content")).checkpoint()
    broken = files.join(realtime_pb.failed(decoded).select(F.col("snapshot_path").alias("file_path"), "error"), "file_path")
    stored = storage.publish(spark, job_dir(spark, "feed-messages", base_dir), {"updates": decoded_files.feed_file_rows(decoded), "undecodable": broken})
    return spark.read.parquet(f"{stored}/updates")


def retire_map_versions(spark: SparkSession, base_dir: str, keep: int = 3) -> DataFrame:
    """Publish the live map of every hour and keep the newest versions only."""
    t = FeedTables(spark, base_dir)
    return map_versions.publish_and_retire(spark, t.snapshots, t.on_map, keep)[1]


def delay_quantiles_by_range(spark: SparkSession, base_dir: str, from_hour: int = 7, to_hour: int = 9) -> DataFrame:
    """Typical and bad delays per city route over some hours, from stored summaries per route and hour."""
    store = new_run_dir(spark, "delay-summaries")
    delay_summaries.add_hours(store, delay_summaries.delay_summaries(FeedTables(spark, base_dir).delays))
    return delay_summaries.delay_quantiles(delay_summaries.read_hours(spark, store), from_hour, to_hour)


def delay_by_stop_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return realtime.delay_by_stop_hour(FeedTables(spark, base_dir).delays)


def prediction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshots = FeedTables(spark, base_dir).snapshots
    return realtime.prediction_accuracy(realtime.flatten_trip_updates(snapshots, dedupe=False))


def prediction_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city map key: polls with a prediction, how often and how far the prediction moved."""
    t = FeedTables(spark, base_dir)
    churn = realtime.prediction_churn(realtime.flatten_trip_updates(t.snapshots, dedupe=False))
    return t.on_map(churn)


def snapshot_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    return realtime.snapshot_lateness(FeedTables(spark, base_dir).snapshots)


def poll_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return realtime.poll_gaps(FeedTables(spark, base_dir).snapshots)


def approx_prediction_lead_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return realtime.prediction_lead_quantiles(FeedTables(spark, base_dir).flat_updates)


def random_route_probe(
    spark: SparkSession, base_dir: str, k: int = PROBE_ROUTES, seed: int = PROBE_SEED
) -> DataFrame:
    """k distinct map routes drawn by a seeded hash, each with one live map row.

    Routes are ranked by a hash of (seed, route id) and the first k kept (a bounded top-k, so the
    drawn routes are broadcast by construction). Each route's row is picked level by level (trip,
    pattern, stop) without building the route's part of the map, and takes the arrival of its KEY
    from the latest updates, else 0, as the map with updates applied holds it.
    """
    t = FeedTables(spark, base_dir)
    drawn = (
        t.map_routes.withColumn("_h", F.xxhash64(F.lit(seed), "route_id"))
        .orderBy("_h", "route_id")
        .limit(k)
        .select("route_id")
    )
    row = timetable.seeded_map_row(F.broadcast(drawn), t.stop_patterns, t.city_trips, t.city_stops, seed)
    arrival = never_broadcast(t.latest.select(*realtime.KEY, F.col("arrival_time").alias("_arrival")))
    return row.join(arrival, realtime.KEY, "left").select(
        F.lit(LIVE_AGENCY).alias("agency"),
        "route_id",
        "trip_headsign",
        "stop_name",
        F.array(F.coalesce(F.col("_arrival"), F.lit(0)).cast("bigint")).alias("arrival_time"),
    )


# ---------------------------------------------------------------- lookups


def parse_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedTables(spark, base_dir).lookups


def classify_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.classify_lookups(FeedTables(spark, base_dir).lookups)


def route_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return lookups.route_exists(t.lookups, t.map_routes)


def batch_arrivals(spark: SparkSession, base_dir: str, now: int = BOARD_NOW, warehouse: str | None = None) -> DataFrame:
    t = feed_tables(spark, base_dir, warehouse).pin_patterns()
    return lookups.batch_arrivals(t.lookups, t.map_routes, t.board(now))


def answer_requests(spark: SparkSession, base_dir: str, now: int = BOARD_NOW, warehouse: str | None = None) -> DataFrame:
    t = feed_tables(spark, base_dir, warehouse).pin_patterns()
    answers = lookups.answer_messages(t.parsed_messages, t.map_routes, t.board(now))
    return _stored(spark, "answers", base_dir, answers)


def unserved_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stops asked for that the city map lacks, with the names or directions probably meant."""
    t = FeedTables(spark, base_dir).pin_patterns()
    return lookups.unserved_lookups(t.lookups, t.map_routes, t.served_stops)


def answer_regional_lookups(spark: SparkSession, base_dir: str, service_date: str = SERVICE_DATE) -> DataFrame:
    """Scheduled arrivals for lookups of agencies without live data."""
    t = FeedTables(spark, base_dir)
    asked = t.lookups.where(lookups.lookup_status() == STATUS_UNSUPPORTED)
    services = t.service_days.where(F.col("service_date") == F.lit(service_date).cast("date")).select("feed", "service_id")
    times = t.raw("gtfs_stop_times")
    return regional_lookups.answer_regional_lookups(
        asked, services, t.raw("gtfs_trips"), t.raw("gtfs_stops"), times, estimates.fill_missing_times(times), service_day.midnight_epoch(service_date)
    )


def lookup_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of each client session, and whether each ended with a usable answer."""
    t = FeedTables(spark, base_dir)
    return client_visits.lookup_sessions(t.messages, lookups.with_status(t.lookups, t.map_routes))


def lookup_outcomes_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return lookups.lookup_outcomes_by_hour(t.lookups, t.map_routes)


def approx_top_requested_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return lookups.top_requested_stops(lookups.with_status(t.lookups, t.map_routes), TOP_REQUESTED)


def approx_sessions_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.sessions_by_hour(FeedTables(spark, base_dir).messages)


# ---------------------------------------------------------------- integrity checks


def profile_tables(t: FeedTables, profile: str) -> dict[str, DataFrame]:
    """Typed tables of one profile under the names the checks use."""
    if profile == PROFILE_CITY:
        return {
            "calendar": t.city_calendar,
            "calendar_dates": t.city_calendar_dates,
            "routes": t.city_routes,
            "forms": t.city_forms,
            "trips": t.city_trips,
            "stops": t.city_stops,
            "stop_times": t.city_stop_times,
        }
    return {
        "calendar": t.regional_calendar,
        "calendar_dates": t.regional_calendar_dates,
        "routes": t.regional_routes,
        "forms": t.regional_forms,
        "trips": t.regional_trips,
        "stops": t.regional_stops,
        "stop_times": t.regional_stop_times,
    }


def column_violations(t: FeedTables) -> DataFrame:
    return quality.check_columns({name: t.raw(name) for name in GTFS_TABLES}, t.city_feed)


def check_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_violations(FeedTables(spark, base_dir)).drop("profile")


def unique_violations(t: FeedTables, profile: str) -> DataFrame:
    tables = profile_tables(t, profile)
    if profile == PROFILE_CITY:
        tables.pop("trips")
    return quality.check_unique(profile, tables)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return unique_violations(t, PROFILE_CITY).unionByName(unique_violations(t, PROFILE_REGIONAL))


def foreign_key_violations(t: FeedTables, profile: str) -> DataFrame:
    return quality.check_foreign_keys(profile, profile_tables(t, profile))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedTables(spark, base_dir)
    return foreign_key_violations(t, PROFILE_CITY).unionByName(foreign_key_violations(t, PROFILE_REGIONAL))


# ---------------------------------------------------------------- export and warehouse


def export_types(spark: SparkSession, base_dir: str) -> DataFrame:
    from headway.operators.export import export_types as reduce_types

    return reduce_types(FeedTables(spark, base_dir).city_stops)


def sample_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    from headway.operators.export import sample_tables as cap_tables
    from headway.schemas import SAMPLE_ROWS

    t = FeedTables(spark, base_dir)
    tables = {
        "city_routes": t.city_routes,
        "city_shapes": t.city_shapes,
        "city_trips": t.city_trips,
        "city_stops": t.city_stops,
        "city_stop_times": t.city_stop_times,
    }
    return cap_tables(tables, SAMPLE_ROWS)


def rebuild_city_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the city feed and, if it is clean, replace its warehouse (see ``job_dir`` for the place)."""
    from headway.plans import warehouse

    root = job_dir(spark, "city-warehouse", base_dir)
    return warehouse.rebuild_city_warehouse(spark, FeedTables(spark, base_dir), root)


def rebuild_regional_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    from headway.plans import warehouse

    root = job_dir(spark, "regional-warehouse", base_dir)
    return warehouse.rebuild_regional_warehouse(spark, FeedTables(spark, base_dir), root)


def load_city_schedule_with_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the city warehouse from the sound lines; return the rejected lines with their reason."""
    from headway.plans import warehouse

    root = job_dir(spark, "city-warehouse", base_dir)
    return warehouse.load_with_quarantine(spark, FeedTables(spark, base_dir), root)


def export_full_snapshot(spark: SparkSession, base_dir: str, overwrite: bool = True) -> DataFrame:
    """Export the city tables; the export before it is replaced unless ``overwrite`` is off."""
    from headway.plans.snapshot_export import city_export_tables, export_snapshot

    tables = city_export_tables(FeedTables(spark, base_dir))
    return export_snapshot(spark, tables, job_dir(spark, "export-full", base_dir), overwrite=overwrite)


def export_sample_snapshot(spark: SparkSession, base_dir: str, overwrite: bool = True) -> DataFrame:
    from headway.plans.snapshot_export import city_export_tables, export_snapshot
    from headway.schemas import SAMPLE_ROWS

    tables = city_export_tables(FeedTables(spark, base_dir))
    root = job_dir(spark, "export-sample", base_dir)
    return export_snapshot(spark, tables, root, sample_rows=SAMPLE_ROWS, overwrite=overwrite)
