"""Feed profiles, table names, keys and fixed constants.

Two load profiles exist. The *city* profile is one feed with integer route, trip and shape ids.
The *regional* profile merges every other feed under feed-prefixed route and stop ids.
"""

from __future__ import annotations

# Feed code of the city agency; every other feed belongs to the regional profile.
CITY_FEED = "ctv"

# Landed feed tables: one row per CSV line, every value as text, plus line_no and feed.
GTFS_TABLES = (
    "gtfs_calendar",
    "gtfs_calendar_dates",
    "gtfs_routes",
    "gtfs_shapes",
    "gtfs_trips",
    "gtfs_stops",
    "gtfs_stop_times",
)
SNAPSHOTS_TABLE = "rt_snapshots"
REQUESTS_TABLE = "arrival_requests"

# Weekday flag columns in calendar.txt, Monday first, with the letter each packs into.
# Thursday is "y" and Sunday is "d".
WEEKDAY_LETTERS = (
    ("monday", "m"),
    ("tuesday", "t"),
    ("wednesday", "w"),
    ("thursday", "y"),
    ("friday", "f"),
    ("saturday", "s"),
    ("sunday", "d"),
)

# The realtime update key: one current prediction per (trip, route, direction, stop).
UPDATE_KEY = ("trip_id", "route_id", "direction_id", "stop_id")
# Order of writes: poll time, then position of the entity and of the stop update in the message.
UPDATE_ORDER = ("feed_ts", "entity_pos", "update_pos")

# Arrivals older than this many seconds before "now" are stale.
LOOKBACK_SECONDS = 180
# Seconds between realtime polls.
POLL_INTERVAL_SECONDS = 20

# Lookup agencies: the city one has live data, the regional ones do not.
LIVE_AGENCY = "CTV"
OFFLINE_AGENCIES = ("REG_BUS", "REG_TRAIN")

# Lookup outcomes, in the order they are checked.
STATUS_INVALID = "invalid"
STATUS_UNSUPPORTED = "unsupported_agency"
STATUS_UNKNOWN_ROUTE = "unknown_route"
STATUS_OK = "ok"
STATUS_VALID = "valid"

# Default row cap of a sampled snapshot export.
SAMPLE_ROWS = 70_000

# Members of a feed archive, in load order.
FEED_MEMBERS = (
    "calendar.txt",
    "calendar_dates.txt",
    "routes.txt",
    "shapes.txt",
    "trips.txt",
    "stops.txt",
    "stop_times.txt",
)

# Raw columns each typed table reads, per profile, with how each is typed: "text" stays as written,
# "int" and "float" go through the strict parsers. The integrity checks use this to report missing
# and mistyped values.
CALENDAR_LAYOUT = (
    ("service_id", "text"),
    ("monday", "text"),
    ("tuesday", "text"),
    ("wednesday", "text"),
    ("thursday", "text"),
    ("friday", "text"),
    ("saturday", "text"),
    ("sunday", "text"),
    ("start_date", "int"),
    ("end_date", "int"),
)
CALENDAR_DATES_LAYOUT = (("service_id", "text"), ("date", "text"), ("exception_type", "int"))

CITY_LAYOUTS = {
    "gtfs_calendar": CALENDAR_LAYOUT,
    "gtfs_calendar_dates": CALENDAR_DATES_LAYOUT,
    "gtfs_routes": (("route_id", "int"), ("route_long_name", "text"), ("route_type", "int"), ("route_color", "text")),
    "gtfs_shapes": (
        ("shape_id", "int"),
        ("shape_pt_lat", "float"),
        ("shape_pt_lon", "float"),
        ("shape_pt_sequence", "int"),
    ),
    "gtfs_trips": (
        ("route_id", "int"),
        ("service_id", "text"),
        ("trip_id", "int"),
        ("trip_headsign", "text"),
        ("direction_id", "int"),
        ("shape_id", "int"),
        ("wheelchair_accessible", "int"),
    ),
    "gtfs_stops": (
        ("stop_id", "text"),
        ("stop_code", "int"),
        ("stop_name", "text"),
        ("stop_lat", "float"),
        ("stop_lon", "float"),
        ("wheelchair_boarding", "int"),
    ),
    "gtfs_stop_times": (
        ("trip_id", "int"),
        ("arrival_time", "text"),
        ("departure_time", "text"),
        ("stop_id", "text"),
        ("stop_sequence", "int"),
    ),
}

REGIONAL_LAYOUTS = {
    "gtfs_calendar": CALENDAR_LAYOUT,
    "gtfs_calendar_dates": CALENDAR_DATES_LAYOUT,
    "gtfs_routes": (
        ("route_id", "text"),
        ("route_long_name", "text"),
        ("route_type", "int"),
        ("route_color", "text"),
        ("route_text_color", "text"),
    ),
    "gtfs_shapes": (
        ("shape_id", "text"),
        ("shape_pt_lat", "float"),
        ("shape_pt_lon", "float"),
        ("shape_pt_sequence", "int"),
    ),
    "gtfs_trips": (
        ("route_id", "text"),
        ("service_id", "text"),
        ("trip_id", "text"),
        ("trip_headsign", "text"),
        ("direction_id", "int"),
        ("shape_id", "text"),
        ("wheelchair_accessible", "int"),
    ),
    "gtfs_stops": (
        ("stop_id", "text"),
        ("stop_name", "text"),
        ("stop_lat", "float"),
        ("stop_lon", "float"),
        ("stop_code", "text"),
        ("wheelchair_boarding", "int"),
    ),
    "gtfs_stop_times": (
        ("trip_id", "text"),
        ("arrival_time", "text"),
        ("departure_time", "text"),
        ("stop_id", "text"),
        ("stop_sequence", "int"),
    ),
}

PROFILE_CITY = "city"
PROFILE_REGIONAL = "regional"

# 2026-03-02 00:00:00 UTC: the midnight that the landed service day's clock times count from.
SERVICE_DAY_EPOCH = 1772409600
