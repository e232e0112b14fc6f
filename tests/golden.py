"""A hand-made city feed in the landed layout, small enough to reason about row by row.

Every table is text, as landed, with line_no and feed. Evaluated at now = 1000 (cutoff 820).
Route 712 runs Nord (trips 1, 2) and Sud (trip 3); route 340 runs Est (trip 4, a loop that calls at
its stop twice); route 24 has no trips. Two stops share the name "Chêne-Vert / Lavallée".
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

NOW = 1000
LAVALLEE = "Chêne-Vert / Lavallée"
MOULIN = "Chêne-Vert / du Moulin"
BRUME = "de Brume / Royal"

CALENDAR = [
    (1, "ctv", "WK", "1", "1", "1", "1", "1", "0", "0", "20260105", "20260628"),
    (2, "ctv", "WE", "0", "0", "0", "0", "0", "1", "1", "20260105", "20260628"),
]
CALENDAR_DATES = [(1, "ctv", "WK", "20260309", "2")]
ROUTES = [
    (1, "ctv", "712", "CTV", None, "Chêne-Vert", "3", "u", "009EE0", None),
    (2, "ctv", "340", "CTV", None, "Brume", "3", "u", "009EE0", None),
    (3, "ctv", "24", "CTV", None, "Sherbrooke", "3", "u", "009EE0", None),
]
SHAPES = [
    (1, "ctv", "7120", "45.5", "-73.6", "1", None),
    (2, "ctv", "7120", "45.6", "-73.6", "2", None),
    (3, "ctv", "3400", "45.4", "-73.6", "1", None),
]
TRIPS = [
    (1, "ctv", "712", "WK", "1", "Nord", "0", "7120", None, "1", None, None, None),
    (2, "ctv", "712", "WK", "2", "Nord", "0", "7120", None, "1", None, None, None),
    (3, "ctv", "712", "WE", "3", "Sud", "1", "7120", None, "1", None, None, None),
    (4, "ctv", "340", "WK", "4", "Est", "0", "3400", None, "1", None, None, None),
]
STOPS = [
    (1, "ctv", "51001", "51001", LAVALLEE, None, "45.5", "-73.6", None, None, None, None, "1"),
    (2, "ctv", "51002", "51002", LAVALLEE, None, "45.5", "-73.6", None, None, None, None, "1"),
    (3, "ctv", "51003", "51003", MOULIN, None, "45.5", "-73.6", None, None, None, None, "1"),
    (4, "ctv", "52001", "52001", BRUME, None, "45.4", "-73.6", None, None, None, None, "1"),
]
STOP_TIMES = [
    (1, "ctv", "1", "08:00:00", "08:00:00", "51001", "1", None, None, None, None, None),
    (2, "ctv", "1", "08:10:00", "08:10:00", "51003", "2", None, None, None, None, None),
    (3, "ctv", "2", "25:10:00", "25:10:00", "51001", "1", None, None, None, None, None),
    (4, "ctv", "3", "09:00:00", "09:00:00", "51002", "1", None, None, None, None, None),
    (5, "ctv", "4", "10:00:00", "10:00:00", "52001", "1", None, None, None, None, None),
    (6, "ctv", "4", "10:30:00", "10:30:00", "52001", "2", None, None, None, None, None),
    (7, "ctv", "9", "11:00:00", "11:00:00", "51001", "1", None, None, None, None, None),
]

GTFS_DDL = {
    "gtfs_calendar": "line_no bigint, feed string, service_id string, monday string, tuesday string, "
    "wednesday string, thursday string, friday string, saturday string, sunday string, start_date string, "
    "end_date string",
    "gtfs_calendar_dates": "line_no bigint, feed string, service_id string, date string, exception_type string",
    "gtfs_routes": "line_no bigint, feed string, route_id string, agency_id string, route_short_name string, "
    "route_long_name string, route_type string, route_url string, route_color string, route_text_color string",
    "gtfs_shapes": "line_no bigint, feed string, shape_id string, shape_pt_lat string, shape_pt_lon string, "
    "shape_pt_sequence string, shape_dist_traveled string",
    "gtfs_trips": "line_no bigint, feed string, route_id string, service_id string, trip_id string, "
    "trip_headsign string, direction_id string, shape_id string, trip_short_name string, "
    "wheelchair_accessible string, bikes_allowed string, note_fr string, note_en string",
    "gtfs_stops": "line_no bigint, feed string, stop_id string, stop_code string, stop_name string, "
    "stop_desc string, stop_lat string, stop_lon string, zone_id string, stop_url string, location_type string, "
    "parent_station string, wheelchair_boarding string",
    "gtfs_stop_times": "line_no bigint, feed string, trip_id string, arrival_time string, departure_time string, "
    "stop_id string, stop_sequence string, pickup_type string, drop_off_type string, shape_dist_traveled string, "
    "timepoint string, platform_track string",
}

SNAPSHOT_DDL = (
    "snapshot_path string, landed_at timestamp, "
    "header struct<gtfs_realtime_version: string, incrementality: string, timestamp: bigint>, "
    "entity array<struct<id: string, is_deleted: boolean, "
    "trip_update: struct<trip: struct<trip_id: string, start_time: string, start_date: string, "
    "schedule_relationship: string, route_id: string, direction_id: int>, "
    "stop_time_update: array<struct<stop_sequence: int, stop_id: string, "
    "arrival: struct<delay: int, time: bigint, uncertainty: int>, "
    "departure: struct<delay: int, time: bigint, uncertainty: int>, schedule_relationship: string>>, "
    "timestamp: bigint, delay: int>, alert: struct<header_text: string, cause: string, effect: string>>>"
)
REQUEST_DDL = "request_id bigint, session_id bigint, received_at timestamp, body string"


def update(stop_id, time):
    arrival = None if time is None else (0, time, 0)
    return (None, stop_id, arrival, None, None)


def trip_entity(trip_id, route_id, direction_id, updates):
    trip = (trip_id, None, None, None, route_id, direction_id)
    return ("e", False, (trip, updates, None, None), None)


def snapshot_rows():
    """Two polls at 900 and 920; the second overrides, erases, adds, and mentions unknown trips."""
    import datetime as dt

    def at(seconds):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)

    first = [
        trip_entity("1", "712", 0, [update("51001", 1100), update("51003", 1700)]),
        trip_entity("4", "340", 0, [update("52001", 1150), update("52001", 1200)]),
        ("alert-only", False, None, ("detour", "CONSTRUCTION", "DETOUR")),
    ]
    second = [
        trip_entity("1", "712", 0, [update("51001", 1050), update("51003", None)]),
        trip_entity("2", "712", 0, [update("51001", 821)]),
        trip_entity("3", "712", 1, [update("51002", 820)]),
        trip_entity("77", "712", 0, [update("51001", 1300)]),
        trip_entity("x1", "712", 0, [update("51001", 1400)]),
    ]

    def header(ts):
        return ("2.0", "FULL_DATASET", ts)

    return [
        ("land/900.pb", at(901), header(900), first),
        ("land/920.pb", at(925), header(920), second),
        ("land/920.pb", at(925), header(920), second),  # the same file listed twice
    ]


def lookup(route_id, headsign, stop_name, agency="CTV"):
    return {"agency": agency, "route_id": route_id, "trip_headsign": headsign, "stop_name": stop_name}


# Lookups and their expected (arrival_times, status).
EXPECTED_ANSWERS = [
    (lookup("712", "Sud", MOULIN), [], "ok"),
    (lookup("712", "Nord", LAVALLEE), [821, 1050], "ok"),
    (lookup("340", "Est", BRUME), [1200, 1200], "ok"),
    (lookup("99017", "Est", MOULIN), None, "unknown_route"),
    (lookup("34x", "Est", "no such stop"), None, "unknown_route"),
    (lookup("712", "Sud", LAVALLEE), [], "ok"),
    (lookup("712", "Nord", MOULIN), [], "ok"),
    (lookup("712", "Nord", "Chene-Vert / Lavallée"), [], "ok"),
    (lookup("24", "Est", BRUME), None, "unknown_route"),
    (lookup("102", "Direction X", "Gare", agency="REG_BUS"), None, "unsupported_agency"),
    (lookup("712", "Nord", LAVALLEE, agency="ctv"), None, "invalid"),
]


def request_rows():
    import datetime as dt
    import json

    at = dt.datetime(1970, 1, 1, 0, 16, 40)  # epoch 1000
    body = json.dumps([item for item, _, _ in EXPECTED_ANSWERS], ensure_ascii=False)
    return [
        (1, 7, at, body),
        (1, 7, at, body),  # delivered twice
        (2, 7, at, "[]"),
        (3, 8, at, '{"agency": "CTV"}'),
        (4, 8, at, '[{"agency": "CTV", "route_id": 712, "trip_headsign": "Nord", "stop_name": "x"}, 5]'),
        (5, 8, at, '[{"agency":"CTV","route_id":"712"'),
    ]


def write_landed(spark: SparkSession, folder: str, tables: dict | None = None) -> str:
    """Write the golden feed (or replacement rows per table) as landed Parquet tables."""
    rows = {
        "gtfs_calendar": CALENDAR,
        "gtfs_calendar_dates": CALENDAR_DATES,
        "gtfs_routes": ROUTES,
        "gtfs_shapes": SHAPES,
        "gtfs_trips": TRIPS,
        "gtfs_stops": STOPS,
        "gtfs_stop_times": STOP_TIMES,
        "rt_snapshots": snapshot_rows(),
        "arrival_requests": request_rows(),
    }
    rows.update(tables or {})
    ddl = {**GTFS_DDL, "rt_snapshots": SNAPSHOT_DDL, "arrival_requests": REQUEST_DDL}
    for name, data in rows.items():
        write_single_file(spark.createDataFrame(data, ddl[name]), os.path.join(folder, f"{name}.parquet"))
    return folder


def write_single_file(df, target: str) -> None:
    """Write a small DataFrame as one Parquet file at ``target`` (the landed layout)."""
    staged = target + ".staging"
    df.coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.startswith("part-") and f.endswith(".parquet")]
    os.rename(os.path.join(staged, part[0]), target)
