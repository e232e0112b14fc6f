"""DuckDB SQL stating what each report returns, over the landed tables registered as views.

These statements are independent restatements used to test the Spark jobs: the same landed tables
are registered in DuckDB under their table names and each statement must return the same rows as
the job of the same name. Each constant is complete on its own; shared pieces are spliced in as
common table expressions. Reports whose result is approximate, drawn at random, or written to
storage have no statement here.
"""

from __future__ import annotations

from headway.schemas import CITY_FEED, GTFS_TABLES

_CITY = f"'{CITY_FEED}'"


def _int(col: str) -> str:
    """Strict decimal integer parse, as the library's parse_int."""
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)"


def _float(col: str) -> str:
    """Strict decimal number parse to a 32-bit float, as the library's parse_float."""
    num = f"NULLIF(regexp_extract({col}, '^\\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\\s*$', 1), '')"
    return f"CASE WHEN isinf(TRY_CAST({num} AS FLOAT)) THEN NULL ELSE TRY_CAST({num} AS FLOAT) END"


def _days() -> str:
    letters = [("monday", "m"), ("tuesday", "t"), ("wednesday", "w"), ("thursday", "y"),
               ("friday", "f"), ("saturday", "s"), ("sunday", "d")]
    return " || ".join(f"(CASE WHEN {d} = '1' THEN '{l}' ELSE '' END)" for d, l in letters)


CALENDAR_DAYS_SQL = f"""
SELECT line_no, feed, service_id, {_days()} AS days,
       {_int('start_date')} AS start_date, {_int('end_date')} AS end_date
FROM gtfs_calendar
"""

CALENDAR_EXCEPTIONS_SQL = f"""
SELECT line_no, feed, service_id, date, {_int('exception_type')} AS exception_type
FROM gtfs_calendar_dates
"""

CITY_ROUTES_SQL = f"""
SELECT line_no, {_int('route_id')} AS route_id, route_long_name, {_int('route_type')} AS route_type, route_color
FROM gtfs_routes WHERE feed = {_CITY}
"""

REGIONAL_ROUTES_SQL = f"""
SELECT line_no, feed, feed || '-' || route_id AS route_id, route_long_name, {_int('route_type')} AS route_type,
       route_color, route_text_color
FROM gtfs_routes WHERE feed <> {_CITY}
"""

CITY_SHAPES_SQL = f"""
SELECT line_no, {_int('shape_id')} AS shape_id, {_float('shape_pt_lat')} AS lat, {_float('shape_pt_lon')} AS long,
       {_int('shape_pt_sequence')} AS sequence
FROM gtfs_shapes WHERE feed = {_CITY}
"""

REGIONAL_SHAPES_SQL = f"""
SELECT line_no, feed, shape_id, {_float('shape_pt_lat')} AS lat, {_float('shape_pt_lon')} AS long,
       {_int('shape_pt_sequence')} AS sequence
FROM gtfs_shapes WHERE feed <> {_CITY}
"""

CITY_TRIPS_SQL = f"""
SELECT line_no, {_int('trip_id')} AS trip_id, {_int('route_id')} AS route_id, service_id, trip_headsign,
       {_int('direction_id')} AS direction_id, {_int('shape_id')} AS shape_id,
       {_int('wheelchair_accessible')} AS wheelchair_accessible
FROM gtfs_trips WHERE feed = {_CITY}
"""

REGIONAL_TRIPS_SQL = f"""
SELECT line_no, feed, trip_id, feed || '-' || route_id AS route_id, service_id, trip_headsign,
       {_int('direction_id')} AS direction_id, shape_id, {_int('wheelchair_accessible')} AS wheelchair
FROM gtfs_trips WHERE feed <> {_CITY}
"""

CITY_STOPS_SQL = f"""
SELECT line_no, stop_id, {_int('stop_code')} AS stop_code, stop_name, {_float('stop_lat')} AS lat,
       {_float('stop_lon')} AS long, {_int('wheelchair_boarding')} AS wheelchair
FROM gtfs_stops WHERE feed = {_CITY}
"""

REGIONAL_STOPS_SQL = f"""
SELECT line_no, feed, feed || '-' || stop_id AS stop_id, stop_name, {_float('stop_lat')} AS lat,
       {_float('stop_lon')} AS long, stop_code, {_int('wheelchair_boarding')} AS wheelchair
FROM gtfs_stops WHERE feed <> {_CITY}
"""

CITY_STOP_TIMES_SQL = f"""
SELECT line_no, {_int('trip_id')} AS trip_id, arrival_time, departure_time, stop_id,
       {_int('stop_sequence')} AS stop_seq
FROM gtfs_stop_times WHERE feed = {_CITY}
"""

REGIONAL_STOP_TIMES_SQL = f"""
SELECT line_no, feed, trip_id, arrival_time, departure_time, feed || '-' || stop_id AS stop_id,
       {_int('stop_sequence')} AS stop_seq
FROM gtfs_stop_times WHERE feed <> {_CITY}
"""

ROUTE_COUNT_SQL = f"SELECT count(*) AS n FROM gtfs_routes WHERE feed = {_CITY}"

SHAPE_FORMS_SQL = f"""
WITH cs AS ({CITY_SHAPES_SQL}), rs AS ({REGIONAL_SHAPES_SQL})
SELECT DISTINCT {_CITY} AS feed, CAST(shape_id AS VARCHAR) AS shape_id FROM cs WHERE shape_id IS NOT NULL
UNION
SELECT DISTINCT feed, shape_id FROM rs WHERE shape_id IS NOT NULL
"""

SURROGATE_IDS_SQL = """
SELECT line_no, row_number() OVER (ORDER BY line_no) AS id FROM gtfs_stop_times
"""

SHAPE_RUNS_SQL = """
WITH ordered AS (
  SELECT feed, line_no, shape_id,
         row_number() OVER (PARTITION BY feed ORDER BY line_no) AS feed_pos
  FROM gtfs_shapes
), named AS (
  SELECT *, feed_pos - row_number() OVER (PARTITION BY feed, shape_id ORDER BY line_no) AS island
  FROM ordered WHERE shape_id IS NOT NULL
), runs AS (
  SELECT feed, shape_id, island, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS points
  FROM named GROUP BY feed, shape_id, island
)
SELECT feed, shape_id, CAST(row_number() OVER (PARTITION BY feed, shape_id ORDER BY first_line) AS INTEGER) AS run,
       first_line, last_line, points
FROM runs
"""

STOP_NAME_FANOUT_SQL = """
SELECT feed, stop_name, count(DISTINCT stop_id) AS stops, count(*) AS lines
FROM gtfs_stops WHERE stop_name IS NOT NULL AND stop_id IS NOT NULL
GROUP BY feed, stop_name HAVING count(DISTINCT stop_id) > 1
"""

SERVICE_DAYS_SQL = f"""
WITH cal AS ({CALENDAR_DAYS_SQL}), exc AS ({CALENDAR_EXCEPTIONS_SQL}),
ranged AS (
  SELECT feed, service_id, days,
         CAST(CASE WHEN regexp_matches(CAST(start_date AS VARCHAR), '^[0-9]{{8}}$')
                   THEN try_strptime(CAST(start_date AS VARCHAR), '%Y%m%d') END AS DATE) AS s,
         CAST(CASE WHEN regexp_matches(CAST(end_date AS VARCHAR), '^[0-9]{{8}}$')
                   THEN try_strptime(CAST(end_date AS VARCHAR), '%Y%m%d') END AS DATE) AS e
  FROM cal
), weekly AS (
  SELECT feed, service_id, CAST(d AS DATE) AS service_date, 1 AS runs, 0 AS removed
  FROM (SELECT feed, service_id, days, unnest(generate_series(s, e, INTERVAL 1 DAY)) AS d
        FROM ranged WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s) x
  WHERE strpos(days, substr('dmtwyfs', dayofweek(CAST(d AS DATE)) + 1, 1)) > 0
), changes AS (
  SELECT feed, service_id,
         CAST(CASE WHEN regexp_matches(date, '^[0-9]{{8}}$') THEN try_strptime(date, '%Y%m%d') END AS DATE)
           AS service_date,
         CASE WHEN exception_type = 1 THEN 1 ELSE 0 END AS runs,
         CASE WHEN exception_type = 2 THEN 1 ELSE 0 END AS removed
  FROM exc WHERE exception_type IN (1, 2)
)
SELECT feed, service_id, service_date FROM (
  SELECT * FROM weekly UNION ALL SELECT * FROM changes WHERE service_date IS NOT NULL
) u GROUP BY feed, service_id, service_date HAVING max(runs) = 1 AND max(removed) = 0
"""

_CITY_TIMETABLE_CTES = f"""
st AS ({CITY_STOP_TIMES_SQL}), t AS ({CITY_TRIPS_SQL}), s AS ({CITY_STOPS_SQL}),
c AS (SELECT * FROM ({CALENDAR_DAYS_SQL}) WHERE feed = {_CITY}),
info AS (
  SELECT s.stop_name, t.route_id, t.trip_headsign, c.service_id, st.arrival_time, st.stop_seq
  FROM st JOIN t ON st.trip_id = t.trip_id JOIN c ON t.service_id = c.service_id
  JOIN s ON st.stop_id = s.stop_id
),
p AS (SELECT DISTINCT stop_name, route_id, trip_headsign, stop_seq FROM info),
map AS (
  SELECT t.trip_id, t.trip_headsign, CAST(t.route_id AS VARCHAR) AS route_id, s.stop_name, s.stop_id,
         p.stop_seq, t.direction_id, CAST(0 AS BIGINT) AS arrival_time
  FROM p JOIN t ON p.route_id = t.route_id AND p.trip_headsign = t.trip_headsign
  JOIN s ON p.stop_name = s.stop_name
)"""

STOPS_INFO_SQL = f"WITH {_CITY_TIMETABLE_CTES} SELECT * FROM info"
STOP_PATTERNS_SQL = f"WITH {_CITY_TIMETABLE_CTES} SELECT * FROM p"
TRIP_STOP_MAP_SQL = f"WITH {_CITY_TIMETABLE_CTES} SELECT * FROM map"

MAP_SIZE_BY_ROUTE_SQL = f"""WITH {_CITY_TIMETABLE_CTES}
SELECT route_id, count(*) AS map_rows, count(DISTINCT trip_id) AS trips,
       count(DISTINCT (trip_headsign, stop_name, stop_seq)) AS patterns
FROM map GROUP BY route_id
"""

REGIONAL_TRIP_STOP_MAP_SQL = f"""
WITH st AS ({REGIONAL_STOP_TIMES_SQL}), t AS ({REGIONAL_TRIPS_SQL}), s AS ({REGIONAL_STOPS_SQL}),
c AS (SELECT * FROM ({CALENDAR_DAYS_SQL}) WHERE feed <> {_CITY}),
info AS (
  SELECT st.feed, s.stop_name, t.route_id, t.trip_headsign, st.stop_seq
  FROM st JOIN t ON st.feed = t.feed AND st.trip_id = t.trip_id
  JOIN c ON t.feed = c.feed AND t.service_id = c.service_id
  JOIN s ON st.feed = s.feed AND st.stop_id = s.stop_id
),
p AS (SELECT DISTINCT feed, stop_name, route_id, trip_headsign, stop_seq FROM info)
SELECT t.feed, t.trip_id, t.trip_headsign, t.route_id, s.stop_name, s.stop_id, p.stop_seq, t.direction_id,
       CAST(0 AS BIGINT) AS arrival_time
FROM p JOIN t ON p.feed = t.feed AND p.route_id = t.route_id AND p.trip_headsign = t.trip_headsign
JOIN s ON p.feed = s.feed AND p.stop_name = s.stop_name
"""

FLATTEN_TRIP_UPDATES_SQL = """
WITH snaps AS (SELECT DISTINCT ON (snapshot_path) * FROM rt_snapshots),
ents AS (
  SELECT snapshot_path,
         coalesce(header['timestamp'], CAST(epoch_us(landed_at) // 1000000 AS BIGINT)) AS feed_ts,
         unnest(entity) AS ent, generate_subscripts(entity, 1) - 1 AS entity_pos
  FROM snaps
),
trips AS (SELECT * FROM ents WHERE ent.trip_update IS NOT NULL AND ent.trip_update.trip IS NOT NULL),
upds AS (
  SELECT snapshot_path, feed_ts, entity_pos, ent.trip_update.trip AS trip,
         unnest(ent.trip_update.stop_time_update) AS u,
         generate_subscripts(ent.trip_update.stop_time_update, 1) - 1 AS update_pos
  FROM trips
)
SELECT snapshot_path, CAST(feed_ts AS BIGINT) AS feed_ts, CAST(entity_pos AS INTEGER) AS entity_pos,
       CAST(update_pos AS INTEGER) AS update_pos,
       coalesce(trip.trip_id, '') AS trip_id, coalesce(trip.route_id, '') AS route_id,
       CAST(coalesce(trip.direction_id, 0) AS INTEGER) AS direction_id, coalesce(u.stop_id, '') AS stop_id,
       CAST(coalesce(u.arrival.time, 0) AS BIGINT) AS arrival_time
FROM upds
"""

_LATEST_CTE = f"""flat AS ({FLATTEN_TRIP_UPDATES_SQL}),
latest AS (
  SELECT trip_id, route_id, direction_id, stop_id, arrival_time, feed_ts, entity_pos, update_pos, snapshot_path
  FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, route_id, direction_id, stop_id
                                 ORDER BY feed_ts DESC, entity_pos DESC, update_pos DESC, snapshot_path DESC) AS rn
    FROM (SELECT * REPLACE ({_int('trip_id')} AS trip_id) FROM flat) f
    WHERE trip_id IS NOT NULL
  ) r WHERE rn = 1
)"""

LATEST_UPDATES_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"

_LIVE_CTES = f"""{_CITY_TIMETABLE_CTES},
{_LATEST_CTE},
keys AS (SELECT DISTINCT trip_id, route_id, direction_id, stop_id FROM map),
refreshed AS (
  SELECT l.trip_id, l.route_id, l.direction_id, l.stop_id, l.arrival_time, l.feed_ts, l.entity_pos, l.update_pos
  FROM latest l SEMI JOIN keys k
    ON l.trip_id = k.trip_id AND l.route_id = k.route_id AND l.direction_id = k.direction_id
   AND l.stop_id = k.stop_id
),
live AS (
  SELECT m.trip_id, m.trip_headsign, m.route_id, m.stop_name, m.stop_id, m.stop_seq, m.direction_id,
         CAST(coalesce(r.arrival_time, 0) AS BIGINT) AS arrival_time
  FROM map m LEFT JOIN refreshed r
    ON m.trip_id = r.trip_id AND m.route_id = r.route_id AND m.direction_id = r.direction_id
   AND m.stop_id = r.stop_id
)"""

APPLY_UPDATES_SQL = f"WITH {_LIVE_CTES} SELECT * FROM live"
REFRESH_LIVE_MAP_SQL = f"WITH {_LIVE_CTES} SELECT * FROM refreshed"

NEXT_ARRIVALS_BOARD_SQL = f"""WITH {_LIVE_CTES}
SELECT route_id, trip_headsign, stop_name, list_sort(list(arrival_time)) AS arrivals
FROM live WHERE arrival_time > 1772470800 - 180
GROUP BY route_id, trip_headsign, stop_name
"""

UPCOMING_ARRIVALS_SQL = f"""WITH {_LIVE_CTES}
SELECT arrival_time FROM live
WHERE route_id = '10' AND trip_headsign = 'Nord' AND stop_name = 'Terminus Centre-Ville'
  AND arrival_time > 1772470800 - 180
ORDER BY arrival_time
"""

LIVE_MAP_AS_OF_SQL = (
    f"WITH {_LIVE_CTES} SELECT * FROM refreshed".replace(
        "FROM rt_snapshots", "FROM rt_snapshots WHERE landed_at <= to_timestamp(1772452800)"
    )
)

PREDICTION_COVERAGE_SQL = f"""WITH {_LIVE_CTES}
SELECT k.route_id, count(*) AS map_keys, count(l.arrival_time) AS predicted,
       count(CASE WHEN l.arrival_time > 1772470800 - 180 THEN 1 END) AS fresh
FROM keys k LEFT JOIN latest l
  ON k.trip_id = l.trip_id AND k.route_id = l.route_id AND k.direction_id = l.direction_id AND k.stop_id = l.stop_id
GROUP BY k.route_id
"""

UNMATCHED_UPDATES_SQL = f"""WITH {_LIVE_CTES}
SELECT l.trip_id, l.route_id, l.direction_id, l.stop_id, l.arrival_time,
       l.trip_id IN (SELECT trip_id FROM t WHERE trip_id IS NOT NULL) AS trip_known
FROM latest l ANTI JOIN keys k
  ON l.trip_id = k.trip_id AND l.route_id = k.route_id AND l.direction_id = k.direction_id AND l.stop_id = k.stop_id
"""

_DELAY_CTES = f"""{_LATEST_CTE}, st AS ({CITY_STOP_TIMES_SQL}),
sched AS (
  SELECT trip_id, stop_id, stop_seq, line_no, CAST(split_part(arrival_time, ':', 1) AS INTEGER) AS hour,
         CAST(regexp_extract(arrival_time, '^([0-9]{{1,2}}):([0-9]{{2}}):([0-9]{{2}})$', 1) AS BIGINT) * 3600
       + CAST(regexp_extract(arrival_time, '^([0-9]{{1,2}}):([0-9]{{2}}):([0-9]{{2}})$', 2) AS BIGINT) * 60
       + CAST(regexp_extract(arrival_time, '^([0-9]{{1,2}}):([0-9]{{2}}):([0-9]{{2}})$', 3) AS BIGINT) AS clock
  FROM st WHERE regexp_matches(arrival_time, '^([0-9]{{1,2}}):([0-9]{{2}}):([0-9]{{2}})$') AND trip_id IS NOT NULL
),
matched AS (
  SELECT l.route_id, l.stop_id, s.hour, l.arrival_time - (1772409600 + s.clock) AS delay,
         row_number() OVER (PARTITION BY l.trip_id, l.route_id, l.direction_id, l.stop_id
                            ORDER BY s.stop_seq ASC NULLS LAST, s.line_no) AS rn
  FROM latest l JOIN sched s ON l.trip_id = s.trip_id AND l.stop_id = s.stop_id
  WHERE l.arrival_time > 0
)"""

DELAY_BY_STOP_HOUR_SQL = f"""WITH {_DELAY_CTES}
SELECT stop_id, hour, count(*) AS updates, avg(delay) AS mean_delay, quantile_disc(delay, 0.9) AS p90_delay
FROM matched WHERE rn = 1 GROUP BY stop_id, hour
"""

DELAY_BY_ROUTE_SQL = f"""WITH {_DELAY_CTES}
SELECT route_id, count(*) AS updates, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM matched WHERE rn = 1 GROUP BY route_id
"""

SNAPSHOT_LATENESS_SQL = """
WITH files AS (
  SELECT DISTINCT ON (snapshot_path) snapshot_path, header['timestamp'] AS poll_ts,
         CAST(epoch_us(landed_at) // 1000000 AS BIGINT) AS landed_s,
         CAST(len(entity) AS INTEGER) AS entities,
         CAST(coalesce(list_sum(list_transform(entity, lambda e: CASE WHEN e.trip_update IS NULL THEN 0
              ELSE coalesce(len(e.trip_update.stop_time_update), 0) END)), 0) AS BIGINT) AS updates
  FROM rt_snapshots
), copies AS (
  SELECT poll_ts, count(DISTINCT snapshot_path) AS copies FROM files WHERE poll_ts IS NOT NULL GROUP BY poll_ts
)
SELECT f.snapshot_path, f.poll_ts, f.landed_s - f.poll_ts AS lag_seconds, f.entities, f.updates,
       CAST(coalesce(c.copies, 1) AS BIGINT) AS copies
FROM files f LEFT JOIN copies c ON f.poll_ts = c.poll_ts
"""

POLL_GAPS_SQL = """
WITH polls AS (SELECT DISTINCT header['timestamp'] AS ts FROM rt_snapshots WHERE header['timestamp'] IS NOT NULL),
paired AS (SELECT lag(ts) OVER (ORDER BY ts) AS a, ts AS b FROM polls)
SELECT a AS gap_start, b AS gap_end, CAST(floor((b - a) / 20) - 1 AS BIGINT) AS missed
FROM paired WHERE a IS NOT NULL AND b - a > 20
"""

_LOOKUP_CTES = """
msgs AS (SELECT DISTINCT request_id, session_id, received_at, body FROM arrival_requests),
kinds AS (
  SELECT request_id, received_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array
  FROM msgs
),
elems AS (
  SELECT request_id, received_at, pos, json_extract(body, '$[' || pos || ']') AS el
  FROM (SELECT request_id, received_at, body,
               unnest(range(CAST(CASE WHEN is_array THEN json_array_length(body) ELSE 0 END AS BIGINT))) AS pos
        FROM kinds WHERE is_array) x
),
lookups AS (
  SELECT request_id, received_at, CAST(pos AS INTEGER) AS pos,
    CASE WHEN json_type(el, '$.agency') = 'VARCHAR' THEN json_extract_string(el, '$.agency') END AS agency,
    CASE WHEN json_type(el, '$.route_id') = 'VARCHAR' THEN json_extract_string(el, '$.route_id') END AS route_id,
    CASE WHEN json_type(el, '$.trip_headsign') = 'VARCHAR'
         THEN json_extract_string(el, '$.trip_headsign') END AS trip_headsign,
    CASE WHEN json_type(el, '$.stop_name') = 'VARCHAR' THEN json_extract_string(el, '$.stop_name') END AS stop_name
  FROM elems
  UNION ALL
  SELECT request_id, received_at, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM kinds WHERE NOT is_array
),
classified AS (
  SELECT *, CASE
      WHEN pos IS NULL OR agency IS NULL OR route_id IS NULL OR trip_headsign IS NULL OR stop_name IS NULL
        OR agency NOT IN ('CTV', 'REG_BUS', 'REG_TRAIN') THEN 'invalid'
      WHEN agency IN ('REG_BUS', 'REG_TRAIN') THEN 'unsupported_agency'
      ELSE 'valid' END AS first_status
  FROM lookups
)"""

PARSE_REQUESTS_SQL = f"WITH {_LOOKUP_CTES} SELECT * FROM lookups"
CLASSIFY_LOOKUPS_SQL = f"WITH {_LOOKUP_CTES} SELECT request_id, pos, first_status AS status FROM classified"

_ANSWER_CTES = f"""{_LIVE_CTES},
{_LOOKUP_CTES},
map_routes AS (SELECT DISTINCT route_id FROM map),
statused AS (
  SELECT c.*, CASE WHEN first_status <> 'valid' THEN first_status
                   WHEN c.route_id IN (SELECT route_id FROM map_routes) THEN 'ok'
                   ELSE 'unknown_route' END AS status
  FROM classified c
),
board AS (
  SELECT route_id, trip_headsign, stop_name, list_sort(list(arrival_time)) AS arrivals
  FROM live WHERE arrival_time > 1772470800 - 180 GROUP BY route_id, trip_headsign, stop_name
),
answered AS (
  SELECT s.*, CASE WHEN s.status = 'ok' THEN coalesce(b.arrivals, CAST([] AS BIGINT[])) END AS arrival_times
  FROM statused s LEFT JOIN board b
    ON s.route_id = b.route_id AND s.trip_headsign = b.trip_headsign AND s.stop_name = b.stop_name
)"""

ROUTE_EXISTS_SQL = f"""WITH {_ANSWER_CTES}
SELECT DISTINCT route_id, route_id IN (SELECT route_id FROM map_routes) AS known
FROM classified WHERE first_status = 'valid'
"""

BATCH_ARRIVALS_SQL = f"""WITH {_ANSWER_CTES}
SELECT request_id, pos, agency, route_id, trip_headsign, stop_name, status, arrival_times FROM answered
"""

LOOKUP_OUTCOMES_BY_HOUR_SQL = f"""WITH {_ANSWER_CTES}
SELECT make_timestamp(CAST(epoch_us(received_at) // 3600000000 * 3600000000 AS BIGINT)) AS hour,
       status, count(*) AS lookups
FROM statused GROUP BY 1, 2
"""



def _column_checks(table: str, layout, feed_filter: str) -> str:
    parts = []
    for column, kind in layout:
        if kind == "int":
            bad = f"{_int(column)} IS NULL"
        elif kind == "float":
            bad = f"({_float(column)}) IS NULL"
        else:
            bad = "false"
        parts.append(
            f"SELECT '{table}' AS table_name, line_no, '{column}' AS column_name, "
            f"CASE WHEN {column} IS NULL THEN 'null' ELSE 'type' END AS problem "
            f"FROM {table} WHERE {feed_filter} AND ({column} IS NULL OR {bad})"
        )
    return "\nUNION ALL\n".join(parts)


def _check_columns_sql() -> str:
    from headway.schemas import CITY_LAYOUTS, REGIONAL_LAYOUTS

    parts = [_column_checks(t, layout, f"feed = {_CITY}") for t, layout in CITY_LAYOUTS.items()]
    parts += [_column_checks(t, layout, f"feed <> {_CITY}") for t, layout in REGIONAL_LAYOUTS.items()]
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMNS_SQL = _check_columns_sql()

_PROFILE_CTES = f"""
cal_c AS (SELECT * FROM ({CALENDAR_DAYS_SQL}) WHERE feed = {_CITY}),
cal_r AS (SELECT * FROM ({CALENDAR_DAYS_SQL}) WHERE feed <> {_CITY}),
cd_c AS (SELECT * FROM ({CALENDAR_EXCEPTIONS_SQL}) WHERE feed = {_CITY}),
cd_r AS (SELECT * FROM ({CALENDAR_EXCEPTIONS_SQL}) WHERE feed <> {_CITY}),
ro_c AS ({CITY_ROUTES_SQL}), ro_r AS ({REGIONAL_ROUTES_SQL}),
fo AS ({SHAPE_FORMS_SQL}),
fo_c AS (SELECT * FROM fo WHERE feed = {_CITY}), fo_r AS (SELECT * FROM fo WHERE feed <> {_CITY}),
tr_c AS ({CITY_TRIPS_SQL}), tr_r AS ({REGIONAL_TRIPS_SQL}),
sp_c AS ({CITY_STOPS_SQL}), sp_r AS ({REGIONAL_STOPS_SQL}),
st_c AS ({CITY_STOP_TIMES_SQL}), st_r AS ({REGIONAL_STOP_TIMES_SQL})"""


def _dup(profile: str, table: str, src: str, cols: list[str]) -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    key = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    return (
        f"SELECT '{profile}' AS profile, '{table}' AS table_name, {key} AS key_value, count(*) AS lines "
        f"FROM {src} WHERE {present} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    )


CHECK_UNIQUE_SQL = f"WITH {_PROFILE_CTES}\n" + "\nUNION ALL\n".join(
    [
        _dup("city", "gtfs_calendar", "cal_c", ["service_id"]),
        _dup("city", "gtfs_calendar_dates", "cd_c", ["service_id", "date"]),
        _dup("city", "gtfs_routes", "ro_c", ["route_id"]),
        _dup("city", "forms", "fo_c", ["shape_id"]),
        _dup("city", "gtfs_stops", "sp_c", ["stop_id"]),
        _dup("regional", "gtfs_calendar", "cal_r", ["service_id"]),
        _dup("regional", "gtfs_calendar_dates", "cd_r", ["service_id", "date"]),
        _dup("regional", "gtfs_routes", "ro_r", ["route_id"]),
        _dup("regional", "forms", "fo_r", ["shape_id"]),
        _dup("regional", "gtfs_stops", "sp_r", ["stop_id"]),
        _dup("regional", "gtfs_trips", "tr_r", ["trip_id"]),
    ]
)


def _orphan(profile: str, table: str, src: str, col: str, parent: str, parent_col: str) -> str:
    return (
        f"SELECT '{profile}' AS profile, '{table}' AS table_name, line_no, '{col}' AS column_name, "
        f"CAST({col} AS VARCHAR) AS value FROM {src} c WHERE {col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE CAST(p.{parent_col} AS VARCHAR) = CAST(c.{col} AS VARCHAR))"
    )


CHECK_FOREIGN_KEYS_SQL = f"WITH {_PROFILE_CTES}\n" + "\nUNION ALL\n".join(
    [
        _orphan("city", "gtfs_calendar_dates", "cd_c", "service_id", "cal_c", "service_id"),
        _orphan("city", "gtfs_trips", "tr_c", "service_id", "cal_c", "service_id"),
        _orphan("city", "gtfs_trips", "tr_c", "route_id", "ro_c", "route_id"),
        _orphan("city", "gtfs_trips", "tr_c", "shape_id", "fo_c", "shape_id"),
        _orphan("city", "gtfs_stop_times", "st_c", "stop_id", "sp_c", "stop_id"),
        _orphan("regional", "gtfs_calendar_dates", "cd_r", "service_id", "cal_r", "service_id"),
        _orphan("regional", "gtfs_trips", "tr_r", "service_id", "cal_r", "service_id"),
        _orphan("regional", "gtfs_trips", "tr_r", "route_id", "ro_r", "route_id"),
        _orphan("regional", "gtfs_trips", "tr_r", "shape_id", "fo_r", "shape_id"),
        _orphan("regional", "gtfs_stop_times", "st_r", "stop_id", "sp_r", "stop_id"),
        _orphan("regional", "gtfs_stop_times", "st_r", "trip_id", "tr_r", "trip_id"),
    ]
)

# Statement per report name.
def _clock(col: str) -> str:
    """Seconds after midnight of H:MM:SS or HH:MM:SS clock text, else NULL, as the library's clock_seconds."""
    pattern = "'^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$'"
    parts = [f"CAST(regexp_extract({col}, {pattern}, {i}) AS BIGINT)" for i in (1, 2, 3)]
    return (f"CASE WHEN regexp_matches({col}, {pattern}) "
            f"THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END")


# The landed service day, 2026-03-02, and its midnight in epoch seconds (UTC).
_SERVICE_DATE = "DATE '2026-03-02'"
_SERVICE_MIDNIGHT = 1772409600

SERVICE_DAY_TIMETABLE_SQL = f"""
WITH st AS ({CITY_STOP_TIMES_SQL}), t AS ({CITY_TRIPS_SQL}), s AS ({CITY_STOPS_SQL}),
sd AS ({SERVICE_DAYS_SQL}),
running AS (SELECT service_id FROM sd WHERE feed = {_CITY} AND service_date = {_SERVICE_DATE})
SELECT st.trip_id, t.route_id, t.trip_headsign, t.direction_id, t.service_id, st.stop_id, s.stop_name,
       st.stop_seq, st.arrival_time, CAST({_SERVICE_MIDNIGHT} + {_clock('st.arrival_time')} AS BIGINT) AS scheduled_at
FROM st JOIN t ON st.trip_id = t.trip_id JOIN running r ON t.service_id = r.service_id
JOIN s ON st.stop_id = s.stop_id
"""

STOP_HEADWAYS_SQL = f"""
WITH tt AS ({SERVICE_DAY_TIMETABLE_SQL}),
v AS (
  SELECT DISTINCT route_id, trip_headsign, stop_id, stop_name, trip_id, {_clock('arrival_time')} AS c FROM tt
),
g AS (
  SELECT *, c - lag(c) OVER (PARTITION BY route_id, trip_headsign, stop_id, stop_name ORDER BY c) AS gap
  FROM v WHERE c IS NOT NULL
)
SELECT route_id, trip_headsign, stop_id, stop_name, count(*) AS visits, min(c) AS first_clock,
       max(c) AS last_clock, min(gap) AS min_gap, max(gap) AS max_gap,
       CASE WHEN count(*) > 1 THEN (max(c) - min(c)) / (count(*) - 1) END AS mean_gap,
       count(*) FILTER (WHERE gap <= 120) AS short_gaps
FROM g GROUP BY route_id, trip_headsign, stop_id, stop_name
"""

PREDICTION_CHURN_SQL = f"""WITH {_CITY_TIMETABLE_CTES},
flat AS ({FLATTEN_TRIP_UPDATES_SQL}),
keys AS (SELECT DISTINCT trip_id, route_id, direction_id, stop_id FROM map),
per_poll AS (
  SELECT trip_id, route_id, direction_id, stop_id, feed_ts, arrival_time FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, route_id, direction_id, stop_id, feed_ts
                                 ORDER BY entity_pos DESC, update_pos DESC, snapshot_path DESC) AS rn
    FROM (SELECT * REPLACE ({_int('trip_id')} AS trip_id) FROM flat) f
    WHERE trip_id IS NOT NULL AND arrival_time > 0
  ) r WHERE rn = 1
),
paired AS (
  SELECT *, abs(arrival_time - lag(arrival_time) OVER (PARTITION BY trip_id, route_id, direction_id, stop_id
                                                       ORDER BY feed_ts)) AS change
  FROM per_poll
)
SELECT p.trip_id, p.route_id, p.direction_id, p.stop_id, count(*) AS polls,
       count(*) FILTER (WHERE change > 0) AS changes, coalesce(sum(change), 0) AS total_change,
       coalesce(max(change), 0) AS max_change, arg_min(arrival_time, feed_ts) AS first_arrival,
       arg_max(arrival_time, feed_ts) AS last_arrival
FROM paired p SEMI JOIN keys k
  ON p.trip_id = k.trip_id AND p.route_id = k.route_id AND p.direction_id = k.direction_id
 AND p.stop_id = k.stop_id
GROUP BY p.trip_id, p.route_id, p.direction_id, p.stop_id
"""

# One live prediction stands for a trip's first call at a stop.
_FIRST_CALLS = f"""SELECT trip_id, route_id, direction_id, stop_id, stop_name, min(scheduled_at) AS scheduled_at
FROM ({SERVICE_DAY_TIMETABLE_SQL}) s WHERE scheduled_at IS NOT NULL GROUP BY ALL"""

STOP_RELIABILITY_SQL = f"""WITH tt AS ({_FIRST_CALLS}), {_LATEST_CTE},
v AS (
  SELECT tt.route_id, tt.stop_id, tt.stop_name, tt.scheduled_at, l.arrival_time AS predicted
  FROM tt LEFT JOIN (SELECT * FROM latest WHERE arrival_time > 0) l
    ON tt.trip_id = l.trip_id AND CAST(tt.route_id AS VARCHAR) = l.route_id
   AND tt.direction_id = l.direction_id AND tt.stop_id = l.stop_id
  WHERE tt.scheduled_at IS NOT NULL
)
SELECT route_id, stop_id, stop_name, count(*) AS visits, count(predicted) AS predicted,
       count(predicted) / count(*) AS predicted_share, avg(predicted - scheduled_at) AS mean_lateness,
       count(*) FILTER (WHERE predicted - scheduled_at > 300) AS late
FROM v GROUP BY route_id, stop_id, stop_name
"""

LIVE_BUNCHING_SQL = f"""WITH tt AS ({_FIRST_CALLS}), {_LATEST_CTE},
live AS (
  SELECT tt.trip_id, tt.route_id, tt.direction_id, tt.stop_id, tt.stop_name, tt.scheduled_at,
         l.arrival_time AS predicted_at
  FROM tt JOIN latest l
    ON tt.trip_id = l.trip_id AND CAST(tt.route_id AS VARCHAR) = l.route_id
   AND tt.direction_id = l.direction_id AND tt.stop_id = l.stop_id
  WHERE tt.scheduled_at IS NOT NULL AND l.arrival_time > 0
),
paired AS (
  SELECT route_id, direction_id, stop_id, stop_name,
         predicted_at - lag(predicted_at) OVER w AS gap, abs(scheduled_at - lag(scheduled_at) OVER w) AS planned_gap
  FROM live
  WINDOW w AS (PARTITION BY route_id, direction_id, stop_id, stop_name
               ORDER BY predicted_at, scheduled_at, trip_id)
)
SELECT route_id, direction_id, stop_id, stop_name, count(*) AS predicted_visits,
       count(*) FILTER (WHERE gap <= 60 AND planned_gap >= 300) AS bunched_pairs, min(gap) AS min_predicted_gap
FROM paired GROUP BY route_id, direction_id, stop_id, stop_name
"""

STATEMENTS = {
    "calendar_days": CALENDAR_DAYS_SQL,
    "calendar_exceptions": CALENDAR_EXCEPTIONS_SQL,
    "city_routes": CITY_ROUTES_SQL,
    "regional_routes": REGIONAL_ROUTES_SQL,
    "city_shapes": CITY_SHAPES_SQL,
    "regional_shapes": REGIONAL_SHAPES_SQL,
    "city_trips": CITY_TRIPS_SQL,
    "regional_trips": REGIONAL_TRIPS_SQL,
    "city_stops": CITY_STOPS_SQL,
    "regional_stops": REGIONAL_STOPS_SQL,
    "city_stop_times": CITY_STOP_TIMES_SQL,
    "regional_stop_times": REGIONAL_STOP_TIMES_SQL,
    "route_count": ROUTE_COUNT_SQL,
    "shape_forms": SHAPE_FORMS_SQL,
    "surrogate_ids": SURROGATE_IDS_SQL,
    "shape_runs": SHAPE_RUNS_SQL,
    "stop_name_fanout": STOP_NAME_FANOUT_SQL,
    "service_days": SERVICE_DAYS_SQL,
    "service_day_timetable": SERVICE_DAY_TIMETABLE_SQL,
    "stop_headways": STOP_HEADWAYS_SQL,
    "stop_reliability": STOP_RELIABILITY_SQL,
    "live_bunching": LIVE_BUNCHING_SQL,
    "stops_info": STOPS_INFO_SQL,
    "stop_patterns": STOP_PATTERNS_SQL,
    "trip_stop_map": TRIP_STOP_MAP_SQL,
    "map_size_by_route": MAP_SIZE_BY_ROUTE_SQL,
    "regional_trip_stop_map": REGIONAL_TRIP_STOP_MAP_SQL,
    "flatten_trip_updates": FLATTEN_TRIP_UPDATES_SQL,
    "latest_updates": LATEST_UPDATES_SQL,
    "apply_updates": APPLY_UPDATES_SQL,
    "refresh_live_map": REFRESH_LIVE_MAP_SQL,
    "next_arrivals_board": NEXT_ARRIVALS_BOARD_SQL,
    "upcoming_arrivals": UPCOMING_ARRIVALS_SQL,
    "live_map_as_of": LIVE_MAP_AS_OF_SQL,
    "prediction_coverage": PREDICTION_COVERAGE_SQL,
    "unmatched_updates": UNMATCHED_UPDATES_SQL,
    "delay_by_route": DELAY_BY_ROUTE_SQL,
    "prediction_churn": PREDICTION_CHURN_SQL,
    "snapshot_lateness": SNAPSHOT_LATENESS_SQL,
    "poll_gaps": POLL_GAPS_SQL,
    "parse_requests": PARSE_REQUESTS_SQL,
    "classify_lookups": CLASSIFY_LOOKUPS_SQL,
    "route_exists": ROUTE_EXISTS_SQL,
    "batch_arrivals": BATCH_ARRIVALS_SQL,
    "lookup_outcomes_by_hour": LOOKUP_OUTCOMES_BY_HOUR_SQL,
    "check_columns": CHECK_COLUMNS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
}

EXPORT_TYPES_SQL = f"""
SELECT CAST(line_no AS BIGINT) AS line_no, stop_id, CAST(stop_code AS BIGINT) AS stop_code, stop_name,
       CAST(CAST(lat AS VARCHAR) AS DOUBLE) AS lat, CAST(CAST(long AS VARCHAR) AS DOUBLE) AS long,
       CAST(wheelchair AS BIGINT) AS wheelchair
FROM ({CITY_STOPS_SQL})
"""

SAMPLE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{name}' AS table_name, line_no FROM ({sql}) ORDER BY line_no LIMIT 70000)"
    for name, sql in (
        ("city_routes", CITY_ROUTES_SQL),
        ("city_shapes", CITY_SHAPES_SQL),
        ("city_trips", CITY_TRIPS_SQL),
        ("city_stops", CITY_STOPS_SQL),
        ("city_stop_times", CITY_STOP_TIMES_SQL),
    )
)

STATEMENTS["export_types"] = EXPORT_TYPES_SQL
STATEMENTS["sample_tables"] = SAMPLE_TABLES_SQL


def _render_sql(answered: str) -> str:
    """Response documents from (request_id, is_array, pos, fields, status, arrival_times) rows."""
    return f"""
SELECT request_id,
       '{{"response":' || CASE WHEN bool_or(is_array) THEN
         '[' || coalesce(string_agg(CASE WHEN pos IS NOT NULL THEN
           to_json(struct_pack(
             transit_info := struct_pack(agency := agency, route_id := route_id,
                                         trip_headsign := trip_headsign, stop_name := stop_name),
             arrival_time := arrival_times, status := status)) END, ',' ORDER BY pos), '') || ']'
         ELSE 'null' END || '}}' AS response
FROM ({answered}) a GROUP BY request_id
"""


_MESSAGE_ROWS_CTES = """
all_rows AS (
  SELECT k.request_id, k.received_at, k.is_array, l.pos, l.agency, l.route_id, l.trip_headsign, l.stop_name
  FROM kinds k LEFT JOIN lookups l ON k.request_id = l.request_id AND k.is_array
),
all_classified AS (
  SELECT *, CASE
      WHEN pos IS NULL OR agency IS NULL OR route_id IS NULL OR trip_headsign IS NULL OR stop_name IS NULL
        OR agency NOT IN ('CTV', 'REG_BUS', 'REG_TRAIN') THEN 'invalid'
      WHEN agency IN ('REG_BUS', 'REG_TRAIN') THEN 'unsupported_agency'
      WHEN route_id IN (SELECT route_id FROM map_routes) THEN 'ok'
      ELSE 'unknown_route' END AS status
  FROM all_rows
)"""

ANSWER_REQUESTS_SQL = f"""WITH {_ANSWER_CTES}, {_MESSAGE_ROWS_CTES},
full_answers AS (
  SELECT c.*, CASE WHEN c.status = 'ok' THEN coalesce(b.arrivals, CAST([] AS BIGINT[])) END AS arrival_times
  FROM all_classified c LEFT JOIN board b
    ON c.route_id = b.route_id AND c.trip_headsign = b.trip_headsign AND c.stop_name = b.stop_name
)
{_render_sql("SELECT * FROM full_answers")}
"""

# Brute force: for every ok lookup and every map row of its (route, headsign, stop name), the winner
# among that key's updates whose snapshot landed at or before the lookup's arrival.
STREAM_REQUEST_ANSWERS_SQL = f"""WITH {_CITY_TIMETABLE_CTES},
{_LOOKUP_CTES},
map_routes AS (SELECT DISTINCT route_id FROM map),
{_MESSAGE_ROWS_CTES},
snaps AS (SELECT DISTINCT ON (snapshot_path) * FROM rt_snapshots),
ents AS (
  SELECT snapshot_path, landed_at,
         coalesce(header['timestamp'], CAST(epoch_us(landed_at) // 1000000 AS BIGINT)) AS feed_ts,
         unnest(entity) AS ent, generate_subscripts(entity, 1) - 1 AS entity_pos
  FROM snaps
),
upds AS (
  SELECT snapshot_path, landed_at, feed_ts, entity_pos, ent.trip_update.trip AS trip,
         unnest(ent.trip_update.stop_time_update) AS u,
         generate_subscripts(ent.trip_update.stop_time_update, 1) - 1 AS update_pos
  FROM ents WHERE ent.trip_update IS NOT NULL AND ent.trip_update.trip IS NOT NULL
),
flat AS (
  SELECT snapshot_path, landed_at, feed_ts, entity_pos, update_pos,
         {_int("coalesce(trip.trip_id, '')")} AS trip_id, coalesce(trip.route_id, '') AS route_id,
         coalesce(trip.direction_id, 0) AS direction_id, coalesce(u.stop_id, '') AS stop_id,
         coalesce(u.arrival.time, 0) AS arrival_time
  FROM upds
),
asked AS (SELECT * FROM all_classified WHERE status = 'ok'),
candidates AS (
  SELECT a.request_id, a.pos, m.trip_id, m.stop_id, m.stop_seq, m.direction_id, f.arrival_time,
         epoch_us(a.received_at) // 1000000 AS now_s,
         row_number() OVER (PARTITION BY a.request_id, a.pos, m.trip_id, m.trip_headsign, m.route_id, m.stop_name,
                                         m.stop_id, m.stop_seq, m.direction_id, m.rowid_
                            ORDER BY f.feed_ts DESC, f.entity_pos DESC, f.update_pos DESC, f.snapshot_path DESC) AS rn
  FROM asked a
  JOIN (SELECT *, row_number() OVER () AS rowid_ FROM map) m
    ON a.route_id = m.route_id AND a.trip_headsign = m.trip_headsign AND a.stop_name = m.stop_name
  JOIN flat f
    ON f.trip_id = m.trip_id AND f.route_id = m.route_id AND f.direction_id = m.direction_id AND f.stop_id = m.stop_id
   AND f.landed_at <= a.received_at
),
found AS (
  SELECT request_id, pos, list_sort(list(arrival_time)) AS arrivals
  FROM candidates WHERE rn = 1 AND arrival_time > now_s - 180 GROUP BY request_id, pos
),
full_answers AS (
  SELECT c.*, CASE WHEN c.status = 'ok' THEN coalesce(f.arrivals, CAST([] AS BIGINT[])) END AS arrival_times
  FROM all_classified c LEFT JOIN found f ON c.request_id = f.request_id AND c.pos = f.pos
)
{_render_sql("SELECT * FROM full_answers")}
"""

STATEMENTS["answer_requests"] = ANSWER_REQUESTS_SQL
STATEMENTS["stream_request_answers"] = STREAM_REQUEST_ANSWERS_SQL
STATEMENTS["stream_trip_updates"] = FLATTEN_TRIP_UPDATES_SQL
STATEMENTS["stream_live_map"] = REFRESH_LIVE_MAP_SQL
STATEMENTS["stream_arrival_board"] = NEXT_ARRIVALS_BOARD_SQL

REJECTED_UPDATES_SQL = f"""WITH flat AS ({FLATTEN_TRIP_UPDATES_SQL})
SELECT snapshot_path, feed_ts, entity_pos, update_pos, trip_id FROM flat WHERE {_int('trip_id')} IS NULL
"""

STATEMENTS["rejected_updates"] = REJECTED_UPDATES_SQL
STATEMENTS["answers_as_of_arrival"] = STREAM_REQUEST_ANSWERS_SQL


def _table_counts(tables: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, sql in tables)


_CITY_WAREHOUSE_TABLES = [
    ("calendar", f"SELECT * FROM ({CALENDAR_DAYS_SQL}) WHERE feed = {_CITY}"),
    ("calendar_dates", f"SELECT * FROM ({CALENDAR_EXCEPTIONS_SQL}) WHERE feed = {_CITY}"),
    ("routes", CITY_ROUTES_SQL),
    ("forms", f"SELECT * FROM ({SHAPE_FORMS_SQL}) WHERE feed = {_CITY}"),
    ("shapes", CITY_SHAPES_SQL),
    ("trips", CITY_TRIPS_SQL),
    ("stops", CITY_STOPS_SQL),
    ("stop_times", CITY_STOP_TIMES_SQL),
    ("stops_info", STOPS_INFO_SQL),
    ("map", TRIP_STOP_MAP_SQL),
]
_REGIONAL_WAREHOUSE_TABLES = [
    ("calendar", f"SELECT * FROM ({CALENDAR_DAYS_SQL}) WHERE feed <> {_CITY}"),
    ("calendar_dates", f"SELECT * FROM ({CALENDAR_EXCEPTIONS_SQL}) WHERE feed <> {_CITY}"),
    ("routes", REGIONAL_ROUTES_SQL),
    ("forms", f"SELECT * FROM ({SHAPE_FORMS_SQL}) WHERE feed <> {_CITY}"),
    ("shapes", REGIONAL_SHAPES_SQL),
    ("trips", REGIONAL_TRIPS_SQL),
    ("stops", REGIONAL_STOPS_SQL),
    ("stop_times", REGIONAL_STOP_TIMES_SQL),
]


def _rebuild_sql(tables: list[tuple[str, str]], profile: str, feed_test: str, never_kept: tuple[str, ...]) -> str:
    kept = ", ".join(f"'{t}'" for t in never_kept) or "''"
    return f"""
WITH counts AS ({_table_counts(tables)}),
column_rows AS ({CHECK_COLUMNS_SQL}),
city_lines AS (
  SELECT 'gtfs_calendar' AS t, line_no, feed FROM gtfs_calendar
  UNION ALL SELECT 'gtfs_calendar_dates', line_no, feed FROM gtfs_calendar_dates
  UNION ALL SELECT 'gtfs_routes', line_no, feed FROM gtfs_routes
  UNION ALL SELECT 'gtfs_shapes', line_no, feed FROM gtfs_shapes
  UNION ALL SELECT 'gtfs_trips', line_no, feed FROM gtfs_trips
  UNION ALL SELECT 'gtfs_stops', line_no, feed FROM gtfs_stops
  UNION ALL SELECT 'gtfs_stop_times', line_no, feed FROM gtfs_stop_times
),
violations AS (
  SELECT c.table_name FROM column_rows c JOIN city_lines l ON c.table_name = l.t AND c.line_no = l.line_no
  WHERE {feed_test}
  UNION ALL SELECT table_name FROM ({CHECK_UNIQUE_SQL}) WHERE profile = '{profile}'
  UNION ALL SELECT table_name FROM ({CHECK_FOREIGN_KEYS_SQL}) WHERE profile = '{profile}'
),
per_table AS (
  SELECT CASE WHEN table_name LIKE 'gtfs_%' THEN substr(table_name, 6) ELSE table_name END AS table_name,
         count(*) AS n
  FROM violations GROUP BY 1
),
total AS (SELECT count(*) AS n FROM violations)
SELECT c.table_name, CAST(c.rows AS BIGINT) AS rows, CAST(coalesce(p.n, 0) AS BIGINT) AS violations,
       (SELECT n FROM total) = 0 AND c.table_name NOT IN ({kept}) AS written
FROM counts c LEFT JOIN per_table p ON c.table_name = p.table_name
"""


REBUILD_CITY_WAREHOUSE_SQL = _rebuild_sql(_CITY_WAREHOUSE_TABLES, "city", f"l.feed = {_CITY}", ("stop_times",))
REBUILD_REGIONAL_WAREHOUSE_SQL = _rebuild_sql(_REGIONAL_WAREHOUSE_TABLES, "regional", f"l.feed <> {_CITY}", ())

_EXPORTED = [t for t in _CITY_WAREHOUSE_TABLES if t[0] not in ("stop_times", "map")]
EXPORT_FULL_SNAPSHOT_SQL = _table_counts(_EXPORTED)
EXPORT_SAMPLE_SNAPSHOT_SQL = (
    f"SELECT table_name, CAST(least(rows, 70000) AS BIGINT) AS rows FROM ({_table_counts(_EXPORTED)})"
)

STATEMENTS["rebuild_city_warehouse"] = REBUILD_CITY_WAREHOUSE_SQL
STATEMENTS["rebuild_regional_warehouse"] = REBUILD_REGIONAL_WAREHOUSE_SQL
STATEMENTS["export_full_snapshot"] = EXPORT_FULL_SNAPSHOT_SQL
STATEMENTS["export_sample_snapshot"] = EXPORT_SAMPLE_SNAPSHOT_SQL

PREDICTION_ACCURACY_SQL = f"""WITH {_LATEST_CTE},
polls AS (
  SELECT trip_id, route_id, direction_id, stop_id, feed_ts, arrival_time FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, route_id, direction_id, stop_id, feed_ts
                                 ORDER BY entity_pos DESC, update_pos DESC, snapshot_path DESC) AS rn
    FROM (SELECT * REPLACE ({_int('trip_id')} AS trip_id) FROM flat) f WHERE trip_id IS NOT NULL
  ) r WHERE rn = 1
),
judged AS (
  SELECT p.route_id, p.arrival_time - l.arrival_time AS error, (l.arrival_time - p.feed_ts) // 300 * 5 AS lead_minutes
  FROM polls p JOIN latest l USING (trip_id, route_id, direction_id, stop_id)
  WHERE l.arrival_time > 0 AND l.feed_ts >= l.arrival_time - 180 AND p.feed_ts < l.feed_ts
    AND p.arrival_time <> 0 AND p.feed_ts <= l.arrival_time
)
SELECT route_id, lead_minutes, count(*) AS predictions, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       max(abs(error)) AS max_abs_error
FROM judged GROUP BY route_id, lead_minutes
"""

# For each key and landing time, the winner among everything landed by then; then the changes only.
PREDICTION_HISTORY_SQL = f"""WITH {_CITY_TIMETABLE_CTES},
flat AS ({FLATTEN_TRIP_UPDATES_SQL}),
keys AS (SELECT DISTINCT trip_id, route_id, direction_id, stop_id FROM map),
landed AS (
  SELECT f.* REPLACE ({_int('f.trip_id')} AS trip_id), s.landed_at
  FROM flat f JOIN (SELECT DISTINCT snapshot_path, landed_at FROM rt_snapshots WHERE landed_at IS NOT NULL) s
    USING (snapshot_path)
),
winners AS (
  SELECT DISTINCT trip_id, route_id, direction_id, stop_id, landed_at,
         first_value(arrival_time) OVER (
           PARTITION BY trip_id, route_id, direction_id, stop_id, landed_at
           ORDER BY feed_ts DESC, entity_pos DESC, update_pos DESC, snapshot_path DESC) AS arrival_time
  FROM (
    SELECT t.trip_id, t.route_id, t.direction_id, t.stop_id, t.landed_at, e.feed_ts, e.entity_pos, e.update_pos,
           e.snapshot_path, e.arrival_time
    FROM (SELECT DISTINCT trip_id, route_id, direction_id, stop_id, landed_at FROM landed) t
    JOIN landed e ON t.trip_id = e.trip_id AND t.route_id = e.route_id AND t.direction_id = e.direction_id
                 AND t.stop_id = e.stop_id AND e.landed_at <= t.landed_at
    SEMI JOIN keys k ON t.trip_id = k.trip_id AND t.route_id = k.route_id AND t.direction_id = k.direction_id
                    AND t.stop_id = k.stop_id
  ) x
),
changes AS (
  SELECT *, lag(arrival_time) OVER (PARTITION BY trip_id, route_id, direction_id, stop_id ORDER BY landed_at) AS before
  FROM winners
)
SELECT trip_id, route_id, direction_id, stop_id, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY trip_id, route_id, direction_id, stop_id ORDER BY landed_at) AS valid_to,
       arrival_time
FROM changes WHERE before IS NULL OR before <> arrival_time
"""

_FOLDED = "regexp_replace(lower(strip_accents({0})), '^\\s+|\\s+$', '', 'g')"
UNSERVED_LOOKUPS_SQL = f"""WITH {_CITY_TIMETABLE_CTES}, {_LOOKUP_CTES},
served AS (SELECT DISTINCT route_id, trip_headsign, stop_name FROM map),
missing AS (
  SELECT l.route_id, l.trip_headsign, l.stop_name, count(*) AS lookups
  FROM lookups l JOIN classified c ON l.request_id = c.request_id AND l.pos = c.pos
  WHERE c.first_status = 'valid' AND l.route_id IN (SELECT route_id FROM map)
    AND NOT EXISTS (SELECT 1 FROM served s WHERE s.route_id = l.route_id AND s.trip_headsign = l.trip_headsign
                                             AND s.stop_name = l.stop_name)
  GROUP BY ALL
)
SELECT m.*,
       coalesce((SELECT list_sort(list(s.stop_name)) FROM served s WHERE s.route_id = m.route_id
                   AND s.trip_headsign = m.trip_headsign
                   AND {_FOLDED.format('s.stop_name')} = {_FOLDED.format('m.stop_name')}), []) AS similar_names,
       coalesce((SELECT list_sort(list(s.trip_headsign)) FROM served s WHERE s.route_id = m.route_id
                   AND s.stop_name = m.stop_name), []) AS other_headsigns
FROM missing m
"""

STATEMENTS["delay_by_stop_hour"] = DELAY_BY_STOP_HOUR_SQL
STATEMENTS["prediction_accuracy"] = PREDICTION_ACCURACY_SQL
STATEMENTS["prediction_history"] = PREDICTION_HISTORY_SQL
STATEMENTS["unserved_lookups"] = UNSERVED_LOOKUPS_SQL

LOAD_CITY_SCHEDULE_WITH_QUARANTINE_SQL = f"""WITH {_PROFILE_CTES},
bad AS (SELECT DISTINCT table_name, line_no FROM ({CHECK_COLUMNS_SQL})),
good_cal AS (SELECT * FROM cal_c WHERE line_no NOT IN (SELECT line_no FROM bad WHERE table_name = 'gtfs_calendar')),
good_ro AS (SELECT * FROM ro_c WHERE line_no NOT IN (SELECT line_no FROM bad WHERE table_name = 'gtfs_routes')),
good_sp AS (SELECT * FROM sp_c WHERE line_no NOT IN (SELECT line_no FROM bad WHERE table_name = 'gtfs_stops')),
good_sh AS (SELECT * FROM ({CITY_SHAPES_SQL})
            WHERE line_no NOT IN (SELECT line_no FROM bad WHERE table_name = 'gtfs_shapes')),
good_cd AS (SELECT *, service_id IN (SELECT service_id FROM good_cal) AS found FROM cd_c
            WHERE line_no NOT IN (SELECT line_no FROM bad WHERE table_name = 'gtfs_calendar_dates')),
good_tr AS (SELECT *, service_id IN (SELECT service_id FROM good_cal) AND route_id IN (SELECT route_id FROM good_ro)
                      AND shape_id IN (SELECT shape_id FROM good_sh) AS found FROM tr_c
            WHERE line_no NOT IN (SELECT line_no FROM bad WHERE table_name = 'gtfs_trips')),
good_st AS (SELECT *, stop_id IN (SELECT stop_id FROM good_sp) AS found FROM st_c
            WHERE line_no NOT IN (SELECT line_no FROM bad WHERE table_name = 'gtfs_stop_times')),
numbered AS (
  SELECT 'gtfs_calendar' AS table_name, line_no, row_number() OVER (PARTITION BY service_id ORDER BY line_no) AS rn FROM good_cal
  UNION ALL SELECT 'gtfs_routes', line_no, row_number() OVER (PARTITION BY route_id ORDER BY line_no) FROM good_ro
  UNION ALL SELECT 'gtfs_stops', line_no, row_number() OVER (PARTITION BY stop_id ORDER BY line_no) FROM good_sp
  UNION ALL SELECT 'gtfs_calendar_dates', line_no, row_number() OVER (PARTITION BY service_id, date ORDER BY line_no)
            FROM good_cd WHERE found
)
SELECT b.table_name, b.line_no, 'column' AS reason
FROM bad b JOIN ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, line_no FROM {t} WHERE feed = {_CITY}" for t in GTFS_TABLES)}) l
  USING (table_name, line_no)
UNION ALL SELECT 'gtfs_calendar_dates', line_no, 'orphan' FROM good_cd WHERE NOT found
UNION ALL SELECT 'gtfs_trips', line_no, 'orphan' FROM good_tr WHERE NOT found
UNION ALL SELECT 'gtfs_stop_times', line_no, 'orphan' FROM good_st WHERE NOT found
UNION ALL SELECT table_name, line_no, 'duplicate' FROM numbered WHERE rn > 1
"""
STATEMENTS["load_city_schedule_with_quarantine"] = LOAD_CITY_SCHEDULE_WITH_QUARANTINE_SQL


def _double(col: str) -> str:
    """Strict decimal number parse to a 64-bit float, as the library's parse_double."""
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^\\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\\s*$', 1), '') AS DOUBLE)"


WALKING_TRANSFERS_SQL = f"""
WITH lines AS (
  SELECT line_no, feed, stop_id, {_double('stop_lat')} AS lat, {_double('stop_lon')} AS lon FROM gtfs_stops WHERE stop_id IS NOT NULL
), stops AS (
  SELECT feed, stop_id, arg_min(radians(lat), line_no) AS lat, arg_min(radians(lon), line_no) AS lon
  FROM lines WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY feed, stop_id
), pairs AS (
  SELECT a.feed AS feed_a, a.stop_id AS stop_a, b.feed AS feed_b, b.stop_id AS stop_b,
         2 * 6371000 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2)
                                        + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS metres
  FROM stops a JOIN stops b ON (a.feed, a.stop_id) < (b.feed, b.stop_id)
)
SELECT * FROM pairs WHERE metres <= 300
"""

LOOKUP_SESSIONS_SQL = f"""WITH {_ANSWER_CTES},
counted AS (
  SELECT request_id, count(pos) AS lookups, count(*) FILTER (WHERE pos IS NOT NULL AND status = 'ok') AS ok FROM statused GROUP BY request_id
),
told AS (
  SELECT m.request_id, m.session_id, m.received_at, coalesce(c.lookups, 0) AS lookups, coalesce(c.ok, 0) AS ok,
         lag(m.received_at) OVER (PARTITION BY m.session_id ORDER BY m.received_at, m.request_id) AS before
  FROM (SELECT DISTINCT request_id, session_id, received_at FROM arrival_requests) m LEFT JOIN counted c USING (request_id)
),
visits AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR received_at >= before + INTERVAL 10 MINUTES)
            OVER (PARTITION BY session_id ORDER BY received_at, request_id) AS visit FROM told
)
SELECT session_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS messages,
       CAST(sum(lookups) AS BIGINT) AS lookups, CAST(sum(ok) AS BIGINT) AS ok, arg_max(ok > 0, (received_at, request_id)) AS served
FROM visits GROUP BY session_id, visit
"""

_PADDED = "regexp_replace({0}, '^([0-9]:[0-9]{{2}}:[0-9]{{2}})$', '0\\1')"


def _edition(name: str, trips: str, stop_times: str) -> str:
    """Details and visits of an edition's trips, from its typed tables' statements."""
    return f"""{name}_details AS (
  SELECT DISTINCT trip_id, route_id, service_id, trip_headsign, direction_id FROM ({trips}) WHERE trip_id IS NOT NULL
), {name}_visits AS (
  SELECT DISTINCT trip_id, stop_seq, stop_id, {_PADDED.format('arrival_time')} AS arrives, {_PADDED.format('departure_time')} AS departs
  FROM ({stop_times}) WHERE trip_id IN (SELECT trip_id FROM {name}_details)
)"""


_DIFFERING = "SELECT trip_id FROM ((FROM {0} EXCEPT FROM {1}) UNION ALL (FROM {1} EXCEPT FROM {0}))"
SCHEDULE_CHANGES_SQL = f"""WITH {_edition('a', CITY_TRIPS_SQL, CITY_STOP_TIMES_SQL)},
{_edition('b', CITY_TRIPS_SQL.replace('gtfs_', 'gtfs_next_'), CITY_STOP_TIMES_SQL.replace('gtfs_', 'gtfs_next_'))},
moved AS (SELECT trip_id, count(*) AS n FROM ({_DIFFERING.format('a_visits', 'b_visits')}) GROUP BY trip_id),
a_stops AS (SELECT DISTINCT trip_id, stop_seq, stop_id FROM a_visits),
b_stops AS (SELECT DISTINCT trip_id, stop_seq, stop_id FROM b_visits),
judged AS (
  SELECT trip_id,
         CASE WHEN trip_id NOT IN (SELECT trip_id FROM a_details) THEN 'added'
              WHEN trip_id NOT IN (SELECT trip_id FROM b_details) THEN 'removed'
              WHEN trip_id IN ({_DIFFERING.format('a_details', 'b_details')}) THEN 'details'
              WHEN trip_id IN ({_DIFFERING.format('a_stops', 'b_stops')}) THEN 'rerouted'
              WHEN trip_id IN (SELECT trip_id FROM moved) THEN 'retimed' END AS change
  FROM (SELECT trip_id FROM a_details UNION SELECT trip_id FROM b_details)
)
SELECT trip_id, change, coalesce(n, 0) AS visits_changed FROM judged LEFT JOIN moved USING (trip_id) WHERE change IS NOT NULL
"""

STREAM_POLL_HEALTH_SQL = """
WITH files AS (
  SELECT DISTINCT snapshot_path, epoch_us(landed_at) // 1000000 AS landed,
         coalesce(header['timestamp'], epoch_us(landed_at) // 1000000) AS feed_ts
  FROM rt_snapshots
)
SELECT make_timestamp(CAST(floor(feed_ts / 300) * 300000000 AS BIGINT)) AS window_start, count(*) AS files,
       count(DISTINCT feed_ts) AS polls, greatest(0, 15 - count(DISTINCT feed_ts)) AS missed,
       count(*) FILTER (WHERE landed - feed_ts > 20) AS late, max(landed - feed_ts) AS max_lag
FROM files WHERE landed - feed_ts <= 7200 GROUP BY 1
"""

STREAM_NEXT_POLL_SQL = """
SELECT m.request_id, min(s.landed_at) AS landed_at, arg_min(s.snapshot_path, (s.landed_at, s.snapshot_path)) AS snapshot_path
FROM (SELECT DISTINCT request_id, received_at FROM arrival_requests) m
LEFT JOIN rt_snapshots s ON s.landed_at > m.received_at AND s.landed_at <= m.received_at + INTERVAL 60 SECONDS
GROUP BY m.request_id
"""

SILENT_TRIP_ALERTS_SQL = f"""WITH flat AS ({FLATTEN_TRIP_UPDATES_SQL}),
heard AS (
  SELECT f.trip_id, epoch_us(s.landed_at) AS heard_at, max(f.arrival_time) AS due
  FROM flat f JOIN (SELECT DISTINCT snapshot_path, landed_at FROM rt_snapshots) s USING (snapshot_path)
  WHERE f.trip_id <> '' AND f.arrival_time > 0 AND epoch_us(s.landed_at) - f.feed_ts * 1000000 <= 180000000
  GROUP BY ALL
), followed AS (
  SELECT *, lead(heard_at) OVER (PARTITION BY trip_id ORDER BY heard_at) AS next, (SELECT max(epoch_us(landed_at)) FROM rt_snapshots) AS last
  FROM heard
)
SELECT trip_id, make_timestamp(heard_at) AS silent_since, due, make_timestamp(next) AS resumed_at
FROM followed WHERE coalesce(next, last) - heard_at > 180000000 AND due * 1000000 > heard_at + 180000000
"""

STATEMENTS |= {
    "walking_transfers": WALKING_TRANSFERS_SQL,
    "lookup_sessions": LOOKUP_SESSIONS_SQL,
    "schedule_changes": SCHEDULE_CHANGES_SQL,
    "stream_poll_health": STREAM_POLL_HEALTH_SQL,
    "stream_next_poll": STREAM_NEXT_POLL_SQL,
    "silent_trip_alerts": SILENT_TRIP_ALERTS_SQL,
}

EXPECTED_ARRIVALS_SQL = f"""WITH {_LATEST_CTE}, st AS ({CITY_STOP_TIMES_SQL}),
visits AS (
  SELECT DISTINCT ON (trip_id, stop_seq) trip_id, stop_seq, stop_id, {_clock('arrival_time')} + 1772409600 AS scheduled
  FROM st WHERE trip_id IS NOT NULL AND stop_seq IS NOT NULL AND {_clock('arrival_time')} IS NOT NULL
  ORDER BY trip_id, stop_seq, line_no
), told AS (
  SELECT v.trip_id, v.stop_seq, arg_max(l.arrival_time, (l.feed_ts, l.entity_pos, l.update_pos, l.snapshot_path)) AS prediction
  FROM latest l JOIN (SELECT trip_id, stop_id, min(stop_seq) AS stop_seq FROM visits GROUP BY ALL) v
    ON l.trip_id = v.trip_id AND l.stop_id = v.stop_id
  WHERE l.arrival_time > 0 GROUP BY v.trip_id, v.stop_seq
), followed AS (
  SELECT v.*, t.prediction, last_value(t.prediction - v.scheduled IGNORE NULLS) OVER (PARTITION BY v.trip_id ORDER BY v.stop_seq) AS delay
  FROM visits v LEFT JOIN told t ON v.trip_id = t.trip_id AND v.stop_seq = t.stop_seq
)
SELECT trip_id, stop_seq, stop_id, scheduled, scheduled + delay AS expected, delay, prediction IS NOT NULL AS predicted
FROM followed WHERE delay IS NOT NULL
"""

STATEMENTS["expected_arrivals"] = EXPECTED_ARRIVALS_SQL
