"""Operator semantics on small rows built here, including odd values."""

import datetime as dt
import json

from pyspark.sql import functions as F

from headway.functions.parse import day_letters, feed_prefixed, parse_float, parse_int
from headway.operators import export, lookups, ordering, quality, realtime, service_day, timetable, typed


def test_strict_integer_and_float_parsing(spark):
    df = spark.createDataFrame(
        [(" 42 ",), ("+7",), ("-0",), ("1.5",), ("",), (None,), ("12a",), ("99999999999",), ("1e3",), (" 45.501",)],
        "v string",
    )
    got = [(r["i"], r["f"]) for r in df.select(parse_int("v").alias("i"), parse_float("v").alias("f")).collect()]
    ints = [g[0] for g in got]
    assert ints == [42, 7, 0, None, None, None, None, None, None, None]
    floats = [g[1] for g in got]
    assert floats[3] == 1.5 and floats[4] is None and floats[8] is None
    assert abs(floats[9] - 45.501) < 1e-5


def test_day_letters_only_exact_one_counts(spark):
    rows = [("1", "1", "1", "1", "1", "0", "0"), ("0", "0", "0", "0", "0", "1", "1"), ("1",) * 7, ("0",) * 7,
            (" 1", "2", None, "", "1", "0", "0")]
    df = spark.createDataFrame(rows, "monday string, tuesday string, wednesday string, thursday string, "
                                     "friday string, saturday string, sunday string")
    assert [r[0] for r in df.select(day_letters()).collect()] == ["mtwyf", "sd", "mtwyfsd", "", "f"]


def test_feed_prefix_keeps_null(spark):
    df = spark.createDataFrame([("bus", "1"), ("rail", "1"), ("bus", None)], "feed string, stop_id string")
    assert [r[0] for r in df.select(feed_prefixed("feed", "stop_id")).collect()] == ["bus-1", "rail-1", None]


def test_ordered_positions_across_many_buckets_match_a_sort(spark):
    import random

    rng = random.Random(5)
    line_nos = rng.sample(range(1, 50_000), 3000)
    df = spark.createDataFrame([(n, "a" if n % 3 else "b") for n in line_nos], "line_no long, feed string")
    got = ordering.ordered_positions(df, "line_no", ["feed"], name="pos", bucket_width=64).collect()
    for feed in ("a", "b"):
        expected = {n: i + 1 for i, n in enumerate(sorted(r["line_no"] for r in got if r["feed"] == feed))}
        assert {r["line_no"]: r["pos"] for r in got if r["feed"] == feed} == expected


def test_previous_in_order_crosses_empty_buckets(spark):
    values = [3, 5, 400, 401, 1000]
    df = spark.createDataFrame([(v,) for v in values], "ts long")
    got = {r["ts"]: r["prev"] for r in ordering.previous_in_order(df, "ts", "ts", name="prev", bucket_width=100).collect()}
    assert got == {3: None, 5: 3, 400: 5, 401: 400, 1000: 401}


def test_shape_forms_and_runs_for_split_shape(spark):
    rows = [(1, "ctv", "1"), (2, "ctv", "1"), (3, "ctv", "2"), (4, "ctv", "1"), (5, "ctv", None), (7, "ctv", "1")]
    raw = spark.createDataFrame(rows, "line_no long, feed string, shape_id string").withColumns(
        {"shape_pt_lat": F.lit("45.5"), "shape_pt_lon": F.lit("-73.5"), "shape_pt_sequence": F.lit("1")}
    )
    forms = timetable.shape_forms(typed.city_shapes(raw), typed.regional_shapes(raw), "ctv").collect()
    assert sorted(r["shape_id"] for r in forms) == ["1", "2"]
    runs = sorted((r["shape_id"], r["run"], r["first_line"], r["last_line"], r["points"])
                  for r in timetable.shape_runs(raw).collect())
    assert runs == [("1", 1, 1, 2, 2), ("1", 2, 4, 4, 1), ("1", 3, 7, 7, 1), ("2", 1, 3, 3, 1)]


def test_service_days_weekly_pattern_with_exceptions(spark):
    cal = spark.createDataFrame(
        [(1, "f", "S", "mf", 20260302, 20260308), (2, "f", "BAD", "mtwyfsd", 20260230, 20260305),
         (3, "f", "BACK", "mtwyfsd", 20260305, 20260301)],
        "line_no long, feed string, service_id string, days string, start_date int, end_date int",
    )
    exc = spark.createDataFrame(
        [(1, "f", "S", "20260304", 1), (2, "f", "S", "20260306", 2), (3, "f", "S", "20260304", 2),
         (4, "f", "S", "2026-03-05", 1), (5, "f", "X", "20260310", 1)],
        "line_no long, feed string, service_id string, date string, exception_type int",
    )
    got = sorted((r["service_id"], r["service_date"].isoformat()) for r in timetable.service_days(cal, exc).collect())
    # Monday 2 runs, Wed 4 added and removed (removal wins), Friday 6 removed; X needs no calendar row.
    assert got == [("S", "2026-03-02"), ("X", "2026-03-10")]


def test_lookup_parsing_keeps_only_json_strings(spark):
    at = dt.datetime(2026, 3, 2, 8, 0)
    bodies = [
        (1, 1, at, json.dumps([{"agency": "CTV", "route_id": 10, "trip_headsign": "Nord", "stop_name": "A\"b"}])),
        (2, 1, at, '[{"Agency": "CTV", "route_id": "10", "trip_headsign": "", "stop_name": "\\u00e9"}, "x", null]'),
        (3, 1, at, "[]"),
        (4, 1, at, '{"agency": "CTV"}'),
        (5, 1, at, "[{"),
    ]
    messages = lookups.distinct_messages(spark.createDataFrame(bodies, "request_id long, session_id long, "
                                                                      "received_at timestamp, body string"))
    parsed = lookups.parse_requests(lookups.parse_lookup_messages(messages))
    rows = {(r["request_id"], r["pos"]): r for r in parsed.collect()}
    assert sorted(rows) == [(1, 0), (2, 0), (2, 1), (2, 2), (4, None), (5, None)]
    assert rows[(1, 0)]["route_id"] is None and rows[(1, 0)]["stop_name"] == 'A"b'
    assert rows[(2, 0)]["agency"] is None and rows[(2, 0)]["trip_headsign"] == "" and rows[(2, 0)]["stop_name"] == "é"
    statuses = {(r["request_id"], r["pos"]): r["status"] for r in lookups.classify_lookups(parsed).collect()}
    assert set(statuses.values()) == {"invalid"}


def test_classification_order(spark):
    rows = [(1, 0, "CTV", "10", "N", "S"), (1, 1, "REG_BUS", "1", "N", "S"), (1, 2, "FOO", "1", "N", "S"),
            (1, 3, "", "1", "N", "S"), (1, 4, "REG_TRAIN", None, "N", "S"), (1, 5, "CTV", "", "", "")]
    df = spark.createDataFrame(rows, "request_id long, pos int, agency string, route_id string, "
                                     "trip_headsign string, stop_name string")
    got = [r["status"] for r in lookups.classify_lookups(df).orderBy("pos").collect()]
    assert got == ["valid", "unsupported_agency", "invalid", "invalid", "invalid", "valid"]


def test_checks_find_one_planted_fault_each(spark):
    stops = spark.createDataFrame(
        [(1, "ctv", "1", "10", "", "45.5", "-73.5", "1"), (2, "ctv", "2", "x", None, "45.5", "-73.5", "1"),
         (3, "bus", "2", "x", None, "45.5", "-73.5", "1")],
        "line_no long, feed string, stop_id string, stop_code string, stop_name string, stop_lat string, "
        "stop_lon string, wheelchair_boarding string",
    )
    problems = quality.column_problems(stops, "gtfs_stops", "ctv")
    # Stop codes are numbers in the city feed only.
    assert sorted((r["profile"], r["line_no"], r["column_name"], r["problem"]) for r in problems.collect()) == [
        ("city", 2, "stop_code", "type"), ("city", 2, "stop_name", "null"), ("regional", 3, "stop_name", "null")]
    trips = spark.createDataFrame([(1, "a", "T1"), (2, "b", "T1"), (3, "b", None)], "line_no long, feed string, trip_id string")
    dup = quality.repeated_keys(trips, ["trip_id"], "gtfs_trips", "regional").collect()
    assert [(r["key_value"], r["lines"]) for r in dup] == [("T1", 2)]
    routes = spark.createDataFrame([("a-1",)], "route_id string")
    child = spark.createDataFrame([(1, "a-1"), (2, "a-2"), (3, None)], "line_no long, route_id string")
    orphans = quality.orphans(child, "route_id", routes, "route_id", "gtfs_trips", "regional").collect()
    assert [(r["line_no"], r["value"]) for r in orphans] == [(2, "a-2")]


def test_export_types_and_first_rows(spark):
    df = spark.createDataFrame([(1, True, 45.501, "x", None)], "a int, b boolean, c float, d string, e bigint")
    out = export.export_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "bigint", "double", "string", "bigint"]
    assert out.first() == (1, 1, 45.501, "x", None)
    nums = spark.range(0, 1000).withColumnRenamed("id", "line_no")
    capped = export.sample_tables({"t": nums.orderBy(F.rand(1))}, 70)
    assert sorted(r["line_no"] for r in capped.collect()) == list(range(70))


def test_first_rows_by_ranges_equals_a_sort_with_gaps_nulls_and_small_ranges(spark):
    import random

    rng = random.Random(9)
    values = rng.sample(range(0, 200_000), 2_000) + [None, None]
    df = spark.createDataFrame([(v, str(v)) for v in values], "line_no long, label string")
    ordered = sorted(values, key=lambda v: (v is not None, v if v is not None else 0))
    for n in (0, 1, 2, 3, 50, 777, 2_002, 5_000):
        got = [r["line_no"] for r in export.first_rows_by_ranges(df, "line_no", n, bucket_width=97).collect()]
        assert sorted(got, key=lambda v: (v is not None, v if v is not None else 0)) == ordered[:n]


def test_first_rows_by_groups_equals_a_sort_with_nulls_and_ties(spark):
    import random

    rng = random.Random(4)
    rows = [
        (rng.choice([None, "a", "b", "É", "b b"]), rng.choice([None, 1, 2, 3]), rng.randint(0, 10_000))
        for _ in range(3_000)
    ]
    df = spark.createDataFrame(rows, "k string, s int, line_no long").repartition(37)

    def sort_key(r):
        # Nulls first, then text by its UTF-8 bytes and numbers by value, as Spark orders them.
        return tuple((v is not None, v.encode() if isinstance(v, str) else (v if v is not None else 0)) for v in r)

    ordered = sorted(rows, key=sort_key)
    for n in (0, 1, 5, 700, 3_000, 4_000):
        got = [tuple(r) for r in export.first_rows_by_groups(df, ["k", "s", "line_no"], n).collect()]
        assert got == ordered[:n]


def test_keys_in_map_equals_membership_in_the_built_map(spark):
    import random
    from collections import Counter

    rng = random.Random(21)
    heads = ["Nord", "Sud", None]
    names = ["Gare", "Parc", "Pont", None]
    trips = [(rng.randint(1, 12), rng.choice([10, 11, None]), rng.choice(heads), rng.choice([0, 1])) for _ in range(30)]
    stops = [(f"s{rng.randint(1, 8)}", rng.choice(names)) for _ in range(14)]
    patterns = [(rng.choice(names), rng.choice([10, 11, None]), rng.choice(heads), rng.randint(1, 3)) for _ in range(20)]
    candidates = [
        (rng.randint(0, 13), rng.choice(["10", "11", "12"]), rng.choice([0, 1]), f"s{rng.randint(0, 9)}", i % 3)
        for i in range(400)
    ]
    # The map joins trips to patterns on (route, headsign) and patterns to stops on stop name.
    keys = {
        (t, str(r), d, sid)
        for (t, r, h, d) in trips
        for (pn, pr, ph, _) in patterns
        if r is not None and h is not None and pr == r and ph == h
        for (sid, sn) in stops
        if sn is not None and sn == pn
        if t is not None
    }
    want = Counter(c for c in candidates if c[:4] in keys)

    trips_df = spark.createDataFrame(trips, "trip_id int, route_id int, trip_headsign string, direction_id int")
    stops_df = spark.createDataFrame(stops, "stop_id string, stop_name string")
    patterns_df = spark.createDataFrame(patterns, "stop_name string, route_id int, trip_headsign string, stop_seq int")
    cand_df = spark.createDataFrame(
        candidates, "trip_id int, route_id string, direction_id int, stop_id string, extra int"
    )
    got = Counter(tuple(r) for r in timetable.keys_in_map(cand_df, patterns_df, trips_df, stops_df).collect())
    assert sum(want.values()) > 0 and got == want


def test_seeded_map_row_is_a_map_row_of_each_route_with_rows(spark):
    import random

    rng = random.Random(8)
    trips = [(i, rng.choice([10, 11, 12]), rng.choice(["Nord", "Sud"]), rng.choice([0, 1])) for i in range(25)]
    stops = [(f"s{i}", rng.choice(["Gare", "Parc", "Pont"])) for i in range(9)]
    patterns = [(rng.choice(["Gare", "Parc", "Zoo"]), rng.choice([10, 11, 12, 13]), rng.choice(["Nord", "Sud"]), rng.randint(1, 4))
                for _ in range(12)]
    trips_df = spark.createDataFrame(trips, "trip_id int, route_id int, trip_headsign string, direction_id int")
    stops_df = spark.createDataFrame(stops, "stop_id string, stop_name string")
    patterns_df = spark.createDataFrame(patterns, "stop_name string, route_id int, trip_headsign string, stop_seq int")
    built = {
        tuple(r)
        for r in timetable.trip_stop_map(patterns_df, trips_df, stops_df).drop("arrival_time").collect()
    }
    routes = spark.createDataFrame([("10",), ("11",), ("12",), ("13",)], "route_id string")
    for seed in (1, 2, 3):
        picked = [tuple(r) for r in timetable.seeded_map_row(routes, patterns_df, trips_df, stops_df, seed).collect()]
        assert sorted(r[2] for r in picked) == sorted({r[2] for r in built})
        assert all(r in built for r in picked)
        again = [tuple(r) for r in timetable.seeded_map_row(routes, patterns_df, trips_df, stops_df, seed).collect()]
        assert sorted(picked) == sorted(again)


def test_first_rows_by_ranges_with_repeated_values_keeps_exactly_n(spark):
    import random

    rng = random.Random(13)
    values = [rng.randint(0, 500) for _ in range(1_500)]
    df = spark.createDataFrame([(v,) for v in values], "line_no long")
    ordered = sorted(values)
    for n in (1, 10, 499, 1_500, 2_000):
        got = sorted(r["line_no"] for r in export.first_rows_by_ranges(df, "line_no", n, bucket_width=7).collect())
        assert got == ordered[:n]


def test_lookup_bodies_are_whole_json_arrays(spark):
    # Made-up message bodies.
    one = '{"agency":"CTV","route_id":"1","trip_headsign":"Nord","stop_name":"a","stop_name":"b"}'
    bodies = [f"[{one}]", f"[{one}] trailing", f"[{one}][{one}]", f"[{one}],[{one}]", "", None, "[]"]
    messages = spark.createDataFrame(
        [(i, None, b) for i, b in enumerate(bodies)], "request_id long, received_at timestamp, body string"
    )
    parsed = {r.request_id: (r.is_array, r.stop_name) for r in lookups.parse_lookup_messages(messages).collect()}
    assert parsed == {0: (True, "b"), **{i: (False, None) for i in range(1, 6)}, 6: (True, None)}


def test_map_keys_are_counted_once_for_a_trip_under_two_headsigns(spark):
    patterns = spark.createDataFrame(
        [(1, "Nord", "A"), (1, "Nord", "B"), (1, "Sud", "B"), (1, "Sud", "C"), (2, "Est", "A")],
        "route_id int, trip_headsign string, stop_name string",
    )
    trips = spark.createDataFrame(
        [(10, 1, "Nord", 0), (10, 1, "Sud", 0), (10, 1, "Ouest", 0), (11, 1, "Nord", 0), (11, 1, "Nord", 1), (12, 2, "Est", None)],
        "trip_id int, route_id int, trip_headsign string, direction_id int",
    )
    stops = spark.createDataFrame([("A", "a1"), ("A", "a2"), ("B", "b"), ("C", "c"), ("C", "c")], "stop_name string, stop_id string")
    counted = {r["route_id"]: r["map_keys"] for r in timetable.map_keys_by_route(patterns, trips, stops).collect()}
    # Trip 10 reaches a1, a2, b and c; trip 11 reaches a1, a2 and b in both directions.
    assert counted == {"1": 4 + 3 + 3, "2": 2}


def _broadcast_rows(plan):
    """Rows of every broadcast in an executed plan."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _broadcast_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _broadcast_rows(plan.plan())
    rows = [plan.metrics().apply("numOutputRows").value()] if name == "BroadcastExchangeExec" else []
    children = plan.children()
    return rows + [n for i in range(children.size()) for n in _broadcast_rows(children.apply(i))]


def test_map_routes_hand_out_each_headsign_once_however_many_trips_run(spark):
    trips = spark.range(5000).selectExpr("CAST(id % 2 AS int) AS route_id", "'Nord' AS trip_headsign")
    patterns = spark.createDataFrame([("A", 0, "Nord", 1), ("B", 7, "Nord", 1)], "stop_name string, route_id int, trip_headsign string, stop_seq int")
    stops = spark.range(3000).selectExpr("'A' AS stop_name").union(spark.createDataFrame([("B",)], "stop_name string"))
    for derived in (timetable.map_route_ids, timetable.served_stops):
        routes = derived(patterns, trips, stops)
        assert [r["route_id"] for r in routes.collect()] == ["0"]
        sent = _broadcast_rows(routes._jdf.queryExecution().executedPlan())
        assert sent and max(sent) <= 2


def _sent(df):
    """Rows of the largest broadcast once ``df`` was computed."""
    df.collect()
    return max(_broadcast_rows(df._jdf.queryExecution().executedPlan()), default=0)


def test_timetables_do_not_broadcast_the_trips(spark):
    trips = spark.range(5000).selectExpr("CAST(id AS int) AS trip_id", "1 AS route_id", "'Nord' AS trip_headsign", "0 AS direction_id", "'s' AS service_id")
    times = trips.selectExpr("trip_id", "'a' AS stop_id", "'08:00:00' AS arrival_time", "1 AS stop_seq")
    services = spark.createDataFrame([("s",)], "service_id string")
    stops = spark.createDataFrame([("a", "A")], "stop_id string, stop_name string")
    info = timetable.stops_info(times, trips, services, stops)
    of_day = service_day.service_day_timetable(times, trips, services, stops, "2026-03-02")
    assert info.count() == of_day.count() == 5000
    assert _sent(info) <= 1 and _sent(of_day) <= 1


def test_joins_with_the_schedule_do_not_broadcast_the_predictions(spark):
    calls = spark.range(5000).selectExpr("CAST(id AS int) AS trip_id", "'1' AS route_id", "0 AS direction_id", "'a' AS stop_id", "'A' AS stop_name")
    latest = calls.selectExpr("trip_id", "route_id", "direction_id", "stop_id", "CAST(1000 AS bigint) AS arrival_time")
    on_map = calls.selectExpr("*", "'Nord' AS trip_headsign", "1 AS stop_seq", "CAST(0 AS bigint) AS arrival_time")
    planned = calls.selectExpr("*", "CAST(900 AS bigint) AS scheduled_at")
    assert _sent(realtime.apply_updates(on_map, latest)) == 0
    assert _sent(service_day.live_bunching(planned, latest)) == 0
    reliability = service_day.stop_reliability(planned, latest)
    assert _sent(reliability) == 0
    assert [(r["visits"], r["predicted"], r["mean_lateness"]) for r in reliability.collect()] == [(5000, 5000, 100.0)]
