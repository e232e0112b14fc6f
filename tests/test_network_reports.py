"""Small cases of the reports on stops, delays, client visits and schedule editions."""

import datetime as dt
import math
import os
import random

import pytest

from headway.operators.client_visits import lookup_sessions
from headway.operators.delay_summaries import add_hours, delay_quantiles, delay_summaries, read_hours
from headway.operators.editions import schedule_changes, schedule_edition
from headway.operators.nearby import walking_transfers
from headway.plans import jobs


def stops_table(spark, places):
    text = lambda v: f"{v:.9f}" if isinstance(v, float) else str(v)
    rows = [(i, feed, stop, text(lat), text(lon)) for i, (feed, stop, lat, lon) in enumerate(places)]
    return spark.createDataFrame(rows, "line_no long, feed string, stop_id string, stop_lat string, stop_lon string")


def metres_apart(a, b):
    """By the angle between the two directions from the centre of the Earth."""
    (x, y, z), (u, v, w) = (
        (math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in ((math.radians(s[2]), math.radians(s[3])) for s in (a, b))
    )
    cross = math.hypot(y * w - z * v, z * u - x * w, x * v - y * u)
    return 6_371_000 * math.atan2(cross, x * u + y * v + z * w)


def test_walking_pairs_anywhere_on_earth(spark):
    rng = random.Random(4)
    places = []
    for lat, lon in ((90, 0), (-90, 10), (0, 180), (0, 0), (45.5, -73.6), (60, -180), (89.999, 77)):
        for k in range(25):
            near = max(-90, min(90, lat + rng.uniform(-0.004, 0.004))), lon + rng.uniform(-0.004, 0.004) / max(0.01, math.cos(math.radians(lat)))
            places.append((rng.choice("ab"), f"{lat}/{lon}/{k}", near[0], (near[1] + 180) % 360 - 180))
    expected = {}
    for i, a in enumerate(places):
        for b in places[i + 1 :]:
            if (metres := metres_apart(a, b)) <= 300:
                first, second = sorted((a[:2], b[:2]))
                expected[*first, *second] = metres
    found = walking_transfers(stops_table(spark, places), 300).collect()
    assert len(found) == len(expected) > 300
    assert {tuple(r[:4]): pytest.approx(r.metres, abs=1e-3) for r in found} == expected


def test_walking_takes_the_first_valid_position(spark):
    places = [("a", "1", "x", 0), ("a", "1", 95, 0), ("a", "1", 10, 10), ("a", "1", 50, 50), ("a", "2", 10, 10), ("b", None, 10, 10), ("b", "3", 10, None)]
    assert [tuple(r) for r in walking_transfers(stops_table(spark, places), 300).collect()] == [("a", "1", "a", "2", 0.0)]


def ranks_hold(delays, quantile, q):
    """Whether the value lies between the exact quantiles of rank q - 0.02 and q + 0.02."""
    ordered = sorted(delays)
    exact = lambda r: ordered[max(0, math.ceil(r * len(ordered) - 1e-9) - 1)]
    return exact(q - 0.02) <= quantile <= exact(min(1, q + 0.02))


def test_any_range_of_hours_is_answered_from_the_store(spark, scratch):
    rng = random.Random(8)
    rows = [(rng.choice("xyz"), hour, int(rng.gauss(60 * hour, 200))) for hour in range(5, 26) for _ in range(3000)] + [("few", 7, 4), ("few", 8, 9)]
    delays = spark.createDataFrame(rows, "route_id string, hour int, delay bigint")
    add_hours(scratch, delay_summaries(delays.where("hour < 12")))
    add_hours(scratch, delay_summaries(delays.where("hour = 12").limit(1)))  # replaced below
    add_hours(scratch, delay_summaries(delays.where("hour >= 12")))
    for first, last in ((7, 9), (5, 25), (12, 12), (11, 14)):
        found = {r.route_id: r for r in delay_quantiles(read_hours(spark, scratch), first, last).collect()}
        asked = {}
        for route, hour, delay in rows:
            if first <= hour <= last:
                asked.setdefault(route, []).append(delay)
        assert {k: r.updates for k, r in found.items()} == {k: len(v) for k, v in asked.items()}
        assert all(ranks_hold(v, found[k].p50, 0.5) and ranks_hold(v, found[k].p90, 0.9) for k, v in asked.items())


def test_delay_quantiles_over_all_hours_count_every_update(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    every = jobs.delay_quantiles_by_range(spark, base, 0, 99).collect()
    assert {r.route_id: r.updates for r in every} == {r.route_id: r.updates for r in jobs.delay_by_route(spark, base).collect()}


def test_visits_end_after_ten_idle_minutes(spark):
    at = lambda seconds: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)
    times = {1: 0, 2: 599.999999, 3: 1199.999998, 4: 1799.999998, 5: 1799.999998, 6: 86_400, 7: 86_399}
    messages = spark.createDataFrame([(i, 9, at(s)) for i, s in times.items()], "request_id long, session_id long, received_at timestamp")
    lookups = [(1, 0, "ok"), (3, 0, "invalid"), (3, 1, "ok"), (4, 0, "ok"), (5, 0, "unknown_route"), (6, None, "invalid")]
    found = lookup_sessions(messages, spark.createDataFrame(lookups, "request_id long, pos int, status string")).orderBy("started_at")
    assert [tuple(r) for r in found.collect()] == [
        (9, at(0), at(1199.999998), 3, 3, 2, True),
        (9, at(1799.999998), at(1799.999998), 2, 2, 1, False),
        (9, at(86_399), at(86_400), 2, 0, 0, False),
    ]


def test_changes_swap_with_the_editions(spark):
    def edition(trips, visits):
        details = "trip_id int, route_id int, service_id string, trip_headsign string, direction_id int"
        times = "trip_id int, stop_seq int, stop_id string, arrival_time string, departure_time string"
        return schedule_edition(spark.createDataFrame(trips, details), spark.createDataFrame(visits, times)).cache()

    trip = lambda i, service="w": (i, 1, service, None, 0)
    a = edition([trip(i) for i in (1, 2, 3, 4, 5)] + [trip(1)], [(i, 1, "s", "7:05:00", None) for i in (1, 2, 3, 4, 5, 9)] + [(1, 1, "s", "7:05:00", None)])
    b = edition([trip(1), trip(2), trip(3), trip(4, "x"), trip(6)], [(1, 1, "s", "07:05:00", None), (2, 1, "s", "07:06:00", None), (3, 2, "s", "07:05:00", None), (4, 1, "s", "8:00:00", None)])
    changed = {r.trip_id: (r.change, r.visits_changed) for r in schedule_changes(a, b).collect()}
    assert changed == {2: ("retimed", 2), 3: ("rerouted", 2), 4: ("details", 2), 5: ("removed", 1), 6: ("added", 0)}
    swapped = {r.trip_id: (r.change, r.visits_changed) for r in schedule_changes(b, a).collect()}
    assert swapped == changed | {5: ("added", 1), 6: ("removed", 0)}
