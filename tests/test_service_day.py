"""Service-day timetable, scheduled headways and prediction churn on small rows built here."""

import random
from collections import defaultdict

from headway.operators import ordering, realtime, service_day


def test_previous_in_order_keeps_null_keys_apart_and_matches_a_sort(spark):
    rng = random.Random(11)
    keys = ["a", "b", None]
    rows = [(k, ts) for k in keys for ts in rng.sample(range(0, 5_000), 60)]
    df = spark.createDataFrame(rows, "k string, ts long")
    got = {
        (r["k"], r["ts"]): r["prev"]
        for r in ordering.previous_in_order(df, "ts", "ts", ["k"], name="prev", bucket_width=97).collect()
    }
    assert len(got) == len(rows)
    for k in keys:
        ordered = sorted(ts for kk, ts in rows if kk == k)
        for before, ts in zip([None] + ordered, ordered):
            assert got[(k, ts)] == before


def brute_headways(visits, short_gap):
    """Per group, the gaps of the sorted clock seconds, computed one by one."""
    groups = defaultdict(list)
    for key, clock in visits:
        groups[key].append(clock)
    out = {}
    for key, clocks in groups.items():
        clocks.sort()
        gaps = [b - a for a, b in zip(clocks, clocks[1:])]
        out[key] = (
            len(clocks),
            clocks[0],
            clocks[-1],
            min(gaps) if gaps else None,
            max(gaps) if gaps else None,
            (clocks[-1] - clocks[0]) / (len(clocks) - 1) if gaps else None,
            sum(1 for g in gaps if g <= short_gap),
        )
    return out


def test_stop_headways_equal_gaps_of_the_sorted_visits(spark):
    rng = random.Random(3)
    groups = [("10", "Nord", "s1", "Gare"), ("10", "Nord", "s2", "Gare"), (None, "Sud", "s1", "Gare"),
              ("11", None, "s3", None), ("12", "Est", "s4", "Parc")]
    visits = []
    for g in groups:
        n = rng.randint(1, 40)
        # Clock seconds across several hour buckets, with repeats and times past midnight.
        visits += [(g, rng.choice(range(4 * 3600, 26 * 3600, 37))) for _ in range(n)]
    visits += [(groups[0], 7 * 3600)] * 3  # three trips at the same second give zero gaps
    visits.append((("13", "Ouest", "s5", "Seul"), 8 * 3600))  # a single visit has no gaps

    def clock_text(sec):
        return f"{sec // 3600}:{sec % 3600 // 60:02d}:{sec % 60:02d}"

    rows = [(*g, clock_text(c), trip) for trip, (g, c) in enumerate(visits)]
    rows += rows[:5]  # lines that the feed repeats are the same visits
    rows.append(("10", "Nord", "s1", "Gare", "7h30", 0))  # malformed clock
    tt = spark.createDataFrame(
        rows,
        "route_id string, trip_headsign string, stop_id string, stop_name string, arrival_time string, trip_id int",
    )
    got = {
        tuple(r[:4]): tuple(r[4:]) for r in service_day.stop_headways(tt, short_gap=120).collect()
    }
    want = brute_headways(visits, 120)
    assert set(got) == set(want)
    for key, values in want.items():
        g = got[key]
        assert g[:5] == values[:5] and g[6] == values[6], key
        assert (g[5] is None and values[5] is None) or abs(g[5] - values[5]) < 1e-9


def test_service_day_timetable_keeps_running_services_and_epoch(spark):
    st = spark.createDataFrame(
        [(1, "s1", 1, "08:00:00"), (1, "s2", 2, "25:10:05"), (2, "s1", 1, "09:00:00"), (3, "s1", 1, "bad")],
        "trip_id int, stop_id string, stop_seq int, arrival_time string",
    )
    trips = spark.createDataFrame(
        [(1, 10, "Nord", 0, "WEEK"), (2, 10, "Nord", 0, "SUNDAY"), (3, 11, "Sud", 1, "WEEK")],
        "trip_id int, route_id int, trip_headsign string, direction_id int, service_id string",
    )
    services = spark.createDataFrame([("WEEK",)], "service_id string")
    stops = spark.createDataFrame([("s1", "Gare"), ("s2", "Parc")], "stop_id string, stop_name string")
    got = sorted(
        (r["trip_id"], r["stop_id"], r["scheduled_at"])
        for r in service_day.service_day_timetable(st, trips, services, stops, "2026-03-02").collect()
    )
    midnight = 1772409600
    assert got == [(1, "s1", midnight + 8 * 3600), (1, "s2", midnight + 25 * 3600 + 605), (3, "s1", None)]


def test_prediction_churn_counts_changes_between_polls(spark):
    # Made-up flattened updates of one key over four polls; poll 200 landed under two paths and
    # carries the key twice (the later message position wins); an update without arrival is skipped.
    cols = "snapshot_path string, feed_ts long, entity_pos int, update_pos int, trip_id string, " \
           "route_id string, direction_id int, stop_id string, arrival_time long"
    rows = [
        ("p1", 100, 0, 0, "7", "10", 0, "s1", 1000),
        ("p2", 200, 0, 0, "7", "10", 0, "s1", 1030),
        ("p2", 200, 3, 0, "7", "10", 0, "s1", 1060),
        ("p2b", 200, 3, 0, "7", "10", 0, "s1", 1060),
        ("p3", 3700, 0, 0, "7", "10", 0, "s1", 1060),
        ("p4", 7400, 0, 0, "7", "10", 0, "s1", 0),
        ("p5", 9000, 0, 0, "7", "10", 0, "s1", 990),
        ("p5", 9000, 1, 0, "x7", "10", 0, "s1", 5000),
    ]
    flat = spark.createDataFrame(rows, cols)
    got = [r.asDict() for r in realtime.prediction_churn(flat).collect()]
    assert got == [
        {"trip_id": 7, "route_id": "10", "direction_id": 0, "stop_id": "s1", "polls": 4, "changes": 2,
         "total_change": 130, "max_change": 70, "first_arrival": 1000, "last_arrival": 990}
    ]


def test_stop_reliability_counts_predicted_and_late_visits(spark):
    midnight = 1772409600
    tt = spark.createDataFrame(
        [
            (1, 10, 0, "s1", "Gare", midnight + 100),
            (2, 10, 0, "s1", "Gare", midnight + 200),
            (3, 10, 0, "s1", "Gare", midnight + 300),
            (4, 10, 1, "s1", "Gare", None),  # malformed clock: not a visit
            (5, 10, 0, "s2", "Parc", midnight + 400),
        ],
        "trip_id int, route_id int, direction_id int, stop_id string, stop_name string, scheduled_at long",
    )
    latest = spark.createDataFrame(
        [
            (1, "10", 0, "s1", midnight + 130),  # 30 s late
            (2, "10", 0, "s1", midnight + 900),  # 700 s late
            (3, "10", 0, "s1", 0),  # no arrival: not a prediction
            (5, "10", 1, "s2", midnight + 400),  # other direction: not this visit
        ],
        "trip_id int, route_id string, direction_id int, stop_id string, arrival_time long",
    )
    got = {r["stop_id"]: r.asDict() for r in service_day.stop_reliability(tt, latest, late_after=300).collect()}
    assert got["s1"]["visits"] == 3 and got["s1"]["predicted"] == 2 and got["s1"]["late"] == 1
    assert abs(got["s1"]["predicted_share"] - 2 / 3) < 1e-12 and got["s1"]["mean_lateness"] == 365.0
    assert got["s2"]["visits"] == 1 and got["s2"]["predicted"] == 0 and got["s2"]["mean_lateness"] is None


def test_live_bunching_counts_pairs_the_schedule_spread_out(spark):
    m = 1772409600
    tt = spark.createDataFrame(
        [
            (1, 10, 0, "s1", "Gare", m + 1000),
            (2, 10, 0, "s1", "Gare", m + 1600),  # 600 s after trip 1 in the schedule
            (3, 10, 0, "s1", "Gare", m + 1700),  # 100 s after trip 2 in the schedule
            (4, 10, 0, "s1", "Gare", m + 400),  # scheduled first, predicted last (overtaken)
            (5, 10, 0, "s1", "Gare", m + 2000),  # no live prediction
        ],
        "trip_id int, route_id int, direction_id int, stop_id string, stop_name string, scheduled_at long",
    )
    latest = spark.createDataFrame(
        [
            (1, "10", 0, "s1", m + 1500),
            (2, "10", 0, "s1", m + 1540),  # 40 s behind trip 1, planned 600 s apart: bunched
            (3, "10", 0, "s1", m + 1580),  # 40 s behind trip 2, planned 100 s apart: not bunched
            (4, "10", 0, "s1", m + 1600),  # 20 s behind trip 3, planned 1300 s apart: bunched
            (5, "10", 0, "s1", 0),
        ],
        "trip_id int, route_id string, direction_id int, stop_id string, arrival_time long",
    )
    got = [r.asDict() for r in service_day.live_bunching(tt, latest).collect()]
    assert got == [
        {"route_id": 10, "direction_id": 0, "stop_id": "s1", "stop_name": "Gare", "predicted_visits": 4,
         "bunched_pairs": 2, "min_predicted_gap": 20}
    ]


def test_a_loop_trip_is_not_compared_with_itself(spark):
    # A made-up trip that calls twice at a stop, with one live prediction there, and a repeated line.
    m = 1772409600
    calls = [(1, 10, 0, "s1", "Gare", m + 1000), (1, 10, 0, "s1", "Gare", m + 1000), (1, 10, 0, "s1", "Gare", m + 2800)]
    tt = spark.createDataFrame(
        calls, "trip_id int, route_id int, direction_id int, stop_id string, stop_name string, scheduled_at long"
    )
    latest = spark.createDataFrame(
        [(1, "10", 0, "s1", m + 1060)],
        "trip_id int, route_id string, direction_id int, stop_id string, arrival_time long",
    )
    bunching = service_day.live_bunching(tt, latest).first()
    assert (bunching.predicted_visits, bunching.bunched_pairs, bunching.min_predicted_gap) == (1, 0, None)
    reliability = service_day.stop_reliability(tt, latest).first()
    assert (reliability.visits, reliability.predicted, reliability.mean_lateness) == (1, 1, 60.0)
