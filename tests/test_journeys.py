"""Journeys equal searches over every ride between two visits of a trip."""

import os
import random

import pytest

from headway.operators.journeys import earliest_arrivals, fewest_changes
from headway.plans import jobs

SCHEMA = "trip_id int, stop_seq int, stop_name string, arrives_at bigint, departs_at bigint"


def search(visits, start, ready_at):
    reached, changed = {start: ready_at}, True
    while changed:
        changed = False
        for trip, seq, name, _, departs in visits:
            if None in (trip, seq, departs) or name not in reached or reached[name] > departs:
                continue
            for other, later, stop, arrives, _ in visits:
                if other == trip and later is not None and later > seq and stop and arrives is not None and arrives >= departs:
                    if arrives < reached.get(stop, arrives + 1):
                        reached[stop], changed = arrives, True
    return reached


def search_by_rides(visits, start, ready_at):
    """(stop, changes) -> arrival, from the earliest arrival by exactly so many rides, whatever came before."""
    rides = [
        (a[2], a[4], b[2], b[3]) for a in visits for b in visits
        if a[0] == b[0] is not None and None not in (a[1], b[1], a[2], b[2], a[4], b[3]) and b[1] > a[1] and b[3] >= a[4]
    ]
    reached, best, listed = {start: ready_at}, {start: ready_at}, {}
    for changes in range(len(visits)):
        following = {}
        for stop, departs, other, arrives in rides:
            if stop in reached and reached[stop] <= departs:
                following[other] = min(arrives, following.get(other, arrives))
        for stop, arrives in following.items():
            if arrives < best.get(stop, arrives + 1):
                best[stop] = arrives
                if stop != start:
                    listed[stop, changes] = arrives
        reached = following
    return listed


def made_up_visits():
    # Made-up trips with missing times, repeated positions and lines, and clocks that run backwards.
    rng = random.Random(5)
    visits = []
    for trip in range(40):
        clock = rng.randrange(0, 3000)
        for seq in range(rng.randrange(2, 7)):
            arrives = clock + rng.randrange(-40, 200)
            visits.append((trip, rng.choice([seq, seq, seq, None]), rng.choice("ABCDEFGHIJKLMNOP"),
                           rng.choice([arrives, arrives, arrives, None]), rng.choice([arrives + 20, arrives + 20, None])))
            clock = arrives + 20
    return visits + visits[:10]


def test_equals_a_search_over_all_rides(spark):
    visits = made_up_visits()
    got = {r["stop_name"]: r["arrival_time"] for r in earliest_arrivals(spark.createDataFrame(visits, SCHEMA), "A", 300).collect()}
    assert got == search(visits, "A", 300)
    assert len(got) > 8


def test_a_start_that_no_trip_serves_reaches_itself(spark):
    assert [tuple(r) for r in earliest_arrivals(spark.createDataFrame([], SCHEMA), "A", 7).collect()] == [("A", 7)]


def test_fewest_changes_equals_a_search_by_number_of_rides(spark):
    visits = made_up_visits()
    found = fewest_changes(spark.createDataFrame(visits, SCHEMA), "A", 300).collect()
    assert {(r.stop_name, r.changes): r.arrival_time for r in found} == search_by_rides(visits, "A", 300)
    assert len({r.changes for r in found}) > 1
    assert fewest_changes(spark.createDataFrame([], SCHEMA), "A", 7).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_both_reports_agree_on_all_tables(spark, data_dir, name):
    base = os.path.join(data_dir, name)
    choices = jobs.fewest_changes(spark, base).collect()
    soonest = {}
    for r in sorted(choices, key=lambda r: r.changes):
        assert r.arrival_time < soonest.get(r.stop_name, r.arrival_time + 1)
        soonest[r.stop_name] = r.arrival_time
    assert soonest | {jobs.JOURNEY_START: jobs.JOURNEY_READY_AT} == {r.stop_name: r.arrival_time for r in jobs.earliest_arrivals(spark, base).collect()}
