"""Estimated times, regional answers and schedule updates against plain searches through all lines."""

import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from headway.operators.lookups import lookup_status
from headway.plans import jobs
from headway.plans.context import FeedTables
from headway.plans.schedule_update import differences, export_update
from tests.agreement import spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def seconds(text):
    found = re.fullmatch(r"([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text or "")
    return found and int(found[1]) * 3600 + int(found[2]) * 60 + int(found[3])


def whole(text):
    return int(text) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text or "") else None


def number(text):
    return Fraction(text.strip()) if re.fullmatch(r"\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*", text or "") else None


def filled(lines):
    """(line_no, arrival_time, source) from (line_no, feed, trip, arrival, departure, sequence, distance)."""
    trips = defaultdict(list)
    for line in lines:
        line_no, feed, trip, arrives, departs, seq, dist = line
        if trip is not None and whole(seq) is not None and (seconds(arrives) or seconds(departs)) is not None:
            trips[feed, trip].append((whole(seq), line_no, seconds(arrives), seconds(departs), number(dist)))
    for line_no, feed, trip, arrives, departs, seq, dist in lines:
        if seconds(arrives) is not None:
            continue
        seq, dist, time, source = whole(seq), number(dist), seconds(departs), "departure"
        if time is None:
            timed = trips[feed, trip] if trip is not None and seq is not None else []
            before = max((t for t in timed if t[0] < seq), key=lambda t: (t[0], -t[1]), default=None)
            after = min((t for t in timed if t[0] > seq), key=lambda t: t[:2], default=None)
            if before is None or after is None:
                yield line_no, None, "none"
                continue
            start = before[3] if before[3] is not None else before[2]
            end = after[2] if after[2] is not None else after[3]
            low, high, here, source = before[4], after[4], dist, "distance"
            if None in (low, high, here) or low == high or not min(low, high) <= here <= max(low, high):
                low, high, here, source = before[0], after[0], seq, "sequence"
            time = math.floor(start + Fraction(end - start) * (here - low) / (high - low))
        yield line_no, f"{time // 3600:02}:{time // 60 % 60:02}:{time % 60:02}", source


COLUMNS = ["line_no", "feed", "trip_id", "arrival_time", "departure_time", "stop_sequence", "shape_dist_traveled"]


def test_missing_times_of_all_lines(spark, base):
    lines = [tuple(r) for r in FeedTables(spark, base).raw("gtfs_stop_times").select(*COLUMNS).collect()]
    expected = Counter(filled(lines))
    assert spark_rows(jobs.fill_missing_times(spark, base)) == expected
    assert len({source for _, _, source in expected}) > 1


def test_regional_answers_equal_a_search(spark, base):
    t = FeedTables(spark, base)
    rows = lambda name, *columns: [tuple(r) for r in t.raw(name).select(*columns).collect()]
    running = {(r.feed, r.service_id) for r in t.service_days.where(f"service_date = DATE '{jobs.SERVICE_DATE}'").collect()}
    routes, names, estimated = defaultdict(set), defaultdict(set), {r.line_no: r.arrival_time for r in jobs.fill_missing_times(spark, base).collect()}
    for feed, trip, route, headsign, service in rows("gtfs_trips", "feed", "trip_id", "route_id", "trip_headsign", "service_id"):
        if (feed, service) in running:
            routes[feed, trip].add((route, headsign))
    for feed, stop, name in rows("gtfs_stops", "feed", "stop_id", "stop_name"):
        names[feed, stop].add(name)
    calls = defaultdict(set)
    for line_no, feed, trip, stop, arrives in rows("gtfs_stop_times", "line_no", "feed", "trip_id", "stop_id", "arrival_time"):
        time = seconds(estimated.get(line_no, arrives))
        if feed != "ctv" and None not in (trip, stop, time):
            for route, headsign in routes[feed, trip]:
                for name in names[feed, stop]:
                    calls["REG_TRAIN" if feed == "rail" else "REG_BUS", route, headsign, name].add((feed, trip, time + 1772409600))
    expected = Counter()
    for r in t.lookups.where(lookup_status() == "unsupported_agency").selectExpr("*", "unix_seconds(received_at) AS now").collect():
        times = sorted(time for _, _, time in calls[r.agency, r.route_id, r.trip_headsign, r.stop_name] if time > r.now - 180)
        expected[r.request_id, r.pos, tuple(times)] += 1
    assert spark_rows(jobs.answer_regional_lookups(spark, base)) == expected
    assert any(times for _, _, times in expected)


def test_an_update_turns_the_held_copy_into_the_next_edition(spark, scratch):
    types = "a int, b string"
    held = [(1, "x"), (1, "x"), (2, None), (3, ""), (4, 'a "b"\t,\\n'), (None, "y")]
    wanted = [(1, "x"), (2, None), (2, None), (4, "a\nb"), (3, ""), (None, None)]
    tables = {"t": (spark.createDataFrame(held, types), spark.createDataFrame(wanted, types))}
    text = lambda rows: Counter(tuple(None if v is None else str(v) for v in row) for row in rows)
    copy = text(held)
    for r in export_update(spark, scratch, tables).collect():
        copy[tuple(r.fields)] += r.copies if r.action == "insert" else -r.copies
    assert +copy == text(wanted) and min(copy.values()) == 0
    assert differences("t", *[tables["t"][0]] * 2).count() == 0
    # What is there stays, unless it is to be replaced.
    other = {"t": (tables["t"][0], tables["t"][0])}
    assert export_update(spark, scratch, other).count() > 0
    assert export_update(spark, scratch, other, overwrite=True).count() == 0


def test_updates_of_all_tables(spark, base):
    t = FeedTables(spark, base)
    found = jobs.export_schedule_update(spark, base).where("table_name = 'stops_info'").collect()
    assert {r.action for r in found} == {"delete", "insert"}
    held = Counter(tuple(None if v is None else str(v) for v in r) for r in t.stops_info.collect())
    assert all(held[tuple(r.fields)] >= r.copies for r in found if r.action == "delete")
