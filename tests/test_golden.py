"""End-to-end semantics on the hand-made feed: timetable, map, predictions and lookups."""

import json

import pytest

from headway.plans import jobs, stream_jobs
from tests import golden


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    return golden.write_landed(spark, str(tmp_path_factory.mktemp("golden")))


def test_timetable_patterns_and_map_sizes(spark, feed):
    # Stop time of trip 9 has no trip and vanishes; everything else has one row.
    assert jobs.stops_info(spark, feed).count() == 6
    assert jobs.stop_patterns(spark, feed).count() == 5
    # Nord: 2 trips x 2 patterns; Lavallée pattern has 2 same-name stops -> 2x(2+1)=6;
    # Sud: 1 trip x 1 pattern x 2 stops = 2; Est: 1 trip x 2 patterns x 1 stop = 2.
    assert jobs.trip_stop_map(spark, feed).count() == 10


def test_map_size_by_route_counts_without_building_the_map(spark, feed):
    rows = {r["route_id"]: (r["map_rows"], r["trips"], r["patterns"]) for r in jobs.map_size_by_route(spark, feed).collect()}
    assert rows == {"712": (8, 3, 3), "340": (2, 1, 2)}


def test_latest_updates_last_write_wins_and_rejects_non_numeric(spark, feed):
    latest = {
        (r["trip_id"], r["stop_id"]): r["arrival_time"] for r in jobs.latest_updates(spark, feed).collect()
    }
    assert latest[(1, "51001")] == 1050  # later poll wins though smaller
    assert latest[(1, "51003")] == 0  # missing prediction erases 1700
    assert latest[(4, "52001")] == 1200  # last in its snapshot, kept through the next
    assert (77, "51001") in latest
    rejected = jobs.rejected_updates(spark, feed).collect()
    assert [r["trip_id"] for r in rejected] == ["x1"]


def test_flatten_counts_each_file_once(spark, feed):
    flat = jobs.flatten_trip_updates(spark, feed).collect()
    # 4 updates in the first poll, 6 in the second (listed twice); the alert-only entity gives none.
    assert len(flat) == 10


def test_refresh_only_keeps_map_keys_and_apply_keeps_row_count(spark, feed):
    keys = {(r["trip_id"], r["stop_id"]) for r in jobs.refresh_live_map(spark, feed).collect()}
    assert (77, "51001") not in keys
    applied = jobs.apply_updates(spark, feed)
    assert applied.count() == jobs.trip_stop_map(spark, feed).count()


def test_batch_arrivals_match_expected_answers(spark, feed):
    rows = jobs.batch_arrivals(spark, feed, now=golden.NOW).where("request_id = 1").orderBy("pos").collect()
    assert len(rows) == len(golden.EXPECTED_ANSWERS)
    for row, (item, arrivals, status) in zip(rows, golden.EXPECTED_ANSWERS):
        assert (row["route_id"], row["stop_name"], row["status"]) == (item["route_id"], item["stop_name"], status)
        assert row["arrival_times"] == arrivals


def test_answer_documents(spark, feed):
    answers = {r["request_id"]: json.loads(r["response"]) for r in jobs.answer_requests(spark, feed, now=golden.NOW).collect()}
    assert sorted(answers) == [1, 2, 3, 4, 5]
    assert answers[2] == {"response": []}
    assert answers[3] == {"response": None}
    assert answers[5] == {"response": None}
    numeric = answers[4]["response"]
    assert numeric[0]["transit_info"]["route_id"] is None and numeric[0]["status"] == "invalid"
    assert numeric[1]["transit_info"] == {"agency": None, "route_id": None, "trip_headsign": None, "stop_name": None}
    first = answers[1]["response"]
    assert [e["arrival_time"] for e in first] == [a for _, a, _ in golden.EXPECTED_ANSWERS]
    assert list(first[0]) == ["transit_info", "arrival_time", "status"]


def test_answer_text_is_compact_and_keeps_accents(spark, feed):
    text = jobs.answer_requests(spark, feed, now=golden.NOW).where("request_id = 1").first()["response"]
    assert "Chêne-Vert" in text and ", " not in text.replace(", R", "")


def test_upcoming_arrivals_is_sorted_with_duplicates(spark, feed):
    from headway.operators import realtime
    from headway.plans.context import FeedTables

    t = FeedTables(spark, feed)
    got = realtime.upcoming_arrivals(t.trip_stop_map, t.predictions, "340", "Est", golden.BRUME, golden.NOW)
    assert [r["arrival_time"] for r in got.collect()] == [1200, 1200]


def test_answers_as_of_arrival_use_only_landed_snapshots(spark, feed):
    # Every message arrives at epoch 1000, after both polls landed: same answers as the batch.
    asof = {r["request_id"]: r["response"] for r in stream_jobs.answers_as_of_arrival(spark, feed).collect()}
    batch = {r["request_id"]: r["response"] for r in jobs.answer_requests(spark, feed, now=golden.NOW).collect()}
    assert asof == batch


def test_answers_before_the_second_poll_landed(spark, tmp_path):
    import datetime as dt

    # Made-up lookup arriving at epoch 910, after the first poll landed (901) but before the second (925).
    body = json.dumps([golden.lookup("712", "Nord", golden.LAVALLEE), golden.lookup("340", "Est", golden.BRUME)])
    feed = golden.write_landed(
        spark, str(tmp_path), {"arrival_requests": [(9, 1, dt.datetime(1970, 1, 1, 0, 15, 10), body)]}
    )
    response = json.loads(stream_jobs.answers_as_of_arrival(spark, feed).first()["response"])["response"]
    assert response[0]["arrival_time"] == [1100]  # only trip 1's first prediction had landed
    assert response[1]["arrival_time"] == [1200, 1200]


def test_random_route_probe_is_seeded_and_draws_map_routes(spark, feed):
    first = jobs.random_route_probe(spark, feed, k=2, seed=3).collect()
    again = jobs.random_route_probe(spark, feed, k=2, seed=3).collect()
    assert sorted(first) == sorted(again)
    assert {r["route_id"] for r in first} == {"712", "340"}
    assert all(len(r["arrival_time"]) == 1 and r["agency"] == "CTV" for r in first)
    assert jobs.random_route_probe(spark, feed, k=5, seed=3).count() == 2


def test_random_route_probe_rows_are_map_rows_with_their_arrival(spark, data_dir):
    import os

    base = os.path.join(data_dir, "sf0.001")
    probe = jobs.random_route_probe(spark, base, k=3, seed=11).collect()
    rows = {
        (r["route_id"], r["trip_headsign"], r["stop_name"], r["arrival_time"])
        for r in jobs.apply_updates(spark, base).collect()
    }
    routes = {r[0] for r in rows}
    assert len(probe) == min(3, len(routes)) and len({r["route_id"] for r in probe}) == len(probe)
    for r in probe:
        assert (r["route_id"], r["trip_headsign"], r["stop_name"], r["arrival_time"][0]) in rows
