"""Streams equal their batch jobs for any split of the landed files, also across a restart."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from headway.operators import realtime
from headway.plans import jobs, stream_jobs
from headway.plans.context import FeedTables
from headway.streaming.feed_files import read_errors, read_updates
from headway.streaming.snapshot_files import start_snapshot_file_stream
from tests.agreement import spark_rows
from tests.golden import GTFS_DDL, LAVALLEE, REQUEST_DDL, SNAPSHOT_DDL, lookup, snapshot_rows, write_landed, write_single_file


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def land(spark, snapshots, folder, groups, which):
    """Write the snapshots of the chosen groups (by a hash of the path) as one file per group."""
    os.makedirs(folder, exist_ok=True)
    tagged = snapshots.withColumn("_g", F.abs(F.hash("snapshot_path")) % groups)
    for g in which:
        write_single_file(tagged.where(F.col("_g") == g).drop("_g"), os.path.join(folder, f"snap-{g:03d}.parquet"))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_applying_predictions_twice_is_idempotent(spark, base):
    t = FeedTables(spark, base)
    once = realtime.apply_updates(t.trip_stop_map, t.predictions)
    twice = realtime.apply_updates(once, t.predictions)
    assert spark_rows(once) == spark_rows(twice)


def test_a_table_of_part_files_streams_past_a_corrupt_one(spark, base, scratch):
    table = os.path.join(scratch, "rt_snapshots.parquet")
    spark.read.parquet(os.path.join(base, "rt_snapshots.parquet")).repartition(3).write.parquet(table)
    expected = spark_rows(stream_jobs.stream_trip_updates(spark, base))
    with open(os.path.join(table, "part-99999.parquet"), "wb") as f:
        f.write(b"PAR1 damaged for this test")
    assert spark_rows(stream_jobs.stream_trip_updates(spark, scratch)) == expected


def test_damaged_files_are_reported_and_change_nothing(spark, base, scratch):
    snapshots = spark.read.parquet(os.path.join(base, "rt_snapshots.parquet"))
    landing, out, errors, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "errors", "ckpt"))
    land(spark, snapshots, landing, 6, range(6))
    for name, change in (("snap-001.parquet", lambda b: b[: len(b) // 2]), ("snap-004.parquet", lambda b: b[:3000] + bytes(200) + b[3200:])):
        with open(os.path.join(landing, name), "rb") as f:
            content = f.read()
        with open(os.path.join(landing, name), "wb") as f:  # cut off, and damaged in the middle, for this test
            f.write(change(content))
    for files in (2, None):
        run(start_snapshot_file_stream(spark, landing, snapshots.schema, out, errors, ckpt, max_files_per_trigger=files, available_now=True))
    assert sorted(os.path.basename(r["path"]) for r in read_errors(spark, errors).collect()) == ["snap-001.parquet", "snap-004.parquet"]
    sound = snapshots.where(~(F.abs(F.hash("snapshot_path")) % 6).isin(1, 4))
    assert spark_rows(read_updates(spark, out)) == spark_rows(realtime.flatten_trip_updates(sound))


def test_a_snapshot_landed_between_two_lookups_answers_the_second(spark, scratch):
    # A hand-made feed whose snapshots and lookups are folders of part files; the second lookup comes
    # after the second snapshot.
    base = write_landed(spark, os.path.join(scratch, "feed"))
    first, second = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s) for s in (910, 930))
    body = json.dumps([lookup("712", "Nord", LAVALLEE)])
    polls = spark.createDataFrame(snapshot_rows(), SNAPSHOT_DDL)
    feed = os.path.join(scratch, "live")
    os.makedirs(feed)
    for name in GTFS_DDL:
        os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(feed, f"{name}.parquet"))

    def send(request_id, at):
        message = spark.createDataFrame([(request_id, 1, at, body)], REQUEST_DDL)
        message.write.mode("append").parquet(os.path.join(feed, "arrival_requests.parquet"))

    def land_poll(path):
        polls.where(F.col("snapshot_path") == path).write.mode("append").parquet(os.path.join(feed, "rt_snapshots.parquet"))

    state = os.path.join(scratch, "state")
    land_poll("land/900.pb")
    send(1, first)
    before = {r["request_id"]: json.loads(r["response"]) for r in stream_jobs.stream_request_answers(spark, feed, state).collect()}
    land_poll("land/920.pb")
    send(2, second)
    after = {r["request_id"]: json.loads(r["response"]) for r in stream_jobs.stream_request_answers(spark, feed, state).collect()}
    assert before[1]["response"][0]["arrival_time"] == [1100]
    assert after == before | {2: after[2]}
    assert after[2]["response"][0]["arrival_time"] == [821, 1050]


def test_live_map_stream_resumes_and_merges_into_its_store(spark, base, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    for name in ("gtfs_calendar", "gtfs_trips", "gtfs_stops", "gtfs_stop_times"):
        os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(feed, f"{name}.parquet"))
    polls = spark.read.parquet(os.path.join(base, "rt_snapshots.parquet"))
    late = F.abs(F.hash("snapshot_path")) % 2
    state = os.path.join(scratch, "state")
    for part in (1, 0):
        polls.where(late == part).write.mode("append").parquet(os.path.join(feed, "rt_snapshots.parquet"))
        got = stream_jobs.stream_live_map(spark, feed, state)
    assert spark_rows(got) == spark_rows(jobs.refresh_live_map(spark, base))
    assert len(os.listdir(state)) == 1  # the second run went on where the first stopped


def test_answers_from_the_filed_history_equal_a_replay(spark, base, scratch):
    feed, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    os.makedirs(feed)
    for name in ("gtfs_calendar", "gtfs_trips", "gtfs_stops", "gtfs_stop_times"):
        os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(feed, f"{name}.parquet"))
    polls, messages = (spark.read.parquet(os.path.join(base, f"{t}.parquet")) for t in ("rt_snapshots", "arrival_requests"))
    slot = lambda at: F.floor(F.unix_seconds(at) / (5 * 3600))
    slots = [r["s"] for r in messages.select(slot("received_at").alias("s")).distinct().orderBy("s").collect()]
    land_in = lambda table, name: table.coalesce(1).write.mode("append").parquet(os.path.join(feed, f"{name}.parquet"))
    for k in slots:
        land_in(polls.where(slot("landed_at") == k), "rt_snapshots")
        # A tenth of the messages is only read after the next hours' snapshots have landed.
        late = F.col("request_id") % 10 == 0
        land_in(messages.where((slot("received_at") == k) & ~late | (slot("received_at") == k - 1) & late), "arrival_requests")
        stream_jobs.stream_request_answers(spark, feed, state)
    land_in(messages.where((slot("received_at") == slots[-1]) & (F.col("request_id") % 10 == 0)), "arrival_requests")
    got = stream_jobs.stream_request_answers(spark, feed, state)
    assert spark_rows(got) == spark_rows(stream_jobs.answers_as_of_arrival(spark, base))
    (run_dir,) = os.listdir(state)
    bases = os.listdir(os.path.join(state, run_dir, "landed", "bases"))
    assert len(bases) == len(slots)  # each run read what landed since the last base only
