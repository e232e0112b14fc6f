"""Raw realtime files against a plain reader of the wire format, and hourly versions of the live map."""

import os
from collections import Counter

import pytest

from headway.plans import jobs, map_versions
from headway.plans.context import FeedTables
from headway.session import job_dir, local_path
from headway.plans.storage import read_current
from tests.agreement import spark_rows

TRIP = {0: "SCHEDULED", 1: "ADDED", 2: "UNSCHEDULED", 3: "CANCELED", 5: "REPLACEMENT", 6: "DUPLICATED", 7: "DELETED"}
STOP = {0: "SCHEDULED", 1: "SKIPPED", 2: "NO_DATA", 3: "UNSCHEDULED"}


def fields(data):
    """{number: values} of one message; lengths and numbers are checked, nothing else."""
    found, at = {}, 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte, at = data[at], at + 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            value = varint()
        else:
            size = {1: 8, 5: 4}[kind] if kind != 2 else varint()
            value, at = data[at : at + size], at + size
            if at > len(data) or len(value) < size:
                raise ValueError("cut off")
        found.setdefault(number, []).append(value)
    return found


def read(payload):
    """Rows of one file without its path, or None."""
    one = lambda message, number: message.get(number, [None])[-1]
    text = lambda value: None if value is None else value.decode()
    signed = lambda value: None if value is None else value - (1 << 64) if value >= 1 << 63 else value
    try:
        message = fields(payload)
        header = fields(message[1][-1])
        rows = []
        for entity_pos, entity in enumerate(map(fields, message.get(2, []))):
            if 3 not in entity:
                continue
            update = fields(entity[3][-1])
            trip = fields(one(update, 1) or b"")
            about = (text(one(trip, 1)), text(one(trip, 5)), one(trip, 6), TRIP.get(one(trip, 4)))
            for update_pos, stop in enumerate(map(fields, update.get(2, []))):
                arrival, departure = (fields(one(stop, k) or b"") for k in (2, 3))
                times = (signed(one(arrival, 2)), signed(one(arrival, 1)), signed(one(departure, 2)), signed(one(departure, 1)))
                rows.append(("ok", one(header, 3), entity_pos, update_pos, *about, one(stop, 1), text(one(stop, 4)), *times, STOP.get(one(stop, 5))))
            if 2 not in update:
                rows.append(("ok", one(header, 3), entity_pos, None, *about, *[None] * 7))
        return rows
    except (KeyError, IndexError, ValueError, TypeError):
        return None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_raw_files(spark, data_dir, name):
    base = os.path.join(data_dir, name)
    files = {r.file_path: r.payload for r in FeedTables(spark, base).raw("rt_files").collect()}
    expected, broken = Counter(), set()
    for path, payload in files.items():
        rows = read(payload)
        if rows is None:
            broken.add(path)
            rows = [("undecodable", *[None] * 14)]
        expected.update((path, *row) for row in rows)
    assert spark_rows(jobs.decode_feed_messages(spark, base)) == expected
    aside = read_current(spark, job_dir(spark, "feed-messages", base), "undecodable").collect()
    assert {r.file_path: r.payload for r in aside} == {path: files[path] for path in broken} and broken


def test_only_the_newest_map_versions_stay(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    t = FeedTables(spark, base)
    store, report = map_versions.publish_and_retire(spark, t.snapshots, t.on_map, keep=3)
    versions = report.selectExpr("unix_seconds(version) AS hour", "predictions", "kept").orderBy("hour").collect()
    assert [r.kept for r in versions] == [False] * (len(versions) - 3) + [True] * 3
    assert sorted(n for n in os.listdir(local_path(store)) if n.startswith("hour=")) == [f"hour={r.hour}" for r in versions[-3:]]
    for r in versions[-3:]:
        rows = spark.read.parquet(f"{store}/hour={r.hour}")
        then = FeedTables(spark, base)
        then.snapshots = t.snapshots.where(f"unix_seconds(landed_at) < {r.hour + 3600}")
        assert spark_rows(rows) == spark_rows(then.predictions.select(*rows.columns)) and rows.count() == r.predictions
    assert spark_rows(rows) == spark_rows(jobs.refresh_live_map(spark, base).select(*rows.columns))
