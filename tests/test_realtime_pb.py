"""GTFS-Realtime protobuf files: exact round trip, corrupt files reported, stream restarts."""

import os

from pyspark.sql import functions as F

from headway.operators.realtime import flatten_trip_updates
from headway.sources import realtime_pb
from headway.streaming.feed_files import read_errors, read_updates, start_feed_file_stream
from tests import golden
from tests.agreement import spark_rows


def land_files(rows, folder):
    os.makedirs(folder, exist_ok=True)
    for i, row in enumerate(rows):
        path = os.path.join(folder, f"{i:03d}.pb")
        with open(path, "wb") as out:
            out.write(realtime_pb.encode_feed_message(row["header"], row["entity"]))
        stamp = row["landed_at"].timestamp()
        os.utime(path, (stamp, stamp))


def golden_rows(spark):
    df = spark.createDataFrame(golden.snapshot_rows(), golden.SNAPSHOT_DDL).dropDuplicates(["snapshot_path"])
    return [r.asDict(recursive=True) for r in df.orderBy("snapshot_path").collect()], df


def test_round_trip_and_corrupt_file(spark, scratch):
    rows, _ = golden_rows(spark)
    land_files(rows, scratch)
    with open(os.path.join(scratch, "bad.pb"), "wb") as out:
        out.write(b"\x0a\xff\xff made-up corrupt payload")
    decoded = realtime_pb.read_feed_files(spark, scratch).collect()
    errors = [r for r in decoded if r["error"]]
    assert [os.path.basename(r["snapshot_path"]) for r in errors] == ["bad.pb"]
    good = sorted((r.asDict(recursive=True) for r in decoded if not r["error"]), key=lambda r: r["snapshot_path"])
    assert [(g["header"], g["entity"]) for g in good] == [(r["header"], r["entity"]) for r in rows]
    assert [g["landed_at"] for g in good] == [r["landed_at"] for r in rows]


def test_feed_file_stream_restart_reads_each_file_once(spark, scratch):
    rows, df = golden_rows(spark)
    landing, updates, errors, ckpt = (os.path.join(scratch, x) for x in ("landing", "updates", "errors", "ckpt"))
    land_files(rows[:1], landing)
    query = start_feed_file_stream(spark, landing, updates, errors, ckpt, available_now=True)
    query.awaitTermination()
    land_files(rows, landing)  # rewrites the first file under the same name and adds the second
    with open(os.path.join(landing, "bad.pb"), "wb") as out:
        out.write(b"made-up corrupt payload")
    query = start_feed_file_stream(spark, landing, updates, errors, ckpt, available_now=True)
    query.awaitTermination()
    got = read_updates(spark, updates).drop("snapshot_path")
    want = flatten_trip_updates(df, dedupe=False).drop("snapshot_path")
    assert spark_rows(got) == spark_rows(want)
    reported = read_errors(spark, errors).where(F.col("error").isNotNull()).collect()
    assert [os.path.basename(r["snapshot_path"]) for r in reported] == ["bad.pb"]
