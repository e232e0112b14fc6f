"""All-or-nothing warehouse rebuilds and snapshot exports."""

import os

import pytest
from pyspark.sql import functions as F

from headway.plans import jobs, storage
from headway.plans.context import FeedTables
from headway.plans.snapshot_export import city_export_tables, current_export, export_snapshot
from headway.plans.warehouse import load_with_quarantine, profile_violations, rebuild_city_warehouse, rebuild_regional_warehouse
from headway.schemas import GTFS_TABLES, PROFILE_CITY
from tests import golden
from tests.agreement import spark_rows


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    return golden.write_landed(spark, str(tmp_path_factory.mktemp("clean")))


def test_clean_city_feed_is_written_as_one_unit(spark, clean, scratch):
    root = os.path.join(scratch, "city")
    summary = {r["table_name"]: r for r in rebuild_city_warehouse(spark, FeedTables(spark, clean), root).collect()}
    assert all(r["violations"] == 0 for r in summary.values())
    assert [n for n, r in summary.items() if not r["written"]] == ["stop_times"]
    assert summary["map"]["rows"] == 10 and summary["stops_info"]["rows"] == 6
    first = storage.current_version(spark, root)
    stored = storage.read_current(spark, root, "map")
    assert stored.count() == 10

    # A planted fault: a trip on a route that does not exist. Nothing is replaced.
    dirty_dir = os.path.join(scratch, "dirty")
    bad_trip = (5, "ctv", "999", "WK", "5", "Nord", "0", "7120", None, "1", None, None, None)
    golden.write_landed(spark, dirty_dir, {"gtfs_trips": golden.TRIPS + [bad_trip]})
    summary = {r["table_name"]: r for r in rebuild_city_warehouse(spark, FeedTables(spark, dirty_dir), root).collect()}
    assert summary["trips"]["violations"] == 1
    assert not any(r["written"] for r in summary.values())
    assert storage.current_version(spark, root) == first
    rejected = spark.read.parquet(os.path.join(root, "checks", "*"))
    assert rejected.where(F.col("check") == "foreign_keys").count() == 1


def test_sound_lines_are_loaded_and_faulty_ones_set_aside(spark, scratch):
    # Lines with made-up faults; some are rejected only because a line they refer to is.
    landed, root = os.path.join(scratch, "faulty"), os.path.join(scratch, "city")
    week = ("1", "1", "1", "1", "1", "0", "0")
    golden.write_landed(spark, landed, {
        "gtfs_calendar": golden.CALENDAR + [
            (3, "ctv", "WK", *week, "20260105", "20260628"),
            (4, "ctv", "XX", *week, "soon", "20260628"),
        ],
        "gtfs_calendar_dates": golden.CALENDAR_DATES + [
            (2, "ctv", "XX", "20260310", "2"), (3, "ctv", "WK", "20260309", "1"), (4, "ctv", "XX", "20260310", "2"),
        ],
        "gtfs_trips": golden.TRIPS + [(5, "ctv", "999", "WK", "5", "Nord", "0", "7120", None, "1", None, None, None)],
        "gtfs_stops": golden.STOPS + [
            (5, "ctv", "53001", "53001", "Nulle part", None, "north", "-73.6", None, None, None, None, "1"),
        ],
        "gtfs_stop_times": golden.STOP_TIMES + [
            (8, "ctv", "1", "08:20:00", "08:20:00", "53001", "3", None, None, None, None, None),
        ],
    })
    rejected = load_with_quarantine(spark, FeedTables(spark, landed), root)
    assert sorted(tuple(r) for r in rejected.collect()) == [
        ("gtfs_calendar", 3, "duplicate"), ("gtfs_calendar", 4, "column"),
        ("gtfs_calendar_dates", 2, "orphan"), ("gtfs_calendar_dates", 3, "duplicate"), ("gtfs_calendar_dates", 4, "orphan"),
        ("gtfs_stop_times", 8, "orphan"), ("gtfs_stops", 5, "column"), ("gtfs_trips", 5, "orphan"),
    ]
    assert storage.read_current(spark, root, "map").count() == 10
    assert storage.read_current(spark, root, "stops_info").count() == 6
    lines = os.path.join(root, "lines", storage.current_version(spark, root), "gtfs_stops")
    assert spark.read.parquet(lines).where("reason = 'column'").first()["stop_lat"] == "north"


def test_kept_lines_pass_every_check(spark, data_dir, scratch):
    t = FeedTables(spark, os.path.join(data_dir, "odd"))
    assert load_with_quarantine(spark, t, scratch).count() > 0
    lines = os.path.join(scratch, "lines", storage.current_version(spark, scratch))
    kept = os.path.join(scratch, "kept")
    for name in GTFS_TABLES:
        sound = spark.read.schema(f"{golden.GTFS_DDL[name]}, reason string").parquet(os.path.join(lines, name))
        sound.where("reason IS NULL").drop("reason").write.parquet(os.path.join(kept, f"{name}.parquet"))
    assert profile_violations(FeedTables(spark, kept), PROFILE_CITY).count() == 0


def test_regional_rebuild_reports_ids_shared_between_feeds(spark, scratch):
    def regional(line, feed, *values):
        return (line, feed, *values)

    folder = os.path.join(scratch, "regional")
    golden.write_landed(spark, folder, {
        "gtfs_calendar": golden.CALENDAR + [
            regional(3, "bus", "SVC", "1", "1", "1", "1", "1", "0", "0", "20260105", "20260628"),
            regional(4, "rail", "SVC", "1", "1", "1", "1", "1", "0", "0", "20260105", "20260628"),
        ],
    })
    summary = {r["table_name"]: r for r in rebuild_regional_warehouse(spark, FeedTables(spark, folder),
                                                                      os.path.join(scratch, "wh")).collect()}
    assert summary["calendar"]["violations"] == 1 and summary["calendar"]["rows"] == 2
    assert not any(r["written"] for r in summary.values())


def test_export_keeps_existing_output_unless_overwritten(spark, clean, scratch):
    out = os.path.join(scratch, "export")
    tables = city_export_tables(FeedTables(spark, clean))
    first = {r["table_name"]: r["rows"] for r in export_snapshot(spark, tables, out).collect()}
    assert "map" not in first and first["stops_info"] == 6 and first["stops"] == 4
    sampled = city_export_tables(FeedTables(spark, clean))
    kept = {r["table_name"]: r["rows"] for r in export_snapshot(spark, sampled, out, sample_rows=1).collect()}
    assert kept == first
    replaced = {r["table_name"]: r["rows"] for r in export_snapshot(spark, sampled, out, sample_rows=1,
                                                                    overwrite=True).collect()}
    assert set(replaced.values()) == {1}
    current = current_export(spark, out)
    sidecar = {r["table_name"]: r for r in spark.read.json(os.path.join(current, "_tables")).collect()}
    assert sidecar["stops"]["columns"][4] == ["lat", "REAL"] and sidecar["calendar"]["primary_key"] == ["service_id"]
    stops = spark.read.option("header", True).csv(os.path.join(current, "stops"))
    assert stops.where(F.col("stop_id") == "51001").first()["lat"] == "45.5"


def test_stored_timetable_and_map_are_ordered_by_route_then_stop_name(spark, clean, scratch):
    import glob

    import pyarrow.parquet as pq

    root = os.path.join(scratch, "ordered")
    base = clean
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        summary = {r["table_name"]: r for r in rebuild_city_warehouse(spark, FeedTables(spark, base), root).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert summary["map"]["written"]
    folder = storage.version_path(root, storage.current_version(spark, root))
    for table in ("map", "stops_info"):
        files = sorted(glob.glob(os.path.join(folder, table, "part-*.parquet")))
        assert len(files) > 1
        keys = []
        for path in files:
            t = pq.read_table(path, columns=["route_id", "stop_name"])
            keys += list(zip(t.column("route_id").to_pylist(), t.column("stop_name").to_pylist()))
        assert len(keys) == summary[table]["rows"]
        assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0], k[1] is not None, k[1]))


def test_lookups_are_answered_from_the_stored_schedule(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    load_with_quarantine(spark, FeedTables(spark, base), scratch)
    # The same sound lines, landed anew.
    lines = os.path.join(scratch, "lines", storage.current_version(spark, scratch))
    sound = os.path.join(scratch, "sound")
    for name in GTFS_TABLES:
        table = spark.read.schema(f"{golden.GTFS_DDL[name]}, reason string").parquet(os.path.join(lines, name))
        table.where("reason IS NULL").drop("reason").write.parquet(os.path.join(sound, f"{name}.parquet"))
    for name in ("rt_snapshots", "arrival_requests"):
        os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(sound, f"{name}.parquet"))
    noon = jobs.AS_OF_EPOCH  # when the smallest tables still have predictions
    for job in (jobs.next_arrivals_board, jobs.batch_arrivals, jobs.answer_requests, jobs.upcoming_arrivals):
        found = spark_rows(job(spark, base, noon, warehouse=scratch))
        assert found == spark_rows(job(spark, sound, noon))
        assert found or job is jobs.upcoming_arrivals
