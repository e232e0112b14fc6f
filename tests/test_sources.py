"""Feed CSV and archive readers on files written here."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from headway.plans.context import FeedTables
from headway.sources.archives import unpack_feed_archives
from headway.sources.feed_csv import scan_feed_folder

COLUMNS = ["line_no", "feed", "stop_id", "stop_name", "stop_desc", "zone_id"]


def write(path, text, bom=False, newline="\n"):
    data = text.replace("\n", newline).encode("utf-8")
    with open(path, "wb") as f:
        f.write((b"\xef\xbb\xbf" if bom else b"") + data)


def test_csv_keeps_text_and_binds_by_header(spark, scratch):
    # Made-up stop names exercising quoting, apostrophes, accents and empty versus missing values.
    write(os.path.join(scratch, "bus.csv"),
          'line_no,stop_id,stop_name,stop_desc\n1,A,"Gare, Centrale","dit ""le"" quai"\n2,B,L\'Acadie,""\n3,C,,\n',
          bom=True)
    write(os.path.join(scratch, "rail.csv"),
          'stop_name,line_no,zone_id,stop_id\r\n"Côté\nNord",4, 2 ,R1\r\nTrailing ,5,,R2\r\n', newline="\n")
    rows, rejected = scan_feed_folder(spark, scratch, COLUMNS)
    got = {r["line_no"]: r.asDict() for r in rows.collect()}
    assert rejected.count() == 0
    assert got["1"] == {"line_no": "1", "feed": "bus", "stop_id": "A", "stop_name": "Gare, Centrale",
                        "stop_desc": 'dit "le" quai', "zone_id": None}
    assert got["2"]["stop_name"] == "L'Acadie" and got["2"]["stop_desc"] == ""
    assert got["3"]["stop_name"] is None and got["3"]["stop_desc"] is None
    assert got["4"] == {"line_no": "4", "feed": "rail", "stop_id": "R1", "stop_name": "Côté\nNord",
                        "stop_desc": None, "zone_id": " 2 "}
    assert got["5"]["stop_name"] == "Trailing "


def test_csv_keeps_line_breaks_inside_quotes(spark, scratch):
    # Made-up names that hold both kinds of line break, in a file with CRLF line ends.
    write(os.path.join(scratch, "bus.csv"),
          'line_no,stop_name,stop_desc\r\n1,"Gare\r\nNord",quai\r\n2,"Parc\nSud","a\r\nb"\r\n3,,\r\n4,x,""\r\n')
    rows, rejected = scan_feed_folder(spark, scratch, COLUMNS)
    assert rejected.count() == 0
    assert {r["line_no"]: (r["stop_name"], r["stop_desc"]) for r in rows.collect()} == {
        "1": ("Gare\r\nNord", "quai"), "2": ("Parc\nSud", "a\r\nb"), "3": (None, None), "4": ("x", "")}


def test_csv_file_with_wrong_field_count_is_rejected_alone(spark, scratch):
    write(os.path.join(scratch, "good.csv"), "line_no,stop_id,stop_name\n1,A,x\n")
    write(os.path.join(scratch, "bad.csv"), "line_no,stop_id,stop_name\n2,B,y\n3,C\n4,D,z,extra\n")
    rows, rejected = scan_feed_folder(spark, scratch, COLUMNS)
    assert [r["line_no"] for r in rows.collect()] == ["1"]
    assert [(r["feed"], r["bad_lines"]) for r in rejected.collect()] == [("bad", 2)]


def test_archives_unpack_report_corrupt_and_missing(spark, scratch):
    archives = os.path.join(scratch, "archives")
    os.makedirs(archives)
    with zipfile.ZipFile(os.path.join(archives, "ok.zip"), "w") as z:
        z.writestr("stops.txt", "stop_id,stop_name\n1,\"a\nb\"\n2,c\n")
        z.writestr("routes.txt", "route_id\n")
    with open(os.path.join(archives, "broken.zip"), "wb") as f:
        f.write(b"not a zip")
    out = os.path.join(scratch, "feeds")
    rows = unpack_feed_archives(spark, archives, ["ok", "broken", "gone"], out).collect()
    got = sorted((r["feed"], r["member"] or "", r["lines"] if r["lines"] is not None else -1, r["status"]) for r in rows)
    assert got == [("broken", "", -1, "corrupt"), ("gone", "", -1, "missing"),
                   ("ok", "routes.txt", 0, "ok"), ("ok", "stops.txt", 2, "ok")]
    with open(os.path.join(out, "ok", "stops.txt"), "rb") as f:
        assert io.BytesIO(f.read()).getvalue().startswith(b"stop_id")


def test_odd_archive_members_stop_nothing(spark, scratch):
    # Made-up members: damaged on purpose, in another encoding, and with a very long field.
    archives = os.path.join(scratch, "archives")
    os.makedirs(archives)
    for feed, content in (("latin", "stop_id,stop_name\n1,Côté\n".encode("latin-1")), ("long", b"a,b\n1," + b"x" * 200_000 + b"\n")):
        with zipfile.ZipFile(os.path.join(archives, f"{feed}.zip"), "w") as z:
            z.writestr("stops.txt", content)
    with open(os.path.join(archives, "long.zip"), "rb") as f:
        damaged = bytearray(f.read())
    damaged[5000] ^= 255
    with open(os.path.join(archives, "damaged.zip"), "wb") as f:
        f.write(damaged)
    rows = unpack_feed_archives(spark, archives, ["latin", "long", "damaged"], os.path.join(scratch, "feeds")).collect()
    assert sorted((r["feed"], r["lines"], r["status"]) for r in rows if r["lines"]) == [("latin", 1, "ok"), ("long", 1, "ok")]
    assert [(r["member"], r["status"]) for r in rows if r["feed"] == "damaged"] == [(None, "corrupt")]


def test_members_longer_than_a_piece_are_counted_whole(spark, scratch):
    # Made-up lines whose quotes and line ends fall on both sides of every cut.
    archives = os.path.join(scratch, "archives")
    os.makedirs(archives)
    text = "stop_id,stop_name\n" + "".join(f'{i},"{"x" * (i % 97)}\n""{i}"""\n' for i in range(60_000)) + "last,line"
    with zipfile.ZipFile(os.path.join(archives, "big.zip"), "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("stops.txt", text)
        z.writestr("empty.txt", "")
    out = os.path.join(scratch, "feeds")
    rows = unpack_feed_archives(spark, archives, ["big"], out).collect()
    assert {r["member"]: r["lines"] for r in rows} == {"stops.txt": 60_001, "empty.txt": 0}
    with open(os.path.join(out, "big", "stops.txt"), encoding="utf-8", newline="") as f:
        assert f.read() == text


def test_stop_times_are_dealt_by_trip_into_parts_that_grow_with_the_files(spark, scratch):
    rows = spark.range(8000).selectExpr(
        "id AS line_no", "'ctv' AS feed", "CAST(id DIV 10 AS string) AS trip_id", "'08:00:00' AS arrival_time",
        "'08:00:30' AS departure_time", "CAST(id AS string) AS stop_id", "CAST(id % 10 AS string) AS stop_sequence",
    )
    rows.repartition(2).write.parquet(f"{scratch}/gtfs_stop_times.parquet")
    tables = FeedTables(spark, scratch)
    dealt = tables.stop_times_by_trip.withColumn("part", F.spark_partition_id())
    parts = dealt.groupBy("trip_id").agg(F.countDistinct("part").alias("parts"), F.count("*").alias("lines")).collect()
    assert len(parts) == 800 and {(r["parts"], r["lines"]) for r in parts} == {(1, 10)}
    scan_tasks = tables.raw("gtfs_stop_times").rdd.getNumPartitions()
    assert max(r["count"] for r in dealt.groupBy("part").count().collect()) < 4 * 8000 / (16 * scan_tasks)
