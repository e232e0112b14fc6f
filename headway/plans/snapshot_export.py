"""Export the city warehouse tables (never the map) as gzip-compressed CSV with a sidecar.

Every value is reduced to the three export types first. The sidecar ``_tables`` (JSON lines) names
each table's columns with their export types and its primary key. An export folder holds versions:
each export is written to a new version and then committed (:mod:`headway.plans.storage`), so a
reader sees one whole export. An existing export is kept unless ``overwrite`` is set; with it, a new
version is committed and replaces the old one for readers, and nothing is deleted. A sampled export
keeps the first rows of each table in primary-key order, capped per table, so references between
sampled tables may dangle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators.export import export_schema, export_types, first_rows
from headway.plans import storage
from headway.plans.context import FeedTables

RESULT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


@dataclass(frozen=True)
class ExportTable:
    name: str
    df: DataFrame
    primary_key: tuple[str, ...]
    sample_order: tuple[str, ...]


def city_export_tables(t: FeedTables) -> list[ExportTable]:
    """The exported city tables in load order; the trip/stop map is never exported."""
    return [
        ExportTable("calendar", t.city_calendar, ("service_id",), ("service_id", "line_no")),
        ExportTable("calendar_dates", t.city_calendar_dates, ("service_id", "date"), ("service_id", "date", "line_no")),
        ExportTable("routes", t.city_routes, ("line_no",), ("line_no",)),
        ExportTable("forms", t.city_forms, ("shape_id",), ("shape_id",)),
        ExportTable("shapes", t.city_shapes, ("line_no",), ("line_no",)),
        ExportTable("trips", t.city_trips, ("line_no",), ("line_no",)),
        ExportTable("stops", t.city_stops, ("line_no",), ("line_no",)),
        ExportTable(
            "stops_info",
            t.stops_info,
            ("route_id", "stop_name", "trip_headsign", "stop_seq", "service_id", "arrival_time"),
            ("route_id", "stop_name", "trip_headsign", "stop_seq", "service_id", "arrival_time"),
        ),
    ]


def export_snapshot(
    spark: SparkSession,
    tables: list[ExportTable],
    out_dir: str,
    sample_rows: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export each table as gzip CSV plus the sidecar into a new committed version of ``out_dir``.

    Returns the rows of each table in the current export (the existing one when it is kept).
    """
    current = storage.current_version(spark, out_dir)
    if current is None or overwrite:
        current = storage.new_version()
        _write_export(spark, tables, storage.version_path(out_dir, current), sample_rows)
        storage.commit(spark, out_dir, current)
    base = storage.version_path(out_dir, current)
    counts = []
    for table in tables:
        written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
            f"{base}/{table.name}"
        )
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table.name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return spark.createDataFrame(out.collect(), RESULT_SCHEMA)


def current_export(spark: SparkSession, out_dir: str) -> str:
    """Folder of the committed export that readers use."""
    version = storage.current_version(spark, out_dir)
    if version is None:
        raise FileNotFoundError(f"no committed export under {out_dir}")
    return storage.version_path(out_dir, version)


def _write_export(spark: SparkSession, tables: list[ExportTable], base: str, sample_rows: int | None) -> None:
    sidecar = []
    for table in tables:
        df = table.df
        if sample_rows is not None:
            # A composite order reads its table three times to find the cut, so joins are done once before.
            df = first_rows(df.checkpoint() if len(table.sample_order) > 2 else df, table.sample_order, sample_rows)
        converted = export_types(df)
        sidecar.append((table.name, [list(c) for c in export_schema(converted)], list(table.primary_key)))
        (
            converted.write.option("compression", "gzip")
            .option("header", True)
            .option("escape", '"')
            # Outer spaces are part of a value.
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{base}/{table.name}")
        )
    meta_schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("columns", T.ArrayType(T.ArrayType(T.StringType()))),
            T.StructField("primary_key", T.ArrayType(T.StringType())),
        ]
    )
    spark.createDataFrame(sidecar, meta_schema).coalesce(1).write.json(f"{base}/_tables")
