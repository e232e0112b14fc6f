"""Stops within walking distance of each other.

Positions are points on a sphere in three dimensions, cut into cubes as wide as the distance asked for.
Two stops that near lie in the same cube or in adjacent ones, wherever on Earth they are, so poles and
the 180th meridian need no rule of their own. Each stop is listed under its own cube and half of the
adjacent ones, which brings every pair together once and compares no others.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.parse import parse_double

EARTH_RADIUS_METRES = 6_371_000.0
#: The cubes after a cube in the order of their numbers; the other half lies before it.
_ADJACENT = [(x, y, z) for x, y, z in product((-1, 0, 1), repeat=3) if (x, y, z) > (0, 0, 0)]


def stop_positions(raw_stops: DataFrame) -> DataFrame:
    """(feed, stop_id, lat, lon) in degrees, from each stop's first line with a valid position."""
    lat, lon = parse_double("stop_lat"), parse_double("stop_lon")
    placed = raw_stops.select("line_no", "feed", "stop_id", lat.alias("lat"), lon.alias("lon"))
    valid = placed.where(F.col("stop_id").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    first = valid.groupBy("feed", "stop_id").agg(F.min_by(F.struct("lat", "lon"), "line_no").alias("at"))
    return first.select("feed", "stop_id", "at.lat", "at.lon")


def great_circle_metres(lat_a: F.Column, lon_a: F.Column, lat_b: F.Column, lon_b: F.Column) -> F.Column:
    """Distance on a sphere between two positions in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def walking_transfers(raw_stops: DataFrame, metres: float) -> DataFrame:
    """(feed_a, stop_a, feed_b, stop_b, metres): every pair of stops at most ``metres`` apart, once.

    The pair's first stop is the smaller by feed, then id.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    # A little wider than the distance, so that rounding cannot part a pair by two cubes.
    cube = [F.floor(axis * (EARTH_RADIUS_METRES / (1.001 * metres))) for axis in axes]
    stops = stop_positions(raw_stops).select(F.struct("feed", "stop_id").alias("stop"), "lat", "lon", F.struct(*(c.alias(n) for c, n in zip(cube, "xyz"))).alias("cube"))
    cubes = [F.struct(*((F.col(f"cube.{n}") + d).alias(n) for n, d in zip("xyz", step))) for step in [(0, 0, 0), *_ADJACENT]]
    listed = stops.select("stop", "lat", "lon", F.posexplode(F.array(*cubes)).alias("step", "cube"))
    a, b = listed.alias("a"), stops.alias("b")
    pairs = a.join(b, (F.col("a.cube") == F.col("b.cube")) & ((F.col("step") > 0) | (F.col("a.stop") < F.col("b.stop"))))
    distance = great_circle_metres(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    near = pairs.select(F.least("a.stop", "b.stop").alias("a"), F.greatest("a.stop", "b.stop").alias("b"), distance.alias("metres"))
    return near.where(F.col("metres") <= metres).select(
        F.col("a.feed").alias("feed_a"), F.col("a.stop_id").alias("stop_a"), F.col("b.feed").alias("feed_b"), F.col("b.stop_id").alias("stop_b"), "metres"
    )
