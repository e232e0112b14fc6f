"""How far along its drawn path each trip reaches each stop.

A stop does not always lie nearest to the part of the path on which its bus calls there: paths cross
themselves and run both ways along one street. So the stops of a trip are placed together: places may
not move back along the path, and the squared distances between stops and places are least in total.

Trips that share a path and the positions of their stops share the result, so the work grows with the
number of such patterns, not with the timetable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRES_PER_DEGREE = 111_195.0


def _cheapest_places(costs: np.ndarray) -> tuple[np.ndarray, float]:
    """A column for each row that never moves back, with the least sum of costs, and this sum."""
    rows, columns = costs.shape
    came_from = np.zeros((rows, columns), dtype=np.int32)
    total = costs[0]
    for row in range(1, rows):
        least = np.minimum.accumulate(total)
        came_from[row] = np.maximum.accumulate(np.where(total == least, np.arange(columns), 0))
        total = costs[row] + least
    places = np.empty(rows, dtype=np.int64)
    places[-1] = np.argmin(total)
    for row in range(rows - 1, 0, -1):
        places[row - 1] = came_from[row, places[row]]
    return places, float(total.min())


def places_on_path(path: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Metres along the path, and metres off it, of each stop; both arguments are rows of (x, y).

    In the best arrangement, stops that would pass each other share a place: the mean of where they lie
    along one straight piece of the path, or a corner. So corners and such means are all the places to
    choose from. A first arrangement from few places bounds how far off any stop can be, which leaves
    few pieces of the path for each stop.
    """
    steps = np.diff(path, axis=0)
    lengths = np.hypot(steps[:, 0], steps[:, 1])
    directions = steps / np.where(lengths > 0, lengths, 1)[:, None]
    corners = np.concatenate(([0.0], np.cumsum(lengths)))
    lie = (stops @ directions.T) - (path[:-1] * directions).sum(axis=1)  # stops by pieces, from the piece's start
    nearest = np.clip(lie, 0, lengths)
    off = (
        (stops[:, None, 0] - path[None, :-1, 0] - nearest * directions[None, :, 0]) ** 2
        + (stops[:, None, 1] - path[None, :-1, 1] - nearest * directions[None, :, 1]) ** 2
    )
    least = off.min(axis=1, keepdims=True)
    near = off <= least
    for longest in (1, 1, len(stops)):
        pieces, at = [], []
        for first in range(len(stops)):
            held, summed = np.ones(len(lengths), dtype=bool), np.zeros(len(lengths))
            for last in range(first, min(first + longest, len(stops))):
                held &= near[last]
                if not held.any():
                    break
                summed += lie[last]
                pieces.append(np.flatnonzero(held))
                at.append(np.clip(summed / (last - first + 1), 0, lengths)[held])
        piece, offset = np.concatenate(pieces), np.concatenate(at)
        along = np.concatenate((corners[piece] + offset, corners))
        points = np.concatenate((path[piece] + directions[piece] * offset[:, None], path))
        along, chosen = np.unique(along, return_index=True)
        squared = ((stops[:, None] - points[None, chosen]) ** 2).sum(axis=2)
        places, total = _cheapest_places(squared)
        near = off <= total - least.sum() + least + 1e-6
    return along[places], np.sqrt(squared[np.arange(len(stops)), places])


def _on_shape(points: pa.Array, stops: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("along", pa.float64()), ("off", pa.float64())]))
    rows = []
    for path, places in zip(points, stops, strict=True):
        degrees = np.array([(p["lat"], p["long"]) for p in path.as_py()], dtype=np.float64)
        wanted = np.array([(p["lat"], p["long"]) for p in places.as_py()], dtype=np.float64)
        shrink = np.cos(np.radians(degrees[0, 0]))
        plane = lambda p: METRES_PER_DEGREE * np.column_stack((p[:, 1] * shrink, p[:, 0]))
        # From the path's start, so that small differences keep their digits.
        along, off = places_on_path(plane(degrees - degrees[0]), plane(wanted - degrees[0]))
        rows.append([{"along": a, "off": o} for a, o in zip(along.tolist(), off.tolist())])
    return pa.array(rows, kind)


def stop_positions_on_shape(trips: DataFrame, shapes: DataFrame, stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """(trip_id, stop_seq, stop_id, along, off) for the visits of every trip with a path, in metres.

    Takes the typed city tables. Of lines that share a key the first counts; visits and points without
    coordinates are left out, and so are trips whose shape has fewer than two points.
    """

    def first_line(table: DataFrame, keys: list[str], *values: str) -> DataFrame:
        kept = table.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
        return kept.groupBy(*keys).agg(F.min_by(F.struct(*values), "line_no").alias("v")).select(*keys, "v.*")

    placed = "lat IS NOT NULL AND long IS NOT NULL"
    visits = first_line(stop_times, ["trip_id", "stop_seq"], "stop_id").join(first_line(stops, ["stop_id"], "lat", "long").where(placed), "stop_id")
    by_trip = visits.groupBy("trip_id").agg(F.sort_array(F.collect_list(F.struct("stop_seq", "stop_id", "lat", "long"))).alias("visits"))
    positions = F.transform("visits", lambda v: F.struct(v["lat"].alias("lat"), v["long"].alias("long")))
    # Read twice below: once for the distinct patterns, once to hand each trip its result.
    by_trip = by_trip.join(first_line(trips, ["trip_id"], "shape_id"), "trip_id").withColumn("stops", positions).checkpoint()

    points = first_line(shapes, ["shape_id", "sequence"], "lat", "long").where(placed)
    paths = points.groupBy("shape_id").agg(F.sort_array(F.collect_list(F.struct("sequence", "lat", "long"))).alias("path")).where(F.size("path") > 1)
    place = F.arrow_udf(_on_shape, "array<struct<along: double, off: double>>")
    solved = by_trip.select("shape_id", "stops").distinct().join(paths, "shape_id").select("shape_id", "stops", place("path", "stops").alias("places"))
    found = by_trip.join(solved, ["shape_id", "stops"]).select("trip_id", F.explode(F.arrays_zip("visits", "places")).alias("e"))
    return found.select("trip_id", "e.visits.stop_seq", "e.visits.stop_id", "e.places.along", "e.places.off")
