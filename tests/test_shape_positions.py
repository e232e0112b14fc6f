"""Places on a path equal the best of all arrangements on a fine grid, and on real trips keep their order."""

import itertools
import os

import numpy as np

from headway.operators.shape_positions import places_on_path, stop_positions_on_shape
from headway.plans import jobs


def on_grid(path, stops, step):
    """The least sum of squares when every stop must stand on a grid along the path."""
    lengths = np.hypot(*np.diff(path, axis=0).T)
    corners = np.concatenate(([0], np.cumsum(lengths)))
    along = np.unique(np.concatenate((np.arange(0, corners[-1], step), corners)))
    points = np.column_stack([np.interp(along, corners, path[:, k]) for k in (0, 1)])
    total = np.zeros(len(along))
    for stop in stops:
        total = np.minimum.accumulate(total) + ((points - stop) ** 2).sum(axis=1)
    return total.min()


def test_places_are_the_best_arrangement():
    rng = np.random.default_rng(11)
    for pieces, n in itertools.product((1, 2, 5, 12), (1, 2, 5, 9)):
        for _ in range(5):
            path = rng.uniform(0, 100, (pieces + 1, 2)).round(1)
            stops = rng.uniform(-20, 120, (n, 2))
            along, off = places_on_path(path, stops)
            assert (np.diff(along) >= 0).all()
            corners = np.concatenate(([0], np.cumsum(np.hypot(*np.diff(path, axis=0).T))))
            points = np.column_stack([np.interp(along, corners, path[:, k]) for k in (0, 1)])
            assert np.allclose(np.hypot(*(points - stops).T), off)
            best = on_grid(path, stops, 0.05)
            assert best - 0.1 * n <= (off**2).sum() <= best + 1e-6


def test_both_ways_of_a_street_are_told_apart():
    # Out on one side and back on the other; the third stop lies nearer to the way out.
    path = np.array([(0, 0), (100, 0), (100, 10), (0, 10.0)])
    along, off = places_on_path(path, np.array([(30, -4), (60, -4), (60, 4), (30, 14.0)]))
    assert along.tolist() == [30, 60, 60, 180] and off.tolist() == [4] * 4
    along, off = places_on_path(path, np.array([(60, -4), (90, -4), (70, 4.0)]))
    assert along.tolist() == [60, 90, 140] and off.tolist() == [4, 4, 6]


def test_paths_without_length_and_repeated_points():
    along, off = places_on_path(np.zeros((3, 2)), np.array([(3, 4), (0, 0.0)]))
    assert along.tolist() == [0, 0] and off.tolist() == [5, 0]


def test_trips_of_all_tables_stay_near_their_paths(spark, data_dir):
    found = jobs.stop_positions_on_shape(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    assert len(found) > 1000 and not found.duplicated(["trip_id", "stop_seq"]).any()
    ordered = found.sort_values(["trip_id", "stop_seq"])
    assert (ordered.groupby("trip_id")["along"].diff().dropna() >= 0).all()
    assert found["off"].median() < 30


def test_first_lines_count_and_missing_coordinates_are_left_out(spark):
    trips = spark.createDataFrame([(1, 7, 5), (2, 7, 6), (3, 8, 9), (4, None, 5), (5, 9, 4)], "line_no long, trip_id int, shape_id int")
    shapes = spark.createDataFrame(
        [(1, 5, 0.0, 0.0, 1), (2, 5, 0.0, 0.01, 2), (3, 5, 9.0, 9.0, 2), (4, 5, None, 1.0, 3), (5, 9, 0.0, 0.0, 1)],
        "line_no long, shape_id int, lat float, long float, sequence int",
    )
    stops = spark.createDataFrame([(1, "a", 0.0, 0.002), (2, "b", 0.0, 0.005), (3, "b", 8.0, 8.0), (4, "c", None, 1.0)], "line_no long, stop_id string, lat float, long float")
    visits = [(1, 7, "a", 1), (2, 7, "b", 2), (3, 7, "a", 2), (4, 7, "c", 3), (5, 7, "a", None), (6, 8, "a", 1), (7, 9, "a", 1)]
    times = spark.createDataFrame(visits, "line_no long, trip_id int, stop_id string, stop_seq int")
    found = stop_positions_on_shape(trips, shapes, stops, times).orderBy("stop_seq").collect()
    assert [(r.trip_id, r.stop_seq, r.stop_id, round(r.along), round(r.off)) for r in found] == [(7, 1, "a", 222, 0), (7, 2, "b", 556, 0)]
