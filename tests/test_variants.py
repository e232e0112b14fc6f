"""Stop sequences per route against a plain count, and common stops against the textbook table."""

import os
import random
from collections import Counter, defaultdict

from headway.operators.variants import common_length, route_variants
from headway.plans import jobs


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for k, y in enumerate(b, 1):
            row[k] = before[k - 1] + 1 if x == y else max(before[k], row[k - 1])
    return row[-1]


def test_common_length_equals_the_table():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (rng.choices("abcde", k=rng.randrange(90)) for _ in range(2))
        assert common_length(a, b) == longest_common(a, b)


def counted(trips, times):
    """Rows of the report from lines (feed, trip, route, direction) and (feed, trip, sequence, stop)."""
    visits = defaultdict(set)
    for feed, trip, seq, stop in times:
        if None not in (trip, seq, stop) and seq.strip().isdigit():
            visits[feed, trip].add((int(seq), stop))
    groups = defaultdict(Counter)
    for feed, trip, route, direction in set(trips):
        if (feed, trip) in visits:
            groups[feed, route, direction][tuple(stop for _, stop in sorted(visits[feed, trip]))] += 1
    for group, sequences in groups.items():
        main = min(sequences, key=lambda s: (-sequences[s], -len(s), s))
        for stops, n in sequences.items():
            yield (*group, stops, n, longest_common(main, stops), stops == main)


def test_variants_equal_a_plain_count(spark, data_dir):
    for name in ("sf0.001", "odd"):
        base = os.path.join(data_dir, name)
        trips = spark.read.parquet(f"{base}/gtfs_trips.parquet").select("feed", "trip_id", "route_id", "direction_id").collect()
        times = spark.read.parquet(f"{base}/gtfs_stop_times.parquet").select("feed", "trip_id", "stop_sequence", "stop_id").collect()
        found = Counter((*r[:3], tuple(r.stops), *r[4:]) for r in jobs.route_variants(spark, base).collect())
        assert found == Counter(counted(map(tuple, trips), map(tuple, times)))


def test_ties_nulls_and_trips_under_two_routes(spark):
    trips = [("f", "1", "r", None), ("f", "1", "r", None), ("f", "2", "r", None), ("f", "2", "s", "0"), ("f", "3", "r", None), ("g", "1", None, "1")]
    times = [("f", "1", "1", "b"), ("f", "1", "2", "a"), ("f", "2", "10", "c"), ("f", "2", "9", "a"), ("g", "1", "x", "a"), ("f", "3", "1", None)]
    found = route_variants(
        spark.createDataFrame(trips, "feed string, trip_id string, route_id string, direction_id string"),
        spark.createDataFrame(times, "feed string, trip_id string, stop_sequence string, stop_id string"),
    )
    assert Counter((*r[:3], tuple(r.stops), *r[4:]) for r in found.collect()) == Counter(counted(trips, times))
