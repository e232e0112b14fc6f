"""Republish the next-arrivals board after every micro-batch of the live-map stream.

After a batch's predictions are published, the board is recomputed from all current predictions and
the trip/stop map, written as a new version, and committed; readers always see one whole board
(see :mod:`headway.plans.storage`).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headway.operators.realtime import fresh_predictions, next_arrivals_board
from headway.plans import storage
from headway.streaming.live_map import read_predictions, start_live_map_stream


def publish_board(
    spark: SparkSession,
    map_for: Callable[[DataFrame], DataFrame],
    store: str,
    board_root: str,
    now: int,
) -> None:
    """Write and commit the board of all current predictions, evaluated at ``now``.

    ``map_for(predictions)`` returns the trip/stop map rows of the predicted trips, so only live
    trips are expanded over their patterns and stops.
    """
    fresh = fresh_predictions(read_predictions(spark, store), now)
    storage.publish(spark, board_root, {"board": next_arrivals_board(map_for(fresh), fresh, now)})


def start_board_stream(
    spark: SparkSession,
    snapshots: DataFrame,
    map_for: Callable[[DataFrame], DataFrame],
    on_map: Callable[[DataFrame], DataFrame],
    store: str,
    board_root: str,
    checkpoint: str,
    now: int | Callable[[], int] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Live-map stream whose every micro-batch ends by publishing a fresh board.

    ``now`` is the evaluation time of the board: a fixed epoch second, a callable, or None for the
    wall clock at publication.
    """

    def clock() -> int:
        if now is None:
            return int(time.time())
        return now() if callable(now) else int(now)

    def after() -> None:
        publish_board(spark, map_for, store, board_root, clock())

    return start_live_map_stream(snapshots, on_map, store, checkpoint, available_now=available_now, after_batch=after)


def read_board(spark: SparkSession, board_root: str) -> DataFrame:
    return storage.read_current(spark, board_root, "board")
