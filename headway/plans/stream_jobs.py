"""Streaming jobs run over a folder of landed tables until every landed file is processed.

Each job streams the landed snapshot (or message) files of ``base_dir`` with an available-now
trigger into a fresh folder under the shared checkpoint folder, waits for the stream to drain, and
returns what a reader of its sink sees. In production the same ``start_*`` functions run with the
20-second processing-time trigger against the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.clock import epoch_seconds
from headway.operators import asof
from headway.operators.realtime import KEY
from headway.plans.context import FeedTables
from headway.plans.jobs import BOARD_NOW
from headway.plans.storage import is_folder, publish, stamp
from headway.schemas import REQUESTS_TABLE, SNAPSHOTS_TABLE
from headway.session import job_dir, new_run_dir
from headway.sources.landed import table_path
from headway.streaming.answers import read_answers, start_answer_stream
from headway.streaming.board import read_board, start_board_stream
from headway.streaming.feed_files import read_updates
from headway.streaming.landed_predictions import add_base, landings_since, start_filing_stream
from headway.streaming.live_map import read_predictions, start_live_map_stream
from headway.streaming.next_poll import read_next_polls, start_next_poll_stream
from headway.streaming.poll_health import read_poll_health, start_poll_health_stream
from headway.streaming.silent_trips import read_silent_trips, start_silent_trip_stream
from headway.streaming.snapshot_files import start_snapshot_file_stream
from headway.streaming.sources import landed_files, schema_of


def _table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream a landed table, whether it is a folder of part files or a single file."""
    path = table_path(base_dir, name)
    schema = schema_of(spark, path)
    if is_folder(spark, path):
        return landed_files(spark, path, schema)
    return landed_files(spark, base_dir, schema, name_glob=f"{name}.parquet")


def _snapshot_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table_stream(spark, base_dir, SNAPSHOTS_TABLE)


def stream_trip_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened updates of all landed snapshots; files that cannot be read are listed in ``errors`` beside them."""
    run = new_run_dir(spark, "trip-update-stream")
    path = table_path(base_dir, SNAPSHOTS_TABLE)
    folder, names = (path, "*.parquet") if is_folder(spark, path) else (base_dir, f"{SNAPSHOTS_TABLE}.parquet")
    query = start_snapshot_file_stream(
        spark, folder, schema_of(spark, path), f"{run}/updates", f"{run}/errors", f"{run}/checkpoint", names, available_now=True
    )
    query.awaitTermination()
    return read_updates(spark, f"{run}/updates")


def stream_poll_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polls, missed polls and late files of the realtime feed per five minutes."""
    run = new_run_dir(spark, "poll-health-stream")
    query = start_poll_health_stream(_snapshot_stream(spark, base_dir), f"{run}/groups", f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_poll_health(spark, f"{run}/groups")


def silent_trip_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """City trips that dropped out of the predictions while arrivals were still due."""
    run = new_run_dir(spark, "silent-trip-stream")
    query = start_silent_trip_stream(_snapshot_stream(spark, base_dir), f"{run}/alerts", f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_silent_trips(spark, f"{run}/alerts")


def stream_next_poll(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first snapshot to land within a minute after each lookup message."""
    run = new_run_dir(spark, "next-poll-stream")
    messages, snapshots = _table_stream(spark, base_dir, REQUESTS_TABLE), _snapshot_stream(spark, base_dir)
    query = start_next_poll_stream(messages, snapshots, f"{run}/polls", f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_next_polls(spark, f"{run}/polls")


def _pinned_schedule(t: FeedTables) -> FeedTables:
    """The parts of the schedule that every micro-batch needs, computed once."""
    t.pin_patterns()
    t.city_trips = t.city_trips.checkpoint()
    t.city_stops = t.city_stops.checkpoint()
    return t


def _state_dir(spark: SparkSession, base_dir: str, job: str, state: str | None) -> str:
    """Where a stream over ``base_dir`` keeps its results and checkpoint.

    Under ``state`` the folder is named for the schedule's files, so a later run resumes where the last
    one stopped, and starts afresh once the schedule is replaced. Without ``state`` each run is new.
    """
    if state is None:
        return new_run_dir(spark, job)
    tables = ("gtfs_calendar", "gtfs_trips", "gtfs_stops", "gtfs_stop_times")
    return f"{state.rstrip('/')}/schedule-{stamp(spark, [table_path(base_dir, name) for name in tables])}"


def stream_live_map(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    run = _state_dir(spark, base_dir, "live-map-stream", state)
    t = _pinned_schedule(FeedTables(spark, base_dir))
    query = start_live_map_stream(
        _snapshot_stream(spark, base_dir), t.on_map, f"{run}/predictions", f"{run}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return read_predictions(spark, f"{run}/predictions")


def stream_arrival_board(
    spark: SparkSession, base_dir: str, now: int = BOARD_NOW, state: str | None = None
) -> DataFrame:
    run = _state_dir(spark, base_dir, "arrival-board-stream", state)
    t = _pinned_schedule(FeedTables(spark, base_dir))
    query = start_board_stream(
        spark,
        _snapshot_stream(spark, base_dir),
        t.live_map,
        t.on_map,
        f"{run}/predictions",
        f"{run}/board",
        f"{run}/checkpoint",
        now=now,
        available_now=True,
    )
    query.awaitTermination()
    return read_board(spark, f"{run}/board")


def prediction_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store and return every map key's predicted arrivals as stretches of landing time."""
    t = FeedTables(spark, base_dir)
    history = asof.prediction_history(t.snapshots, t.on_map)
    stored = publish(spark, job_dir(spark, "prediction-history", base_dir), {"history": history})
    return spark.read.parquet(f"{stored}/history")


def answers_as_of_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch replay of the answer stream: every message answered from predictions landed by then."""
    t = FeedTables(spark, base_dir).pin_patterns()
    stretches = asof.fresh_stretches(asof.prediction_history(t.snapshots, t.on_map))
    return asof.answer_as_of_arrival(t.parsed_messages, t.map_routes, t.live_map(stretches), stretches)


def stream_request_answers(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Answer the landed messages; each micro-batch uses the snapshots that have landed by then.

    Snapshots are read once: what they predict is filed by the hour, and a batch reads the hours that its
    messages need.
    """
    run = _state_dir(spark, base_dir, "answer-stream", state)
    t = _pinned_schedule(FeedTables(spark, base_dir))
    routes = t.map_routes.checkpoint()
    store = f"{run}/landed"

    def answer(messages: DataFrame) -> DataFrame:
        snapshots = _snapshot_stream(spark, base_dir)
        start_filing_stream(spark, snapshots, t.on_map, store, f"{run}/filing-checkpoint", available_now=True).awaitTermination()
        since = messages.agg(F.min(epoch_seconds("received_at"))).first()[0]
        asked = messages.select("route_id").distinct()
        landings = landings_since(spark, store, since or 0).join(asked, "route_id", "left_semi")
        stretches = asof.fresh_stretches(asof.history_of_landings(landings.groupBy(*KEY, "landed_at").agg(F.max("w").alias("w"))))
        add_base(spark, store)
        return asof.answer_as_of_arrival(messages, routes, t.live_map(stretches), stretches)

    query = start_answer_stream(
        _table_stream(spark, base_dir, REQUESTS_TABLE), answer, f"{run}/answers", f"{run}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return read_answers(spark, f"{run}/answers")
