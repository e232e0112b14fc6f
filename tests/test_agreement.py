"""Every job equals its DuckDB statement over the sf0.001 tables and the odd tables."""

import os

import pytest

from headway.plans import duckdb_sql, jobs, stream_jobs
from tests.agreement import difference, duckdb_over, duckdb_rows, spark_rows

STREAMS = {"stream_trip_updates", "stream_live_map", "stream_arrival_board", "stream_request_answers",
           "answers_as_of_arrival", "prediction_history", "stream_poll_health", "stream_next_poll", "silent_trip_alerts"}


def job(name):
    return getattr(stream_jobs if name in STREAMS else jobs, name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables")
    return base, duckdb_over(base)


@pytest.mark.parametrize("name", sorted(duckdb_sql.STATEMENTS))
def test_job_equals_statement(spark, tables, name):
    base, con = tables
    got = spark_rows(job(name)(spark, base))
    want = duckdb_rows(con, duckdb_sql.STATEMENTS[name])
    assert got == want, difference(got, want)
