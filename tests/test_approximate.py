"""Approximate reports stay within their stated error of exact values computed in DuckDB."""

import collections
import math
import os

import pytest

from headway.plans import duckdb_sql, jobs
from tests.agreement import duckdb_over


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, duckdb_over(base)


def test_lead_quantiles_are_data_values_within_one_percent_of_rank(spark, tables):
    base, con = tables
    got = {r["route_id"]: r for r in jobs.approx_prediction_lead_quantiles(spark, base).collect()}
    leads = collections.defaultdict(list)
    sql = f"SELECT route_id, arrival_time - feed_ts FROM ({duckdb_sql.FLATTEN_TRIP_UPDATES_SQL}) WHERE arrival_time > 0"
    for route, lead in con.execute(sql).fetchall():
        leads[route].append(lead)
    assert set(got) == set(leads)
    for route, values in leads.items():
        values.sort()
        n = len(values)
        assert got[route]["updates"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            low = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            high = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert low <= got[route][col] <= high and got[route][col] in values


def test_sessions_per_hour_within_five_percent_and_exact_messages(spark, tables):
    base, con = tables
    got = {r["hour"]: r for r in jobs.approx_sessions_by_hour(spark, base).collect()}
    exact = con.execute(
        "SELECT time_bucket(INTERVAL 1 HOUR, received_at), count(DISTINCT request_id), count(DISTINCT session_id) "
        "FROM arrival_requests GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for hour, messages, sessions in exact:
        row = got[hour.replace(tzinfo=None)]
        assert row["messages"] == messages and abs(row["sessions"] - sessions) <= 0.05 * sessions


def test_top_requested_stops_within_stated_bounds(spark, tables):
    base, con = tables
    exact = con.execute(
        f"WITH {duckdb_sql._ANSWER_CTES} SELECT route_id, trip_headsign, stop_name, count(*) "
        "FROM statused WHERE status = 'ok' GROUP BY ALL"
    ).fetchall()
    counts = {tuple(k): c for *k, c in exact}
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[19] if len(ranked) >= 20 else 0
    got = jobs.approx_top_requested_stops(spark, base).collect()
    listed = {tuple(r[:3]) for r in got}
    assert len(got) <= 20 and len(listed) == len(got)
    for r in got:
        true = counts.get(tuple(r[:3]), 0)
        assert abs(r["lookups"] - true) <= 0.001 * total and true >= twentieth - 0.002 * total
    assert all(k in listed for k, c in counts.items() if c > twentieth + 0.002 * total)
