"""Request-table jobs against SQL over the same tables, plus approximate bounds."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from logpulse.operators.publish import log_lines_for_topic
from logpulse.operators.sketches import heavy_hitters
from logpulse.plans import request_jobs as J
from tests.compare import assert_same, duck, sql_text

EXACT = [
    "failed_request_records",
    "unknown_status_codes",
    "status_class_counts",
    "duplicate_request_report",
    "invalid_request_quarantine",
    "access_request_merge",
    "named_user_activity",
    "response_size_bands",
    "referrer_summary",
    "method_endpoint_matrix",
    "hourly_traffic_summary",
    "endpoint_not_found_ranking",
    "user_agent_summary",
    "request_window_flags",
    "redirect_chain_resolution",
    "endpoint_error_trend",
    "failure_drivers",
]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, mid_dir, name):
    assert_same(getattr(J, name)(spark, mid_dir), duck(mid_dir), sql_text(name))


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(J, name)(spark, odd_dir), duck(odd_dir), sql_text(name))


def _exact_requests(folder):
    con = duck(folder)
    return con.execute("SELECT DISTINCT * FROM access_requests").fetchdf()


def test_distinct_clients_within_error(spark, mid_dir):
    import pandas as pd

    reqs = _exact_requests(mid_dir)
    ts = pd.to_datetime(reqs["ts"], utc=True).dt.tz_localize(None)
    reqs["w"] = ts.dt.floor("5s")
    exact = reqs.groupby("w").agg(requests=("request_id", "size"), clients=("ip", "nunique"))
    got = J.approx_distinct_clients_per_window(spark, mid_dir).toPandas().set_index("window_start")
    assert len(got) == len(exact)
    for w, row in exact.iterrows():
        g = got.loc[w]
        assert g.requests == row.requests
        allowed = 1 if row.clients < 20 else 0.05 * row.clients
        assert abs(g.est_clients - row.clients) <= allowed


def test_bytes_percentiles_rank_bound(spark, mid_dir):
    reqs = _exact_requests(mid_dir)
    got = J.approx_bytes_percentiles_per_endpoint(spark, mid_dir).toPandas().set_index("endpoint")
    groups = reqs.groupby("endpoint")["bytes_sent"]
    assert len(got) == groups.ngroups
    for endpoint, values in groups:
        values = sorted(values)
        n = len(values)
        assert got.loc[endpoint].requests == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = got.loc[endpoint][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_heavy_hitters_bounds(spark, mid_dir, odd_dir, scale):
    folder = mid_dir if scale == "mid" else odd_dir
    reqs = _exact_requests(folder)
    n = len(reqs)
    true = reqs.groupby("ip").size()
    got = {r.ip: r.est_requests for r in J.heavy_hitter_clients(spark, folder).collect()}
    assert got
    for ip, count in true.items():
        if count >= 0.01 * n:
            assert ip in got
    for ip, est in got.items():
        assert true[ip] >= 0.005 * n and abs(est - true[ip]) <= 0.001 * n


def test_published_payloads_decode(spark, mid_dir):
    import json

    rows = J.access_log_publisher(spark, mid_dir).collect()
    assert rows
    for r in rows:
        assert json.loads(bytes(r.payload).decode("utf-8")) == r.log_line


def test_published_lines_match_sql_counts(spark, mid_dir):
    con = duck(mid_dir)
    got = J.access_log_publisher(spark, mid_dir).groupBy("kind").count().collect()
    counts = {r["kind"]: r["count"] for r in got}
    n_req = con.execute("SELECT count(DISTINCT request_id) FROM access_requests").fetchall()[0][0]
    n_err = con.execute("""
        WITH r AS (SELECT DISTINCT * FROM access_requests)
        SELECT count(*) FROM r JOIN status_catalog c USING (status_code)
        WHERE r.status_code BETWEEN 400 AND 599
          AND NOT EXISTS (SELECT 1 FROM r p WHERE p.request_id = r.follows_id AND p.status_code BETWEEN 300 AND 399)
    """).fetchall()[0][0]
    assert counts == {"access": n_req, "error": n_err}


def test_heavy_hitters_of_a_small_share_are_all_found(spark):
    """400 made-up addresses with the same share of the requests."""
    requests = spark.range(4000).selectExpr("id AS request_id", "concat('10.0.0.', id % 400) AS ip")
    found = heavy_hitters(requests, share=0.002)
    assert found.count() == 400
    assert heavy_hitters(requests, share=0.003).isEmpty()


def test_lines_of_odd_requests(spark):
    """Made-up requests: copies count once, but not requests without an id or with a used one that only look alike in their lines."""
    noon = dt.datetime(2024, 1, 1, 12)
    row = lambda rid, status=200, follows=None, user="-", micros=0, page="/a": (
        rid, "192.0.2.1", "-", user, noon.replace(microsecond=micros), "GET", page, "HTTP/1.1", status, 5, "-", "agent", follows)
    rows = [
        row(1, 302), row(1, 302), row(2, 404), row(2, 404), row(3, 404, 1), row(3, 404, 1), row(4, 404, 2), row(4, 404, 2), row(5, 404, 99),
        row(6, 418), row(7, user=None), row(7), row(8, micros=5), row(8), row(9, page="/b"), row(9), row(None), row(None), row(None, micros=7), row(None, 404)]
    requests = spark.createDataFrame(rows, "request_id long, ip string, ident string, user_name string, ts timestamp, method string, endpoint string, "
                                           "protocol string, status_code int, bytes_sent long, referrer string, user_agent string, follows_id long")
    catalog = spark.createDataFrame([(404, "NotFound", "made up"), (302, "Found", "made up")], "status_code int, error_type string, error_message string")
    got = log_lines_for_topic(requests, catalog).groupBy("request_id", "kind").count().collect()
    want = {(k, "access"): 2 if k in (7, 8, 9) else 1 for k in range(1, 10)} | {(k, "error"): 1 for k in (2, 4, 5)}
    assert {(r[0], r[1]): r[2] for r in got} == want | {(None, "access"): 3, (None, "error"): 1}
    assert log_lines_for_topic(requests.limit(0), catalog).count() == 0
