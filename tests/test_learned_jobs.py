"""Open-ended jobs checked against brute-force computations."""

from __future__ import annotations

import pandas as pd

from logpulse.plans import ledger_jobs as L
from logpulse.plans import request_jobs as R
from tests.compare import duck


def test_anomaly_baseline_is_the_slot_median(spark, mid_dir):
    got = L.learned_traffic_anomalies(spark, mid_dir).toPandas()
    ws = pd.to_datetime(got.window_start)
    slot = (ws.dt.hour * 60 + ws.dt.minute) // 15
    for s, grp in got.groupby(slot):
        values = sorted(grp.request_count)
        n = len(values)
        expected = grp.expected_requests.iloc[0]
        ranks = [i + 1 for i, v in enumerate(values) if v == expected]
        assert ranks and min(abs(r - (n + 1) / 2) for r in ranks) <= 0.01 * n + 1


def test_clusters_cover_every_client_and_find_the_scanner(spark, mid_dir):
    got = R.client_behaviour_clusters(spark, mid_dir).toPandas()
    reqs = duck(mid_dir).execute("SELECT DISTINCT * FROM access_requests").fetchdf()
    counts = reqs.groupby("ip").size()
    assert len(got) == len(counts) and got.ip.is_unique
    assert dict(zip(got.ip, got.requests)) == counts.to_dict()
    nf = reqs.assign(nf=reqs.status_code == 404).groupby("ip").nf.mean()
    for row in got.itertuples():
        assert abs(row.share_not_found - nf[row.ip]) < 1e-9
    top = reqs[reqs.status_code == 404].groupby("ip").size().idxmax()
    assert got.set_index("ip").loc[top, "behaviour"] == "scanner"
    assert set(got.behaviour) <= {"browser", "crawler", "tool", "scanner"}


def test_open_ended_jobs_on_odd_rows(spark, odd_dir):
    anomalies = L.learned_traffic_anomalies(spark, odd_dir)
    windows = L.current_window_counts(spark, odd_dir)
    assert anomalies.count() == windows.count()
    assert anomalies.select("run_id", "window_start").distinct().count() == windows.count()
    clusters = R.client_behaviour_clusters(spark, odd_dir)
    ips = duck(odd_dir).execute("SELECT count(DISTINCT ip) FROM access_requests").fetchall()[0][0]
    assert clusters.count() == ips == clusters.select("ip").distinct().count()
    assert clusters.filter("behaviour IS NULL").count() == 0


def test_a_small_burst_in_a_quiet_period_is_an_anomaly(spark):
    import datetime as dt

    from logpulse.operators.anomalies import traffic_anomalies

    # Made-up windows: two requests each, one burst of twelve, which no fixed threshold catches.
    start = dt.datetime(2024, 1, 1, 3)
    rows = [(1, start + dt.timedelta(seconds=5 * i), 12 if i == 50 else 2, 0) for i in range(100)]
    windows = spark.createDataFrame(rows, "run_id long, window_start timestamp, request_count long, error_404s long")
    assert [r.request_count for r in traffic_anomalies(windows).filter("is_anomaly").collect()] == [12]
