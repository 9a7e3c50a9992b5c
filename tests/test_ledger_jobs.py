"""Ledger jobs against SQL over the same tables, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logpulse.plans import ledger_jobs as J
from tests.compare import duck, sql_text

EXACT = [
    "current_window_counts",
    "running_metrics_snapshot",
    "traffic_window_report",
    "flood_window_report",
    "alert_log_export",
    "metrics_history",
    "metrics_rollup_all_runs",
    "spike_episodes",
    "flood_episodes",
    "ledger_batch_upsert",
    "updates_per_batch",
    "literal_metrics_replay",
    "ledger_batch_gaps",
    "monitor_restart_audit",
    "window_update_latency",
    "alert_threshold_backtest",
]


def test_upsert_is_idempotent(spark, mid_dir):
    from logpulse.operators.ledger import upsert_ledger

    once = J.ledger_batch_upsert(spark, mid_dir)
    twice = upsert_ledger(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_feed_lines_parse_back(spark, mid_dir):
    import json

    history = J.metrics_history(spark, mid_dir).collect()
    lines = {(r.run_id, r.seq): r.line for r in J.metrics_feed_export(spark, mid_dir).collect()}
    assert len(lines) == len(history)
    for h in history:
        obj = json.loads(lines[(h.run_id, h.seq)])
        assert set(obj) == {"seq", "total_messages", "spikes_detected", "latest_rate", "latest_window", "flood_404"}
        assert obj["seq"] == h.seq and obj["total_messages"] == h.total_messages
        assert obj["latest_rate"] == h.latest_rate and obj["latest_window"] == h.latest_window
        assert obj["flood_404"] == h.flood_404 and obj["spikes_detected"] == h.spikes_detected


def test_history_counters_never_fall(spark, mid_dir):
    from pyspark.sql import Window

    h = J.metrics_history(spark, mid_dir)
    w = Window.partitionBy("run_id").orderBy("seq")
    fell = h.select(
        *[(F.col(c) < F.lag(c).over(w)).alias(c) for c in ["total_messages", "spikes_detected", "flood_404"]]
    ).filter("total_messages or spikes_detected or flood_404")
    assert fell.count() == 0


def test_window_percentiles_within_rank_bound(spark, mid_dir):
    import math

    got = {r.run_id: r for r in J.approx_window_count_percentiles(spark, mid_dir).collect()}
    counts = {}
    for r in J.current_window_counts(spark, mid_dir).select("run_id", "request_count").collect():
        counts.setdefault(r.run_id, []).append(r.request_count)
    for run, values in counts.items():
        values.sort()
        n = len(values)
        assert got[run].windows == n
        for q, v in [(0.5, got[run].p50), (0.9, got[run].p90), (0.99, got[run].p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_feed_lines_match_sql_values(spark, mid_dir):
    import json

    got = {(r.run_id, r.seq): json.loads(r.line) for r in J.metrics_feed_export(spark, mid_dir).collect()}
    rows = duck(mid_dir).execute(sql_text("metrics_feed_export")).fetchall()
    want = {(run, seq): json.loads(line) for run, seq, line in rows}
    assert got == want
