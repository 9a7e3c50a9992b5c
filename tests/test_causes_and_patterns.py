"""Alert sweeps, flood sources, line patterns and exports on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from logpulse.operators.anonymise import anonymised_requests
from logpulse.operators.causes import error_burst_sources
from logpulse.operators.patterns import mine_patterns
from logpulse.operators.thresholds import threshold_backtest
from logpulse.plans import ledger_jobs, request_jobs, topic_jobs
from logpulse.sources import read_table

T0 = dt.datetime(2024, 1, 1, 23, 59, 40)


def test_backtest_equals_a_loop_over_thresholds(spark):
    rng = random.Random(1)
    rows = [(run, T0 + dt.timedelta(seconds=5 * k), rng.randrange(9), rng.randrange(4)) for run in (1, 2) for k in range(40) if rng.random() < 0.8]
    windows = spark.createDataFrame(rows, "run_id long, window_start timestamp, request_count long, error_404s long")
    want = []
    for kind, place in (("spike", 2), ("flood", 3)):
        for limit in {r[place] for r in rows}:
            above = {(r[0], r[1]) for r in rows if r[place] > limit}
            starts = [w for w in above if (w[0], w[1] - dt.timedelta(seconds=5)) not in above]
            want.append((kind, limit, len(above), len(starts), len({w[0] for w in above})))
    assert sorted(map(tuple, threshold_backtest(windows).collect())) == sorted(want)


def test_backtest_agrees_with_the_episodes(spark, mid_dir):
    at = {(r.kind, r.threshold): r.episodes for r in ledger_jobs.alert_threshold_backtest(spark, mid_dir).collect()}
    assert at["spike", 15] == ledger_jobs.spike_episodes(spark, mid_dir).count()
    assert at["flood", 5] == ledger_jobs.flood_episodes(spark, mid_dir).count()


def test_flood_sources_keep_ties_whole(spark):
    """A flood over two windows: 4 lines of one address, 2 each of three others, and one of a last one."""
    ips = ["a"] * 4 + ["b", "c", "d"] * 2 + ["e"]
    rows = [("access", 404, T0 + dt.timedelta(seconds=5 * (k % 2), microseconds=k), ip, "/x?" + ip) for k, ip in enumerate(ips * 2)]
    rows += [("access", 404, T0 + dt.timedelta(seconds=60), "quiet", "/"), ("access", 200, T0, "fine", "/"), ("error", 404, T0, "err", "/")]
    parsed = spark.createDataFrame(rows, "kind string, status_code int, event_ts timestamp, ip string, endpoint string")
    found = {(r.kind, r.source): (r.not_found, round(r.share, 6)) for r in error_burst_sources(parsed).collect()}
    shares = {"a": (8, round(8 / 22, 6)), **{ip: (4, round(4 / 22, 6)) for ip in "bcd"}}
    assert found == {("ip", k): v for k, v in shares.items()} | {("endpoint", "/x?" + k): v for k, v in shares.items()}


def test_made_up_formats_are_recovered(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("north", "south", "east", "west", "upper") for b in ("gate", "hall", "yard")]
    lines = [f"health-check {k}" for k in range(50)]
    lines += [f"job {rng.choice(words)} finished on {rng.choice(words)} after {k} ms" for k in range(300)]
    lines += [f"session {rng.getrandbits(64):016x} closed" for _ in range(40)]
    lines += ["restart now", "restart later", None, "", "  ", "odd one out"]
    rows = spark.createDataFrame([("made up", line, T0 + dt.timedelta(seconds=k)) for k, line in enumerate(lines)], "reason string, line string, seen_at timestamp")
    found = {r.pattern: r.lines for r in mine_patterns(rows).collect()}
    assert found == {"health-check <*>": 50, "job <*> finished on <*> after <*> ms": 300, "session <*> closed": 40,
                     "restart now": 1, "restart later": 1, "(none)": 1, "(blank)": 2, "odd one out": 1}


@pytest.mark.parametrize("data", ["mid_dir", "odd_dir"])
def test_every_unreadable_line_has_one_pattern(spark, data, request):
    folder = request.getfixturevalue(data)
    patterns = topic_jobs.unknown_line_patterns(spark, folder)
    want = topic_jobs.malformed_line_quarantine(spark, folder).groupBy("reason").count()
    assert dict(patterns.groupBy("reason").agg(F.sum("lines")).collect()) == dict(want.collect())
    assert patterns.count() == patterns.select("reason", "pattern").distinct().count()


def test_stand_ins_depend_on_the_secret_only(spark, odd_dir):
    requests = read_table(spark, odd_dir, "access_requests")
    secret = b"a secret made up for this test"
    first, again, other = (anonymised_requests(requests, s) for s in (secret, secret, b"another one"))
    assert secret.decode() not in first._jdf.queryExecution().toString()
    rows = requests.distinct().join(first.select("request_id", "client", "user_key", F.col("endpoint").alias("cut"), F.col("referrer").alias("from")), "request_id")
    rows = rows.collect()
    assert len(rows) == requests.select("request_id").distinct().count() == first.count()
    stand_in = lambda purpose, text: hmac.new(secret, (purpose + text).encode(), hashlib.sha256).hexdigest()
    plain = lambda text: text and text.split("?")[0].split("#")[0]
    for r in rows:
        assert r.client == stand_in("client:", r.ip)
        assert r.user_key == (r.user_name if r.user_name in (None, "-") else stand_in("user:", r.user_name))
        assert (r.cut, r["from"]) == (plain(r.endpoint), plain(r.referrer))
    assert sorted(r.client for r in first.collect()) == sorted(r.client for r in again.collect())
    assert not {r.client for r in first.collect()} & {r.client for r in other.collect()}


def test_export_is_written_whole(spark, small_dir):
    exported = request_jobs.anonymised_log_export(spark, small_dir)
    assert exported.columns == ["request_id", "client", "user_key", "ts", "method", "endpoint", "protocol", "status_code", "bytes_sent", "referrer", "user_agent"]
    assert exported.count() == read_table(spark, small_dir, "access_requests").select("request_id").distinct().count()
