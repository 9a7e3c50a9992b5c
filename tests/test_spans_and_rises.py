"""Visits, silences, slow rises, late-line checks and stored summaries."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logpulse.operators.rises import slow_traffic_rises
from logpulse.operators.sketches import clients_between
from logpulse.operators.spans import client_visits, join_spans
from logpulse.plans import ledger_jobs, request_jobs, stream_jobs, topic_jobs
from logpulse.schemas import TOPIC_RECORDS
from logpulse.sinks.client_summaries import add_requests, read_summaries
from logpulse.sources import read_table
from logpulse.streaming import silence
from tests.compare import assert_same, duck, spark_rows, sql_text

T0 = dt.datetime(2024, 1, 1, 23, 50)
FOLDERS = pytest.mark.parametrize("data", ["mid_dir", "odd_dir"])


@FOLDERS
@pytest.mark.parametrize("job", [request_jobs.client_visits, request_jobs.vanished_pages, stream_jobs.partition_silence_alarm])
def test_matches_sql(spark, data, job, request):
    folder = request.getfixturevalue(data)
    assert_same(job(spark, folder), duck(folder), sql_text(job.__name__))


def test_spans_are_dealt_out_by_day_once(spark):
    """The second ordered scan finds the spans where the first has left them."""
    spans = spark.range(10).select(F.lit("a").alias("who"), F.timestamp_seconds("id").alias("first"), F.timestamp_seconds("id").alias("last"), F.uuid().alias("text"))
    todo, carrying = [join_spans(spans, ["who"], 1800, {"text": F.min})._jdf.queryExecution().executedPlan().executedPlan()], 0
    while todo:
        node = todo.pop()
        columns = [node.output().apply(k).name() for k in range(node.output().size())]
        carrying += node.nodeName() == "Exchange" and "text" in columns
        todo += [node.children().apply(k) for k in range(node.children().size())]
    assert carrying == 1


def test_visits_across_days_and_odd_rows(spark):
    """Made-up requests: a visit over midnight, one that starts exactly at the limit, copies, and requests without an address."""
    at = lambda minute, second=0: dt.datetime(2024, 1, 1, 23) + dt.timedelta(minutes=minute, seconds=second)
    rows = [(1, "a", at(50)), (1, "a", at(50)), (2, "a", at(75)), (3, "a", at(105)), (4, "a", at(135, 1)), (5, "b", at(0)), (6, "b", at(3000))]
    rows += [(7, None, at(10))]
    requests = spark.createDataFrame([(*r, 404, 5, f"/{r[0]}") for r in rows], "request_id long, ip string, ts timestamp, status_code int, bytes_sent long, endpoint string")
    got = client_visits(requests).select("ip", "visit_start", "visit_end", "requests", "failed", "total_bytes", "entry_endpoint", "exit_endpoint")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", at(50), at(105), 3, 3, 15, "/1", "/3"), ("a", at(135, 1), at(135, 1), 1, 1, 5, "/4", "/4"),
        ("b", at(0), at(0), 1, 1, 5, "/5", "/5"), ("b", at(3000), at(3000), 1, 1, 5, "/6", "/6"), (None, at(10), at(10), 1, 1, 5, "/7", "/7")], key=str)
    assert client_visits(requests.limit(0)).count() == 0


def rises_by_loop(rows, limit=15, allowance=1, alarm=30):
    """Window by window, as the excess is defined."""
    runs, out = defaultdict(list), []
    for run, start, end, count in sorted(rows):
        runs[run].append((start, end, min(count, limit)))
    for run, windows in runs.items():
        level = sorted(c for _, _, c in windows)[(len(windows) - 1) // 2]
        excess, rise = 0, []
        for start, end, count in [*windows, (None, None, -10**9)]:
            excess = max(0, excess + count - level - allowance)
            if excess:
                rise.append((start, end, excess))
            elif rise:
                if max(e for *_, e in rise) > alarm:
                    out.append((run, rise[0][0], next(b for _, b, e in rise if e > alarm), rise[-1][1], level, max(e for *_, e in rise)))
                rise = []
    return sorted(out)


@FOLDERS
def test_rises_equal_a_loop(spark, data, request):
    folder = request.getfixturevalue(data)
    windows = ledger_jobs.current_window_counts(spark, folder).select("run_id", "window_start", "window_end", "request_count")
    assert sorted(map(tuple, ledger_jobs.slow_traffic_rises(spark, folder).collect())) == rises_by_loop(map(tuple, windows.collect()))


def test_made_up_rise_is_found_in_time(spark):
    """Counts around 5, raised by 4 for eleven windows across midnight, and a second run without a rise."""
    rng = random.Random(3)
    counts = {1: [5] * 110 + [9] * 11 + [5] * 100, 2: [rng.choice([4, 5, 6]) for _ in range(200)]}
    rows = [(run, T0 + dt.timedelta(seconds=5 * k), T0 + dt.timedelta(seconds=5 * k + 5), c) for run, cs in counts.items() for k, c in enumerate(cs)]
    found = slow_traffic_rises(spark.createDataFrame(rows, "run_id long, window_start timestamp, window_end timestamp, request_count long"))
    found = sorted(map(tuple, found.collect()))
    assert found == rises_by_loop(rows)
    assert [(r[0], r[1], r[2]) for r in found] == [(1, T0 + dt.timedelta(seconds=550), T0 + dt.timedelta(seconds=605))]


def test_silences_do_not_depend_on_batches(spark, scratch_dir):
    """Records made up for this test, read in random order over several batches, with a restart and a compaction."""
    rng = random.Random(4)
    times = [(p, T0 + dt.timedelta(seconds=rng.randrange(1500))) for p in (0, 1, 2) for _ in range(110)]
    rng.shuffle(times)
    run = lambda: stream_jobs._run(silence.start_silence_alarm(
        spark.readStream.schema(TOPIC_RECORDS).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/topic"),
        f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", available_now=True, compact_every=2))
    for k in range(5):
        rows = [("made up", p, k * 1000 + n, t, None, None) for n, (p, t) in enumerate(times[k::5])]
        records = spark.createDataFrame(rows, "topic_name string, kafka_partition int, kafka_offset long, broker_ts timestamp, msg_key binary, payload binary")
        records.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
        if k in (2, 4):
            run()
    newest, want = max(t for _, t in times), []
    for p in (0, 1, 2):
        own = sorted({t for q, t in times if q == p})
        for a, b in zip(own, [*own[1:], None]):
            if (b or newest) - a > dt.timedelta(seconds=10):
                want.append((p, a, a + dt.timedelta(seconds=10), b))
    assert sorted(map(tuple, silence.current_alarms(spark, f"{scratch_dir}/out").collect()), key=str) == sorted(want, key=str)
    later = silence.alarms_at(spark, f"{scratch_dir}/out", newest + dt.timedelta(seconds=11))
    assert later.filter("resumed_at is null").count() == 3


@FOLDERS
def test_late_lines_against_a_loop(spark, data, request):
    folder = request.getfixturevalue(data)
    lines = topic_jobs.parse_log_lines(spark, folder).select("kind", "status_code", "event_ts", "broker_ts").collect()
    start = lambda t: t - dt.timedelta(seconds=t.second % 5, microseconds=t.microsecond)
    late = lambda r: r.kind != "malformed" and r.broker_ts - r.event_ts > dt.timedelta(seconds=10)
    whole, seen = Counter(), Counter()
    for r in lines:
        kinds = [] if r.kind == "malformed" else ["spike"] + ["flood"] * (r.kind == "access" and r.status_code == 404)
        for kind in kinds:
            whole[start(r.event_ts), kind] += 1
            seen[start(r.event_ts), kind] += not late(r)
    limit = {"spike": 15, "flood": 5}
    want = sorted((w, k, seen[w, k], n) for (w, k), n in whole.items() if n > limit[k] >= seen[w, k])
    got = topic_jobs.missed_alert_corrections(spark, folder).select("window_start", "kind", "monitor_count", "complete_count")
    assert sorted(map(tuple, got.collect())) == want

    windows = defaultdict(list)
    for r in lines:
        windows[start(r.broker_ts)].append(r.event_ts if late(r) else None)
    want = []
    for w, events in windows.items():
        old = [e for e in events if e]
        if len(events) > 15:
            want.append((w, w + dt.timedelta(seconds=5), len(events), len(old), len(events) - len(old) <= 15, min(old, default=None)))
    assert sorted(map(tuple, topic_jobs.backlog_spike_check(spark, folder).collect())) == sorted(want)


@FOLDERS
def test_delivery_audit_against_counters(spark, data, request):
    folder = request.getfixturevalue(data)
    sent = Counter(r.log_line for r in request_jobs.access_log_publisher(spark, folder).select("log_line").collect())
    got = Counter(r.log_line for r in topic_jobs.topic_replay(spark, folder).filter("decoded").select("log_line").collect())
    want = {line: (sent[line], got[line]) for line in sent | got if sent[line] != got[line]}
    assert {r.log_line: (r.expected, r.received) for r in topic_jobs.topic_delivery_audit(spark, folder).collect()} == want


@FOLDERS
def test_clients_of_every_hour(spark, data, request):
    folder = request.getfixturevalue(data)
    ranges = request_jobs.active_clients_any_range(spark, folder).collect()
    hits = {(r.request_id, r.ts, r.ip) for r in read_table(spark, folder, "access_requests").collect()}
    want = defaultdict(list)
    for _, ts, ip in hits:
        end = ts.replace(minute=ts.minute // 5 * 5, second=0, microsecond=0)
        for k in range(12):
            want[end + dt.timedelta(minutes=5 * k + 5)].append(ip)
    assert {r.range_end: r.requests for r in ranges} == {end: len(ips) for end, ips in want.items()}
    for r in ranges:
        clients = len(set(want[r.range_end]))
        assert abs(r.est_clients - clients) <= (1 if clients < 20 else 0.05 * clients)
        assert r.range_end - r.range_start == dt.timedelta(hours=1)


def test_summaries_grow_without_counting_copies_again(spark, small_dir, scratch_dir):
    requests = read_table(spark, small_dir, "access_requests")
    half = requests.filter("request_id % 2 = 0")
    for batch_id, rows in enumerate([half, requests, half]):
        add_requests(rows, scratch_dir, batch_id)
    add_requests(half, scratch_dir, 2)
    first, last = requests.agg(F.min("ts"), F.max("ts")).first()
    row = clients_between(read_summaries(spark, scratch_dir), first - dt.timedelta(seconds=5), last + dt.timedelta(seconds=5)).first()
    assert row.requests == requests.select("request_id").distinct().count()
    clients = requests.select("ip").distinct().count()
    assert abs(row.est_clients - clients) <= max(1, 0.05 * clients)
