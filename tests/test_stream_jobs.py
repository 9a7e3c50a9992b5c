"""Streaming jobs: final state equals SQL over the table; restarts keep totals."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from logpulse.operators import feed, metrics
from logpulse.operators import ledger as ledger_rows
from logpulse.plans import stream_jobs as J
from logpulse.schemas import METRIC_FEED, TOPIC_RECORDS
from logpulse.sources import read_metrics_feed, read_table, stream_table
from logpulse.streaming import dashboard, dedup, monitor, service, window_ledger

EXACT = [
    "traffic_spike_monitor",
    "not_found_flood_monitor",
    "combined_traffic_monitor",
    "live_metrics_service",
    "event_time_traffic_monitor",
    "deduplicated_log_lines",
    "stream_error_enrichment",
]


def test_combined_equals_the_two_monitors(spark, small_dir):
    spikes = J.traffic_spike_monitor(spark, small_dir)
    floods = J.not_found_flood_monitor(spark, small_dir).select("window_start", "error_404s")
    joined = spikes.join(floods, "window_start", "left").select(
        "window_start", "request_count", F.coalesce("error_404s", F.lit(0)).alias("error_404s"))
    both = J.combined_traffic_monitor(spark, small_dir).select("window_start", "request_count", "error_404s")
    assert sorted(joined.collect()) == sorted(both.collect())


def _split_topic(spark, folder, target):
    """Write the topic as two files, split by broker time, into ``target``."""
    recs = read_table(spark, folder, "log_messages")
    cut = recs.selectExpr("percentile_approx(unix_micros(broker_ts), 0.5)").first()[0]
    first = recs.filter(F.unix_micros("broker_ts") <= cut)
    second = recs.filter(F.unix_micros("broker_ts") > cut)
    first.coalesce(1).write.parquet(os.path.join(target, "part1"))
    second.coalesce(1).write.parquet(os.path.join(target, "part2"))


def _stage(src_dir, name, dst):
    table = os.path.join(dst, "log_messages.parquet")
    os.makedirs(table, exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src_dir, f), os.path.join(table, f"{name}-{f}"))


def test_restart_from_checkpoint_keeps_totals(spark, small_dir, scratch_dir):
    parts = os.path.join(scratch_dir, "parts")
    _split_topic(spark, small_dir, parts)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    ledger, ckpt = os.path.join(scratch_dir, "ledger"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = stream_table(spark, live, "log_messages", TOPIC_RECORDS)
        q = monitor.start_window_monitor(stream, ledger, ckpt, available_now=True)
        q.awaitTermination()

    _stage(os.path.join(parts, "part1"), "a", live)
    run()
    _stage(os.path.join(parts, "part2"), "b", live)
    run()
    run()  # a restart with nothing new changes nothing
    got = monitor.current_monitor_windows(monitor.read_window_ledger(spark, ledger))
    total = got.agg(F.sum("request_count")).first()[0]
    assert total == read_table(spark, small_dir, "log_messages").count()
    want = J.combined_traffic_monitor(spark, small_dir)
    cols = ["window_start", "request_count", "error_404s"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_service_runs_until_stopped(spark, small_dir, scratch_dir):
    import threading

    from logpulse.streaming.service import run_monitor

    stream = stream_table(spark, small_dir, "log_messages", TOPIC_RECORDS)
    ledger = os.path.join(scratch_dir, "svc-ledger")
    stop = threading.Event()
    timer = threading.Timer(20.0, stop.set)
    timer.start()
    try:
        query = run_monitor(stream, ledger, os.path.join(scratch_dir, "svc-ckpt"), trigger="1 second",
                            stop=stop, publish_seconds=0.5)
    finally:
        timer.cancel()
    assert not query.isActive
    got = monitor.current_monitor_windows(monitor.read_window_ledger(spark, ledger))
    assert got.agg(F.sum("request_count")).first()[0] == read_table(spark, small_dir, "log_messages").count()


def test_event_time_restart_keeps_totals(spark, small_dir, scratch_dir):
    parts = os.path.join(scratch_dir, "eparts")
    _split_topic(spark, small_dir, parts)
    live = os.path.join(scratch_dir, "elive")
    os.makedirs(live)
    out, ckpt = os.path.join(scratch_dir, "eout"), os.path.join(scratch_dir, "eckpt")

    def run():
        stream = stream_table(spark, live, "log_messages", TOPIC_RECORDS)
        monitor.start_event_time_monitor(stream, out, ckpt, available_now=True).awaitTermination()

    _stage(os.path.join(parts, "part1"), "a", live)
    run()
    _stage(os.path.join(parts, "part2"), "b", live)
    run()
    run()
    got = monitor.current_event_windows(spark, out)
    want = J.event_time_traffic_monitor(spark, small_dir)
    assert sorted(got.collect()) == sorted(want.collect())


def test_scripted_stream_watermark_and_updates(spark, scratch_dir):
    t0 = dt.datetime(2024, 1, 1)
    batches = [[0, 1, 4], [2, 5], [30], [31], [3, 26]]
    live = os.path.join(scratch_dir, "scripted")
    os.makedirs(os.path.join(live, "log_messages.parquet"))
    offset = 0
    for i, seconds in enumerate(batches):
        # Records made up for this test: only their broker times matter.
        rows = [(0, offset + k, t0 + dt.timedelta(seconds=s), "t", None, b'"x"') for k, s in enumerate(seconds)]
        offset += len(rows)
        tmp = os.path.join(scratch_dir, f"tmp{i}")
        spark.createDataFrame(rows, TOPIC_RECORDS).coalesce(1).write.parquet(tmp)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                target = os.path.join(live, "log_messages.parquet", f"{i}.parquet")
                shutil.copy(os.path.join(tmp, f), target)
                os.utime(target, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    ledger, ckpt = os.path.join(scratch_dir, "s-ledger"), os.path.join(scratch_dir, "s-ckpt")
    stream = stream_table(spark, live, "log_messages", TOPIC_RECORDS, maxFilesPerTrigger="1")
    monitor.start_window_monitor(stream, ledger, ckpt, available_now=True).awaitTermination()
    stored = monitor.read_window_ledger(spark, ledger)
    updates = sorted((r.batch_id, int((r.window_start - t0).total_seconds()), r.request_count)
                     for r in stored.collect())
    assert updates == [(0, 0, 3), (1, 0, 4), (1, 5, 1), (2, 30, 1), (3, 30, 2), (4, 0, 5), (4, 25, 1)]
    current = monitor.current_monitor_windows(stored)
    assert current.agg(F.sum("request_count")).first()[0] == 9
    assert stored.agg(F.sum("request_count")).first()[0] == 17


def test_report_view_prints_every_window(spark, small_dir, scratch_dir):
    stream = stream_table(spark, small_dir, "log_messages", TOPIC_RECORDS)
    q = monitor.start_report_view(stream, os.path.join(scratch_dir, "view-ckpt"), sink="memory",
                                  available_now=True, name="report_view")
    q.awaitTermination()
    texts = [r.value for r in spark.table("report_view").collect()]
    windows = J.combined_traffic_monitor(spark, small_dir).collect()
    assert sum(t.startswith("\n----> Window ") for t in texts) == len(windows)
    assert sum("TRAFFIC SPIKE DETECTED" in t for t in texts) == sum(w.is_spike for w in windows)
    assert sum(t.startswith("404 errors in this batch: ") for t in texts) == len(windows)


def test_text_log_stream_feeds_the_monitor(spark, small_dir, scratch_dir):
    from logpulse.plans import request_jobs as R
    from logpulse.sources import read_log_stream

    folder = os.path.join(scratch_dir, "text-topic")
    lines = R.access_log_publisher(spark, small_dir)
    lines.select(F.col("payload").cast("string").alias("value")).coalesce(2).write.text(folder)
    stream = read_log_stream(spark, "text", path=folder)
    ledger = os.path.join(scratch_dir, "text-ledger")
    monitor.start_window_monitor(stream, ledger, os.path.join(scratch_dir, "text-ckpt"),
                                 available_now=True).awaitTermination()
    got = monitor.current_monitor_windows(monitor.read_window_ledger(spark, ledger))
    assert got.agg(F.sum("request_count")).first()[0] == lines.count()
    not_found = lines.filter(F.col("log_line").contains("404")).count()
    assert got.agg(F.sum("error_404s")).first()[0] == not_found


def test_state_partitions_apply_to_the_stream_only(spark, small_dir, scratch_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    J.prepare_feed_session(spark)
    stream = stream_table(spark, small_dir, "metric_feed", METRIC_FEED)
    ckpt = os.path.join(scratch_dir, "sp-ckpt")
    dashboard.start_dashboard(stream, os.path.join(scratch_dir, "sp-labels"), ckpt,
                              available_now=True, state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = os.path.join(ckpt, "state", "0")
    assert sorted(os.listdir(state))[:3] == ["0", "1", "2"] and "3" not in os.listdir(state)


def _made_up_topic(spark, scratch_dir, batches, t0):
    """A topic whose files arrive one by one; rows are made up, only their broker times and payloads matter."""
    live, offset = os.path.join(scratch_dir, "made-up"), 0
    for i, seconds in enumerate(batches):
        rows = [(0, offset + k, t0 + dt.timedelta(seconds=s), "t", None, b'"404"' if s % 2 else None) for k, s in enumerate(seconds)]
        offset += len(rows)
        part = os.path.join(scratch_dir, f"made-up-{i}")
        spark.createDataFrame(rows, TOPIC_RECORDS).coalesce(1).write.parquet(part)
        _stage(part, str(i), live)
    return lambda **options: stream_table(spark, live, "log_messages", TOPIC_RECORDS, maxFilesPerTrigger="1", **options)


def test_compaction_restarts_and_repeated_batches_change_no_metric(spark, scratch_dir):
    t0 = dt.datetime(2024, 1, 1)
    day = 86_400
    batches = [[0, 1, 4], [2 * day, 2 * day + 1], [1, 3, 3], [2 * day] * 20, [day, 2]]
    stream = _made_up_topic(spark, scratch_dir, batches, t0)
    ledger, seen = os.path.join(scratch_dir, "ledger"), []
    for compact_every in (1, 2, 100):
        checkpoint = os.path.join(scratch_dir, f"run-{compact_every}")
        run = lambda: service.run_monitor(stream(), ledger, checkpoint, feed_path=os.path.join(scratch_dir, "feed"),
                                          available_now=True, compact_every=compact_every)
        run()
        # A batch whose commit is lost, as after a crash, runs again.
        os.remove(os.path.join(checkpoint, "commits", "4"))
        for name in (".4.crc",):
            path = os.path.join(checkpoint, "commits", name)
            os.path.exists(path) and os.remove(path)
        run()
        run_id = window_ledger.run_of(spark, checkpoint)
        seen.append(tuple(service.running_metrics(spark, ledger, run_id).first()))
        window_ledger.compact(spark, ledger, run_id, before_batch=5)
        seen.append(tuple(service.running_metrics(spark, ledger, run_id).first()))
    assert set(seen) == {(30, 1, 4.4, "00:00:00 - 00:00:05", 2)}
    windows = monitor.current_monitor_windows(monitor.read_window_ledger(spark, ledger))
    assert windows.select("run_id").distinct().count() == 3 and windows.agg(F.sum("request_count")).first()[0] == 3 * 30
    # The stored ledger serves the metrics jobs, and the feed the dashboard.
    snapshots = metrics.metrics_snapshot(ledger_rows.current_windows(monitor.read_window_ledger(spark, ledger))).collect()
    assert [(r.total_messages, r.spikes_detected, r.flood_404) for r in snapshots] == [(30, 1, 2)] * 3
    J.prepare_feed_session(spark)
    labels = feed.dashboard_labels(feed.latest_snapshots(read_metrics_feed(spark, os.path.join(scratch_dir, "feed")), order=["seq"])).collect()
    assert len(labels) == 3 and all("30" in r.total_label for r in labels)


def test_processing_time_counts_arrivals(spark, scratch_dir):
    t0 = dt.datetime(2024, 1, 1)
    stream = _made_up_topic(spark, scratch_dir, [[0, 100, 200], [300]], t0)
    ledger = os.path.join(scratch_dir, "arrivals")
    monitor.start_window_monitor(stream(), ledger, os.path.join(scratch_dir, "c"), processing_time=True, available_now=True).awaitTermination()
    windows = monitor.current_monitor_windows(monitor.read_window_ledger(spark, ledger)).collect()
    assert sum(w.request_count for w in windows) == 4 and len(windows) <= 2
    assert all(w.window_start > dt.datetime(2025, 1, 1) for w in windows)


def test_stream_publishing_to_a_folder(spark, small_dir, scratch_dir):
    from logpulse.sources.topic import write_logs

    stream = stream_table(spark, small_dir, "log_messages", TOPIC_RECORDS).filter(F.col("payload").isNotNull())
    out = os.path.join(scratch_dir, "published")
    q = write_logs(stream, format="parquet", path=out, checkpoint=os.path.join(scratch_dir, "pub-ckpt"))
    q.processAllAvailable()
    q.stop()
    want = read_table(spark, small_dir, "log_messages").filter(F.col("payload").isNotNull()).count()
    assert spark.read.parquet(out).count() == want


def test_tables_stored_as_folders_are_streamed_whole(spark, small_dir, scratch_dir):
    """Each topic partition arrives after the one before, next to a table of a similar name."""
    folder = os.path.join(scratch_dir, "folders")
    for name in ("status_catalog", "metric_feed"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    topic = read_table(spark, small_dir, "log_messages")
    topic.repartition(4, "kafka_partition").write.parquet(os.path.join(folder, "log_messages.parquet"))
    topic.write.parquet(os.path.join(folder, "log_messages_archive.parquet"))
    for job in (J.traffic_spike_monitor, J.not_found_flood_monitor, J.combined_traffic_monitor, J.event_time_traffic_monitor,
                J.deduplicated_log_lines, J.stream_error_enrichment, J.dashboard_stream):
        whole, parts = (sorted(map(str, job(spark, d).collect())) for d in (small_dir, folder))
        assert whole and whole == parts, job.__name__


def test_partitions_that_lag_are_counted(spark, small_dir, scratch_dir):
    topic = read_table(spark, small_dir, "log_messages").checkpoint()
    live = os.path.join(scratch_dir, "lagging")
    for n, row in enumerate(topic.select("kafka_partition").distinct().orderBy("kafka_partition").collect()):
        part = os.path.join(scratch_dir, f"lag{n}")
        topic.filter(F.col("kafka_partition") == row[0]).coalesce(1).write.parquet(part)
        _stage(part, str(n), live)
    stream = lambda: stream_table(spark, live, "log_messages", TOPIC_RECORDS, maxFilesPerTrigger="1")
    out = os.path.join(scratch_dir, "lag-out")
    monitor.start_window_monitor(stream(), out + "/windows", out + "/c1", available_now=True).awaitTermination()
    counted = monitor.current_monitor_windows(monitor.read_window_ledger(spark, out + "/windows"))
    assert counted.agg(F.sum("request_count")).first()[0] == topic.count()
    dedup.start_dedup(stream(), out + "/copies", out + "/c2", available_now=True).awaitTermination()
    assert dedup.kept_records(spark, out + "/copies").agg(F.sum("copies")).first()[0] == topic.filter("payload is not null").count()
