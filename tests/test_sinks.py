"""Writers: reruns change nothing, retried batches replace, logs read back in order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logpulse.operators import feed
from logpulse.plans import ledger_jobs as L
from logpulse.plans import request_jobs as R
from logpulse.sinks import writers as W
from logpulse.sources import read_metrics_feed, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_request_upsert_is_idempotent(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "requests")
    merged = R.access_request_merge(spark, small_dir)
    half = merged.filter(F.col("request_id") % 2 == 0)
    W.upsert(half, path, ["request_id"], "log_date")
    W.upsert(merged, path, ["request_id"], "log_date")
    W.upsert(merged, path, ["request_id"], "log_date")
    stored = spark.read.parquet(path).select(*merged.columns)
    assert _rows(stored) == _rows(merged)


def test_ledger_overwrite_replaces_a_retried_batch(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "ledger")
    ledger = L.ledger_batch_upsert(spark, small_dir)
    W.write_ledger(ledger, path)
    one = ledger.select("run_id", "batch_id").first()
    retry = ledger.filter((F.col("run_id") == one.run_id) & (F.col("batch_id") == one.batch_id))
    W.write_ledger(retry, path)
    stored = spark.read.parquet(path).select(*ledger.columns)
    assert _rows(stored) == _rows(ledger)


def test_feed_append_never_duplicates_and_reads_back(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "feed")
    lines = L.metrics_feed_export(spark, small_dir)
    first = W.append_feed_lines(lines.filter(F.col("seq") % 2 == 0), path)
    second = W.append_feed_lines(lines, path)
    third = W.append_feed_lines(lines, path)
    total = lines.count()
    assert first + second == total and third == 0
    stored = read_metrics_feed(spark, path)
    assert stored.count() == total
    shown = feed.latest_snapshots(stored, order=["seq"])
    snap = L.running_metrics_snapshot(spark, small_dir)
    got = {r.feed_id: (r.total_messages, r.spikes_detected, r.latest_rate, r.latest_window, r.flood_404)
           for r in shown.collect()}
    want = {r.run_id: (r.total_messages, r.spikes_detected, r.latest_rate, r.latest_window, r.flood_404)
            for r in snap.collect()}
    assert got == want


def test_alert_log_is_ordered_per_run(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "alerts")
    alerts = L.alert_log_export(spark, small_dir)
    W.write_alert_log(alerts, path)
    runs = sorted(d for d in os.listdir(path) if d.startswith("run_id="))
    want = {}
    for r in alerts.orderBy("run_id", "window_start", "kind").collect():
        want.setdefault(f"run_id={r.run_id}", []).append(r.alert)
    assert runs == sorted(want)
    for run in runs:
        lines = []
        for name in sorted(os.listdir(os.path.join(path, run))):
            if name.startswith("part-"):
                with open(os.path.join(path, run, name), encoding="utf-8") as fh:
                    lines += fh.read().splitlines()
        assert lines == want[run]


def test_compacted_windows_partitioned_by_date(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "windows")
    cw = L.current_window_counts(spark, small_dir)
    W.compact_windows(cw, path)
    W.compact_windows(cw, path)
    assert any(d.startswith("log_date=") for d in os.listdir(path))
    assert spark.read.parquet(path).count() == cw.count()


def test_published_payloads_replay_as_lines(spark, small_dir, scratch_dir):
    from logpulse.operators.topic import decode_records

    path = os.path.join(scratch_dir, "topic")
    published = R.access_log_publisher(spark, small_dir)
    W.publish_payloads(published, format="parquet", path=path)
    back = spark.read.parquet(path).select(F.col("value").alias("payload"))
    decoded = decode_records(back).select("log_line")
    assert _rows(decoded) == _rows(published.select("log_line"))


def test_report_text_has_one_line_per_part(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "reports")
    reports = L.traffic_window_report(spark, small_dir)
    W.write_report_text(reports, path)
    n_lines = spark.read.text(path).count()
    n_alerts = reports.filter(F.col("alert").isNotNull()).count()
    assert n_lines == 4 * reports.count() + n_alerts


def test_quarantine_split_passes_the_rest_unchanged(spark, small_dir, scratch_dir):
    from logpulse.operators.requests import distinct_requests, invalid_request_reason

    reqs = distinct_requests(read_table(spark, small_dir, "access_requests"))
    good, bad = os.path.join(scratch_dir, "good"), os.path.join(scratch_dir, "bad")
    W.split_write(reqs.withColumn("reason", invalid_request_reason()), good, bad,
                  F.col("reason").isNotNull(), ["request_id", "reason"])
    n_bad = spark.read.parquet(bad).count()
    assert n_bad == R.invalid_request_quarantine(spark, small_dir).count()
    assert spark.read.parquet(good).count() + n_bad == reqs.count()


def test_text_topic_round_trip(spark, small_dir, scratch_dir):
    from logpulse.operators.topic import decode_records
    from logpulse.sources.topic import read_logs, to_log_lines, write_logs

    path = os.path.join(scratch_dir, "topic-text")
    published = R.access_log_publisher(spark, small_dir)
    encoded = published.select(F.col("payload").cast("string").alias("value"))
    encoded.write.text(path)
    records = read_logs(spark, "text", path)
    assert _rows(decode_records(records).select("log_line")) == _rows(published.select("log_line"))
    assert to_log_lines(records).filter(F.col("log_line").startswith('"')).count() == published.count()
    out = os.path.join(scratch_dir, "topic-out")
    write_logs(published, format="parquet", path=out)
    assert spark.read.parquet(out).count() == published.count()


def test_parsed_log_upsert_keeps_one_row_per_position(spark, small_dir, scratch_dir):
    from logpulse.plans import topic_jobs as T

    path = os.path.join(scratch_dir, "parsed")
    rows = T.parsed_log_merge(spark, small_dir)
    W.upsert(rows.filter(F.col("kafka_partition") < 4), path, ["kafka_partition", "kafka_offset"], "log_date")
    W.upsert(rows, path, ["kafka_partition", "kafka_offset"], "log_date")
    W.upsert(rows, path, ["kafka_partition", "kafka_offset"], "log_date")
    stored = spark.read.parquet(path).select(*rows.columns)
    assert _rows(stored) == _rows(rows)
    assert any(d.startswith("log_date=") for d in os.listdir(path))


def test_compaction_keeps_only_closed_windows(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "closed")
    cw = L.current_window_counts(spark, small_dir)
    cutoff = cw.agg(F.percentile_approx("window_end", 0.5)).first()[0]
    W.compact_windows(cw, path, closed_before=cutoff)
    stored = spark.read.parquet(path)
    assert stored.count() == cw.filter(F.col("window_end") <= F.lit(cutoff)).count() > 0


def test_feed_folder_read_as_a_stream(spark, small_dir, scratch_dir):
    from logpulse.streaming import dashboard

    path = os.path.join(scratch_dir, "feed-stream")
    W.append_feed_lines(L.metrics_feed_export(spark, small_dir), path)
    out = os.path.join(scratch_dir, "feed-labels")
    q = dashboard.start_dashboard(read_metrics_feed(spark, path, stream=True), out,
                                  os.path.join(scratch_dir, "feed-ckpt"), available_now=True)
    q.awaitTermination()
    got = {r.feed_id: r.total_label for r in dashboard.current_dashboard(spark, out).collect()}
    snap = L.running_metrics_snapshot(spark, small_dir).collect()
    assert got == {r.run_id: f"Total logs: {r.total_messages}" for r in snap}


def test_runs_compacted_one_by_one_keep_all_windows(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "by-run")
    windows = L.current_window_counts(spark, small_dir)
    for run in windows.select("run_id").distinct().collect():
        W.compact_windows(windows.filter(F.col("run_id") == run.run_id), path)
    assert _rows(spark.read.parquet(path).select(*windows.columns)) == _rows(windows)
