"""Streaming jobs replayed over the stored log topic.

Each job reads ``log_messages`` as a stream, runs until everything available
is processed, and returns the final state its sink holds.  The checkpoint and
ledgers of each run live in a fresh folder under the shared checkpoint root,
so every call replays the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.plans.feed_jobs import prepare_feed_session
from logpulse.schemas import METRIC_FEED, TOPIC_RECORDS
from logpulse.session import job_dir, use_utc
from logpulse.sinks.writers import write_table
from logpulse.sources import read_table, stream_table
from logpulse.streaming import dashboard, dedup, enrichment, monitor, silence
from logpulse.streaming.service import run_monitor, running_metrics
from logpulse.streaming.window_ledger import run_of


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, folder, "log_messages", TOPIC_RECORDS)


def _replay_partitions(spark: SparkSession) -> int:
    """State partitions for a replay: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def _window_monitor(spark: SparkSession, folder: str, measure: str, job: str) -> DataFrame:
    root = job_dir(spark, job)
    query = monitor.start_window_monitor(
        _topic_stream(spark, folder), f"{root}/ledger", f"{root}/checkpoint",
        measure=measure, available_now=True, report_path=f"{root}/reports",
    )
    _run(query)
    return monitor.current_monitor_windows(monitor.read_window_ledger(spark, f"{root}/ledger"))


def traffic_spike_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Records per 5-second ingest-time window with spike flags."""
    return _window_monitor(spark, folder, "requests", "traffic_spike_monitor").select(
        "window_start", "window_end", "request_count", "rate", "is_spike"
    )


def not_found_flood_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Records containing 404 per 5-second ingest-time window with flood flags."""
    return _window_monitor(spark, folder, "not_found", "not_found_flood_monitor").select(
        "window_start", "window_end", "error_404s", "is_flood"
    )


def combined_traffic_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Both monitors from one read of the topic: counts and flags per window."""
    return _window_monitor(spark, folder, "both", "combined_traffic_monitor").select(
        "window_start", "window_end", "request_count", "rate", "is_spike", "error_404s", "is_flood"
    )


def live_metrics_service(spark: SparkSession, folder: str) -> DataFrame:
    """The running metrics after the service has read the whole topic, with its ledger and feed."""
    root = job_dir(spark, "live_metrics_service")
    run_monitor(_topic_stream(spark, folder), f"{root}/ledger", f"{root}/checkpoint", feed_path=f"{root}/feed", available_now=True)
    return running_metrics(spark, f"{root}/ledger", run_of(spark, f"{root}/checkpoint"))


def event_time_traffic_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines per event-time window, late lines set aside."""
    root = job_dir(spark, "event_time_traffic_monitor")
    _run(monitor.start_event_time_monitor(
        _topic_stream(spark, folder), f"{root}/out", f"{root}/checkpoint", available_now=True,
        state_partitions=_replay_partitions(spark),
    ))
    return monitor.current_event_windows(spark, f"{root}/out")


def deduplicated_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The first record of every distinct payload, with its number of copies."""
    root = job_dir(spark, "deduplicated_log_lines")
    _run(dedup.start_dedup(_topic_stream(spark, folder), f"{root}/ledger", f"{root}/checkpoint",
                           available_now=True, state_partitions=_replay_partitions(spark)))
    write_table(dedup.kept_records(spark, f"{root}/ledger"), f"{root}/kept")
    return spark.read.parquet(f"{root}/kept")


def stream_error_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests on the topic stream with catalog error texts."""
    root = job_dir(spark, "stream_error_enrichment")
    catalog = read_table(spark, folder, "status_catalog")
    _run(enrichment.start_enrichment(_topic_stream(spark, folder), catalog, f"{root}/table",
                                     f"{root}/checkpoint", available_now=True,
                                     state_partitions=_replay_partitions(spark)))
    return enrichment.read_enriched(spark, f"{root}/table")


def dashboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard labels of each feed, kept current by a stream over the feed."""
    prepare_feed_session(spark)
    root = job_dir(spark, "dashboard_stream")
    feed_lines = stream_table(spark, folder, "metric_feed", METRIC_FEED)
    _run(dashboard.start_dashboard(feed_lines, f"{root}/labels", f"{root}/checkpoint", available_now=True,
                                   state_partitions=_replay_partitions(spark)))
    return dashboard.current_dashboard(spark, root + "/labels")


def partition_silence_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """One alarm for each time that a topic partition was silent for over 10 seconds."""
    root = job_dir(spark, "partition_silence_alarm")
    _run(silence.start_silence_alarm(_topic_stream(spark, folder), f"{root}/alarms", f"{root}/checkpoint", available_now=True))
    return silence.current_alarms(spark, f"{root}/alarms")
