"""Jobs over a monitor's stored ledger (``window_updates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import episodes, ledger, metrics, reports, rises, thresholds
from logpulse.session import use_utc
from logpulse.sources import read_table


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "window_updates")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.current_windows(_ledger(spark, folder))


def ledger_batch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with every retried batch replacing its earlier write."""
    return ledger.upsert_ledger(_ledger(spark, folder))


def current_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current count, rate and flags of every window of every monitor run."""
    return _current(spark, folder).select(
        "run_id", "window_start", "window_end", "request_count", "error_404s",
        "last_batch_id", "updates", "rate", "is_spike", "is_flood",
    )


def running_metrics_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The five running metrics per run, plus flood counts, restart-proof."""
    return metrics.metrics_snapshot(_current(spark, folder))


def literal_metrics_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The running metrics as the original callbacks fold every stored row."""
    return ledger.literal_metrics(_ledger(spark, folder))


def updates_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose 404 count rose in each micro-batch, with the literal flood test."""
    return ledger.updates_per_batch(_ledger(spark, folder))


def metrics_history(spark: SparkSession, folder: str) -> DataFrame:
    """The running metrics after each window of each run."""
    return metrics.metrics_history(_current(spark, folder))


def metrics_feed_export(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics history as JSON-lines feed lines, one per window."""
    return metrics.feed_lines(metrics_history(spark, folder))


def ledger_batch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing batch-id ranges inside each run's ledger."""
    return ledger.batch_gaps(_ledger(spark, folder))


def metrics_rollup_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per run and over all runs."""
    return metrics.metrics_rollup(_current(spark, folder))


def spike_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive spike windows grouped into episodes."""
    return episodes.spike_episodes(_current(spark, folder))


def flood_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive 404-flood windows grouped into episodes."""
    return episodes.flood_episodes(_current(spark, folder))


def traffic_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic report text and spike alert per current window."""
    return reports.traffic_report(_current(spark, folder))


def flood_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """404 report text and flood alert per current window."""
    return reports.flood_report(_current(spark, folder))


def alert_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """All spike and flood alerts of all runs."""
    return reports.alert_log(_current(spark, folder))


def approx_window_count_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of window traffic per run, to tune thresholds."""
    return metrics.window_percentiles(_current(spark, folder))



def learned_traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose request or 404 counts stray from the learned time-of-day baseline."""
    from logpulse.operators.anomalies import traffic_anomalies

    return traffic_anomalies(_current(spark, folder))


def monitor_restart_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: batches rewritten after restarts and batches stored twice."""
    return ledger.restart_audit(_ledger(spark, folder))


def window_update_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: seconds from its end to the first and to the final write."""
    return ledger.window_final_latency(_ledger(spark, folder))


def alert_threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How many spike and flood alerts each possible threshold would have raised."""
    return thresholds.threshold_backtest(_current(spark, folder))


def slow_traffic_rises(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting rises in traffic that stay below the spike limit."""
    return rises.slow_traffic_rises(_current(spark, folder))
