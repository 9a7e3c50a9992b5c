"""The monitor's running metrics, computed from current windows.

A current window has (run_id, window_start, window_end, request_count,
error_404s, rate, is_spike, is_flood), one row per window of a run.  Each
window counts once at its current value, so restarts and replays of the
stream change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions import windows as W
from logpulse.operators.ordered import Prefix, blocked_prefix


def metrics_snapshot(windows: DataFrame) -> DataFrame:
    """The five running metrics per run, plus flood counts."""
    label = W.clock_range(F.col("window_start"), F.col("window_end"))
    return windows.groupBy("run_id").agg(
        F.sum("request_count").alias("total_messages"),
        F.count_if("is_spike").alias("spikes_detected"),
        F.max_by("rate", "window_start").alias("latest_rate"),
        F.max_by(label, "window_start").alias("latest_window"),
        F.count_if(F.col("error_404s") > 0).alias("flood_404"),
        F.count_if("is_flood").alias("floods_detected"),
        F.sum("error_404s").alias("total_404_lines"),
    )


def metrics_history(windows: DataFrame) -> DataFrame:
    """The snapshot after each window of each run, in window order.

    Running counters are scanned per (run, UTC day) and carried across days,
    so no run is sorted in a single task.
    """
    scanned = blocked_prefix(
        windows,
        keys=["run_id"],
        block=W.utc_day(F.col("window_start")),
        order=["window_start"],
        prefixes=[
            Prefix("total_messages", F.col("request_count")),
            Prefix("spikes_detected", F.col("is_spike").cast("long")),
            Prefix("flood_404", (F.col("error_404s") > 0).cast("long")),
            Prefix("floods_detected", F.col("is_flood").cast("long")),
        ],
    )
    return scanned.select(
        "run_id",
        F.unix_seconds("window_start").alias("seq"),
        "window_start",
        F.col("total_messages").cast("long").alias("total_messages"),
        F.col("spikes_detected").cast("long").alias("spikes_detected"),
        F.col("rate").alias("latest_rate"),
        W.clock_range(F.col("window_start"), F.col("window_end")).alias("latest_window"),
        F.col("flood_404").cast("long").alias("flood_404"),
        F.col("floods_detected").cast("long").alias("floods_detected"),
    )


def metrics_rollup(windows: DataFrame) -> DataFrame:
    """Metrics per run plus a grand-total row with a NULL run_id."""
    return windows.rollup("run_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("request_count").alias("total_messages"),
        F.count_if("is_spike").alias("spikes_detected"),
        F.count_if("is_flood").alias("floods_detected"),
        F.sum("error_404s").alias("total_404_lines"),
    )


SNAPSHOT_KEYS = ["seq", "total_messages", "spikes_detected", "latest_rate", "latest_window", "flood_404"]


def feed_lines(history: DataFrame) -> DataFrame:
    """Each history row as one JSON object line of the metrics feed."""
    return history.select(
        "run_id", "seq",
        F.to_json(F.struct(*SNAPSHOT_KEYS)).alias("line"),
    )


def window_percentiles(windows: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of window request counts per run.

    ``percentile_approx`` keeps a mergeable sketch per run and task, so a run
    of any size is summarised without sorting it; rank error is at most
    n / accuracy.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    pct = F.percentile_approx("request_count", list(quantiles), accuracy)
    agg = windows.groupBy("run_id").agg(F.count(F.lit(1)).alias("windows"), pct.alias("_p"))
    return agg.select("run_id", "windows", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def fleet_snapshot(windows: DataFrame) -> DataFrame:
    """One snapshot over all windows given, as a monitor starts it.

    An aggregate without grouping always returns one row, so empty input
    gives the initial snapshot ``0, 0, 0.0, '', 0``.
    """
    label = W.clock_range(F.col("window_start"), F.col("window_end"))
    return windows.agg(
        F.coalesce(F.sum("request_count"), F.lit(0)).cast("long").alias("total_messages"),
        F.count_if("is_spike").alias("spikes_detected"),
        F.coalesce(F.max_by("rate", "window_start"), F.lit(0.0)).alias("latest_rate"),
        F.coalesce(F.max_by(label, "window_start"), F.lit("")).alias("latest_window"),
        F.count_if(F.col("error_404s") > 0).alias("flood_404"),
    )
