"""Report and alert texts of the monitor, as columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions import windows as W

REPORT_TIME = "yyyy-MM-dd HH:mm:ss"


def traffic_report(windows: DataFrame) -> DataFrame:
    """Per window: the four-line traffic report and a spike alert (NULL without spike)."""
    rate = W.two_decimals(F.col("rate"))
    count = F.col("request_count").cast("string")
    report = F.concat(
        F.lit("\n----> Window "), F.date_format("window_start", REPORT_TIME),
        F.lit(" - "), F.date_format("window_end", REPORT_TIME),
        F.lit("\nTotal requests: "), count,
        F.lit("\nRate: "), rate, F.lit(" msgs/sec"),
    )
    alert = F.when(
        F.col("is_spike"),
        F.concat(F.lit("TRAFFIC SPIKE DETECTED — "), count, F.lit(" requests ("), rate, F.lit(" msg/sec)")),
    )
    return windows.select("run_id", "window_start", report.alias("report"), alert.alias("alert"))


def flood_report(windows: DataFrame, max_errors: int = W.FLOOD_COUNT) -> DataFrame:
    """Per window: the 404 report line and a flood alert (NULL without flood)."""
    n = F.coalesce(F.col("error_404s"), F.lit(0)).cast("string")
    report = F.concat(F.lit("404 errors in this batch: "), n)
    alert = F.when(
        F.coalesce(F.col("error_404s"), F.lit(0)) > max_errors,
        F.concat(F.lit("404 flood detected — "), n, F.lit(" errors in this window")),
    )
    return windows.select("run_id", "window_start", report.alias("report"), alert.alias("alert"))


def alert_log(windows: DataFrame) -> DataFrame:
    """All spike and flood alerts, one row per alert, keyed by run, window and kind."""
    spikes = traffic_report(windows).filter(F.col("alert").isNotNull()).select(
        "run_id", "window_start", F.lit("spike").alias("kind"), "alert"
    )
    floods = flood_report(windows).filter(F.col("alert").isNotNull()).select(
        "run_id", "window_start", F.lit("flood").alias("kind"), "alert"
    )
    return spikes.unionByName(floods)
