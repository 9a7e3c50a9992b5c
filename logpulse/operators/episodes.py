"""Episodes: maximal runs of consecutive flagged windows within a monitor run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions import windows as W
from logpulse.operators.ordered import Prefix, blocked_prefix


def assign_episodes(flagged: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Add ``episode_slot``, the number of the first window of its episode, to flagged windows.

    A flagged window starts an episode unless the window just before it is
    flagged too.  The previous flagged window and the latest episode start
    are running maxima over window numbers, scanned per (run, UTC day) with a
    carry between days, so long runs and long episodes never meet in one task.
    """
    slots = flagged.withColumn("slot", W.window_slot(F.col("window_start"), seconds))
    day = W.utc_day(F.col("window_start"))
    with_prev = blocked_prefix(
        slots, ["run_id"], day, ["slot"],
        [Prefix("prev_slot", F.col("slot"), "max", inclusive=False)],
    )
    starts = with_prev.withColumn(
        "start_slot",
        F.when(F.col("prev_slot").isNull() | (F.col("prev_slot") != F.col("slot") - 1), F.col("slot")),
    )
    return blocked_prefix(
        starts, ["run_id"], day, ["slot"],
        [Prefix("episode_slot", F.col("start_slot"), "max", inclusive=True)],
    )


def episodes(
    windows: DataFrame,
    flag: Column,
    total: Column,
    peak: Column,
    total_name: str,
    peak_name: str,
    seconds: int = W.WINDOW_SECONDS,
) -> DataFrame:
    """Group flagged windows that follow each other without a gap."""
    flagged = windows.filter(flag).select(
        "run_id", "window_start", "window_end", total.alias("_total"), peak.alias("_peak"))
    return assign_episodes(flagged, seconds).groupBy("run_id", "episode_slot").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("_total").alias(total_name),
        F.max("_peak").alias(peak_name),
    ).drop("episode_slot")


def spike_episodes(windows: DataFrame) -> DataFrame:
    return episodes(windows, F.col("is_spike"), F.col("request_count"), F.col("request_count"),
                    "requests", "peak_count")


def flood_episodes(windows: DataFrame) -> DataFrame:
    return episodes(windows, F.col("is_flood"), F.col("error_404s"), F.col("error_404s"),
                    "errors_404", "peak_404s")
