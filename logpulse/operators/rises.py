"""Lasting rises in traffic that stay below the spike limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions import windows as W
from logpulse.operators.ordered import Prefix, blocked_prefix

ALLOWANCE = 1       # lines per window above the usual level that count as nothing
ALARM_EXCESS = 30   # lines in excess that make a rise worth an alarm


def usual_levels(windows: DataFrame) -> DataFrame:
    """The lower median of each run's ``count``: ``run_id, level``.

    Counts are capped at the spike limit, so a run has only a few different ones.
    """
    sizes = windows.groupBy("run_id", "count").agg(F.count(F.lit(1)).alias("n"))
    run = Window.partitionBy("run_id")
    upto = F.sum("n").over(run.orderBy("count"))
    ranked = sizes.select("run_id", "count", (2 * upto >= F.sum("n").over(run)).alias("half"))
    return ranked.filter("half").groupBy("run_id").agg(F.min("count").alias("level"))


def slow_traffic_rises(windows: DataFrame, spike_count: int = W.SPIKE_COUNT, allowance: int = ALLOWANCE,
                       alarm_excess: int = ALARM_EXCESS) -> DataFrame:
    """Rises found by a cumulative sum of what exceeds each run's usual level.

    ``windows`` are current windows (``operators.ledger.current_windows``).  The
    excess starts at 0, grows by a window's count less the level and the
    allowance, and never falls below 0.  That is the plain running sum less its
    lowest value so far (or 0), so it needs no step from window to window:
    running sums and minima are scanned by day, with a carry between days.
    """
    counts = windows.select("run_id", "window_start", "window_end",
                            F.least("request_count", F.lit(spike_count)).cast("long").alias("count"))
    steps = counts.join(usual_levels(counts), "run_id").withColumn("step", F.col("count") - F.col("level") - allowance)
    scan = lambda rows, prefix: blocked_prefix(rows, ["run_id"], W.utc_day(F.col("window_start")), ["window_start"], [prefix])
    sums = scan(steps, Prefix("total", F.col("step")))
    lows = scan(sums, Prefix("fallen", -F.col("total"), "max"))
    excess = lows.withColumn("excess", F.col("total") + F.greatest("fallen", F.lit(0)))
    # Windows between the same two without excess belong to one rise.
    rises = scan(excess, Prefix("rise", (F.col("excess") == 0).cast("long"))).filter("excess > 0").groupBy("run_id", "rise").agg(
        F.min("window_start").alias("rise_start"),
        F.min(F.when(F.col("excess") > alarm_excess, F.col("window_end"))).alias("alarm_at"),
        F.max("window_end").alias("rise_end"),
        F.max("level").alias("level"),
        F.max("excess").alias("peak_excess"))
    return rises.filter("alarm_at is not null").drop("rise")
