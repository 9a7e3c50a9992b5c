"""What other alert thresholds would have done on past traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions import windows as W
from logpulse.operators.ordered import Prefix, blocked_prefix

#: Count values per block of the scan over thresholds.
VALUE_BLOCK = 100_000


def _by_kind(requests: Column, not_found: Column) -> Column:
    """Both counts as rows ``kind, value``."""
    return F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value"))
                              for kind, value in (("spike", requests), ("flood", not_found))]))


def threshold_backtest(windows: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Alerts at every threshold: ``kind, threshold, alert_windows, episodes, runs``.

    ``windows`` are current windows (``operators.ledger.current_windows``).
    One sweep serves all thresholds.  A window alerts below its count, a run
    below its greatest count, and two windows in a row are one episode below
    the smaller of their counts.  So each result is a sum over the counts above
    a threshold, and the episodes are the alerting windows less the alerting
    neighbours.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    mark = lambda rows, name: rows.select("kind", "value", *[(one if n == name else none).alias(n) for n in ("windows", "neighbours", "runs")])
    counts = windows.select("run_id", _by_kind(F.col("request_count"), F.col("error_404s")))
    tops = counts.groupBy("run_id", "kind").agg(F.max("value").alias("value"))
    # Each window is named by its own start and by the next one's; a name given twice joins two neighbours.
    starts = F.explode(F.array("window_start", W.window_end(F.col("window_start"), seconds)))
    meetings = windows.select("run_id", "request_count", "error_404s", starts.alias("start")).groupBy("run_id", "start").agg(
        F.count(F.lit(1)).alias("met"), F.min("request_count").alias("low"), F.min("error_404s").alias("low_404s"))
    neighbours = meetings.filter("met = 2").select(_by_kind(F.col("low"), F.col("low_404s")))
    marks = mark(counts, "windows").unionByName(mark(neighbours, "neighbours")).unionByName(mark(tops, "runs"))
    totals = marks.groupBy("kind", "value").agg(*[F.sum(c).alias(c) for c in ("windows", "neighbours", "runs")])
    above = blocked_prefix(
        totals.withColumn("falling", -F.col("value")), ["kind"], F.floor(F.col("falling") / VALUE_BLOCK), ["falling"],
        [Prefix(f"above_{c}", F.col(c), inclusive=False) for c in ("windows", "neighbours", "runs")])
    return above.select(
        "kind", F.col("value").alias("threshold"), F.col("above_windows").alias("alert_windows"),
        (F.col("above_windows") - F.col("above_neighbours")).alias("episodes"), F.col("above_runs").alias("runs"))
