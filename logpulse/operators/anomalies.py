"""Learned traffic baselines per time of day, and windows that stray from them.

The baseline of a time-of-day slot is the median and the median absolute
deviation (MAD) of window counts over every day and run seen in that slot.
Both are robust: floods and spikes barely move them.  A window is anomalous
when its requests lie more than ``z`` robust deviations above or below the
baseline, or its 404s above it.  The monitor's fixed thresholds play no part:
a burst that is small for a busy hour stands out in a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions import windows as W

# Scale that turns a MAD into a standard deviation for normal data.
MAD_TO_SIGMA = 1.4826
ACCURACY = 10_000


def _slot_of_day(ts, slot_minutes: int):
    return F.floor(F.pmod(F.unix_seconds(ts), W.SECONDS_PER_DAY) / (slot_minutes * 60)).cast("int")


def traffic_baseline(windows: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Median and robust deviation of request and 404 counts per time-of-day slot."""
    slotted = windows.select(
        _slot_of_day(F.col("window_start"), slot_minutes).alias("slot"), "request_count", "error_404s"
    )
    med = slotted.groupBy("slot").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("request_count", 0.5, ACCURACY).alias("req_median"),
        F.percentile_approx("error_404s", 0.5, ACCURACY).alias("err_median"),
    )
    # One row per slot of the day: at most 1,440 rows, so it is broadcast.
    dev = slotted.join(F.broadcast(med), "slot").groupBy("slot").agg(
        F.percentile_approx(F.abs(F.col("request_count") - F.col("req_median")), 0.5, ACCURACY).alias("req_mad"),
        F.percentile_approx(F.abs(F.col("error_404s") - F.col("err_median")), 0.5, ACCURACY).alias("err_mad"),
    )
    return med.join(dev, "slot")


def traffic_anomalies(windows: DataFrame, slot_minutes: int = 15, z: float = 3.0) -> DataFrame:
    """Every current window with its baseline, robust z-scores and anomaly flags."""
    base = traffic_baseline(windows, slot_minutes)
    slotted = windows.withColumn("slot", _slot_of_day(F.col("window_start"), slot_minutes))
    joined = slotted.join(F.broadcast(base), "slot")

    def score(value, median, mad):
        # A MAD of 0 (a very regular slot) falls back to a deviation of 1.
        sigma = F.greatest(F.col(mad) * MAD_TO_SIGMA, F.lit(1.0))
        return (F.col(value) - F.col(median)) / sigma

    req_z = score("request_count", "req_median", "req_mad")
    err_z = score("error_404s", "err_median", "err_mad")
    traffic_anomaly = F.abs(req_z) > z
    not_found_anomaly = err_z > z
    return joined.select(
        "run_id", "window_start", "request_count",
        F.col("req_median").alias("expected_requests"),
        F.round(req_z, 3).alias("request_score"),
        "error_404s",
        F.col("err_median").alias("expected_404s"),
        F.round(err_z, 3).alias("not_found_score"),
        traffic_anomaly.alias("traffic_anomaly"),
        not_found_anomaly.alias("not_found_anomaly"),
        (traffic_anomaly | not_found_anomaly).alias("is_anomaly"),
    )
