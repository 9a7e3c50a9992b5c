"""Summaries of clients and endpoints: distinct counts, percentiles and heavy hitters.

The first two use a mergeable summary that Spark aggregates partially in every task
(a DataSketches HLL sketch for distinct counts, Greenwald-Khanna for
percentiles), so memory per group is bounded whatever the group's size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions import windows as W
from logpulse.operators.requests import distinct_requests

# log2 of the HLL sketch's register count: relative standard error about
# 1.04 / sqrt(2^14) = 0.8%.  Small groups stay in the sketch's sparse mode,
# which counts them almost exactly.
HLL_LG_K = 14
# Percentile accuracy: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def distinct_clients_per_window(requests: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Exact requests and estimated distinct addresses per tumbling window."""
    reqs = distinct_requests(requests, "ts", "ip")
    return reqs.groupBy(W.window_start(F.col("ts"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_agg("ip", HLL_LG_K).alias("_sketch"),
    ).select("window_start", "requests", F.hll_sketch_estimate("_sketch").alias("est_clients"))


def window_summaries(requests: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """What any range of windows needs to count its clients: ``window_start, requests, clients`` (a sketch).

    ``requests`` hold each request once, with ``ts`` and ``ip``.
    """
    return requests.groupBy(W.window_start(F.col("ts"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("ip", HLL_LG_K).alias("clients"))


def merge_summaries(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """Join summaries that agree in ``keys``: a client in several of them counts once."""
    return summaries.groupBy(*keys).agg(F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients"))


def clients_between(summaries: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Requests and estimated clients of the windows in ``[start, end)``, as one row; both 0 if there are none."""
    inside = merge_summaries(summaries.filter((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))))
    return inside.select(F.coalesce("requests", F.lit(0)).alias("requests"),
                         F.coalesce(F.hll_sketch_estimate("clients"), F.lit(0)).alias("est_clients"))


def clients_per_range(summaries: DataFrame, minutes: int = 60, step_minutes: int = 5) -> DataFrame:
    """Requests and estimated clients of every range of ``minutes`` that ends on a multiple of ``step_minutes``.

    Windows are first joined per step, and each step then goes into the few
    ranges that hold it.  ``minutes`` must be a multiple of ``step_minutes``.
    """
    step = step_minutes * 60
    steps = merge_summaries(summaries, F.floor(F.unix_seconds("window_start") / step).alias("step"))
    ends = F.explode(F.sequence(F.col("step") + 1, F.col("step") + minutes // step_minutes))
    ranges = merge_summaries(steps.select(ends.alias("end"), "requests", "clients"), "end")
    return ranges.select(F.timestamp_seconds(F.col("end") * step - minutes * 60).alias("range_start"),
                         F.timestamp_seconds(F.col("end") * step).alias("range_end"),
                         "requests", F.hll_sketch_estimate("clients").alias("est_clients"))


def bytes_percentiles_per_endpoint(requests: DataFrame) -> DataFrame:
    """Exact request count and approximate p50, p95, p99 of bytes per endpoint."""
    reqs = distinct_requests(requests, "endpoint", "bytes_sent")
    pct = F.percentile_approx("bytes_sent", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    agg = reqs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"), pct.alias("_p"))
    return agg.select(
        "endpoint", "requests",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"),
    )


def heavy_hitters(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses with at least ``share`` of all distinct requests, with exact counts.

    Requests are counted in each task before the shuffle on the address, so a
    very busy address costs no more than any other.
    """
    counts = distinct_requests(requests, "ip").groupBy("ip").agg(F.count(F.lit(1)).alias("est_requests"))
    total = counts.select(F.sum("est_requests")).scalar()
    return counts.filter(F.col("ip").isNotNull() & (F.col("est_requests") >= F.lit(share) * total))
