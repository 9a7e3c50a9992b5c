"""Spans of activity: stretches of time in which records follow each other closely.

Spans can be joined in any order and any number of steps, so a stream may keep
the spans of each batch and join them later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions import windows as W
from logpulse.functions.status import is_failure
from logpulse.operators.ordered import Prefix, blocked_prefix
from logpulse.operators.requests import distinct_requests

VISIT_GAP_SECONDS = 30 * 60
SILENCE_SECONDS = 10


def join_spans(spans: DataFrame, keys: list[str], gap_seconds: int,
               merges: dict[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """Join spans ``[first, last]`` of a group that lie at most ``gap_seconds`` apart.

    A record is a span whose ``first`` and ``last`` are equal.  ``merges`` names
    further columns and the aggregate (sum, min or max) that joins their values.

    Spans that start in the same slot of ``gap_seconds`` always belong together,
    so they are joined first, partly in each task.  What is left to put in order
    has at most one row per group and slot, and is scanned by day.
    """
    width = gap_seconds * 1_000_000
    merged = [F.min("first").alias("first"), F.max("last").alias("last"), *[how(c).alias(c) for c, how in (merges or {}).items()]]
    slots = spans.groupBy(*keys, F.floor(F.unix_micros("first") / width).alias("_slot")).agg(*merged).withColumn("_day", W.utc_day(F.col("first")))
    reached = blocked_prefix(slots, keys, "_day", ["_slot"], [Prefix("_reached", F.col("last"), "max", inclusive=False)])
    apart = F.col("_reached").isNull() | (F.unix_micros("first") - F.unix_micros("_reached") > width)
    marked = blocked_prefix(reached.withColumn("_start", F.when(apart, F.col("_slot"))), keys, "_day", ["_slot"],
                            [Prefix("_span", F.col("_start"), "max")])
    return marked.groupBy(*keys, "_span").agg(*merged).drop("_span")


def record_spans(records: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """When each topic partition was active: ``kafka_partition, first, last``."""
    points = records.select("kafka_partition", F.col("broker_ts").alias("first"), F.col("broker_ts").alias("last"))
    return join_spans(points, ["kafka_partition"], seconds)


def silences(spans: DataFrame, seconds: int = SILENCE_SECONDS, now: Column | None = None) -> DataFrame:
    """Times of over ``seconds`` without a record, per topic partition.

    ``spans`` are joined spans.  A silence that lasts has no ``resumed_at``; it
    counts once ``now``, by default the newest record of any partition, is far
    enough past the partition's last record.
    """
    if now is None:
        now = spans.agg(F.max("last")).scalar()
    resumed = F.lead("first").over(Window.partitionBy("kafka_partition").orderBy("first"))
    alarm_at = W.window_end(F.col("silent_since"), seconds)
    ends = spans.select("kafka_partition", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    return ends.filter(F.col("resumed_at").isNotNull() | (now > alarm_at)).select(
        "kafka_partition", "silent_since", alarm_at.alias("alarm_at"), "resumed_at")


def client_visits(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Each address's requests, split into visits wherever more than ``gap_seconds`` pass between two."""
    page = F.struct("ts", "request_id", "endpoint")
    hits = distinct_requests(requests, "ip", "ts", "status_code", "bytes_sent", "endpoint").select(
        "ip", F.col("ts").alias("first"), F.col("ts").alias("last"), F.lit(1).cast("long").alias("requests"),
        is_failure(F.col("status_code")).cast("long").alias("failed"), F.col("bytes_sent").alias("total_bytes"),
        page.alias("entry"), page.alias("exit"))
    visits = join_spans(hits, ["ip"], gap_seconds,
                        {"requests": F.sum, "failed": F.sum, "total_bytes": F.sum, "entry": F.min, "exit": F.max})
    return visits.select(
        "ip", F.col("first").alias("visit_start"), F.col("last").alias("visit_end"), "requests", "failed", "total_bytes",
        F.col("entry.endpoint").alias("entry_endpoint"), F.col("exit.endpoint").alias("exit_endpoint"))
