"""Window traffic of the log topic, on ingest time and on event time.

Ingest time is the broker time of a record; event time is the time written in
a parsed line.  Windows are epoch-aligned tumbling windows ``[start, end)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions import windows as W
from logpulse.functions.status import is_failure, status_class

NOT_FOUND_TEXT = "404"
LATE_AFTER_SECONDS = 10


def contains_text(payload, needle: str = NOT_FOUND_TEXT):
    """Payload bytes, read as text, contain ``needle`` anywhere; NULL never matches."""
    return F.coalesce(payload.cast("string").contains(needle), F.lit(False))


def ingest_window_counts(records: DataFrame, seconds: int = W.WINDOW_SECONDS,
                         needle: str = NOT_FOUND_TEXT) -> DataFrame:
    """Records and ``needle`` matches per ingest-time window, with flags.

    One aggregate computes both counts, so the topic is scanned once.
    """
    start = W.window_start(F.col("broker_ts"), seconds)
    counts = records.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(contains_text(F.col("payload"), needle)).alias("error_404s"),
    )
    return window_flags(counts, seconds)


def window_flags(counts: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Window end, rate and flags for (window_start, request_count, error_404s)."""
    return counts.select(
        "window_start",
        W.window_end(F.col("window_start"), seconds).alias("window_end"),
        "request_count",
        W.rate(F.col("request_count"), seconds).alias("rate"),
        W.is_spike(F.col("request_count"), seconds).alias("is_spike"),
        "error_404s",
        W.is_flood(F.col("error_404s")).alias("is_flood"),
    )


def lag_seconds() -> Column:
    """Broker time minus event time, in seconds with fractions."""
    return (F.unix_micros("broker_ts") - F.unix_micros("event_ts")) / 1_000_000.0


def is_late(after_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """The line reached the broker more than ``after_seconds`` after its event time."""
    return (F.unix_micros("broker_ts") - F.unix_micros("event_ts")) > after_seconds * 1_000_000


def late_lines(parsed: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Parsed lines that arrived too late for the event-time monitor."""
    lines = parsed.filter(F.col("kind").isin("access", "error"))
    return lines.filter(is_late(after_seconds)).select(
        "kafka_partition", "kafka_offset", "broker_ts", "event_ts",
        lag_seconds().alias("lag_seconds"), "kind", "log_line",
    )


def event_window_counts(parsed: DataFrame, seconds: int = W.WINDOW_SECONDS,
                        after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Event-time windows of parsed lines that arrived in time.

    request_count counts access and error lines; not_found_requests counts
    access lines with status 404 only.
    """
    kept = parsed.filter(F.col("kind").isin("access", "error") & ~is_late(after_seconds))
    counts = event_partial_counts(kept, seconds)
    return event_flags(counts, seconds)


def event_partial_counts(kept: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    start = W.window_start(F.col("event_ts"), seconds)
    return kept.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if((F.col("kind") == "access") & (F.col("status_code") == 404)).alias("not_found_requests"),
    )


def event_flags(counts: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    return counts.select(
        "window_start",
        W.window_end(F.col("window_start"), seconds).alias("window_end"),
        "request_count",
        W.rate(F.col("request_count"), seconds).alias("rate"),
        W.is_spike(F.col("request_count"), seconds).alias("is_spike"),
        "not_found_requests",
        W.is_flood(F.col("not_found_requests")).alias("is_flood"),
    )


def missed_alerts(parsed: DataFrame, seconds: int = W.WINDOW_SECONDS,
                  after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Spikes and floods that show only once late lines are counted too.

    One pass counts each window with and without its late lines.
    """
    lines = parsed.filter(F.col("kind").isin("access", "error"))
    missing = (F.col("kind") == "access") & (F.col("status_code") == 404)
    in_time = ~is_late(after_seconds)
    counts = lines.groupBy(W.window_start(F.col("event_ts"), seconds).alias("window_start")).agg(
        F.count_if(in_time).alias("lines_seen"), F.count(F.lit(1)).alias("lines"),
        F.count_if(in_time & missing).alias("missing_seen"), F.count_if(missing).alias("missing"))
    kind = lambda name, seen, all_, flag: F.struct(
        F.lit(name).alias("kind"), F.col(seen).alias("monitor_count"), F.col(all_).alias("complete_count"),
        (flag(F.col(all_)) & ~flag(F.col(seen))).alias("missed"))
    kinds = F.inline(F.array(kind("spike", "lines_seen", "lines", lambda n: W.is_spike(n, seconds)),
                             kind("flood", "missing_seen", "missing", W.is_flood)))
    return counts.select("window_start", W.window_end(F.col("window_start"), seconds).alias("window_end"), kinds).filter("missed").drop("missed")


def backlog_spikes(parsed: DataFrame, seconds: int = W.WINDOW_SECONDS, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Spikes on broker time, each with its late lines and whether it is one only because of them."""
    late = F.coalesce(F.col("kind").isin("access", "error") & is_late(after_seconds), F.lit(False))
    counts = parsed.groupBy(W.window_start(F.col("broker_ts"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("request_count"), F.count_if(late).alias("late_lines"),
        F.min(F.when(late, F.col("event_ts"))).alias("oldest_event_ts"))
    return counts.filter(W.is_spike(F.col("request_count"), seconds)).select(
        "window_start", W.window_end(F.col("window_start"), seconds).alias("window_end"), "request_count", "late_lines",
        (~W.is_spike(F.col("request_count") - F.col("late_lines"), seconds)).alias("is_backlog"), "oldest_event_ts")


def access_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "access")


def exact_not_found_counts(parsed: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Real 404 requests per event-time window (late lines included), with flood flag."""
    hits = access_lines(parsed).filter(F.col("status_code") == 404)
    counts = hits.groupBy(W.window_start(F.col("event_ts"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("not_found_requests")
    )
    return counts.select(
        "window_start",
        W.window_end(F.col("window_start"), seconds).alias("window_end"),
        "not_found_requests",
        W.is_flood(F.col("not_found_requests")).alias("is_flood"),
    )


def status_class_window_counts(parsed: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Access lines per event-time window and status class."""
    return access_lines(parsed).groupBy(
        W.window_start(F.col("event_ts"), seconds).alias("window_start"),
        status_class(F.col("status_code")).alias("code_type"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def error_rate_per_window(parsed: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Share of failed requests per event-time window."""
    counts = access_lines(parsed).groupBy(
        W.window_start(F.col("event_ts"), seconds).alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_failure(F.col("status_code"))).alias("failed"),
    )
    return counts.withColumn("error_share", F.col("failed") / F.col("requests"))


def bytes_per_window(parsed: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Requests, total and largest response per event-time window."""
    return access_lines(parsed).groupBy(
        W.window_start(F.col("event_ts"), seconds).alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes_sent").alias("total_bytes"),
        F.max("bytes_sent").alias("max_bytes"),
    )


def top_clients_per_window(parsed: DataFrame, top: int = 3, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """The ``top`` busiest addresses per event-time window; ties to the smaller address.

    Counts are aggregated per (window, ip) first.  The rank filter lets Spark
    keep only ``top`` rows per window in each task before the final shuffle.
    """
    counts = access_lines(parsed).groupBy(
        W.window_start(F.col("event_ts"), seconds).alias("window_start"), "ip"
    ).agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("window_start").orderBy(F.col("requests").desc(), F.col("ip").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "ip", "requests")


def client_flood_offenders(parsed: DataFrame, max_errors: int = W.FLOOD_COUNT,
                           seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Per address: 404 requests, share of all 404s, windows it floods alone."""
    hits = access_lines(parsed).filter(F.col("status_code") == 404)
    per_window = hits.groupBy("ip", W.window_start(F.col("event_ts"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_ip = per_window.groupBy("ip").agg(
        F.sum("n").alias("not_found"),
        F.count_if(F.col("n") > max_errors).alias("flood_windows"),
    )
    # Summed from the per-window counts, whose shuffle the main query reuses.
    total = per_window.agg(F.sum("n")).scalar()
    return per_ip.select("ip", "not_found", (F.col("not_found") / total).alias("share"), "flood_windows")


# Arrival-lag buckets, in seconds of broker time after event time:
# early < 0 <= 0-1s < 1 <= 1-10s <= 10 < 10s-1m <= 60 < 1m-10m <= 600 < 10m+.
def lag_bucket(lag) -> Column:
    out = F.when(lag < 0, F.lit("early")).when(lag < 1, F.lit("0-1s")).when(lag <= 10, F.lit("1-10s"))
    out = out.when(lag <= 60, F.lit("10s-1m")).when(lag <= 600, F.lit("1m-10m"))
    return out.otherwise(F.lit("10m+"))


def late_arrival_profile(parsed: DataFrame) -> DataFrame:
    """How long parsed lines take to reach the broker, bucketed, with shares."""
    lines = parsed.filter(F.col("kind").isin("access", "error"))
    counts = lines.groupBy(lag_bucket(lag_seconds()).alias("lag_bucket")).agg(F.count(F.lit(1)).alias("lines"))
    # At most six bucket rows remain, so one unpartitioned window is enough.
    total = F.sum("lines").over(Window.partitionBy())
    return counts.select("lag_bucket", "lines", (F.col("lines") / total).alias("share"))


def silent_windows(records: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Ingest-time windows with no record between the first and the last record.

    The range of windows is generated per UTC day (one row per day, then one
    row per window of that day), so a long span is built by many tasks, and
    the busy windows are removed with an anti join.
    """
    per_day = W.SECONDS_PER_DAY // seconds
    busy = records.select(W.window_slot(W.window_start(F.col("broker_ts"), seconds), seconds).alias("slot")).distinct()
    bounds = busy.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    days = bounds.select(
        "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / per_day), F.floor(F.col("hi") / per_day))).alias("day"),
    )
    slots = days.repartition("day").select(
        F.explode(
            F.sequence(
                F.greatest(F.col("lo"), F.col("day") * per_day),
                F.least(F.col("hi"), F.col("day") * per_day + per_day - 1),
            )
        ).alias("slot")
    )
    empty = slots.join(busy, "slot", "left_anti")
    start = F.timestamp_seconds(F.col("slot") * seconds)
    return empty.select(start.alias("window_start"), W.window_end(start, seconds).alias("window_end"))


def first_copies(records: DataFrame) -> DataFrame:
    """One row per distinct payload: its earliest record and number of copies.

    Byte equality decides copies.  Each task pre-aggregates its payloads, so a
    payload repeated in a third of all records still shuffles one row per task.
    """
    firsts = records.filter(F.col("payload").isNotNull()).groupBy("payload").agg(
        F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return firsts.select(
        F.col("first.kafka_partition").alias("kafka_partition"),
        F.col("first.kafka_offset").alias("kafka_offset"),
        F.col("first.broker_ts").alias("broker_ts"),
        "payload",
        "copies",
    )


# Delay buckets of repeated payloads after their first copy, in seconds:
# 0-1s < 1 <= 1-10s < 10 <= 10s-1m < 60 <= 1m-10m < 600 <= 10m+.
def delay_bucket(delay) -> Column:
    return (
        F.when(delay < 1, F.lit("0-1s")).when(delay < 10, F.lit("1-10s"))
        .when(delay < 60, F.lit("10s-1m")).when(delay < 600, F.lit("1m-10m")).otherwise(F.lit("10m+"))
    )


def retry_delay_profile(records: DataFrame) -> DataFrame:
    """How long after the first copy repeated payloads arrive, bucketed.

    Each later copy of a payload (same bytes, not NULL) counts once, with its
    broker-time delay after the payload's earliest record.  The earliest
    times come from a partially aggregated group-by joined back on the
    payload; adaptive execution splits a payload that holds a large share of
    the topic across tasks.
    """
    recs = records.filter(F.col("payload").isNotNull()).select(
        "payload", "broker_ts", "kafka_partition", "kafka_offset"
    )
    first = recs.groupBy("payload").agg(
        F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).filter(F.col("copies") > 1)
    later = recs.join(first, "payload").filter(
        F.struct("broker_ts", "kafka_partition", "kafka_offset") != F.col("first")
    )
    delay = (F.unix_micros("broker_ts") - F.unix_micros(F.col("first.broker_ts"))) / 1_000_000.0
    return later.groupBy(delay_bucket(delay).alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(delay).alias("max_delay_seconds"),
    )
