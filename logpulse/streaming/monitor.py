"""The window monitors: traffic spikes and 404 floods on ingest time, and the
parsed-line monitor on event time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from logpulse.functions import windows as W
from logpulse.operators import topic as T
from logpulse.operators import traffic
from logpulse.operators.reports import flood_report, traffic_report
from logpulse.sources.topic import with_ingest_time
from logpulse.streaming import window_ledger
from logpulse.streaming.ledger import latest_per_key, read_batches, write_batch

EVENT_LEDGER = StructType([
    StructField("window_start", TimestampType()),
    StructField("request_count", LongType()),
    StructField("not_found_requests", LongType()),
])

# The console view keeps its windows in memory, and forgets those that ended
# this long before the newest record.  The ledger forgets none.
WATERMARK = "1 day"

# Batches after which the ledger is folded into one table: about an hour of 5-second triggers.
COMPACT_EVERY = 720

MEASURES = ("requests", "not_found", "both")


def start_query(stream_writer, checkpoint: str, trigger: str | None = "5 seconds",
                available_now: bool = False, name: str | None = None,
                state_partitions: int | None = None, spark: SparkSession | None = None) -> StreamingQuery:
    """Start a stream with its checkpoint and trigger.

    ``available_now`` processes everything available and stops: backfills,
    replays and tests.  Otherwise the query fires every ``trigger``.

    ``state_partitions`` fixes the number of shuffle and state-store
    partitions of a new checkpoint (a restarted query keeps the number it was
    started with).  A live window monitor holds only a few open windows, so a
    handful is plenty; a replay of a long backlog wants about one per core.
    The session's own setting (of ``spark``) is restored once the query has
    started; the query keeps the value it started with.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    if state_partitions is None:
        return writer.start()
    spark = spark or SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def window_counts(records: DataFrame, measure: str = "both", seconds: int = W.WINDOW_SECONDS,
                  needle: str = traffic.NOT_FOUND_TEXT, time_col: str = "broker_ts") -> DataFrame:
    """Ingest-time window counts of records and/or ``needle`` matches.

    ``measure`` is ``requests`` (all records), ``not_found`` (only records
    whose text contains ``needle``) or ``both`` in one aggregate, which reads
    the records once.  Windows follow ``time_col``.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    matches = traffic.contains_text(F.col("payload"), needle)
    src = records.filter(matches) if measure == "not_found" else records
    none = F.lit(None).cast("long")
    aggregates = {
        "requests": [F.count(F.lit(1)).alias("request_count")],
        "not_found": [F.count(F.lit(1)).alias("error_404s")],
        "both": [F.count(F.lit(1)).alias("request_count"), F.count_if(matches).alias("error_404s")],
    }[measure]
    counted = W.with_window_bounds(src.groupBy(F.window(time_col, f"{seconds} seconds").alias("window")).agg(*aggregates))
    return counted.select(
        "window_start", "window_end",
        (F.col("request_count") if measure != "not_found" else none).alias("request_count"),
        (F.col("error_404s") if measure != "requests" else none).alias("error_404s"),
    )


def _window_batch_writer(ledger_path: str, checkpoint: str, report_path: str | None, measure: str, seconds: int,
                         compact_every: int, after_batch: Callable[[int], None] | None):
    def write(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        run_id = window_ledger.run_of(spark, checkpoint)
        if batch_id and batch_id % compact_every == 0:
            window_ledger.compact(spark, ledger_path, run_id, before_batch=batch_id)
        added = window_counts(records, measure, seconds)
        batch = window_ledger.add_to_totals(added, ledger_path, run_id, batch_id)
        batch.persist()  # written twice: keep the batch's windows instead of recomputing them
        try:
            window_ledger.write_updates(batch, ledger_path, run_id, batch_id)
            if report_path:
                write_batch(monitor_report_lines(batch, measure), report_path, batch_id, fmt="text")
        finally:
            batch.unpersist()
        if after_batch:
            after_batch(run_id)

    return write


def monitor_report_lines(windows: DataFrame, measure: str = "both") -> DataFrame:
    """The console texts of a batch of changed windows, one text row each."""
    flagged = windows.select(
        F.lit(None).cast("long").alias("run_id"), "window_start", "window_end", "request_count",
        "error_404s",
        W.rate(F.col("request_count")).alias("rate"),
        W.is_spike(F.col("request_count")).alias("is_spike"),
    )
    parts = []
    if measure in ("requests", "both"):
        t = traffic_report(flagged)
        parts.append(t.select(F.concat_ws("\n", "report", "alert").alias("value")))
    if measure in ("not_found", "both"):
        f = flood_report(flagged)
        parts.append(f.select(F.concat_ws("\n", "report", "alert").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_window_monitor(records: DataFrame, ledger_path: str, checkpoint: str, *,
                         measure: str = "both", seconds: int = W.WINDOW_SECONDS,
                         trigger: str = "5 seconds", available_now: bool = False,
                         report_path: str | None = None, name: str | None = None,
                         processing_time: bool = False, compact_every: int = COMPACT_EVERY,
                         after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the spike and/or 404 monitor on a stream of topic records.

    Every trigger counts the batch's own records, adds them to the windows'
    stored totals and writes the windows that changed, with cumulative counts,
    to the ledger (``streaming.window_ledger``).  So every record counts,
    however far its topic partition lags, and a batch that runs again replaces
    its earlier write.  Windows follow the broker time, or with
    ``processing_time`` the moment at which the monitor reads a record.

    Report texts go to ``report_path`` when given.  ``after_batch`` is called
    with the run id after each batch.  Stop it with ``query.stop()``.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    if processing_time:
        records = with_ingest_time(records, "broker_ts")
    writer = records.writeStream.foreachBatch(
        _window_batch_writer(ledger_path, checkpoint, report_path, measure, seconds, compact_every, after_batch))
    return start_query(writer, checkpoint, trigger, available_now, name)


def read_window_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The monitor's updates: run and batch id, window, cumulative counts, write time."""
    return window_ledger.read_updates(spark, ledger_path)


def current_monitor_windows(ledger: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Each window's counts as of its run's latest batch, with rate and flags."""
    current = latest_per_key(ledger, ["run_id", "window_start"], ["window_end", "request_count", "error_404s"])
    return current.select(
        "run_id", "window_start", "window_end", "request_count",
        W.rate(F.col("request_count"), seconds).alias("rate"),
        W.is_spike(F.col("request_count"), seconds).alias("is_spike"),
        "error_404s",
        W.is_flood(F.col("error_404s")).alias("is_flood"),
    )


def _event_batch_writer(ledger_path: str, late_path: str, quarantine_path: str,
                        seconds: int, after_seconds: int):
    def write(records: DataFrame, batch_id: int) -> None:
        parsed = T.parse_records(records, extra=("log_line", "payload", "decode_failure", "parse_failure"))
        # Cache only what the three outputs read, not every parsed field, and texts only of lines set aside.
        batch = parsed.select(
            "kafka_partition", "kafka_offset", "broker_ts", "kind", "event_ts", "status_code",
            F.when(traffic.is_late(after_seconds), F.col("log_line")).alias("log_line"),
            F.when(F.col("kind") == "malformed", F.col("payload")).alias("payload"),
            "decode_failure", "parse_failure",
        )
        batch.persist()
        try:
            lines = batch.filter(F.col("kind").isin("access", "error"))
            late = lines.filter(traffic.is_late(after_seconds))
            kept = lines.filter(~traffic.is_late(after_seconds))
            write_batch(traffic.event_partial_counts(kept, seconds), ledger_path, batch_id)
            write_batch(
                late.select("kafka_partition", "kafka_offset", "broker_ts", "event_ts",
                            traffic.lag_seconds().alias("lag_seconds"), "kind", "log_line"),
                late_path, batch_id,
            )
            write_batch(
                batch.filter(F.col("kind") == "malformed").select(
                    "kafka_partition", "kafka_offset", "broker_ts",
                    F.coalesce("decode_failure", "parse_failure").alias("reason"), "payload",
                ),
                quarantine_path, batch_id,
            )
        finally:
            batch.unpersist()

    return write


def start_event_time_monitor(records: DataFrame, out_path: str, checkpoint: str, *,
                             seconds: int = W.WINDOW_SECONDS,
                             late_after_seconds: int = traffic.LATE_AFTER_SECONDS,
                             trigger: str = "5 seconds", available_now: bool = False,
                             name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start the event-time monitor: parse lines, count them by their own time.

    Each micro-batch is decoded and parsed once (spread over all cores when
    the batch arrives in few partitions) and split three ways:
    in-time lines add their per-window counts to ``{out}/ledger``, lines that
    reached the broker more than ``late_after_seconds`` after their event time
    go to ``{out}/late``, unreadable records go to ``{out}/quarantine``.  The
    lateness bound is decided per line, so the result does not depend on how
    records are cut into batches.  The ledger holds each batch's additions;
    the current count of a window is their sum.
    """
    writer = records.writeStream.foreachBatch(
        _event_batch_writer(f"{out_path}/ledger", f"{out_path}/late", f"{out_path}/quarantine",
                            seconds, late_after_seconds)
    )
    return start_query(writer, checkpoint, trigger, available_now, name,
                       state_partitions=state_partitions, spark=records.sparkSession)


def current_event_windows(spark: SparkSession, out_path: str, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Current event-time window counts: the sum of every batch's additions."""
    ledger = read_batches(spark, f"{out_path}/ledger", EVENT_LEDGER)
    counts = ledger.groupBy("window_start").agg(
        F.sum("request_count").alias("request_count"),
        F.sum("not_found_requests").alias("not_found_requests"),
    )
    return traffic.event_flags(counts, seconds)


def start_report_view(records: DataFrame, checkpoint: str, *, measure: str = "both",
                      seconds: int = W.WINDOW_SECONDS, watermark: str = WATERMARK,
                      trigger: str = "5 seconds", sink: str = "console",
                      available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Print the report and alert texts of changed windows on every trigger.

    A live view for operators: ``sink="console"`` prints to the driver log,
    ``sink="memory"`` keeps the texts in table ``name`` for inspection.
    """
    counts = window_counts(records.withWatermark("broker_ts", watermark), measure, seconds)
    texts = monitor_report_lines(counts, measure)
    writer = texts.writeStream.outputMode("update").format(sink)
    if sink == "console":
        writer = writer.option("truncate", "false")
    return start_query(writer, checkpoint, trigger, available_now, name)
