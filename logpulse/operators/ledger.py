"""The ledger of a window monitor: one row per window changed in a micro-batch.

Rows carry (run_id, batch_id, window_start, window_end, request_count,
error_404s, written_at).  Counts are cumulative and never fall; a batch may be
written again after a restart (later ``written_at``, same counts) or stored
twice.  ``run_id`` separates checkpoints: batch ids restart at 0 in each run,
so every key below includes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions import windows as W
from logpulse.operators.ordered import Prefix, blocked_prefix

LEDGER_COLUMNS = [
    "run_id", "batch_id", "window_start", "window_end", "request_count", "error_404s", "written_at",
]

# Batch ids per block of the gap scan: about a day of 5-second triggers.
BATCH_BLOCK = 17_280


def upsert_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger as idempotent per-batch writes leave it.

    Of each (run_id, batch_id) only the latest write survives; identical rows
    of that write count once.  Applying it twice changes nothing.  The latest
    write time per batch comes from a partially aggregated group-by and is
    applied with a semi join, so even a backlog replayed as one huge batch is
    never gathered into a single task (adaptive execution broadcasts the small
    side or splits a skewed partition).
    """
    rows = ledger.select(*LEDGER_COLUMNS)
    latest = rows.groupBy("run_id", "batch_id").agg(F.max("written_at").alias("written_at"))
    kept = rows.join(latest, ["run_id", "batch_id", "written_at"], "left_semi")
    return kept.dropDuplicates(["run_id", "batch_id", "window_start"])


def current_windows(ledger: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """The current count of every window of every run, with rate and flags.

    Counts are cumulative, so the current value is the largest stored; replayed
    and repeated rows change nothing.  One hash exchange on (run_id, window_start) serves both steps:
    the per-batch step groups on a superset of those keys.
    """
    per_batch = ledger.repartition("run_id", "window_start").groupBy("run_id", "window_start", "batch_id").agg(
        F.max("window_end").alias("window_end"),
        F.max("request_count").alias("request_count"),
        F.max("error_404s").alias("error_404s"),
    )
    per_window = per_batch.groupBy("run_id", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.max("request_count").alias("request_count"),
        F.coalesce(F.max("error_404s"), F.lit(0)).cast("long").alias("error_404s"),
        F.max("batch_id").alias("last_batch_id"),
        F.count(F.lit(1)).alias("updates"),
    )
    return with_flags(per_window, seconds)


def with_flags(windows: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Add rate, is_spike and is_flood to window counts."""
    return windows.select(
        *windows.columns,
        W.rate(F.col("request_count"), seconds).alias("rate"),
        W.is_spike(F.col("request_count"), seconds).alias("is_spike"),
        W.is_flood(F.col("error_404s")).alias("is_flood"),
    )


def batch_gaps(ledger: DataFrame) -> DataFrame:
    """Ranges of batch ids missing between each run's first and last stored batch."""
    batches = ledger.select("run_id", "batch_id").distinct()
    scanned = blocked_prefix(
        batches,
        keys=["run_id"],
        block=F.floor(F.col("batch_id") / BATCH_BLOCK),
        order=["batch_id"],
        prefixes=[Prefix("prev_batch", F.col("batch_id"), "max", inclusive=False)],
    )
    gaps = scanned.filter(F.col("prev_batch").isNotNull() & (F.col("batch_id") - F.col("prev_batch") > 1))
    return gaps.select(
        "run_id",
        (F.col("prev_batch") + 1).alias("first_missing"),
        (F.col("batch_id") - 1).alias("last_missing"),
        (F.col("batch_id") - F.col("prev_batch") - 1).alias("missing_count"),
    )


def _earlier_max_404(df: DataFrame) -> Column:
    """Largest non-NULL error_404s of the same window in strictly earlier batches."""
    w = (
        Window.partitionBy("run_id", "window_start")
        .orderBy("batch_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.max("error_404s").over(w)


def updates_per_batch(ledger: DataFrame, max_errors: int = W.FLOOD_COUNT) -> DataFrame:
    """Per batch: windows whose 404 count rose in it, and the literal flood test.

    A window's rows form a small group (one per batch that touched it), so the
    window function partitions by window.
    """
    kept = upsert_ledger(ledger)
    rose = kept.select(
        "run_id", "batch_id",
        (
            F.col("error_404s").isNotNull()
            & (F.col("error_404s") > F.coalesce(_earlier_max_404(kept), F.lit(0)))
        ).alias("rose"),
    )
    return rose.groupBy("run_id", "batch_id").agg(F.count_if("rose").alias("count_404")).select(
        "run_id", "batch_id", "count_404", (F.col("count_404") > max_errors).alias("is_flood")
    )


def literal_metrics(ledger: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """The running metrics as the original callbacks fold them: every stored row
    counts, copies and replays included, in write order."""
    rows = ledger.select(
        *LEDGER_COLUMNS,
        _earlier_max_404(ledger).alias("_earlier"),
    )
    rose = (
        F.col("error_404s").isNotNull()
        & (F.col("error_404s") > 0)
        & (F.col("_earlier").isNull() | (F.col("error_404s") > F.col("_earlier")))
    )
    order = F.struct("written_at", "batch_id", "window_start")
    return rows.groupBy("run_id").agg(
        F.sum("request_count").alias("total_messages"),
        F.count_if(W.is_spike(F.col("request_count"), seconds)).alias("spikes_detected"),
        F.max_by(W.rate(F.col("request_count"), seconds), order).alias("latest_rate"),
        F.max_by(W.clock_range(F.col("window_start"), F.col("window_end")), order).alias("latest_window"),
        F.count_if(rose).alias("flood_404"),
    )


def restart_audit(ledger: DataFrame) -> DataFrame:
    """Per run: batches written more than once, and how many extra writes.

    A batch written again after a restart carries a later ``written_at``; a
    batch stored twice repeats its rows.  Both are harmless to the upserted
    ledger but show how often a monitor restarted or retried.
    """
    writes = ledger.groupBy("run_id", "batch_id").agg(
        F.count_distinct("written_at").alias("writes"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("window_start").alias("windows"),
    )
    return writes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("writes") > 1).alias("rewritten_batches"),
        F.sum(F.col("writes") - 1).alias("extra_writes"),
        F.count_if(F.col("rows") > F.col("writes") * F.col("windows")).alias("repeated_batches"),
    )


def window_final_latency(ledger: DataFrame) -> DataFrame:
    """Per window: seconds from its end to the first write of its final count.

    Long latencies mean windows keep changing well after they close: late
    arrivals, or a trigger too slow for the watermark.
    """
    final = ledger.groupBy("run_id", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.max("request_count").alias("request_count"),
        F.min_by("written_at", F.struct(-F.col("request_count"), F.col("written_at"))).alias("final_written_at"),
        F.min("written_at").alias("first_written_at"),
    )
    return final.select(
        "run_id", "window_start", "request_count",
        ((F.unix_micros("first_written_at") - F.unix_micros("window_end")) / 1_000_000.0).alias("first_latency_seconds"),
        ((F.unix_micros("final_written_at") - F.unix_micros("window_end")) / 1_000_000.0).alias("final_latency_seconds"),
    )
