"""The window monitor's ledger: what each batch changed, kept apart by run.

A run is one checkpoint: its id comes from the query id that Spark stores
there, so a restarted monitor goes on with its run and a new one never mixes
with it.  ``run_id=R/batch_id=N`` holds the windows that batch ``N`` changed,
with their counts so far.  Rows have the columns of the stored ledger
(``operators.ledger``), so every metrics job can read them.

``compact`` folds a run's batches into one table, in a folder that counts only
once Spark has marked it as complete.  Readers take the newest complete one and
the batches after it.  Nothing is ever replaced or deleted, so compaction can
run while the monitor writes and others read.
"""

from __future__ import annotations

import json
import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import folder_names, path_exists
from logpulse.streaming.ledger import latest_per_key

COUNTS = ["request_count", "error_404s"]
_STORED = "window_start timestamp, window_end timestamp, request_count long, error_404s long, written_at timestamp"
_UPDATES = f"run_id long, batch_id long, {_STORED}"


def run_of(spark: SparkSession, checkpoint: str) -> int:
    """The run id of a started query: a number made from the query id in its checkpoint."""
    stored = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return zlib.crc32(json.loads(stored)["id"].encode())


def _numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The values of the folders ``name=value`` in ``folder``."""
    return sorted(int(f.split("=")[1]) for f in folder_names(spark, folder) if f.startswith(f"{name}="))


def _compacted_to(spark: SparkSession, ledger: str, run_id: int) -> int:
    """The last batch in the newest complete compacted table, or -1."""
    folder = f"{ledger}/_compacted/run_id={run_id}"
    done = [n for n in _numbers(spark, folder, "to_batch") if path_exists(spark, f"{folder}/to_batch={n}/_SUCCESS")]
    return max(done, default=-1)


def read_run(spark: SparkSession, ledger: str, run_id: int, before_batch: int | None = None) -> DataFrame:
    """Updates of one run, at least the latest one of each window, as if only batches before ``before_batch`` existed."""
    last = _compacted_to(spark, ledger, run_id)
    folder = f"{ledger}/run_id={run_id}"
    batches = [n for n in _numbers(spark, folder, "batch_id") if n > last and (before_batch is None or n < before_batch)]
    tables = [spark.createDataFrame([], _UPDATES)]
    if last >= 0:
        tables.append(spark.read.schema(f"batch_id long, {_STORED}").parquet(f"{ledger}/_compacted/run_id={run_id}/to_batch={last}"))
    if batches:
        paths = [f"{folder}/batch_id={n}" for n in batches]
        tables.append(spark.read.schema(f"batch_id long, {_STORED}").option("basePath", folder).parquet(*paths))
    columns = spark.createDataFrame([], _UPDATES).columns
    return reduce(DataFrame.unionByName, [t.withColumn("run_id", F.lit(run_id).cast("long")).select(*columns) for t in tables])


def read_updates(spark: SparkSession, ledger: str) -> DataFrame:
    """Updates of all runs, at least the latest one of each window; an absent ledger reads as empty."""
    runs = [read_run(spark, ledger, run) for run in _numbers(spark, ledger, "run_id")]
    return reduce(DataFrame.unionByName, runs, spark.createDataFrame([], _UPDATES))


def add_to_totals(added: DataFrame, ledger: str, run_id: int, batch_id: int) -> DataFrame:
    """The windows of a batch with their counts so far, this batch's own included."""
    earlier = read_run(added.sparkSession, ledger, run_id, before_batch=batch_id)
    earlier = latest_per_key(earlier, ["window_start"], COUNTS).withColumnsRenamed({c: f"_{c}" for c in COUNTS})
    sums = {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in COUNTS}
    return added.join(earlier, "window_start", "left").withColumns(sums).select("window_start", "window_end", *COUNTS)


def write_updates(batch: DataFrame, ledger: str, run_id: int, batch_id: int) -> None:
    """Store a batch's windows; the same batch written again replaces its earlier write."""
    stamped = batch.withColumn("written_at", F.current_timestamp())
    stamped.write.mode("overwrite").parquet(f"{ledger}/run_id={run_id}/batch_id={batch_id}")


def compact(spark: SparkSession, ledger: str, run_id: int, before_batch: int) -> None:
    """Fold all batches before ``before_batch`` into one table of current counts.

    Only batches that can't run again may be folded: those before the one at work.
    """
    last = before_batch - 1
    if last <= _compacted_to(spark, ledger, run_id):
        return
    current = latest_per_key(read_run(spark, ledger, run_id, before_batch), ["window_start"],
                             ["window_end", *COUNTS, "written_at", "batch_id"])
    current.coalesce(1 + current.count() // 1_000_000).write.mode("overwrite").parquet(
        f"{ledger}/_compacted/run_id={run_id}/to_batch={last}")
