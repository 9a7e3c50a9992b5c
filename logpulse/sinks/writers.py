"""Writers for job results.

Overwrites are per partition (``partitionOverwriteMode=dynamic``): a rerun or
a retried batch replaces exactly the partitions it produces and leaves the
rest of the table alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.session import checkpoint_root, path_exists


def _dynamic(df: DataFrame):
    return df.write.option("partitionOverwriteMode", "dynamic")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; with ``partition_by``, replace only its partitions."""
    writer = _dynamic(df).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Store a ledger by run and batch; a rewritten batch replaces its earlier write."""
    write_table(ledger, path, ["run_id", "batch_id"])


def compact_windows(windows: DataFrame, path: str, closed_before=None) -> None:
    """Store current windows in a table partitioned by UTC date of the window and run.

    With ``closed_before`` (a timestamp, typically the newest broker time
    minus the watermark delay), only windows that ended by then are written:
    they can no longer change.  Rewriting a run's day replaces it whole, so
    compaction can rerun as windows close, and runs never replace each other's.
    """
    if closed_before is not None:
        windows = windows.filter(F.col("window_end") <= F.lit(closed_before))
    write_table(windows.withColumn("log_date", F.to_date("window_start")), path, ["log_date", "run_id"])


def write_report_text(reports: DataFrame, path: str, columns=("report", "alert")) -> None:
    """Write report texts as text files, one line per line of each text."""
    parts = [F.col(c) for c in columns]
    lines = reports.select(F.explode(F.split(F.concat_ws("\n", *parts), "\n")).alias("value"))
    lines.write.mode("overwrite").text(path)


def write_alert_log(alerts: DataFrame, path: str) -> None:
    """One alert log per run: folder ``run_id=N`` whose files, read in name
    order, list alerts by window start, then kind.

    Rows are range-partitioned on (run_id, window_start, kind) and sorted in
    each task, so no run has to fit in a single task.
    """
    ordered = alerts.repartitionByRange("run_id", "window_start", "kind").sortWithinPartitions(
        "run_id", "window_start", "kind"
    )
    ordered.select("run_id", F.col("alert").alias("value")).write.mode("overwrite").partitionBy("run_id").text(path)


def append_feed_lines(lines: DataFrame, path: str) -> int:
    """Append feed lines (run_id, seq, line) to JSON-lines folders, one per run.

    Lines already stored for the same (run, seq) are skipped, so a rerun adds
    nothing twice.  Only the folders of runs being appended are read back.
    Returns the number of lines appended.
    """
    new = lines.select("run_id", "seq", "line")
    if path_exists(lines.sparkSession, path):
        runs = new.select("run_id").distinct()
        stored = lines.sparkSession.read.text(path).join(runs, "run_id", "left_semi").select(
            F.col("run_id").cast("long").alias("run_id"),
            F.get_json_object("value", "$.seq").cast("long").alias("seq"),
        )
        new = new.join(stored, ["run_id", "seq"], "left_anti")
    new = new.checkpoint()
    count = new.count()
    if count:
        new.select("run_id", F.col("line").alias("value")).write.mode("append").partitionBy("run_id").text(path)
    return count


def upsert(new: DataFrame, path: str, keys: list[str], partition_col: str,
           order: str | None = None) -> None:
    """Merge ``new`` into the keyed table at ``path``, partitioned by ``partition_col``.

    Only partitions that ``new`` touches are read and rewritten.  A key present
    in both keeps the new row (or, with ``order``, the row with the greater
    ``order`` value).  Merging the same rows again changes nothing.  The merged
    partitions are checkpointed first, so the table is never read while it is
    being replaced.
    """
    spark = new.sparkSession
    checkpoint_root(spark)
    incoming = new.withColumn("_new", F.lit(1))
    if path_exists(spark, path):
        touched = new.select(partition_col).distinct()
        old = spark.read.parquet(path).join(touched, partition_col, "left_semi")
        both = old.select(*new.columns).withColumn("_new", F.lit(0)).unionByName(incoming)
    else:
        both = incoming
    rank = [F.col(order).desc()] if order else []
    w = Window.partitionBy(*keys).orderBy(*rank, F.col("_new").desc())
    merged = both.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_new")
    merged = merged.checkpoint()
    write_table(merged, path, [partition_col])


def publish_payloads(payloads: DataFrame, format: str = "kafka", path: str | None = None,
                     topic: str = "weblog-lines", **options: str) -> None:
    """Publish encoded payloads without a key: to the log topic, or to a folder."""
    values = payloads.select(F.col("payload").alias("value"))
    if format == "kafka":
        writer = values.write.format("kafka").option("topic", topic)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        values.write.mode("append").format(format).save(path)


def split_write(df: DataFrame, good_path: str, bad_path: str, is_bad: Column,
                bad_columns: list[str]) -> None:
    """Write rows failing a check to a quarantine table and the rest on unchanged."""
    marked = df.withColumn("_bad", is_bad).checkpoint()
    marked.filter("_bad").select(*bad_columns).write.mode("overwrite").parquet(bad_path)
    marked.filter("not _bad").drop("_bad").write.mode("overwrite").parquet(good_path)
