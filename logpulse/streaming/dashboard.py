"""The dashboard as a stream: the newest valid snapshot of each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logpulse.operators import feed
from logpulse.streaming.ledger import latest_per_key, read_batches, write_batch
from logpulse.streaming.monitor import start_query

LABELS = StructType([
    StructField("feed_id", LongType()),
    StructField("seq", LongType()),
    *[StructField(n, StringType()) for n in
      ["rate_label", "total_label", "spikes_label", "floods_label", "window_label"]],
])


def start_dashboard(feed_lines: DataFrame, out_path: str, checkpoint: str, *,
                    trigger: str = "1 second", available_now: bool = False,
                    name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep each feed's newest valid snapshot as lines arrive.

    Invalid lines are skipped; each trigger writes the labels of the feeds
    whose snapshot changed.  The state is one snapshot per feed.
    """
    labels = feed.dashboard_labels(feed.latest_snapshots(feed_lines))
    writer = labels.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, out_path, batch_id)
    )
    return start_query(writer, checkpoint, trigger, available_now, name,
                       state_partitions=state_partitions, spark=feed_lines.sparkSession)


def current_dashboard(spark: SparkSession, out_path: str) -> DataFrame:
    """The labels each feed shows now: those of its latest batch."""
    ledger = read_batches(spark, out_path, LABELS)
    values = [f.name for f in LABELS.fields if f.name != "feed_id"]
    return latest_per_key(ledger, ["feed_id"], values).select("feed_id", *values)
