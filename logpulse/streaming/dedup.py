"""Dropping producer retries from the log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StructField, StructType, TimestampType,
)

from logpulse.streaming.ledger import read_batches, write_batch
from logpulse.streaming.monitor import start_query

FIRST = StructType([
    StructField("broker_ts", TimestampType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
])

COPIES_LEDGER = StructType([
    StructField("payload", BinaryType()),
    StructField("first", FIRST),
    StructField("copies", LongType()),
])


def count_copies(records: DataFrame) -> DataFrame:
    """Per payload: the earliest record and the number of copies."""
    return records.filter(F.col("payload").isNotNull()).groupBy("payload").agg(
        F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )


def start_dedup(records: DataFrame, ledger_path: str, checkpoint: str, *, trigger: str = "5 seconds",
                available_now: bool = False, name: str | None = None,
                state_partitions: int | None = None) -> StreamingQuery:
    """Start the retry filter; each batch adds its own copies to the ledger.

    Nothing is kept between batches, so no record is ever too late to count.
    """
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(count_copies(batch), ledger_path, batch_id)
    )
    return start_query(writer, checkpoint, trigger, available_now, name,
                       state_partitions=state_partitions, spark=records.sparkSession)


def kept_records(spark: SparkSession, ledger_path: str) -> DataFrame:
    """One row per distinct payload: the earliest record and all its copies."""
    ledger = read_batches(spark, ledger_path, COPIES_LEDGER)
    merged = ledger.groupBy("payload").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
    return merged.select(
        F.col("first.kafka_partition").alias("kafka_partition"),
        F.col("first.kafka_offset").alias("kafka_offset"),
        F.col("first.broker_ts").alias("broker_ts"),
        "payload",
        F.col("copies").cast("long").alias("copies"),
    )
