"""Enriching failed requests on the log stream with the static status catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from logpulse.operators import errors
from logpulse.operators import topic as T
from logpulse.streaming.ledger import read_batches, write_batch
from logpulse.streaming.monitor import start_query

ENRICHED = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("event_ts", TimestampType()),
    StructField("ip", StringType()),
    StructField("user_name", StringType()),
    StructField("status_code", IntegerType()),
    StructField("endpoint", StringType()),
    StructField("error_type", StringType()),
    StructField("error_message", StringType()),
])


def enrich_failures(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Access lines of failed requests joined with the catalog.

    The catalog is broadcast; it is bounded by the number of HTTP status codes.
    """
    return errors.failed_stream_requests(T.parse_records(records), catalog)


def start_enrichment(records: DataFrame, catalog: DataFrame, out_path: str, checkpoint: str, *,
                     trigger: str = "5 seconds", available_now: bool = False,
                     name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Join each micro-batch with the static catalog and write it to
    ``{out_path}/batch_id=N``; a retried batch overwrites its folder."""
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(enrich_failures(batch, catalog), out_path, batch_id)
    )
    return start_query(writer, checkpoint, trigger, available_now, name,
                       state_partitions=state_partitions, spark=records.sparkSession)


def read_enriched(spark: SparkSession, out_path: str) -> DataFrame:
    """Every enriched failure written so far."""
    return read_batches(spark, out_path, ENRICHED).drop("batch_id")
