"""A stored table of client summaries per window, to which new requests can be added.

``windows/batch_id=N`` holds one summary per window for the requests that batch
``N`` brought, and ``ids/batch_id=N`` names these requests, so that a copy
loaded later does not count again.  Earlier requests are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType, TimestampType

from logpulse.operators.requests import distinct_requests
from logpulse.operators.sketches import merge_summaries, window_summaries
from logpulse.streaming.ledger import read_batches, write_batch

_IDS = StructType([StructField("request_id", LongType())])
_SUMMARIES = StructType([StructField("window_start", TimestampType()), StructField("requests", LongType()), StructField("clients", BinaryType())])


def add_requests(requests: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch of requests to the summaries; batches are numbered upwards, and one added again replaces itself."""
    spark = requests.sparkSession
    known = read_batches(spark, f"{path}/ids", _IDS).filter(F.col("batch_id") < batch_id)
    new = distinct_requests(requests, "ts", "ip").join(known, "request_id", "left_anti")
    write_batch(window_summaries(new), f"{path}/windows", batch_id)
    write_batch(requests.select("request_id").distinct(), f"{path}/ids", batch_id)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per window, over all batches."""
    return merge_summaries(read_batches(spark, f"{path}/windows", _SUMMARIES), "window_start")
