"""Explicit schemas of the tables the jobs read and write.

Stream sources need a schema up front, and stating it keeps batch and stream
reads identical.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per HTTP request as the logging client stored it.
ACCESS_REQUESTS = _schema(
    ("request_id", LongType()),
    ("ip", StringType()),
    ("ident", StringType()),
    ("user_name", StringType()),
    ("ts", TimestampType()),
    ("method", StringType()),
    ("endpoint", StringType()),
    ("protocol", StringType()),
    ("status_code", IntegerType()),
    ("bytes_sent", LongType()),
    ("referrer", StringType()),
    ("user_agent", StringType()),
    ("log_format", StringType()),
    ("follows_id", LongType()),
)

# One record of the log topic: Kafka's columns under stable names.
TOPIC_RECORDS = _schema(
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("broker_ts", TimestampType()),
    ("topic_name", StringType()),
    ("msg_key", BinaryType()),
    ("payload", BinaryType()),
)

# Error type and message per HTTP status code.
STATUS_CATALOG = _schema(
    ("status_code", IntegerType()),
    ("error_type", StringType()),
    ("error_message", StringType()),
)

# The ledger: one row per window changed in a monitor's micro-batch.
WINDOW_UPDATES = _schema(
    ("run_id", LongType()),
    ("batch_id", LongType()),
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("request_count", LongType()),
    ("error_404s", LongType()),
    ("written_at", TimestampType()),
)

# Lines received from a monitor's metrics push.
METRIC_FEED = _schema(
    ("feed_id", LongType()),
    ("line_no", LongType()),
    ("received_at", TimestampType()),
    ("line", StringType()),
)

# Parsed log line: access and error layouts share one row shape.
PARSED_LINE_FIELDS = [
    ("kind", StringType()),
    ("ip", StringType()),
    ("user_name", StringType()),
    ("event_ts", TimestampType()),
    ("method", StringType()),
    ("endpoint", StringType()),
    ("protocol", StringType()),
    ("status_code", IntegerType()),
    ("bytes_sent", LongType()),
    ("referrer", StringType()),
    ("user_agent", StringType()),
    ("error_type", StringType()),
    ("error_message", StringType()),
]

# The five running metrics the monitor publishes, plus the feed position.
SNAPSHOT = _schema(
    ("seq", LongType()),
    ("total_messages", LongType()),
    ("spikes_detected", LongType()),
    ("latest_rate", DoubleType()),
    ("latest_window", StringType()),
    ("flood_404", LongType()),
)

__all__ = [
    "ACCESS_REQUESTS",
    "TOPIC_RECORDS",
    "STATUS_CATALOG",
    "WINDOW_UPDATES",
    "METRIC_FEED",
    "PARSED_LINE_FIELDS",
    "SNAPSHOT",
]
