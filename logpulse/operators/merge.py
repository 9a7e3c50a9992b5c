"""Keyed, date-partitioned tables that reloads never duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARSED_LOG_COLUMNS = [
    "kafka_partition", "kafka_offset", "log_date", "kind", "event_ts", "ip", "user_name",
    "method", "endpoint", "status_code", "bytes_sent", "error_type",
]


def parsed_log_rows(parsed: DataFrame) -> DataFrame:
    """Parsed access and error lines as rows of the parsed-log table."""
    lines = parsed.filter(F.col("kind").isin("access", "error"))
    return lines.withColumn("log_date", F.to_date("event_ts")).select(*PARSED_LOG_COLUMNS)
