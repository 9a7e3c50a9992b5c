"""Readers for the stored tables, the log topic and the metrics feed."""

from logpulse.sources.tables import read_table, stream_table
from logpulse.sources.topic import kafka_to_records, read_log_stream, read_logs
from logpulse.sources.feed import read_metrics_feed

__all__ = [
    "read_table",
    "stream_table",
    "kafka_to_records",
    "read_log_stream",
    "read_logs",
    "read_metrics_feed",
]
