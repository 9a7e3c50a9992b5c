"""Batch jobs over the stored log topic (``log_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import causes, errors, patterns, publish, topic, traffic
from logpulse.session import use_utc
from logpulse.sources import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "log_messages")


def _parsed(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return topic.parse_records(_records(spark, folder), extra=extra)


def topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the topic with its decoded log line."""
    return topic.replay_records(_records(spark, folder))


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as a typed row tagged access, error or malformed."""
    return _parsed(spark, folder)


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records that are not readable log lines, with the reason."""
    return topic.malformed_records(_records(spark, folder))


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records, offset range, offset gaps and tombstones per topic partition."""
    return topic.offset_audit(_records(spark, folder))


def silent_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest-time windows with no record between the first and last record."""
    return traffic.silent_windows(_records(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per arrival-lag bucket, with shares."""
    return traffic.late_arrival_profile(_parsed(spark, folder))


def late_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that reached the broker more than 10 seconds after their event time."""
    return traffic.late_lines(_parsed(spark, folder, "log_line"))


def error_line_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Error lines with an unknown status or texts that differ from the catalog."""
    return errors.error_line_issues(_parsed(spark, folder), read_table(spark, folder, "status_catalog"))


def error_access_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Each error line paired with the access line of the same failed request."""
    return errors.match_errors_to_access(_parsed(spark, folder))


def exact_not_found_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Real 404 requests per event-time window, with flood flags."""
    return traffic.exact_not_found_counts(_parsed(spark, folder))


def parsed_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The date-partitioned parsed-log table after merging the whole topic."""
    from logpulse.operators.merge import parsed_log_rows

    return parsed_log_rows(_parsed(spark, folder))


def status_class_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Access lines per event-time window and status class."""
    return traffic.status_class_window_counts(_parsed(spark, folder))


def error_rate_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Share of failed requests per event-time window."""
    return traffic.error_rate_per_window(_parsed(spark, folder))


def bytes_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, total and largest bytes per event-time window."""
    return traffic.bytes_per_window(_parsed(spark, folder))


def top_clients_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest addresses per event-time window."""
    return traffic.top_clients_per_window(_parsed(spark, folder))


def client_flood_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Per address: 404 requests, share of all 404s and windows it floods alone."""
    return traffic.client_flood_offenders(_parsed(spark, folder))


def retry_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delays of repeated payloads after their first copy, bucketed."""
    return traffic.retry_delay_profile(_records(spark, folder))


def error_burst_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The client addresses and endpoints behind each 404 flood."""
    return causes.error_burst_sources(_parsed(spark, folder))


def unknown_line_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Patterns of the lines that the parser cannot read."""
    return patterns.unknown_line_patterns(_parsed(spark, folder, "log_line", "payload", "decode_failure", "parse_failure"))


def missed_alert_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Spikes and 404 floods that the event-time monitor missed, since it sets late lines aside."""
    return traffic.missed_alerts(_parsed(spark, folder))


def backlog_spike_check(spark: SparkSession, folder: str) -> DataFrame:
    """Spikes of the topic, told apart from backlogs of old lines that arrive at once."""
    return traffic.backlog_spikes(_parsed(spark, folder))


def topic_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of stored requests that the topic lacks or repeats, and lines that no request explains."""
    sent = publish.log_lines_for_topic(read_table(spark, folder, "access_requests"), read_table(spark, folder, "status_catalog"))
    return publish.delivery_audit(sent, topic_replay(spark, folder).filter("decoded"))
