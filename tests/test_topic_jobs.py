"""Topic jobs against SQL over the same tables, plus decoding laws."""

from __future__ import annotations

import json

import pytest

from logpulse.plans import topic_jobs as J

EXACT = [
    "topic_replay",
    "parse_log_lines",
    "malformed_line_quarantine",
    "topic_offset_audit",
    "silent_windows",
    "late_arrival_profile",
    "late_line_quarantine",
    "error_line_consistency",
    "error_access_matching",
    "exact_not_found_window_counts",
    "parsed_log_merge",
    "status_class_window_counts",
    "error_rate_per_window",
    "bytes_per_window",
    "top_clients_per_window",
    "client_flood_offenders",
    "retry_delay_profile",
    "error_burst_sources",
]


def test_decoded_lines_round_trip(spark, mid_dir):
    for r in J.topic_replay(spark, mid_dir).filter("decoded").select("log_line").collect():
        assert json.loads(json.dumps(r.log_line)) == r.log_line


def test_decoding_agrees_with_json_module(spark, mid_dir):
    from logpulse.sources import read_table

    raw = {(r.kafka_partition, r.kafka_offset): r.payload
           for r in read_table(spark, mid_dir, "log_messages").collect()}
    for r in J.topic_replay(spark, mid_dir).collect():
        payload = raw[(r.kafka_partition, r.kafka_offset)]
        want = None
        if payload is not None:
            try:
                value = json.loads(bytes(payload).decode("utf-8"))
                want = value if isinstance(value, str) else None
            except (UnicodeDecodeError, ValueError):
                want = None
        assert r.decoded == (want is not None)
        assert r.log_line == want
