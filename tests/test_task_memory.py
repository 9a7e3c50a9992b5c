"""Jobs over large tables keep little in each task.  All rows here are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logpulse.operators.anonymise import anonymised_requests
from logpulse.operators.errors import resolve_redirect_chains
from logpulse.operators.publish import log_lines_for_topic
from logpulse.operators.requests import distinct_requests
from logpulse.streaming import monitor


@pytest.fixture
def requests(spark):
    """3,000 requests of one client, one a minute, each for a path and by an agent of its own; every 100th follows the one before."""
    n = F.col("id")
    return spark.range(3000).select(
        n.alias("request_id"), F.lit("192.0.2.1").alias("ip"), F.timestamp_seconds(n * 60).alias("ts"), F.lit(302).alias("status_code"),
        F.concat(F.lit("/"), n).alias("endpoint"), F.concat(F.lit("agent "), n).alias("user_agent"), F.when(n % 100 == 99, n - 1).alias("follows_id"))


def test_copies_are_looked_for_after_the_shuffle_only(requests):
    plan = distinct_requests(requests)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def _kept_rows(monkeypatch, df, method):
    """Record the rows of each table that is kept with ``method``."""
    kept, original = [], getattr(type(df), method)
    monkeypatch.setattr(type(df), method, lambda self, *args: kept.append(self.collect()) or original(self, *args))
    return kept


def test_redirect_rounds_keep_follow_ups_only(requests, monkeypatch):
    kept = _kept_rows(monkeypatch, requests, "checkpoint")
    chains = resolve_redirect_chains(requests)
    assert {len(rows) for rows in kept} == {30}
    assert {(r.request_id - r.root_id, r.depth, r.all_redirects) for r in chains.collect()} == {(1, 1, True)}


def test_event_monitor_keeps_texts_of_late_lines_only(spark, monkeypatch, tmp_path):
    line = '"192.0.2.1 - - [04/May/2026/08/00/00] \\"GET / HTTP/1.1\\" 200 5 \\"-\\" \\"agent\\""'
    records = spark.createDataFrame(
        [(0, k, datetime(2026, 5, 4, 8, minute), "topic", None, bytearray(line, "utf-8")) for k, minute in enumerate([0, 0, 30])],
        "kafka_partition int, kafka_offset long, broker_ts timestamp, topic_name string, msg_key binary, payload binary")
    kept = _kept_rows(monkeypatch, records, "persist")
    monitor._event_batch_writer(*(f"{tmp_path}/{name}" for name in ("ledger", "late", "quarantine")), 5, 10)(records, 0)
    assert sorted((r.kafka_offset, r.log_line is None) for r in kept[0]) == [(0, True), (1, True), (2, False)]
    assert [r.log_line for r in spark.read.parquet(f"{tmp_path}/late").collect()] == [line[1:-1].replace("\\", "")]


def _all_columns(requests):
    text = {c: F.concat(F.lit(c), F.col("request_id")) for c in ("user_name", "ident", "method", "protocol", "referrer", "log_format")}
    return requests.withColumns({**text, "bytes_sent": F.col("request_id")})


def test_export_leaves_unused_columns_behind(requests):
    plan = anonymised_requests(_all_columns(requests), b"made up for this test")._jdf.queryExecution().executedPlan().toString()
    assert "user_name" in plan and "log_format" not in plan


def test_publisher_leaves_unused_columns_behind(spark, requests):
    catalog = spark.createDataFrame([(404, "made up", "made up")], "status_code int, error_type string, error_message string")
    plan = log_lines_for_topic(_all_columns(requests), catalog)._jdf.queryExecution().executedPlan().toString()
    assert "user_name" in plan and "log_format" not in plan


def _published(spark, requests):
    """The lines of requests of which every other one failed."""
    catalog = spark.createDataFrame([(404, "made up", "made up")], "status_code int, error_type string, error_message string")
    status = F.when(F.col("request_id") % 2 == 0, 404).otherwise(302)
    rows = _all_columns(requests).withColumn("status_code", status)
    return log_lines_for_topic(spark.createDataFrame(rows.collect(), rows.schema), catalog)


def _nodes(plan):
    """A plan and all that stands below it."""
    return [plan, *[node for k in range(plan.children().size()) for node in _nodes(plan.children().apply(k))]]


def _shuffled_columns(df):
    """The columns that each shuffle of the plan carries."""
    shuffles = [node for node in _nodes(df._jdf.queryExecution().executedPlan().inputPlan()) if node.nodeName() == "Exchange"]
    return [{node.output().apply(k).name() for k in range(node.output().size())} for node in shuffles]


def test_publisher_shuffles_lines_and_not_their_fields(spark, requests):
    carried = _shuffled_columns(_published(spark, requests))
    assert any("log_line" in columns for columns in carried)
    assert not any(columns & {"ip", "user_agent", "endpoint", "error_message"} for columns in carried)


def test_failures_that_follow_nothing_skip_the_redirect_join(spark, requests):
    plan = _published(spark, requests)._jdf.queryExecution().optimizedPlan()
    joins = [node for node in _nodes(plan) if node.toString().startswith("Join LeftAnti")]
    assert joins and all("isnotnull(follows_id" in node.children().apply(0).toString() for node in joins)
