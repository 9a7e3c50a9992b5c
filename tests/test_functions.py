"""Column functions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from logpulse.functions import loglines as L
from logpulse.functions import windows as W
from logpulse.functions.payloads import decode_failure, decode_payload, encode_line
from logpulse.functions.status import status_class
from logpulse.operators.requests import referrer_host, size_band


def _one(spark, col, schema, value):
    return spark.createDataFrame([(value,)], schema).select(col.alias("x")).first().x


def test_status_classes(spark):
    codes = [100, 200, 299, 301, 404, 418, 500, 599, 600, None]
    df = spark.createDataFrame([(c,) for c in codes], "s int")
    got = [r.x for r in df.select(status_class(F.col("s")).alias("x")).collect()]
    assert got == ["", "success", "success", "redirect", "client_error", "client_error",
                   "server_error", "server_error", "", ""]


def test_size_bands_and_referrer_hosts(spark):
    sizes = [-1, 0, 9_999, 10_000, 499_999, 500_000]
    df = spark.createDataFrame([(s,) for s in sizes], "b long")
    assert [r.x for r in df.select(size_band(F.col("b")).alias("x")).collect()] == [
        "invalid", "small", "small", "medium", "medium", "large"]
    # Referrers made up for this test.
    refs = ["https://Shop.Example/a?b", "http://x.test", "ftp://h#frag", "no-scheme/path", "https://h?x://y"]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    assert [r.x for r in df.select(referrer_host(F.col("r")).alias("x")).collect()] == [
        "shop.example", "x.test", "h", "", "h"]


def test_payload_encoding_round_trip(spark):
    # Lines made up for this test: quotes, backslashes, non-ASCII and control characters.
    lines = ['plain', 'with "quotes" and \\ backslash', 'caf\u00e9 \u03a9 \U0001F600', 'tab\there\nnl', '']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    enc = df.select("line", encode_line(F.col("line")).alias("p"))
    for r in enc.collect():
        assert json.loads(bytes(r.p).decode("utf-8")) == r.line
    back = enc.select("line", decode_payload(F.col("p")).alias("d"), decode_failure(F.col("p")).alias("f"))
    for r in back.collect():
        assert r.d == r.line and r.f is None


def test_decode_failures(spark):
    # Payloads made up for this test, one per failure reason.
    cases = [(None, "null_payload"), (b"\xff\xfe", "not_utf8"), (b"raw text", "not_json_string"),
             (b'{"a": 1}', "not_json_string"), (b'"open', "not_json_string"), (b"", "not_json_string"),
             (b'"a" "b"', "not_json_string"), (b' "ok"\n', None)]
    df = spark.createDataFrame([(bytearray(p) if p is not None else None,) for p, _ in cases], "p binary")
    got = [r.f for r in df.select(decode_failure(F.col("p")).alias("f")).collect()]
    assert got == [want for _, want in cases]


def test_window_helpers(spark):
    ts = dt.datetime(2024, 1, 1, 0, 0, 7, 500_000)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    r = df.select(
        W.window_start(F.col("ts")).alias("s"),
        W.window_end(W.window_start(F.col("ts"))).alias("e"),
        W.clock_range(W.window_start(F.col("ts")), W.window_end(W.window_start(F.col("ts")))).alias("label"),
        L.log_time(F.col("ts")).alias("t"),
    ).first()
    assert r.s == dt.datetime(2024, 1, 1, 0, 0, 5) and r.e == dt.datetime(2024, 1, 1, 0, 0, 10)
    assert r.label == "00:00:05 - 00:00:10" and r.t == "01/Jan/2024/00/00/07"


def test_kafka_columns_map_to_topic_records(spark):
    from logpulse.operators.topic import parse_records
    from logpulse.schemas import TOPIC_RECORDS
    from logpulse.sources.topic import kafka_to_records

    # Rows made up for this test, shaped like the Kafka source's output.
    line = '10.0.0.1 - - [01/Jan/2024/00/00/00] "GET / HTTP/2.0" 200 512 "-" "curl/8.4.0"'
    rows = [(None, bytearray(json.dumps(line).encode()), "weblog-lines", 3, 41, dt.datetime(2024, 1, 1), 0)]
    kafka = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    records = kafka_to_records(kafka)
    assert records.schema == TOPIC_RECORDS or [f.name for f in records.schema] == [f.name for f in TOPIC_RECORDS]
    parsed = parse_records(records).first()
    assert (parsed.kafka_partition, parsed.kafka_offset, parsed.kind, parsed.status_code) == (3, 41, "access", 200)
