"""Metrics-feed jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

import json

from logpulse.plans import feed_jobs as J
from logpulse.plans import stream_jobs as S
from logpulse.sources import read_table

SPACE = " \t\r\n"


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def reason(line):
    text = line.strip(SPACE)
    if text == "":
        return "blank", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if not _is_int(obj.get("seq")):
        return "no_seq", None
    for k in ["total_messages", "spikes_detected", "flood_404"]:
        if obj.get(k) is not None and not _is_int(obj[k]):
            return "bad_type", None
    if obj.get("latest_rate") is not None and not _is_num(obj["latest_rate"]):
        return "bad_type", None
    if obj.get("latest_window") is not None and not isinstance(obj["latest_window"], str):
        return "bad_type", None
    return None, obj


def _expected(spark, folder):
    rows = read_table(spark, folder, "metric_feed").collect()
    bad, best = {}, {}
    for r in rows:
        why, obj = reason(r.line)
        if why:
            bad[(r.feed_id, r.line_no)] = why
        else:
            key = (obj["seq"], r.line_no)
            if r.feed_id not in best or key > best[r.feed_id][0]:
                best[r.feed_id] = (key, obj)
    labels = {}
    for feed_id, ((seq, _), o) in best.items():
        window = o.get("latest_window")
        labels[feed_id] = (
            feed_id, seq,
            f"Logs/sec: {(o.get('latest_rate') or 0):.2f}",
            f"Total logs: {o.get('total_messages') or 0}",
            f"Spikes detected: {o.get('spikes_detected') or 0}",
            f"404 Floods: {o.get('flood_404') or 0}",
            f"Current window: {'N/A' if window is None else window}",
        )
    return bad, labels


def _check(spark, folder):
    bad, labels = _expected(spark, folder)
    got_bad = {(r.feed_id, r.line_no): r.reason for r in J.feed_line_quarantine(spark, folder).collect()}
    assert got_bad == bad
    got = {r.feed_id: tuple(r) for r in J.dashboard_refresh(spark, folder).collect()}
    assert got == labels


def test_feed_jobs_match_python(spark, mid_dir):
    _check(spark, mid_dir)


def test_feed_jobs_on_odd_rows(spark, odd_dir):
    _check(spark, odd_dir)


def test_dashboard_stream_equals_batch(spark, mid_dir):
    batch = sorted(tuple(r) for r in J.dashboard_refresh(spark, mid_dir).collect())
    stream = sorted(tuple(r) for r in S.dashboard_stream(spark, mid_dir).collect())
    assert batch == stream


def test_made_up_edge_lines(spark):
    # Feed lines made up for this test, covering each rejection reason.
    lines = [
        '{"seq":1,"total_messages":16,"spikes_detected":1,"latest_rate":3.2,"latest_window":"00:00:00 - 00:00:05","flood_404":1}',
        '{"seq":2,"total_messages":3}',
        "{bad", "", "   \r", "7", '{"total_messages":"x"}', '{"seq": 3, "total_messages": "x"}',
        '{"seq": 4.0}', '{"seq": true}', '[1, 2]', '{"seq": 5, "latest_window": 5}',
        '{"seq": 6, "latest_rate": 3}', '{"seq": 7, "latest_window": null}',
    ]
    rows = [(1, i, None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "feed_id bigint, line_no bigint, received_at timestamp, line string")
    from logpulse.operators import feed

    got = {r.line_no: r.reason for r in feed.classify_feed_lines(df).collect()}
    want = {i: reason(line)[0] for i, line in enumerate(lines)}
    assert got == want


def test_feed_jobs_match_sql(spark, mid_dir, odd_dir):
    from tests.compare import assert_same, duck, sql_text

    for folder in (mid_dir, odd_dir):
        con = duck(folder)
        assert_same(J.feed_line_quarantine(spark, folder), con, sql_text("feed_line_quarantine"))
        assert_same(J.dashboard_refresh(spark, folder), con, sql_text("dashboard_refresh"))


def test_a_line_must_be_one_json_value(spark):
    from logpulse.operators.feed import classify_feed_lines

    # Lines made up for this test.
    lines = {'{"seq":1}': None, '{"seq":1} {"seq":2}': "not_json", '{"seq":1}}': "not_json", "1 2": "not_json",
             '{"seq":1}],[{}': "not_json", '{"seq":1},"x":2': "not_json", "[1]": "not_object", "": "blank"}
    df = spark.createDataFrame([(1, i, None, x) for i, x in enumerate(lines)], "feed_id long, line_no long, received_at timestamp, line string")
    assert {r.line: r.reason for r in classify_feed_lines(df).collect()} == lines


def test_nothing_may_follow_a_payload(spark):
    from logpulse.functions.payloads import is_json_string

    df = spark.createDataFrame([('"a"',), ('"a"\u2028',), ('"a"\u0085',)], "p string")
    assert [r[0] for r in df.select(is_json_string(df.p.cast("binary"))).collect()] == [True, False, False]
