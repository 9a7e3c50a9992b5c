"""Thresholds, window edges, empty input and parse-inverts-render, on made-up rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logpulse.functions import loglines as L
from logpulse.functions.payloads import encode_line
from logpulse.operators import ledger, metrics, topic, traffic

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

# Log lines made up for these tests (edge cases of the two layouts).
EDGE_LINES = [
    '10.0.0.1 - - [01/Jan/2024/00/00/00] "GET / HTTP/2.0" 200 512 "-" "curl/8.4.0"',
    '10.0.0.2 - - [01/Jan/2024/00/00/01] "GET /cart HTTP/2.0" 200 4040 "-" "curl/8.4.0"',
    '10.0.0.3 - specified user [01/Jan/2024/00/00/04] "PUT /login HTTP/2.0" 404 300 "-" "curl/8.4.0"',
    '10.0.0.3 specified user [01/Jan/2024/00/00/04] 404 "-" "curl/8.4.0" "NotFound: Requested resource could not be found" "/login"',
    '10.0.0.4 - guest [01/Jan/2024/00/00/05] "GET /search?q=laptop&page=2 HTTP/2.0" 302 900 "https://example.com/" "Wget/1.21.3 (linux-gnu)"',
    "not a log line",
    '10.0.0.5 - - [31/Feb/2024/00/00/05] "GET / HTTP/2.0" 200 1 "-" "x"',
    '10.0.0.6 - - [01/Jan/2024/00/00/05] "GET / HTTP/2.0" 200 99999999999999999999 "-" "x"',
]


def _records(spark, lines, times=None):
    times = times or [T0 + dt.timedelta(seconds=i) for i in range(len(lines))]
    rows = [(0, i, times[i], "t", None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, broker_ts timestamp, "
                                     "topic_name string, msg_key binary, line string")
    return df.select("kafka_partition", "kafka_offset", "broker_ts", "topic_name", "msg_key",
                     encode_line(F.col("line")).alias("payload"))


def test_edge_lines_parse_as_documented(spark):
    parsed = topic.parse_records(_records(spark, EDGE_LINES), extra=("parse_failure",)).orderBy("kafka_offset")
    rows = parsed.collect()
    assert [r.kind for r in rows] == ["access", "access", "access", "error", "access", "malformed",
                                      "malformed", "malformed"]
    assert rows[2].user_name == "specified user" and rows[3].user_name == "specified user"
    assert rows[3].error_type == "NotFound" and rows[3].endpoint == "/login"
    assert [r.parse_failure for r in rows[5:]] == ["no_layout", "bad_time", "bad_time"]
    assert rows[4].event_ts == T0 + dt.timedelta(seconds=5)


def test_substring_and_exact_404_counts(spark):
    recs = _records(spark, EDGE_LINES[:6], [T0] * 6)
    counts = traffic.ingest_window_counts(recs).collect()[0]
    assert counts.request_count == 6 and counts.error_404s == 3  # 4040, the 404 and its error line
    exact = traffic.exact_not_found_counts(topic.parse_records(recs)).collect()
    assert sum(r.not_found_requests for r in exact) == 1


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(1, b, T0 + dt.timedelta(seconds=w), T0 + dt.timedelta(seconds=w + 5), n, e, T0) for b, w, n, e in rows],
        "run_id long, batch_id long, window_start timestamp, window_end timestamp, "
        "request_count long, error_404s long, written_at timestamp",
    )


def test_spike_and_flood_thresholds_are_strict(spark):
    cw = ledger.current_windows(_ledger(spark, [(0, 0, 15, 5), (0, 5, 16, 6)])).orderBy("window_start").collect()
    assert [(r.rate, r.is_spike, r.is_flood) for r in cw] == [(3.0, False, False), (3.2, True, True)]


def test_window_edge_belongs_to_the_next_window(spark):
    times = [T0 + dt.timedelta(seconds=4, microseconds=999_999), T0 + dt.timedelta(seconds=5)]
    rows = traffic.ingest_window_counts(_records(spark, EDGE_LINES[:2], times)).orderBy("window_start").collect()
    assert [(r.window_start, r.request_count) for r in rows] == [(T0, 1), (T0 + dt.timedelta(seconds=5), 1)]


def test_empty_input_gives_no_rows(spark):
    empty = _ledger(spark, []).limit(0)
    assert ledger.current_windows(empty).count() == 0
    assert metrics.metrics_snapshot(ledger.current_windows(empty)).count() == 0
    assert traffic.ingest_window_counts(_records(spark, ["x"]).limit(0)).count() == 0


def test_cumulative_updates_count_once(spark):
    # Batches 0 and 1 both update window 0 (3 then 4 lines): current is 4, literal sum is 7.
    led = _ledger(spark, [(0, 0, 3, 1), (1, 0, 4, 1), (1, 5, 1, 0)])
    snap = metrics.metrics_snapshot(ledger.current_windows(led)).collect()[0]
    literal = ledger.literal_metrics(led).collect()[0]
    assert snap.total_messages == 5 and literal.total_messages == 8
    assert literal.flood_404 == 1  # the second update of window 0 did not raise its 404 count


text = st.text(alphabet=st.characters(blacklist_characters='"\n\r', blacklist_categories=("Cs", "Cc")),
               min_size=1, max_size=12)
token = st.text(alphabet=st.characters(whitelist_categories=("Lu", "Ll", "Nd"), max_codepoint=0x2FF),
                min_size=1, max_size=10)


@settings(max_examples=25, deadline=None)
@given(
    ip=token, user=token, method=st.sampled_from(["GET", "POST", "PUT", "DELETE"]),
    endpoint=token.map(lambda t: "/" + t), status=st.integers(100, 599), size=st.integers(0, 10**12),
    referrer=text, agent=text, seconds=st.integers(0, 10**8),
)
def test_parsing_inverts_rendering(spark, ip, user, method, endpoint, status, size, referrer, agent, seconds):
    ts = T0 + dt.timedelta(seconds=seconds)
    df = spark.createDataFrame(
        [(ip, "-", user, ts, method, endpoint, "HTTP/2.0", status, size, referrer, agent)],
        "ip string, ident string, user_name string, ts timestamp, method string, endpoint string, "
        "protocol string, status_code int, bytes_sent long, referrer string, user_agent string",
    )
    c = F.col
    line = L.render_access_line(c("ip"), c("ident"), c("user_name"), c("ts"), c("method"), c("endpoint"),
                                c("protocol"), c("status_code"), c("bytes_sent"), c("referrer"), c("user_agent"))
    parsed = topic.parse_lines(df.select(line.alias("log_line"))).collect()[0]
    assert parsed.kind == "access"
    assert (parsed.ip, parsed.user_name, parsed.event_ts, parsed.method, parsed.endpoint) == (ip, user, ts, method, endpoint)
    assert (parsed.status_code, parsed.bytes_sent, parsed.referrer, parsed.user_agent) == (status, size, referrer, agent)


def test_fleet_snapshot_starts_at_zero(spark):
    empty = ledger.current_windows(_ledger(spark, []).limit(0))
    row = metrics.fleet_snapshot(empty).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0.0, "", 0)]
    full = ledger.current_windows(_ledger(spark, [(0, 0, 16, 6), (1, 5, 2, 0)]))
    assert tuple(metrics.fleet_snapshot(full).collect()[0]) == (18, 1, 0.4, "00:00:05 - 00:00:10", 1)


def test_redirect_chains_on_made_up_links(spark):
    from logpulse.operators.errors import resolve_redirect_chains

    # Requests made up for this test: (request_id, follows_id, status_code).
    links = [
        (1, None, 302), (2, 1, 301), (3, 2, 307), (4, 3, 200), (5, 4, 200),   # chain 5->4->3->2->1
        (6, 999, 200),                                                       # names no stored request
        (7, 7, 302),                                                         # follows itself
        (8, 9, 302), (9, 8, 302), (10, 9, 200),                              # cycle 8<->9 with a tail 10
        (11, 12, 200), (12, None, 200),                                      # link to a non-redirect root
        (2, 1, 301),                                                         # a stored copy
    ]
    df = spark.createDataFrame(
        [(i, f, s, dt.datetime(2024, 1, 1)) for i, f, s in links],
        "request_id long, follows_id long, status_code int, ts timestamp",
    )
    got = {r.request_id: (r.root_id, r.depth, r.all_redirects) for r in resolve_redirect_chains(df).collect()}
    assert got == {
        2: (1, 1, True), 3: (1, 2, True), 4: (1, 3, True), 5: (1, 4, False),
        6: (None, 0, None), 7: (None, None, None), 8: (None, None, None),
        9: (None, None, None), 10: (None, None, None), 11: (12, 1, False),
    }


def test_window_counts_sum_to_rows_and_ignore_partitioning(spark, small_dir):
    from logpulse.sources import read_table

    recs = read_table(spark, small_dir, "log_messages")
    counts = traffic.ingest_window_counts(recs)
    assert counts.agg(F.sum("request_count")).first()[0] == recs.count()
    shuffled = traffic.ingest_window_counts(recs.repartition(7, "kafka_offset"))
    assert sorted(counts.collect()) == sorted(shuffled.collect())
    parsed = topic.parse_records(recs)
    exact = traffic.exact_not_found_counts(parsed)
    exact_shuffled = traffic.exact_not_found_counts(topic.parse_records(recs.repartition(5)))
    assert sorted(exact.collect()) == sorted(exact_shuffled.collect())


def test_episode_across_midnight_is_one_episode(spark):
    from logpulse.operators import episodes

    # Windows made up for this test: spikes from 23:59:50 to 00:00:10, a gap, then one more.
    base = dt.datetime(2024, 1, 1, 23, 59, 50)
    starts = [base + dt.timedelta(seconds=5 * k) for k in range(4)] + [base + dt.timedelta(seconds=40)]
    rows = [(1, 0, s, s + dt.timedelta(seconds=5), 20 + k, 0, T0) for k, s in enumerate(starts)]
    led = spark.createDataFrame(rows, "run_id long, batch_id long, window_start timestamp, window_end timestamp, "
                                      "request_count long, error_404s long, written_at timestamp")
    got = sorted(tuple(r) for r in episodes.spike_episodes(ledger.current_windows(led)).collect())
    assert got == [
        (1, base, base + dt.timedelta(seconds=20), 4, 20 + 21 + 22 + 23, 23),
        (1, base + dt.timedelta(seconds=40), base + dt.timedelta(seconds=45), 1, 24, 24),
    ]


def test_history_carries_totals_across_midnight(spark):
    # Windows made up for this test, on both sides of midnight, in two runs.
    base = dt.datetime(2024, 1, 1, 23, 59, 50)
    rows = []
    for run in (1, 2):
        for k in range(5):
            s = base + dt.timedelta(seconds=5 * k)
            rows.append((run, k, s, s + dt.timedelta(seconds=5), 10 * run + k, k, T0))
    led = spark.createDataFrame(rows, "run_id long, batch_id long, window_start timestamp, window_end timestamp, "
                                      "request_count long, error_404s long, written_at timestamp")
    hist = metrics.metrics_history(ledger.current_windows(led)).orderBy("run_id", "seq").collect()
    for run in (1, 2):
        mine = [r for r in hist if r.run_id == run]
        assert [r.total_messages for r in mine] == [sum(10 * run + j for j in range(k + 1)) for k in range(5)]
        assert [r.flood_404 for r in mine] == [0, 1, 2, 3, 4]
