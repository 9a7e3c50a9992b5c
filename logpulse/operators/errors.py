"""Failed requests: the error table, catalog lookups and error-line checks.

The status catalog maps an HTTP status code to an error type and message.  It
has at most one row per code and codes lie in 100-599, so it never exceeds 500
rows: joins against it broadcast it and never shuffle the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.status import is_failure, is_redirect
from logpulse.session import checkpoint_root
from logpulse.operators.requests import distinct_requests

ERROR_RECORD = [
    "request_id", "ip", "user_name", "ts", "status_code", "referrer", "user_agent",
    "error_type", "error_message", "endpoint",
]


def catalog_lookup(catalog: DataFrame) -> DataFrame:
    """The catalog prepared for a broadcast join (bounded: one row per status code)."""
    return F.broadcast(catalog.select("status_code", "error_type", "error_message"))


def enrich_errors(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add error_type and error_message by status code; unknown codes keep NULLs."""
    return df.join(catalog_lookup(catalog), "status_code", "left")


def failed_request_records(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every failed request (status 400-599) as an error record with catalog texts."""
    failed = distinct_requests(
        requests.filter(is_failure(F.col("status_code"))),
        "ip", "user_name", "ts", "status_code", "referrer", "user_agent", "endpoint",
    )
    return enrich_errors(failed, catalog).select(*ERROR_RECORD)


def unknown_status_codes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Failure codes with no catalog row: how many requests and when."""
    failed = requests.filter(is_failure(F.col("status_code"))).select("request_id", "status_code", "ts")
    unknown = failed.join(F.broadcast(catalog.select("status_code")), "status_code", "left_anti")
    return distinct_requests(unknown).groupBy("status_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def error_line_issues(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Error lines whose status has no catalog row, or whose texts differ from it."""
    errors = parsed.filter(F.col("kind") == "error").select(
        "kafka_partition", "kafka_offset", "status_code", "error_type", "error_message"
    )
    cat = F.broadcast(catalog.select(
        "status_code",
        F.col("error_type").alias("cat_type"),
        F.col("error_message").alias("cat_message"),
        F.lit(True).alias("known"),
    ))
    joined = errors.join(cat, "status_code", "left")
    issue = (
        F.when(F.col("known").isNull(), F.lit("unknown_status"))
        .when(
            ~F.col("error_type").eqNullSafe(F.col("cat_type"))
            | ~F.col("error_message").eqNullSafe(F.col("cat_message")),
            F.lit("mismatch"),
        )
    )
    return joined.select(
        "kafka_partition", "kafka_offset", "status_code", "error_type", "error_message", issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def failed_stream_requests(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Access lines of failed requests (status 400-599) with catalog texts."""
    failed = parsed.filter((F.col("kind") == "access") & is_failure(F.col("status_code"))).select(
        "kafka_partition", "kafka_offset", "event_ts", "ip", "user_name", "status_code", "endpoint"
    )
    return enrich_errors(failed, catalog).select(
        "kafka_partition", "kafka_offset", "event_ts", "ip", "user_name", "status_code", "endpoint",
        "error_type", "error_message",
    )


# Fields that identify one request in both its access line and its error line.
REQUEST_IDENTITY = ["ip", "user_name", "event_ts", "status_code", "endpoint", "referrer", "user_agent"]


def match_errors_to_access(parsed: DataFrame) -> DataFrame:
    """Pair each error line with the access line of the same failed request.

    Candidates share every identity field; the one nearest in broker time wins,
    ties to the smaller (partition, offset).  This is an as-of join: both kinds
    are merged per identity and scanned once in broker-time order, taking the
    last access line at or before each error line and the first one after it.  No pairs are enumerated, so a burst of identical
    requests costs linear time.  Access lines with the same identity and
    broker time are first reduced to the one with the smallest position.
    """
    access = (
        parsed.filter(F.col("kind") == "access")
        .groupBy(*REQUEST_IDENTITY, "broker_ts")
        # Among access lines with the same broker time the smaller position wins.
        .agg(F.min(F.struct("kafka_partition", "kafka_offset")).alias("acc"))
        .select(*REQUEST_IDENTITY, "broker_ts", F.lit(0).alias("side"),
                F.struct(F.col("broker_ts").alias("ts"), F.col("acc.kafka_partition").alias("kafka_partition"),
                         F.col("acc.kafka_offset").alias("kafka_offset")).alias("acc"),
                F.lit(None).cast("int").alias("err_partition"),
                F.lit(None).cast("long").alias("err_offset"))
    )
    errors = parsed.filter(F.col("kind") == "error").select(
        *REQUEST_IDENTITY, "broker_ts", F.lit(1).alias("side"),
        F.lit(None).cast(access.schema["acc"].dataType).alias("acc"),
        F.col("kafka_partition").alias("err_partition"),
        F.col("kafka_offset").alias("err_offset"),
    )
    both = access.unionByName(errors)
    # One ordering serves both directions: the last access line so far, and
    # the next access line after the current row.  Access lines sort before
    # error lines at the same broker time, so an equal time counts as before.
    order = Window.partitionBy(*REQUEST_IDENTITY).orderBy("broker_ts", "side", "err_partition", "err_offset")
    scanned = both.select(
        "*",
        F.last("acc", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("before"),
        F.expr("lead(acc, 1) IGNORE NULLS").over(order).alias("after"),
    ).filter(F.col("side") == 1)
    gap_before = F.unix_micros("broker_ts") - F.unix_micros("before.ts")
    gap_after = F.unix_micros("after.ts") - F.unix_micros("broker_ts")
    before_pos = F.struct("before.kafka_partition", "before.kafka_offset")
    after_pos = F.struct("after.kafka_partition", "after.kafka_offset")
    take_before = (
        F.col("after").isNull()
        | (F.col("before").isNotNull() & (
            (gap_before < gap_after) | ((gap_before == gap_after) & (before_pos <= after_pos))
        ))
    )
    best = F.when(take_before, F.col("before")).otherwise(F.col("after"))
    return scanned.select(
        "err_partition", "err_offset",
        best.kafka_partition.alias("acc_partition"),
        best.kafka_offset.alias("acc_offset"),
    )


def resolve_redirect_chains(requests: DataFrame) -> DataFrame:
    """Root and depth of every follow-up request, by pointer jumping.

    Each follow-up links to the stored request named by its ``follows_id``; a
    request whose ``follows_id`` is NULL or names no stored request is a root.
    Every round replaces each unfinished request's jump by its jump composed
    with the jump of the request it reaches, doubling the distance covered, so
    a chain of length d resolves in about log2(d) rounds of one join each.
    Along a chain every distance occurs, so a round that finishes nothing new
    proves the rest lead into cycles; those get NULL results.

    Only follow-ups take part in the rounds: a jump that lands on none of them
    has reached a root.  Finished requests never change again, and each round
    rewrites only the unfinished rows, to the shared checkpoint folder, which
    also cuts the lineage.
    """
    checkpoint_root(requests.sparkSession)
    reqs = distinct_requests(requests, "follows_id", "status_code")
    stored = reqs.select(
        F.col("request_id").alias("target"),
        F.coalesce(is_redirect(F.col("status_code")), F.lit(False)).alias("all_redirects"),
    )
    followups = reqs.filter("follows_id is not null").select(F.col("request_id").alias("id"), F.col("follows_id").alias("target"))
    # target: where the jump from id lands; depth: links followed; done: target is a root.
    start = followups.join(stored, "target", "left").select(
        "id", "target", F.lit(1).alias("depth"), "all_redirects", F.lit(False).alias("done")).checkpoint()
    dangling = start.filter("all_redirects is null")
    active, settled = start.filter("all_redirects is not null"), []
    pending_before = None
    while True:
        pending = active.count()
        if pending == 0 or pending == pending_before:
            break
        pending_before = pending
        everyone = active
        for part in settled:
            everyone = everyone.unionByName(part)
        hop = everyone.select(
            F.col("id").alias("target"),
            F.col("target").alias("h_target"),
            F.col("depth").alias("h_depth"),
            F.col("all_redirects").alias("h_redirects"),
            F.col("done").alias("h_done"),
        )
        moved = active.join(hop, "target", "left").select(
            "id",
            F.coalesce("h_target", "target").alias("target"),
            (F.col("depth") + F.coalesce("h_depth", F.lit(0))).alias("depth"),
            (F.col("all_redirects") & F.coalesce("h_redirects", F.lit(True))).alias("all_redirects"),
            F.coalesce("h_done", F.lit(True)).alias("done"),
        ).checkpoint()
        settled.append(moved.filter("done"))
        active = moved.filter("not done")
    none = lambda kind: F.lit(None).cast(kind)
    final = dangling.select("id", none("long").alias("root_id"), F.lit(0).alias("depth"), none("boolean").alias("all_redirects"))
    for part in [active, *settled]:
        final = final.unionByName(part.select("id", *[F.when(F.col("done"), F.col(c)).alias(name) for c, name in (
            ("target", "root_id"), ("depth", "depth"), ("all_redirects", "all_redirects"))]))
    return final.withColumnRenamed("id", "request_id")
