"""Analytics over stored requests (the ``access_requests`` shape).

A request stored more than once is the same request: rows that share a
``request_id`` are identical copies.  Every job therefore filters and projects
first and then drops copies with a ``distinct`` over the projected columns
(``request_id`` among them), so the one shuffle that removes copies carries
only the columns the job needs and is never skewed (ids are unique).  Later aggregates run map-side partial aggregation, so a hot
client address or endpoint never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.status import is_failure, status_class
from logpulse.functions import windows as W
from logpulse.session import bound_partitions


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request_id, keeping ``columns`` (all when none are given).

    Copies agree on every column, so a plain ``distinct`` over the projected
    columns (request_id among them) removes them.  It plans as a hash
    aggregate on all kept columns, with no sort; ``dropDuplicates`` on the id
    alone would have to sort every row to pick a ``first`` of each text column.

    Rows are dealt out by id first: nearly all ids differ, so looking for
    copies within each input split would only hold the whole split in memory.
    """
    bound_partitions(requests.sparkSession)
    df = requests.select("request_id", *[c for c in columns if c != "request_id"]) if columns else requests
    return df.repartition("request_id").distinct()


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Request ids stored more than once, with the number of copies."""
    return (
        requests.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def hour_start(ts) -> Column:
    return F.date_trunc("hour", ts)


def status_class_counts(requests: DataFrame) -> DataFrame:
    """Requests and bytes per UTC hour and status class."""
    reqs = distinct_requests(requests, "ts", "status_code", "bytes_sent")
    return (
        reqs.groupBy(hour_start(F.col("ts")).alias("hour_start"), status_class(F.col("status_code")).alias("code_type"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes_sent").alias("total_bytes"))
    )


def hourly_traffic_summary(requests: DataFrame) -> DataFrame:
    """Per UTC hour: requests, distinct clients, failures, 404s and bytes."""
    reqs = distinct_requests(requests, "ts", "ip", "status_code", "bytes_sent")
    per_client = reqs.groupBy(hour_start(F.col("ts")).alias("hour_start"), "ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_failure(F.col("status_code"))).alias("failed"),
        F.count_if(F.col("status_code") == 404).alias("not_found"),
        F.sum("bytes_sent").alias("total_bytes"),
    )
    return per_client.groupBy("hour_start").agg(
        F.sum("requests").alias("requests"),
        F.count("ip").alias("clients"),
        F.sum("failed").alias("failed"),
        F.sum("not_found").alias("not_found"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def named_user_activity(requests: DataFrame) -> DataFrame:
    """Requests, failures and first and last time per signed-in user name.

    The name is trimmed of surrounding white space and otherwise compared
    exactly; anonymous requests (NULL, empty or ``-``) are left out.
    """
    user = F.regexp_replace(F.col("user_name"), r"^\s+|\s+$", "")
    reqs = (
        requests.select("request_id", user.alias("user"), "status_code", "ts")
        .filter(F.col("user").isNotNull() & (F.col("user") != "") & (F.col("user") != "-"))
    )
    return distinct_requests(reqs).groupBy("user").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_failure(F.col("status_code"))).alias("failed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


# Response-size bands: small below 10 kB, medium below 500 kB, large above.
SIZE_BANDS = [("small", 0, 10_000), ("medium", 10_000, 500_000), ("large", 500_000, None)]


def size_band(bytes_sent) -> Column:
    out = F.when(bytes_sent < 0, F.lit("invalid"))
    for name, low, high in SIZE_BANDS:
        cond = bytes_sent >= low if high is None else (bytes_sent >= low) & (bytes_sent < high)
        out = out.when(cond, F.lit(name))
    return out


def response_size_bands(requests: DataFrame) -> DataFrame:
    """Requests and bytes per response-size band."""
    reqs = distinct_requests(requests, "bytes_sent")
    return reqs.groupBy(size_band(F.col("bytes_sent")).alias("band")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes_sent").alias("total_bytes")
    )


def referrer_host(referrer) -> Column:
    """Host of a referring URL: after the first ``://`` up to ``/``, ``?``, ``#``; lower case."""
    return F.when(
        F.instr(referrer, "://") > 0,
        F.lower(F.regexp_extract(referrer, r"://([^/?#]*)", 1)),
    ).otherwise(F.lit(""))


def referrer_summary(requests: DataFrame) -> DataFrame:
    """Requests and distinct clients per referring host."""
    reqs = requests.select("request_id", "ip", "referrer").filter(
        F.col("referrer").isNotNull() & (F.col("referrer") != "-")
    )
    per_client = distinct_requests(reqs).groupBy(referrer_host(F.col("referrer")).alias("host"), "ip").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return per_client.groupBy("host").agg(F.sum("requests").alias("requests"), F.count("ip").alias("clients"))


def method_endpoint_matrix(requests: DataFrame) -> DataFrame:
    """Requests, failures and bytes per upper-cased method and path (query string cut)."""
    reqs = distinct_requests(requests, "method", "endpoint", "status_code", "bytes_sent")
    return reqs.groupBy(
        F.upper("method").alias("method"),
        F.substring_index("endpoint", "?", 1).alias("path"),
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_failure(F.col("status_code"))).alias("failed"),
        F.sum("bytes_sent").alias("total_bytes"),
    )


def user_agent_summary(requests: DataFrame) -> DataFrame:
    """Requests, distinct client addresses and failures per user agent (NULL is a group)."""
    reqs = distinct_requests(requests, "user_agent", "ip", "status_code")
    per_client = reqs.groupBy("user_agent", "ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_failure(F.col("status_code"))).alias("failed"),
    )
    return per_client.groupBy("user_agent").agg(
        F.sum("requests").alias("requests"), F.count("ip").alias("clients"), F.sum("failed").alias("failed")
    )


def endpoint_not_found_ranking(requests: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` endpoints with the most 404s; ties to the smaller endpoint text.

    A global top-k: each partition keeps its best ``top`` rows before the
    final merge, so no task ever sorts all endpoints.
    """
    reqs = distinct_requests(requests.filter(F.col("status_code") == 404).select("request_id", "endpoint"))
    counts = reqs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("not_found"))
    best = counts.orderBy(F.col("not_found").desc(), F.col("endpoint").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(_single_sorted_window()).cast("int")
    )
    return ranked.select("rank", "endpoint", "not_found")


def _single_sorted_window():
    from pyspark.sql import Window

    # Runs over at most ``top`` rows left by the limit above.
    return Window.orderBy(F.col("not_found").desc(), F.col("endpoint").asc())


def request_window_flags(requests: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """Spike and exact 404-flood flags per tumbling window of request time."""
    reqs = distinct_requests(requests, "ts", "status_code")
    start = W.window_start(F.col("ts"), seconds)
    counts = reqs.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("status_code") == 404).alias("not_found"),
    )
    return counts.select(
        "window_start",
        W.window_end(F.col("window_start"), seconds).alias("window_end"),
        "request_count",
        W.rate(F.col("request_count"), seconds).alias("rate"),
        W.is_spike(F.col("request_count"), seconds).alias("is_spike"),
        "not_found",
        W.is_flood(F.col("not_found")).alias("is_flood"),
    )


def invalid_request_reason() -> Column:
    """The first rule a stored request breaks, or NULL.

    A request must meet these rules, checked in this order, to render and
    parse back as an access line: missing_field, bad_method, bad_endpoint,
    bad_status, bad_bytes.
    """
    return (
        F.when(
            F.col("user_name").isNull() | F.col("referrer").isNull() | F.col("user_agent").isNull(),
            F.lit("missing_field"),
        )
        .when(~F.coalesce(F.col("method").rlike(r"^[A-Z]+\z"), F.lit(False)), F.lit("bad_method"))
        .when(
            ~F.coalesce(F.col("endpoint").startswith("/"), F.lit(False))
            | F.coalesce(F.col("endpoint").rlike(r"\s"), F.lit(True)),
            F.lit("bad_endpoint"),
        )
        .when(~F.coalesce(F.col("status_code").between(100, 599), F.lit(False)), F.lit("bad_status"))
        .when(F.coalesce(F.col("bytes_sent") < 0, F.lit(True)), F.lit("bad_bytes"))
    )


def split_invalid_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid requests unchanged, quarantined request ids with the first broken rule)."""
    reqs = distinct_requests(requests)
    flagged = reqs.withColumn("reason", invalid_request_reason())
    good = flagged.filter(F.col("reason").isNull()).drop("reason")
    bad = flagged.filter(F.col("reason").isNotNull()).select("request_id", "reason")
    return good, bad


def with_log_date(requests: DataFrame) -> DataFrame:
    """Add ``log_date``, the UTC date of ``ts``, for date-partitioned storage."""
    cols = requests.columns
    return requests.select(cols[0], F.to_date("ts").alias("log_date"), *cols[1:])


def endpoint_error_trend(requests: DataFrame) -> DataFrame:
    """Failures and 404s per endpoint and UTC hour, with the change since the
    previous hour (an hour without requests counts as zero).

    The previous hour is found with an equi-join on (endpoint, hour - 1), so
    no endpoint's history is ever sorted in one task.
    """
    reqs = distinct_requests(requests, "endpoint", "ts", "status_code")
    hourly = reqs.groupBy("endpoint", hour_start(F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_failure(F.col("status_code"))).alias("failed"),
        F.count_if(F.col("status_code") == 404).alias("not_found"),
    )
    previous = hourly.select(
        "endpoint",
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        F.col("failed").alias("prev_failed"),
        F.col("not_found").alias("prev_not_found"),
    )
    joined = hourly.join(previous, ["endpoint", "hour_start"], "left")
    return joined.select(
        "endpoint", "hour_start", "requests", "failed", "not_found",
        (F.col("failed") - F.coalesce("prev_failed", F.lit(0))).alias("failed_change"),
        (F.col("not_found") - F.coalesce("prev_not_found", F.lit(0))).alias("not_found_change"),
    )


def vanished_pages(requests: DataFrame) -> DataFrame:
    """Pages that once answered and have given only 404 since, per referrer that still leads there.

    One grouping finds each page's last answer and last other result; only the
    requests of vanished pages are then looked at again.
    """
    reqs = distinct_requests(requests, "ts", "endpoint", "status_code", "referrer")
    place = F.struct("ts", "request_id")
    found, missing = F.col("status_code").between(200, 399), F.col("status_code") == 404
    pages = reqs.groupBy("endpoint").agg(
        F.max(F.when(found, place)).alias("found"), F.max(F.when(missing, place)).alias("missing"),
        F.max(F.when(~found & ~missing, place)).alias("other"))
    gone = pages.filter((F.col("missing") > F.col("found")) & (F.col("other").isNull() | (F.col("other") < F.col("found")))).select("endpoint", "found")
    dead = reqs.filter(missing).join(gone, "endpoint").filter(place > F.col("found")).groupBy(
        "endpoint", F.coalesce("referrer", F.lit("-")).alias("referrer")).agg(
        F.max("found.ts").alias("last_found"), F.min("ts").alias("first"), F.count(F.lit(1)).alias("dead_requests"))
    since = dead.groupBy("endpoint").agg(F.min("first").alias("first_missing"))
    return dead.join(since, "endpoint").select("endpoint", "referrer", "last_found", "first_missing", "dead_requests")
