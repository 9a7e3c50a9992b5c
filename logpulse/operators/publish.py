"""Rendering stored requests as log lines and topic payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions import loglines as L
from logpulse.functions.payloads import encode_line
from logpulse.functions.status import is_failure, is_redirect
from logpulse.operators.errors import catalog_lookup
from logpulse.operators.requests import distinct_requests


def _lines(requests: DataFrame, fields: list[str], line: Column) -> DataFrame:
    """Each request's line, with what the line hides: fractions of a second, and which fields are NULL and not ``-``."""
    nulls = F.concat_ws(" ", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    fraction = F.unix_micros("ts") % 1_000_000
    return requests.select("request_id", fraction.alias("_fraction"), nulls.alias("_nulls"), line.alias("log_line"), "follows_id")


def log_lines_for_topic(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """One access line per request, plus an error line per catalogued failure.

    A failed follow-up of a redirect (its follows_id names a stored request
    with status 300-399) gets no error line: it is an unrelated request sent
    after the redirect.  Rows are (request_id, kind, log_line, payload).

    Lines are written before copies are removed: one text takes far less room
    in the shuffle than its many fields.
    """
    c = F.col
    access_fields = ["ip", "ident", "user_name", "ts", "method", "endpoint", "protocol", "status_code", "bytes_sent", "referrer", "user_agent"]
    access = _lines(requests, access_fields, L.render_access_line(*map(c, access_fields)))
    error_fields = ["ip", "user_name", "ts", "status_code", "referrer", "user_agent", "endpoint"]
    failed = requests.filter(is_failure(c("status_code"))).join(catalog_lookup(catalog), "status_code")
    failures = _lines(failed, error_fields, L.render_error_line(
        c("ip"), c("user_name"), c("ts"), c("status_code"), c("referrer"), c("user_agent"),
        c("error_type"), c("error_message"), c("endpoint")))
    # Copies need no removal on the right side of an anti join.
    redirects = requests.filter(is_redirect(c("status_code"))).select(c("request_id").alias("follows_id"))
    # Failures that follow no request stay out of the join, where they would all meet in one task.
    follow_ups = failures.filter(c("follows_id").isNotNull()).join(redirects, "follows_id", "left_anti")
    errors = failures.filter(c("follows_id").isNull()).unionByName(follow_ups)
    access, errors = (
        distinct_requests(rows.drop("follows_id")).select("request_id", F.lit(kind).alias("kind"), "log_line")
        for kind, rows in (("access", access), ("error", errors)))
    return access.unionByName(errors).withColumn("payload", encode_line(c("log_line")))


def delivery_audit(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Lines that the topic holds less or more often than they were sent: ``log_line, expected, received``.

    Both tables have a ``log_line``.  They are counted in one grouping, partly in each task, not joined.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = sent.select("log_line", one.alias("expected"), none.alias("received")).unionByName(
        received.select("log_line", none.alias("expected"), one.alias("received")))
    counts = both.groupBy("log_line").agg(F.sum("expected").alias("expected"), F.sum("received").alias("received"))
    return counts.filter("expected <> received")
