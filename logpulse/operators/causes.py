"""Who and what is behind failures: sources of 404 floods, and what failing requests have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from logpulse.functions import windows as W
from logpulse.functions.status import is_failure
from logpulse.operators.episodes import assign_episodes
from logpulse.operators.requests import distinct_requests
from logpulse.operators.traffic import access_lines
from logpulse.session import checkpoint_root

DIMENSIONS = ("ip", "user_name", "method", "endpoint", "protocol", "referrer", "user_agent")


def error_burst_sources(parsed: DataFrame, seconds: int = W.WINDOW_SECONDS) -> DataFrame:
    """The client addresses and endpoints that made up most of each 404 flood.

    An episode is a run of flood windows without a gap.  Of each kind, the
    busiest sources are named that together hold over half of its lines;
    sources with equal counts are named or left out together.  Sources are
    first counted by their number of lines, so that a flood from very many
    addresses is never ranked in one task.
    """
    hits = access_lines(parsed).filter(F.col("status_code") == 404).select(
        W.window_start(F.col("event_ts"), seconds).alias("window_start"),
        F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("source")) for kind in ("ip", "endpoint")])))
    checkpoint_root(parsed.sparkSession)
    counts = hits.groupBy("window_start", "kind", "source").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    floods = counts.filter("kind = 'ip'").groupBy("window_start").agg(F.sum("lines").alias("errors")).filter(W.is_flood(F.col("errors")))
    floods = floods.withColumns({"run_id": F.lit(0), "window_end": W.window_end(F.col("window_start"), seconds)})
    members = assign_episodes(floods, seconds).select("window_start", "window_end", "episode_slot")
    found = counts.join(members, "window_start").groupBy("episode_slot", "kind", "source").agg(F.sum("lines").alias("not_found"))

    by_count = found.groupBy("episode_slot", "kind", "not_found").agg((F.count(F.lit(1)) * F.col("not_found")).alias("lines"))
    group = Window.partitionBy("episode_slot", "kind")
    above = F.coalesce(F.sum("lines").over(group.orderBy(F.desc("not_found")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = by_count.select("episode_slot", "kind", "not_found", above.alias("above"), F.sum("lines").over(group).alias("total"))
    least = ranked.filter(2 * F.col("above") <= F.col("total")).groupBy("episode_slot", "kind").agg(
        F.min("not_found").alias("least"), F.max("total").alias("total"))
    bounds = members.groupBy("episode_slot").agg(F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"))
    named = found.join(least, ["episode_slot", "kind"]).filter(F.col("not_found") >= F.col("least")).join(bounds, "episode_slot")
    return named.select("episode_start", "episode_end", "kind", "source", "not_found", (F.col("not_found") / F.col("total")).alias("share"))


def failure_drivers(requests: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Values of each dimension whose requests fail more often than all requests do.

    All dimensions are counted in one pass.  Shares are compared as products
    of whole numbers; ``lift`` is a value's share over the overall one, and
    ``excess_failed`` the failures beyond it.  A missing value counts as ``-``.
    """
    checkpoint_root(requests.sparkSession)
    rows = distinct_requests(requests, "status_code", *dimensions)
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.coalesce(d, F.lit("-")).alias("value")) for d in dimensions])
    counts = rows.select(F.coalesce(is_failure(F.col("status_code")), F.lit(False)).alias("failure"), F.inline(values)).groupBy(
        "dimension", "value").agg(F.count(F.lit(1)).alias("requests"), F.count_if("failure").alias("failed")).checkpoint()
    # Every request has one value of any dimension, so one dimension's counts add up to the totals.
    total, failed = counts.filter(F.col("dimension") == dimensions[0]).agg(F.sum("requests"), F.sum("failed")).first()
    if not failed:
        return counts.select("dimension", "value", "requests", "failed", F.lit(0.0).alias("lift"), F.lit(0.0).alias("excess_failed")).filter("false")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    share = failed / total
    return counts.filter(exact("failed") * F.lit(total).cast("decimal(19,0)") > exact("requests") * F.lit(failed).cast("decimal(19,0)")).select(
        "dimension", "value", "requests", "failed", (F.col("failed") / F.col("requests") / share).alias("lift"),
        (F.col("failed") - F.col("requests") * share).alias("excess_failed"))
