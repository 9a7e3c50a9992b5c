"""Jobs over the metrics feed (``metric_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import feed
from logpulse.session import use_utc
from logpulse.sources import read_table


def prepare_feed_session(spark: SparkSession) -> SparkSession:
    """UTC times, and feed objects with a repeated key keep its last value
    (as common JSON readers do) instead of being rejected."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    prepare_feed_session(spark)
    return read_table(spark, folder, "metric_feed")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The five dashboard labels of each feed's newest valid snapshot."""
    return feed.dashboard_labels(feed.latest_snapshots(_feed(spark, folder)))


def feed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines the dashboard must skip, with the reason."""
    return feed.feed_quarantine(_feed(spark, folder))
