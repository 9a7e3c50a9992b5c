"""Jobs over stored requests (``access_requests``) and the status catalog."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import anonymise, causes, errors, requests as R, sketches, spans
from logpulse.session import job_dir, use_utc
from logpulse.sinks import client_summaries
from logpulse.sinks.writers import write_table
from logpulse.sources import read_table

#: Names the setting that holds the secret of exported stand-ins; Spark hides settings named so.
EXPORT_SECRET = "spark.logpulse.exportSecret"


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "access_requests")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_catalog")


def failed_request_records(spark: SparkSession, folder: str) -> DataFrame:
    """The error table: failed requests with catalog error type and message."""
    return errors.failed_request_records(_requests(spark, folder), _catalog(spark, folder))


def unknown_status_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Failure codes without a catalog row, with counts and first and last time."""
    return errors.unknown_status_codes(_requests(spark, folder), _catalog(spark, folder))


def status_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per UTC hour and status class."""
    return R.status_class_counts(_requests(spark, folder))


def duplicate_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests stored more than once, with the number of copies."""
    return R.duplicate_requests(_requests(spark, folder))


def invalid_request_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot be rendered and parsed back, with the first broken rule."""
    return R.split_invalid_requests(_requests(spark, folder))[1]


def access_request_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The request table after upserting every stored request, with log_date."""
    return R.with_log_date(R.distinct_requests(_requests(spark, folder)))


def named_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, failures and first and last time per signed-in user."""
    return R.named_user_activity(_requests(spark, folder))


def response_size_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per response-size band."""
    return R.response_size_bands(_requests(spark, folder))


def referrer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct clients per referring host."""
    return R.referrer_summary(_requests(spark, folder))


def method_endpoint_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, failures and bytes per method and path."""
    return R.method_endpoint_matrix(_requests(spark, folder))


def hourly_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, clients, failures, 404s and bytes per UTC hour."""
    return R.hourly_traffic_summary(_requests(spark, folder))


def endpoint_not_found_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten endpoints with the most 404 responses."""
    return R.endpoint_not_found_ranking(_requests(spark, folder))


def user_agent_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct addresses and failures per user agent."""
    return R.user_agent_summary(_requests(spark, folder))


def redirect_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Root request and depth of every redirect follow-up."""
    return errors.resolve_redirect_chains(_requests(spark, folder))


def request_window_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Spike and exact 404-flood flags per 5-second window of request time."""
    return R.request_window_flags(_requests(spark, folder))


def approx_distinct_clients_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct client addresses per 5-second window."""
    return sketches.distinct_clients_per_window(_requests(spark, folder))


def approx_bytes_percentiles_per_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response size per endpoint."""
    return sketches.bytes_percentiles_per_endpoint(_requests(spark, folder))


def heavy_hitter_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Client addresses making at least one percent of all requests."""
    return sketches.heavy_hitters(_requests(spark, folder))


def access_log_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Stored requests rendered as access and error lines with topic payloads."""
    from logpulse.operators import publish

    return publish.log_lines_for_topic(_requests(spark, folder), _catalog(spark, folder))


def client_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Client addresses clustered by behaviour into browsers, crawlers, tools and scanners."""
    from logpulse.operators.clusters import client_clusters

    return client_clusters(_requests(spark, folder))


def endpoint_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Failures and 404s per endpoint and hour, with the change since the previous hour."""
    return R.endpoint_error_trend(_requests(spark, folder))


def failure_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What failing requests have in common."""
    return causes.failure_drivers(_requests(spark, folder))


def anonymised_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """The request log without addresses, names and query strings, as written to the export table.

    The secret comes from the setting ``spark.logpulse.exportSecret``.  Without
    it a random one is drawn, and the stand-ins hold for this export only.
    """
    secret = spark.conf.get(EXPORT_SECRET, None) or secrets.token_hex(32)
    path = f"{job_dir(spark, 'anonymised_log_export')}/requests"
    write_table(anonymise.anonymised_requests(_requests(spark, folder), secret.encode()), path)
    return spark.read.parquet(path)


def client_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's requests, split into visits by pauses of over 30 minutes."""
    return spans.client_visits(_requests(spark, folder))


def vanished_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that used to answer and now give only 404, with the referrers that still lead there."""
    return R.vanished_pages(_requests(spark, folder))


def active_clients_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and estimated clients of the last hour, every 5 minutes, from stored window summaries."""
    path = job_dir(spark, "client_summaries")
    client_summaries.add_requests(_requests(spark, folder), path, 0)
    return sketches.clients_per_range(client_summaries.read_summaries(spark, path))
