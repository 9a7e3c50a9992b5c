"""HTTP status classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def status_class(status: Column) -> Column:
    """success, redirect, client_error, server_error by hundreds range; else ''."""
    return (
        F.when(status.between(200, 299), F.lit("success"))
        .when(status.between(300, 399), F.lit("redirect"))
        .when(status.between(400, 499), F.lit("client_error"))
        .when(status.between(500, 599), F.lit("server_error"))
        .otherwise(F.lit(""))
    )


def is_failure(status: Column) -> Column:
    """A failed request: status 400 to 599 (NULL for a NULL status).

    Kept as a plain range so that, used as a filter, it reaches the Parquet
    scan as pushed-down bounds.
    """
    return status.between(400, 599)


def is_redirect(status: Column) -> Column:
    """A redirect: status 300 to 399 (NULL for a NULL status)."""
    return status.between(300, 399)
