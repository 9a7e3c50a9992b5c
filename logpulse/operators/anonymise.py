"""The request log without personal data, for people outside operations."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.operators.requests import distinct_requests

_UNCHANGED = ["ts", "method", "protocol", "status_code", "bytes_sent", "user_agent"]
_BLOCK = 64  # bytes that SHA-256 takes at a time, to which HMAC pads its key


def _keyed_digest(text: Column, purpose: str) -> Column:
    """HMAC-SHA-256 of a text under the pads ``_inner`` and ``_outer``, in hexadecimal."""
    inner = F.sha2(F.concat(F.col("_inner"), F.concat(F.lit(purpose), text).cast("binary")), 256)
    return F.sha2(F.concat(F.col("_outer"), F.unhex(inner)), 256)


def anonymised_requests(requests: DataFrame, secret: bytes) -> DataFrame:
    """One row per request, with stand-ins for addresses and names, and no query strings.

    ``client`` stands for ``ip`` and ``user_key`` for ``user_name``: equal
    values have equal stand-ins, the same secret gives the same ones in every
    run, and nobody can check a guess without it.  Anonymous users (null or
    ``-``) stay as they are.  ``endpoint`` and ``referrer`` end before their
    first ``?`` or ``#``.

    The secret reaches the tasks as the one row of a joined table, so no plan,
    log or output shows it.
    """
    if not secret:
        raise ValueError("anonymised requests need a secret")
    key = (hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
    pads = [bytearray(b ^ mask for b in key) for mask in (0x36, 0x5C)]
    keys = requests.sparkSession.createDataFrame([(1, *pads)], "_key_no int, _inner binary, _outer binary")
    rows = distinct_requests(requests, "ip", "user_name", *_UNCHANGED, "endpoint", "referrer").withColumn("_key_no", F.lit(1))
    rows = rows.join(F.broadcast(keys), "_key_no")
    named = F.col("user_name").isNotNull() & (F.col("user_name") != "-")
    cut = lambda c: F.regexp_replace(c, "(?s)[?#].*", "").alias(c)
    return rows.select(
        "request_id", _keyed_digest(F.col("ip"), "client:").alias("client"),
        F.when(named, _keyed_digest(F.col("user_name"), "user:")).otherwise(F.col("user_name")).alias("user_key"),
        "ts", "method", cut("endpoint"), "protocol", "status_code", "bytes_sent", cut("referrer"), "user_agent")
