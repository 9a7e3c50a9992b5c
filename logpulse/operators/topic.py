"""Decoding, parsing and auditing log-topic records.

Records have the ``schemas.TOPIC_RECORDS`` shape.  Decoding and parsing are
column expressions evaluated in stages, so each regular expression runs once
per record inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions import loglines as L
from logpulse.functions.payloads import JSON_SPACE, JSON_STRING_LITERAL
from logpulse.operators.common import evaluate_once

TOPIC_KEY = ["kafka_partition", "kafka_offset"]


def decode_records(records: DataFrame, *, keep_payload: bool = False) -> DataFrame:
    """Add ``decoded``, ``log_line`` and ``decode_failure`` to topic records.

    A payload decodes when it is valid UTF-8 holding exactly one JSON string
    literal, JSON white space around it allowed.  ``decode_failure`` is
    ``null_payload``, ``not_utf8`` or ``not_json_string`` otherwise.

    Most payloads are the canonical encoding of their line, so re-encoding
    the decoded line and comparing proves them valid cheaply; only the rest
    (other escapes, or not a string at all) go through the full grammar check.
    """
    base = [c for c in records.columns if c != "payload" or keep_payload]
    text = F.col("payload").cast("string")
    staged = records.select(
        *base,
        F.col("payload").isNull().alias("_null"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("_utf8"),
        F.trim(text, F.lit(JSON_SPACE)).alias("_trimmed"),
    )
    staged = staged.select(
        *base, "_null", "_utf8", "_trimmed",
        F.when(F.col("_utf8"), F.get_json_object("_trimmed", "$")).alias("_value"),
    )
    canonical = F.to_json(F.array("_value")) == F.concat(F.lit("["), F.col("_trimmed"), F.lit("]"))
    grammar = F.col("_trimmed").rlike(JSON_STRING_LITERAL)
    staged = staged.select(
        *base, "_null", "_utf8", "_value",
        (F.col("_utf8") & (F.coalesce(canonical, F.lit(False)) | F.coalesce(grammar, F.lit(False)))).alias("decoded"),
    )
    return staged.select(
        *base,
        "decoded",
        F.when(F.col("decoded"), F.col("_value")).alias("log_line"),
        F.when(F.col("_null"), F.lit("null_payload"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(~F.col("decoded"), F.lit("not_json_string"))
        .alias("decode_failure"),
    )


# Joins the capture groups of one match into one string; lines that contain
# it take a slower path that extracts each group on its own.
GROUP_SEP = "\u0000"


def _groups_in_one_pass(line, pattern: str, count: int):
    """All capture groups of ``pattern`` from one regex evaluation.

    A matching line comes back as its groups, each led by ``GROUP_SEP``, so
    splitting it gives the groups at positions 1 to ``count``.  A line that
    does not match comes back unchanged.  The pattern's ``$`` may stop before
    a final line feed; ``\n?`` takes that too, so the whole line is replaced.
    """
    replacement = GROUP_SEP + GROUP_SEP.join(f"${i}" for i in range(1, count + 1))
    return F.regexp_replace(line, pattern + r"\n?", replacement)


def parse_lines(df: DataFrame, line: str = "log_line") -> DataFrame:
    """Add typed log fields parsed from the text column ``line``.

    Adds ``schemas.PARSED_LINE_FIELDS`` and ``parse_failure`` (``no_layout`` or
    ``bad_time``).  A line is ``access`` if it matches the access layout, else
    ``error`` if it matches the error layout, else ``malformed``; an unreadable
    time or number also makes it ``malformed``.  Fields a kind lacks are NULL.

    Each layout's regular expression runs once per line: one replacement
    emits all capture groups.  The finished row goes through
    ``evaluate_once``, so later filters do not run the expressions again.
    """
    base = df.columns
    text = F.col(line)
    has_sep = F.coalesce(text.contains(GROUP_SEP), F.lit(False))
    staged = df.select(
        *base,
        has_sep.alias("_slow"),
        F.when(~has_sep, _groups_in_one_pass(text, L.ACCESS_LINE, len(L.ACCESS_GROUPS))).alias("_a"),
    )
    staged = staged.select(
        *base, "_slow", "_a",
        F.when(F.col("_slow"), text.rlike(L.ACCESS_LINE))
        .otherwise(F.col("_a").startswith(GROUP_SEP)).alias("_acc0"),
    ).select(
        *base, "_slow", F.split("_a", GROUP_SEP, -1).alias("_ap"),
        F.coalesce(F.col("_acc0"), F.lit(False)).alias("_acc"),
    )
    staged = staged.select(
        *base, "_slow", "_ap", "_acc",
        F.when(~F.col("_acc") & ~F.col("_slow"),
               _groups_in_one_pass(text, L.ERROR_LINE, len(L.ERROR_GROUPS))).alias("_e"),
    ).select(
        *base, "_slow", "_ap", "_acc", F.split("_e", GROUP_SEP, -1).alias("_ep"),
        F.coalesce(
            ~F.col("_acc") & F.when(F.col("_slow"), text.rlike(L.ERROR_LINE))
            .otherwise(F.col("_e").startswith(GROUP_SEP)),
            F.lit(False),
        ).alias("_err"),
    )
    acc, err, slow = F.col("_acc"), F.col("_err"), F.col("_slow")

    def group(parts: str, groups: list[str], name: str, slow_value):
        return F.when(slow, slow_value).otherwise(F.get(F.col(parts), groups.index(name) + 1))

    def field(name: str):
        out = None
        if name in L.ACCESS_GROUPS:
            out = F.when(acc, group("_ap", L.ACCESS_GROUPS, name, L.access_field(text, name)))
        if name in L.ERROR_GROUPS:
            e = group("_ep", L.ERROR_GROUPS, name, L.error_field(text, name))
            out = out.when(err, e) if out is not None else F.when(err, e)
        return out.alias(f"_{name}")

    names = sorted(set(L.ACCESS_GROUPS) | set(L.ERROR_GROUPS))
    raw = staged.select(*base, "_acc", "_err", *[field(n) for n in names])
    typed = raw.select(
        *base, "_acc", "_err", *[f"_{n}" for n in names if n not in ("time", "status_code", "bytes_sent")],
        L.read_log_time(F.col("_time")).alias("_event_ts"),
        F.col("_status_code").try_cast("int").alias("_status"),
        F.col("_bytes_sent").try_cast("bigint").alias("_bytes"),
    )
    laid_out = acc | err
    readable = (
        F.col("_event_ts").isNotNull()
        & F.col("_status").isNotNull()
        & (~acc | F.col("_bytes").isNotNull())
    )
    good = laid_out & readable

    def keep(c, name):
        return F.when(good, c).alias(name)

    return evaluate_once(typed.select(
        *[F.col(c) for c in base],
        F.when(good & acc, F.lit("access")).when(good & err, F.lit("error"))
        .otherwise(F.lit("malformed")).alias("kind"),
        keep(F.col("_ip"), "ip"),
        keep(F.col("_user_name"), "user_name"),
        keep(F.col("_event_ts"), "event_ts"),
        keep(F.col("_method"), "method"),
        keep(F.col("_endpoint"), "endpoint"),
        keep(F.col("_protocol"), "protocol"),
        keep(F.col("_status"), "status_code"),
        keep(F.col("_bytes"), "bytes_sent"),
        keep(F.col("_referrer"), "referrer"),
        keep(F.col("_user_agent"), "user_agent"),
        keep(F.col("_error_type"), "error_type"),
        keep(F.col("_error_message"), "error_message"),
        F.when(~laid_out, F.lit("no_layout")).when(~readable, F.lit("bad_time")).alias("parse_failure"),
    ))


PARSED_COLUMNS = [
    "kafka_partition", "kafka_offset", "broker_ts", "kind", "ip", "user_name", "event_ts",
    "method", "endpoint", "protocol", "status_code", "bytes_sent", "referrer", "user_agent",
    "error_type", "error_message",
]


def spread_for_parsing(records: DataFrame) -> DataFrame:
    """Spread a batch scan that has fewer splits than cores over all cores.

    Parsing is CPU-bound, so a few large unsplittable files would leave most
    cores idle.  Large inputs already have more splits than cores and pass
    through untouched, so at scale this adds no shuffle.  Rows are hashed on
    their topic position, which spreads them evenly without the sort that a
    round-robin repartition needs.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, *TOPIC_KEY)


def parse_records(records: DataFrame, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decode and parse topic records: one typed row per record.

    Undecodable records are ``malformed`` with NULL fields.  ``extra`` names
    working columns to keep (``log_line``, ``decode_failure``,
    ``parse_failure``, ``payload``).
    """
    keep_payload = "payload" in extra
    cols = ["kafka_partition", "kafka_offset", "broker_ts"] + (["payload"] if keep_payload else [])
    source = spread_for_parsing(records.select(*cols, *([] if keep_payload else ["payload"])))
    decoded = decode_records(source, keep_payload=keep_payload)
    parsed = parse_lines(decoded)
    wanted = PARSED_COLUMNS + [c for c in extra if c not in PARSED_COLUMNS]
    return parsed.select(*wanted)


def malformed_records(records: DataFrame) -> DataFrame:
    """Records that are not readable log lines, with the first reason that applies.

    Reasons: null_payload, not_utf8, not_json_string, no_layout, bad_time.
    The payload is kept unchanged so nothing is dropped silently.
    """
    parsed = parse_records(records, extra=("payload", "decode_failure", "parse_failure"))
    return parsed.filter(F.col("kind") == "malformed").select(
        *TOPIC_KEY,
        "broker_ts",
        F.coalesce("decode_failure", "parse_failure").alias("reason"),
        "payload",
    )


def replay_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded log line (NULL when it does not decode)."""
    return decode_records(records.select(*TOPIC_KEY, "broker_ts", "payload")).select(
        *TOPIC_KEY, "broker_ts", "decoded", "log_line"
    )


def offset_audit(records: DataFrame) -> DataFrame:
    """Replay completeness per topic partition: counts, offset range, gaps, tombstones."""
    return (
        records.groupBy("kafka_partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            F.count_if(F.col("payload").isNull()).alias("null_payloads"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .select(
            "kafka_partition", "records", "first_offset", "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
            "null_payloads", "first_broker_ts", "last_broker_ts",
        )
    )
