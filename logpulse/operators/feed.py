"""The metrics feed: validating pushed JSON lines and rendering the dashboard.

A line is valid when, trimmed of surrounding space, tab, CR and LF, it is one
JSON object whose ``seq`` is a JSON integer and whose known fields, where
present and not null, have their JSON types: integers for the counters, a
number for ``latest_rate`` and a string for ``latest_window``.  Other keys are
ignored.  JSON is parsed into Spark's VARIANT type, whose value types tell a
JSON integer from a fraction, so validation stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions import windows as W
from logpulse.operators.common import evaluate_once

INTEGER_FIELDS = ["total_messages", "spikes_detected", "flood_404"]
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _json_type(v: Column, key: str) -> Column:
    """Type name of a top-level field: NULL when absent, VOID when JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def _is_integer(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES)


def _is_number(t: Column) -> Column:
    return _is_integer(t) | t.startswith("DECIMAL") | t.isin("FLOAT", "DOUBLE")


def _present(t: Column) -> Column:
    return t.isNotNull() & (t != "VOID")


def _one_value(text: Column) -> Column:
    """The JSON value that the text is, or NULL if it is none or more than one.

    The parser stops after the first value.  As an array element and as a
    member followed by another, only a single value parses to the end.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')))
    single = F.try_variant_get(element, "$[1]", "variant").isNull() & F.try_variant_get(member, "$.end", "int").isNotNull()
    return F.when(single, F.try_variant_get(element, "$[0]", "variant"))


def classify_feed_lines(feed: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a valid line) and the parsed snapshot fields.

    Reasons, first that applies: blank, not_json, not_object, no_seq, bad_type.
    """
    trimmed = F.trim(F.col("line"), F.lit(" \t\r\n"))
    staged = feed.select("*", trimmed.alias("_text")).select(
        "*", _one_value(F.col("_text")).alias("_v")
    ).select("*", F.schema_of_variant("_v").alias("_type"))
    v, t = F.col("_v"), F.col("_type")
    types = {k: _json_type(v, k) for k in ["seq", *INTEGER_FIELDS, "latest_rate", "latest_window"]}
    typed = staged.select("*", *[c.alias(f"_t_{k}") for k, c in types.items()])
    tt = {k: F.col(f"_t_{k}") for k in types}
    bad_type = F.lit(False)
    for k in INTEGER_FIELDS:
        bad_type = bad_type | (_present(tt[k]) & ~_is_integer(tt[k]))
    bad_type = bad_type | (_present(tt["latest_rate"]) & ~_is_number(tt["latest_rate"]))
    bad_type = bad_type | (_present(tt["latest_window"]) & (tt["latest_window"] != "STRING"))
    reason = (
        F.when(F.col("_text") == "", F.lit("blank"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~t.startswith("OBJECT"), F.lit("not_object"))
        .when(~F.coalesce(_is_integer(tt["seq"]), F.lit(False)), F.lit("no_seq"))
        .when(bad_type, F.lit("bad_type"))
    )
    return evaluate_once(typed.select(
        *feed.columns,
        reason.alias("reason"),
        F.try_variant_get(v, "$.seq", "bigint").alias("seq"),
        *[F.try_variant_get(v, f"$.{k}", "bigint").alias(k) for k in INTEGER_FIELDS],
        F.try_variant_get(v, "$.latest_rate", "double").alias("latest_rate"),
        F.try_variant_get(v, "$.latest_window", "string").alias("latest_window"),
    ))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed lines the dashboard must skip, with the reason."""
    return classify_feed_lines(feed).filter(F.col("reason").isNotNull()).select(
        "feed_id", "line_no", "received_at", "line", "reason"
    )


def latest_snapshots(feed: DataFrame, order: list[str] = ("seq", "line_no")) -> DataFrame:
    """The newest valid snapshot of each feed: greatest seq, ties to the later line.

    ``max_by`` aggregates partially in every task, so a long feed never lands
    whole in one task.
    """
    valid = classify_feed_lines(feed).filter(F.col("reason").isNull())
    snap = F.struct("seq", *INTEGER_FIELDS, "latest_rate", "latest_window")
    return valid.groupBy("feed_id").agg(
        F.max_by(snap, F.struct(*order)).alias("s")
    ).select("feed_id", "s.*")


def dashboard_labels(snapshots: DataFrame) -> DataFrame:
    """The five dashboard labels of each snapshot; missing numbers show 0, a
    missing window N/A."""
    return snapshots.select(
        "feed_id", "seq",
        F.concat(F.lit("Logs/sec: "), W.two_decimals(F.coalesce("latest_rate", F.lit(0.0)))).alias("rate_label"),
        F.concat(F.lit("Total logs: "), F.coalesce("total_messages", F.lit(0)).cast("string")).alias("total_label"),
        F.concat(F.lit("Spikes detected: "), F.coalesce("spikes_detected", F.lit(0)).cast("string")).alias("spikes_label"),
        F.concat(F.lit("404 Floods: "), F.coalesce("flood_404", F.lit(0)).cast("string")).alias("floods_label"),
        F.concat(F.lit("Current window: "), F.coalesce("latest_window", F.lit("N/A"))).alias("window_label"),
    )
