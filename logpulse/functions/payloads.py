"""Topic payloads: each log line travels as UTF-8 bytes of one JSON string literal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space allowed around a value: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"

# One JSON string literal and nothing else: unescaped characters other than
# quote, backslash and control characters, or one of the JSON escapes.  Written
# with possessive loops that only recurse per escape, so long lines are safe.
JSON_STRING_LITERAL = (
    r'^"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"\z'
)


def payload_text(payload: Column) -> Column:
    """The payload bytes as text, byte for byte."""
    return payload.cast("string")


def trimmed_json(payload: Column) -> Column:
    """The payload text without JSON white space around it."""
    return F.trim(payload_text(payload), F.lit(JSON_SPACE))


def is_json_string(payload: Column) -> Column:
    """True when the payload is valid UTF-8 holding exactly one JSON string."""
    return F.is_valid_utf8(payload_text(payload)) & trimmed_json(payload).rlike(JSON_STRING_LITERAL)


def decode_payload(payload: Column) -> Column:
    """The log line inside a payload, escapes undone; NULL when not decodable."""
    return F.when(is_json_string(payload), F.get_json_object(trimmed_json(payload), "$"))


def decode_failure(payload: Column) -> Column:
    """Why a payload does not decode, or NULL when it does."""
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(~F.is_valid_utf8(payload_text(payload)), F.lit("not_utf8"))
        .when(~trimmed_json(payload).rlike(JSON_STRING_LITERAL), F.lit("not_json_string"))
    )


def encode_line(line: Column) -> Column:
    """Encode a log line as the UTF-8 bytes of one JSON string literal.

    ``to_json`` of a one-element array writes ``["..."]`` with the JSON
    escapes; dropping the brackets leaves the string literal.
    """
    as_array = F.to_json(F.array(line))
    literal = F.substring(as_array, F.lit(2), F.length(as_array) - 2)
    return F.encode(literal, "UTF-8")
