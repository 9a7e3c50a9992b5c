"""Log line layouts: rendering requests as text and parsing text back.

Access: ``{ip} {ident} {user} [{time}] "{method} {endpoint} {protocol}" {status} {bytes} "{referrer}" "{agent}"``
Error:  ``{ip} {user} [{time}] {status} "{referrer}" "{agent}" "{error_type}: {error_message}" "{endpoint}"``

The time is ``dd/MMM/yyyy/HH/mm/ss`` in UTC with English month abbreviations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time layout of log lines: day/month abbreviation/year/hour/minute/second.
LOG_TIME_FORMAT = "dd/MMM/yyyy/HH/mm/ss"

# The access and error line layouts.  ``(?d)`` makes only a line feed count as
# a line end, so ``.`` and ``$`` behave as in most regex dialects.
ACCESS_LINE = (
    r'(?d)^(\S+) (\S+) (.+?) \[([^\]]+)\] "(\S+) (\S+) ([^"\s]+)" (\d{3}) (\d+) "([^"]*)" "([^"]*)"$'
)
ERROR_LINE = (
    r'(?d)^(\S+) (.+?) \[([^\]]+)\] (\d{3}) "([^"]*)" "([^"]*)" "([^:"]+): ([^"]*)" "([^"]*)"$'
)

# Capture groups of each layout, in order.
ACCESS_GROUPS = [
    "ip", "ident", "user_name", "time", "method", "endpoint", "protocol",
    "status_code", "bytes_sent", "referrer", "user_agent",
]
ERROR_GROUPS = [
    "ip", "user_name", "time", "status_code", "referrer", "user_agent",
    "error_type", "error_message", "endpoint",
]


def log_time(ts: Column) -> Column:
    """Format a timestamp as a log-line time; fractions of a second are dropped."""
    return F.date_format(ts, LOG_TIME_FORMAT)


def read_log_time(text: Column) -> Column:
    """Read a log-line time as a UTC timestamp; NULL when it does not read."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def _field(c: Column) -> Column:
    """A text field as printed: NULL shows as ``-``."""
    return F.coalesce(c.cast("string"), F.lit("-"))


def request_line(method: Column, endpoint: Column, protocol: Column) -> Column:
    """The HTTP request line: method, path and protocol separated by spaces."""
    return F.concat(_field(method), F.lit(" "), _field(endpoint), F.lit(" "), _field(protocol))


def render_access_line(
    ip: Column, ident: Column, user_name: Column, ts: Column, method: Column,
    endpoint: Column, protocol: Column, status_code: Column, bytes_sent: Column,
    referrer: Column, user_agent: Column,
) -> Column:
    """The access-log line of one request."""
    return F.concat(
        _field(ip), F.lit(" "), _field(ident), F.lit(" "), _field(user_name),
        F.lit(" ["), _field(log_time(ts)), F.lit('] "'),
        request_line(method, endpoint, protocol),
        F.lit('" '), _field(status_code), F.lit(" "), _field(bytes_sent),
        F.lit(' "'), _field(referrer), F.lit('" "'), _field(user_agent), F.lit('"'),
    )


def render_error_line(
    ip: Column, user_name: Column, ts: Column, status_code: Column, referrer: Column,
    user_agent: Column, error_type: Column, error_message: Column, endpoint: Column,
) -> Column:
    """The error-log line of one failed request."""
    return F.concat(
        _field(ip), F.lit(" "), _field(user_name), F.lit(" ["), _field(log_time(ts)),
        F.lit("] "), _field(status_code), F.lit(' "'), _field(referrer), F.lit('" "'),
        _field(user_agent), F.lit('" "'), _field(error_type), F.lit(": "),
        _field(error_message), F.lit('" "'), _field(endpoint), F.lit('"'),
    )


def access_field(line: Column, name: str) -> Column:
    """One capture group of the access layout ('' when the line does not match)."""
    return F.regexp_extract(line, ACCESS_LINE, ACCESS_GROUPS.index(name) + 1)


def error_field(line: Column, name: str) -> Column:
    """One capture group of the error layout ('' when the line does not match)."""
    return F.regexp_extract(line, ERROR_LINE, ERROR_GROUPS.index(name) + 1)
