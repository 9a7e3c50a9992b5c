"""Tumbling time windows and the monitor's thresholds and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_SECONDS = 5
SPIKE_COUNT = 15        # more lines than this in a window is a spike
SPIKE_RATE = 3.0        # more lines per second than this is a spike
FLOOD_COUNT = 5         # more 404 lines than this in a window is a flood
SECONDS_PER_DAY = 86_400


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + seconds)``."""
    width = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def window_end(start: Column, seconds: int = WINDOW_SECONDS) -> Column:
    return start + F.make_dt_interval(secs=F.lit(seconds))


def window_slot(start: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Window number since the epoch; consecutive windows differ by one."""
    return F.floor(F.unix_seconds(start) / seconds).cast("long")


def utc_day(ts: Column) -> Column:
    """Day number since the epoch (UTC); blocks ordered scans by day."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("long")


def rate(count: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Lines per second of a window, also for a part-filled one."""
    return count / float(seconds)


def is_spike(count: Column, seconds: int = WINDOW_SECONDS,
             max_count: int = SPIKE_COUNT, max_rate: float = SPIKE_RATE) -> Column:
    """More than ``max_count`` lines or more than ``max_rate`` lines per second."""
    return (count > max_count) | (rate(count, seconds) > max_rate)


def is_flood(count_404: Column, max_errors: int = FLOOD_COUNT) -> Column:
    return F.coalesce(count_404 > max_errors, F.lit(False))


def clock_range(start: Column, end: Column) -> Column:
    """Window label ``HH:mm:ss - HH:mm:ss`` in the session time zone (UTC)."""
    return F.concat(F.date_format(start, "HH:mm:ss"), F.lit(" - "), F.date_format(end, "HH:mm:ss"))


def two_decimals(x: Column) -> Column:
    """A number printed with exactly two decimals, without grouping commas."""
    return F.format_string("%.2f", x)


def with_window_bounds(df, window_col: str = "window"):
    """Replace a ``window`` struct (from ``F.window``) by flat ``window_start``
    and ``window_end`` columns."""
    return df.withColumns({
        "window_start": F.col(f"{window_col}.start"),
        "window_end": F.col(f"{window_col}.end"),
    }).drop(window_col)
