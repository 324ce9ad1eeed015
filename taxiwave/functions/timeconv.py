"""Event-time conversions.

Inside a job, event time is a ``TIMESTAMP`` so that ``window`` and
``withWatermark`` accept it; at the edges it is ``TIMESTAMP_NTZ`` holding the
UTC wall-clock time. The session time zone is pinned to UTC, which makes the
two casts exact inverses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to an instant (``TIMESTAMP``); null outside the years 1 to 9999."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))


def to_epoch_millis(ts: Column) -> Column:
    """A UTC wall-clock time to epoch milliseconds, truncating sub-millisecond parts."""
    return F.unix_millis(ts.cast(T.TimestampType()))


def to_instant(ts: Column) -> Column:
    """``TIMESTAMP_NTZ`` wall-clock time (UTC) to an instant."""
    return ts.cast(T.TimestampType())


def to_wall_clock(ts: Column) -> Column:
    """An instant to ``TIMESTAMP_NTZ`` UTC wall-clock time."""
    return ts.cast(T.TimestampNTZType())


def truncate_seconds(ts: Column) -> Column:
    """Cut a timestamp to whole seconds, keeping its type."""
    return F.date_trunc("second", ts).cast(T.TimestampNTZType())


def format_wire_time(ts: Column) -> Column:
    """Whole-second ``yyyy-MM-dd HH:mm:ss`` text; null stays null."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


def epoch_window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts`` (NTZ in, NTZ out).

    Equivalent to ``window(ts, ...)``'s start, computed on microseconds so
    that it also works on wall-clock times and outside streaming.
    """
    us = F.unix_micros(ts.cast(T.TimestampType()))
    width = seconds * 1_000_000
    start = us - F.pmod(us, F.lit(width))
    return F.timestamp_micros(start).cast(T.TimestampNTZType())
