"""Feed timestamps are ISO-8601 text with an offset. Stored tables keep the local
wall-clock value without zone; latency measures need the true instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(text: Column | str) -> Column:
    """``2026-11-01T08:05:30.000+01:00`` -> ``2026-11-01 08:05:30`` (TIMESTAMP_NTZ).

    A cast to TIMESTAMP_NTZ drops the offset and keeps the written local time, so the
    repeated autumn hour stays ambiguous exactly as the feed wrote it. Unparseable
    text gives NULL.
    """
    return _c(text).try_cast("timestamp_ntz")


def instant(text: Column | str) -> Column:
    """The absolute instant of an offset timestamp (TIMESTAMP, offset honoured)."""
    return _c(text).try_cast("timestamp")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (BIGINT); both of one timestamp kind."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` with the fraction kept (DOUBLE)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(1_000_000.0)
