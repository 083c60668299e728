"""Timestamp arithmetic that is independent of the session time zone.

Tables store ``TIMESTAMP_NTZ`` in UTC, but Spark's watermarks accept only ``TIMESTAMP``, called an
*instant* here. A plain cast between the two uses the session time zone and shifts values around
daylight saving transitions, so conversions use epoch microseconds instead.

A watermark starts at the Unix epoch and would drop earlier rows, so :func:`shifted_instant` also adds
2,000 years. The offset is stored in the column's metadata, and :func:`column_to_micros` subtracts it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Five 400-year Gregorian cycles, so a shifted timestamp keeps its month and day.
_SHIFT = 5 * 146_097 * DAY
_SHIFT_METADATA_KEY = "millrace.shiftMicros"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {micros(duration)} MICROSECONDS")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.call_function("div", timestamp - F.expr(_EPOCH), interval(MICROSECOND))


def from_micros(epoch_micros: Column | int) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``."""
    return F.expr(_EPOCH) + interval(MICROSECOND) * epoch_micros


def to_instant(timestamp: Column | str, offset: timedelta = timedelta(0)) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, adding an optional ``offset``."""
    return F.timestamp_micros(to_micros(timestamp) + micros(offset))


def shifted_instant(timestamp: Column | str, output_col: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to an instant named ``output_col``, shifted so any year can be watermarked."""
    return to_instant(timestamp, _SHIFT).alias(
        output_col, metadata={_SHIFT_METADATA_KEY: micros(_SHIFT)}
    )


def get_shift_micros(df: DataFrame, column: str) -> int:
    """Return the shift in microseconds stored in the column's metadata, or 0 if it is unshifted."""
    return df.schema[column].metadata.get(_SHIFT_METADATA_KEY, 0)


def from_instant(instant: Column | str) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return from_micros(F.unix_micros(instant))


def is_instant(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampType)


def column_to_micros(df: DataFrame, column: str) -> Column:
    """Convert a column of either timestamp type to epoch microseconds, undoing any recorded shift."""
    return (
        F.unix_micros(column) - get_shift_micros(df, column)
        if is_instant(df, column)
        else to_micros(column)
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, counting periods of ``duration`` from the epoch."""
    return floor_div(to_micros(timestamp), micros(duration))


def floor_time(timestamp: Column | str, unit: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``unit``, preserving nulls."""
    return from_micros(period_index(timestamp, unit) * micros(unit))


def period_end(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the last microsecond of the period of length ``unit`` that contains ``timestamp``."""
    return from_micros((period_index(timestamp, unit) + 1) * micros(unit) - 1)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    start, end = (
        F.col(timestamp) if isinstance(timestamp, str) else timestamp
        for timestamp in (start, end)
    )
    return floor_div(F.call_function("div", end - start, interval(MICROSECOND)), 1000)


def clock_time() -> Column:
    """Return the UTC processing time, evaluated once per query or micro-batch and preserved on replay."""
    return from_instant(F.current_timestamp())
