"""Durations between timezone-naive (``TIMESTAMP_NTZ``) timestamps.

``timestampdiff`` converts these timestamps through the session time zone, which introduces daylight saving
shifts, and it truncates towards zero. Direct subtraction avoids both problems.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daycast.functions.expressions import as_column

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440
SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed whole microseconds, negative if ``end`` precedes ``start``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch, without time zone conversion."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to seconds, rounding down."""
    return F.floor(micros / MICROS_PER_SECOND)


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed minutes, rounded down, so one second before ``start`` gives -1."""
    return F.floor(micros_between(start, end) / MICROS_PER_MINUTE)
