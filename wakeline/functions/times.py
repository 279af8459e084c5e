"""Conversions between epoch seconds, epoch microseconds and `timestamp_ntz` values.

All conversions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = "1970-01-01"

# Supported timestamp range in epoch seconds: the start of year 1 to the end of year 9999.
CALENDAR_START = -62_135_596_800
CALENDAR_END = 253_402_300_800


def timestamp_literal(value: object) -> Column:
    """Create a `timestamp_ntz` literal from a date, a naive datetime or an ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to integer microseconds since the epoch."""
    elapsed = as_column(timestamp) - timestamp_literal(EPOCH)
    return (elapsed.cast("decimal(18,6)") * SECOND).cast("long")


def from_epoch_micros(micros: ColumnLike) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `epoch_micros`."""
    return timestamp_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * as_column(
        micros
    )


def epoch_seconds(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to fractional seconds since the epoch."""
    return epoch_micros(timestamp) / SECOND


def nearest_micros(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to microseconds, rounding half to even. Out-of-range values become null."""
    seconds = as_column(seconds)
    in_range = (seconds >= CALENDAR_START) & (seconds < CALENDAR_END)
    return F.when(in_range, F.rint(seconds * SECOND).cast("long"))


def from_epoch_seconds(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to the nearest timestamp. Out-of-range values become null."""
    return from_epoch_micros(nearest_micros(seconds))


def is_usable_time(seconds: ColumnLike) -> Column:
    """Check whether a reported time is after the epoch and within the supported range."""
    seconds = as_column(seconds)
    return (seconds > 0) & (seconds < CALENDAR_END)


def floor_to(micros: ColumnLike, period: int) -> Column:
    """Round `micros` down to a multiple of `period`, including for times before the epoch."""
    micros = as_column(micros)
    return micros - F.pmod(micros, period)


def ceil_to(micros: ColumnLike, period: int) -> Column:
    """Round `micros` up to a multiple of `period`."""
    return floor_to(as_column(micros) + (period - 1), period)
