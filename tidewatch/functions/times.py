"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

import math
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.columns import ColumnOrName, as_column
from tidewatch.functions.numbers import floor_divide, floor_to

MILLISECOND = timedelta(milliseconds=1)

# Sentinel in epoch microseconds: later than any real timestamp, with headroom to add durations without overflow.
END_OF_TIME = 2**62

# Modulus and multiplier of the multiplicative hash used for jitter; their product fits in 64 bits.
JITTER_MODULUS = 2147483647
JITTER_MULTIPLIER = 2654435761


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def gcd_duration(*durations: timedelta) -> timedelta:
    """Return the greatest common divisor of ``durations``."""
    return timedelta(microseconds=math.gcd(*map(micros, durations)))


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def instant(epoch_micros: int | None) -> Column:
    """Return a timestamp literal for ``epoch_micros``, or null for ``None``."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), micros(MILLISECOND))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(timestamp), micros(timedelta(days=1))).cast("int")
    )


def window_end(timestamp: ColumnOrName, size: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window of length ``size`` containing ``timestamp``."""
    return F.timestamp_micros(
        floor_to(F.unix_micros(timestamp), micros(size)) + micros(size)
    )


def window_close(end: ColumnOrName) -> Column:
    """Return the watermark at which a window closes, one millisecond before ``end``."""
    return shift_timestamp(end, -MILLISECOND)


def jittered(timestamp: ColumnOrName, seed: ColumnOrName, limit: timedelta) -> Column:
    """Add whole-millisecond jitter below ``limit``, derived from ``seed`` so that retries are deterministic."""
    seed_hash = (
        F.pmod(as_column(seed).cast("long"), F.lit(JITTER_MODULUS)) * JITTER_MULTIPLIER
    )
    offset_ms = F.pmod(seed_hash, F.lit(limit // MILLISECOND))
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset_ms * micros(MILLISECOND)
    )
