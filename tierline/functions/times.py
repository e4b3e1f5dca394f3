"""Date and duration helpers. Timestamps are `timestamp_ntz` in UTC; results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Matches the format d-M-y H.m (day-month-year hour.minute), with optional zero padding.
_DAY_FIRST_PATTERN = r"\A(\d{1,2})-(\d{1,2})-(\d{4}) (?:[01]?\d|2[0-3])\.[0-5]?\d\z"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def parse_day_first(text: Column) -> Column:
    """Parse the date from a day-first string such as `07-03-2022 9.05`, returning null if invalid or malformed.

    Spark's datetime parser raises on some malformed inputs even in its `try_` variant, so one bad row
    would fail the load. Reformatting the string as an ISO date and using `try_cast` never raises.
    """
    return F.when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def micros_between(start: Column, stop: Column) -> Column:
    """Return the whole microseconds elapsed from `start` to `stop`."""
    return F.call_function("div", stop - start, _microsecond())


def seconds_between(start: Column, stop: Column) -> Column:
    """Return the seconds elapsed from `start` to `stop`, including the fractional part."""
    return micros_between(start, stop) / MICROS_PER_SECOND


def minutes_between(start: Column, stop: Column) -> Column:
    """Return the minutes elapsed from `start` to `stop`, including the fractional part."""
    return micros_between(start, stop) / MICROS_PER_MINUTE


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return _epoch() + _microsecond() * micros


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.when(
        millis.between(_FIRST_MILLI, _LAST_MILLI), from_epoch_micros(millis * 1000)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to `timestamp_ntz` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def day_of(timestamp_col: str) -> Column:
    """Return the date part of `timestamp_col`."""
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate `timestamp_col` to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")
