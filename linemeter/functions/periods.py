"""UTC time bucketing, computed from the epoch so it is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. The datetime must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return F.timestamp_micros(F.lit(to_micros(dt - _EPOCH)))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    value = value.cast("bigint")
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, step: int) -> Column:
    """Perform exact integer floor division; ``/`` would lose precision beyond 2**53."""
    return F.call_function("div", floor_to_multiple(value, step), F.lit(step))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_number(ts: Column, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(duration))


def utc_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(ts), to_micros(HOUR)))


def utc_day(ts: Column) -> Column:
    """Return the UTC calendar day as a date."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_week(ts: Column) -> Column:
    """Return the Monday of the UTC week as a date."""
    return F.trunc(utc_day(ts), "week")


def utc_month(ts: Column) -> Column:
    """Return the first day of the UTC month as a date."""
    return F.trunc(utc_day(ts), "month")


def is_in_future(ts: Column, tolerance: timedelta | None) -> Column:
    """Check if ``ts`` is more than ``tolerance`` in the future; false if ``tolerance`` is None.

    In a streaming query the current time is the batch timestamp, which is checkpointed for replay.
    """
    if tolerance is None:
        return F.lit(False)
    return micros_between(F.current_timestamp(), ts) > to_micros(tolerance)
