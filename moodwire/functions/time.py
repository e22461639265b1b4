"""UTC time arithmetic, independent of the session time zone. Durations are in microseconds."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = 1_000
MINUTE = 60_000 * MILLISECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?\z"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(time: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``time``."""
    return floor_div(unix_micros(time), period_micros)


def truncate_to_period(time: Column | str, period_micros: int) -> Column:
    """Truncate ``time`` to the start of its period."""
    return timestamp_micros(period_index(time, period_micros) * period_micros)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone as UTC, returning null if it is invalid."""
    return when(text.rlike(_ISO_TIME), concat(text, lit("Z")).try_cast("timestamp"))


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def clock_time(clock: datetime | None) -> Column:
    """Return ``clock`` as a timestamp literal, or the query's current timestamp if it is None."""
    return current_timestamp() if clock is None else lit(to_utc(clock))
