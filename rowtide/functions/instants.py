"""UTC timestamp helpers that are independent of the session time zone."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    weekday,
    when,
)

from rowtide.functions.columns import ColumnOrName, as_column

Instant = datetime | Column
Clock = Callable[[], datetime]

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_UTC_OFFSET_PATTERN = rf"(Z|[+-]{_HOUR_MINUTE_PATTERN})\z"
_RFC_3339_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d+)?{_UTC_OFFSET_PATTERN}"
)


def utc(text: str) -> datetime:
    """Parse an ISO string, such as ``2024-01-15`` or ``2024-01-15 08:30``, as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def wall_clock() -> datetime:
    """Return the current UTC time. This is the default clock for all jobs."""
    return datetime.now(UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def add_duration(
    timestamp: ColumnOrName, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Add ``duration * multiplier`` of elapsed time to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(to_micros(duration)).cast("bigint") * multiplier
    )


def count_whole_periods(elapsed_micros: Column, period: timedelta) -> Column:
    """Count the whole periods in ``elapsed_micros``, rounding toward negative infinity."""
    period_micros = lit(to_micros(period))
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, period_micros), period_micros
    )


def floor_to(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC-aligned period."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        count_whole_periods(unix_micros(timestamp), DAY).cast("int")
    )


def utc_hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp."""
    return pmod(count_whole_periods(unix_micros(timestamp), HOUR), lit(24))


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(timestamp)) >= 5


def parse_rfc3339(text: ColumnOrName) -> Column:
    """Parse an RFC 3339 string into a timestamp truncated to microseconds. Return null for invalid input.

    Spark's cast is too lenient (it accepts ``2024``) and rejects UTC offsets beyond 18 hours, so the
    format is validated first and the offset is applied arithmetically.
    """
    text = as_column(text)
    unadjusted_timestamp = regexp_replace(text, _UTC_OFFSET_PATTERN, "Z").try_cast(
        "timestamp"
    )
    offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    minutes_to_utc = (
        when(text.endswith("Z"), 0)
        .when(substring(text, -6, 1) == "-", offset_minutes)
        .otherwise(-offset_minutes)
    )
    return when(
        text.rlike(_RFC_3339_PATTERN),
        add_duration(unadjusted_timestamp, MINUTE, minutes_to_utc),
    )


def to_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def from_timestamp_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return concat(as_column(timestamp_ntz).cast("string"), lit("Z")).cast("timestamp")


def format_rfc3339(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as RFC 3339 in UTC without trailing fractional zeros, e.g. ``2024-01-05T10:00:00.12Z``."""
    return concat(
        translate(to_timestamp_ntz(timestamp).cast("string"), " ", "T"), lit("Z")
    )
