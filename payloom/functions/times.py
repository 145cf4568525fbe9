"""Feed timestamp parsing and UTC calendar arithmetic.

Nothing here depends on the session's time zone or parser policy.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark's timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UTC_OFFSET_PATTERN = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_OF_DAY_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?"
_ISO_TIMESTAMP_PATTERN = rf"\A((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:{_TIME_OF_DAY_PATTERN}|\z))(?:Z|{_UTC_OFFSET_PATTERN})?\z"
_SIMPLE_ISO_TIMESTAMP_PATTERN = (
    r"\A2\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]0\d:[0-5]\d)\z"
)
_DAY_FIRST_TIMESTAMP_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{1,2})\z"
)
_BOUNDED_INTEGER_PATTERN = r"\A *+[+-]?0*[0-9]{1,18} *+\z"

# The first and last millisecond of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[THH:mm[:ss[.fraction]][offset]]``, returning null for other formats or invalid timestamps.

    A space may replace the ``T``. The time defaults to midnight and the offset to UTC. A plain cast
    would also accept ``2025`` and interpret ``07:08:00`` as a time on the current date.
    """
    local_time = F.overlay(
        F.lit("0000-00-00T00:00:00"),
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1),
        1,
    )
    local_as_utc = F.concat(local_time, F.lit("Z")).try_cast("timestamp")
    suffix = F.substring(text, -6, 6)
    offset_minutes = F.when(
        suffix.rlike(_UTC_OFFSET_PATTERN),
        suffix.cast("interval hour to minute").cast("long"),
    )
    general_result = F.timestamp_micros(
        F.unix_micros(local_as_utc) - offset_minutes.otherwise(0) * MICROS_PER_MINUTE
    )
    return F.when(
        text.rlike(_SIMPLE_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    ).otherwise(general_result)


def parse_epoch_millis(text: Column) -> Column:
    """Parse integer epoch milliseconds, returning null for other input or years outside 1 to 9999."""
    millis = text.try_cast("long")
    return F.when(
        text.rlike(_BOUNDED_INTEGER_PATTERN) & millis.between(*_EPOCH_MILLIS_RANGE),
        F.timestamp_millis(millis),
    )


def parse_day_first_time(text: Column) -> Column:
    """Parse ``day/month/year hour:minute`` as UTC. Only the year must be zero-padded."""
    year_first = F.regexp_replace(text, _DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1T$4:00Z")
    return F.when(
        text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN), year_first.try_cast("timestamp")
    )


def micros_to_units(micros: Column, micros_per_unit: int) -> Column:
    """Convert ``micros`` to whole units using exact integer floor division."""
    divisor = F.lit(micros_per_unit)
    return F.call_function("div", micros - F.pmod(micros, divisor), divisor)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (MICROS_PER_DAY // MICROS_PER_SECOND))
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(micros_to_units(F.unix_micros(timestamp), MICROS_PER_HOUR), F.lit(24))


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def utc_day_start(day: date, days_later: int = 0) -> Column:
    """Return the timestamp of midnight UTC on ``day``, offset by ``days_later`` days."""
    return F.timestamp_micros(
        F.lit(((day - date(1970, 1, 1)).days + days_later) * MICROS_PER_DAY)
    )


def is_in_date_range(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether ``timestamp_col`` is within the inclusive UTC date range. Supports predicate pushdown."""
    return (F.col(timestamp_col) >= utc_day_start(start_date)) & (
        F.col(timestamp_col) < utc_day_start(end_date, days_later=1)
    )


def utc_now() -> datetime:
    """Return the current UTC time, used to timestamp loads and reports."""
    return datetime.now(timezone.utc)
