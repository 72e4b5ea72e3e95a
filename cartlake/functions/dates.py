"""Date and age expressions. Timestamps are timezone-naive, and no result depends on the session time zone."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    floor,
    lit,
    localtimestamp,
    raise_error,
    substring,
    timestamp_add,
    to_date,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

from cartlake.functions.date_spellings import (
    DATE_FORMATS,
    strip_time,
    parse_date_part,
    parse_time_part,
)
from cartlake.functions.text import is_missing

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365
EPOCH = datetime(1970, 1, 1)

_ISO_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def shift_months(start_date: date, months: int) -> date:
    """Shift a date by a number of months, clamping the day to the end of the target month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, min(start_date.day, monthrange(year, month + 1)[1]))


def to_utc(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_literal(EPOCH)
    )


def try_parse_datetime(text: Column, date_format: str | None = None) -> Column:
    """Parse `YYYY-MM-DD[ HH:MM:SS]`, one of the `DATE_FORMATS`, or a Spark datetime pattern; null if invalid."""
    if date_format is None:
        return when(text.rlike(_ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    if date_format in DATE_FORMATS:
        return parse_date_part(strip_time(text), date_format) + parse_time_part(text)
    # Parse as UTC, because the session time zone would shift times that fall in a daylight-saving gap.
    return to_utc(
        try_to_timestamp(concat(text, lit(" +0000")), lit(f"{date_format} Z"))
    )


def is_invalid_date(text: Column, date_format: str | None = None) -> Column:
    """Return whether a non-missing value fails to parse as a date. The result is never null."""
    return try_parse_datetime(text, date_format).isNull() & ~is_missing(text)


def parse_datetime(
    text: Column, date_format: str | None = None, label: str = "a date column"
) -> Column:
    """Parse strictly: missing values become null, and invalid dates fail the job with `label` in the error."""
    parse_error = raise_error(concat(lit(f"bad date in {label}: "), text))
    return coalesce(
        try_parse_datetime(text, date_format), when(~is_missing(text), parse_error)
    )


def age_years(birth_date: Column, as_of: date | None = None) -> Column:
    """Return the age in 365-day years, rounded down, so future birth dates give negative ages.

    `as_of` defaults to the start time of the query, or of each micro-batch when streaming.
    """
    reference_time = localtimestamp() if as_of is None else timestamp_literal(as_of)
    seconds = (reference_time - birth_date).cast("bigint")
    return floor(seconds / (DAYS_PER_YEAR * SECONDS_PER_DAY))


def truncate_to_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(timestamp), "month")


def date_parts(timestamp: Column | str, prefix: str) -> dict[str, Column]:
    """Extract the month number and year as the columns `<prefix>_month` and `<prefix>_year`."""
    return {f"{prefix}_month": F.month(timestamp), f"{prefix}_year": F.year(timestamp)}


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM`."""
    return substring(truncate_to_day(timestamp).cast("string"), 1, 7)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(truncate_to_day(end), truncate_to_day(start))


def days_until(timestamp: Column | str, as_of: date) -> Column:
    """Return the number of calendar days from `timestamp` to `as_of`."""
    return calendar_days_between(timestamp, timestamp_literal(as_of))
