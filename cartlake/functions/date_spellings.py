"""Parsing of the date formats used in exports, each with an optional time.

* `M` and `D` have one or two digits, `MM` and `DD` two. `Mon` is an English month name or its first three letters.
* `YYYY` is a year from 1678 to 2261, and `YY` a year from 1975 to 2074.
* A time may follow a space or `T`: `H:MM`, or `H:MM:SS` with up to six fractional digits.
* A time may end in ` AM`, ` PM`, `Z` or an offset such as `+09:00`. Times with an offset are converted to UTC.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    lit,
    lower,
    make_dt_interval,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    try_make_timestamp_ntz,
    when,
    zeroifnull,
)

# In order of precedence: ambiguous dates are parsed month-first.
DATE_FORMATS = (
    "YYYY-M-D",
    "YYYY/M/D",
    "YYYY.M.D",
    "YYYYMMDD",
    "M/D/YYYY",
    "D/M/YYYY",
    "M-D-YYYY",
    "D-M-YYYY",
    "M.D.YYYY",
    "D.M.YYYY",
    "M/D/YY",
    "D/M/YY",
    "M-D-YY",
    "D-M-YY",
    "M.D.YY",
    "D.M.YY",
    "Mon D, YYYY",
    "D Mon YYYY",
    "D-Mon-YYYY",
    "YYYY년 M월 D일",
)
YEAR_RANGE = 1678, 2261
TWO_DIGIT_YEAR_START = 1975

_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_FIELD_PATTERNS = {
    "YYYY": r"(\d{4})",
    "YY": r"(\d\d)",
    "Mon": "([A-Za-z]{3,9})",
    "MM": r"(\d\d)",
    "DD": r"(\d\d)",
    "M": r"(\d\d?)",
    "D": r"(\d\d?)",
}
_FORMAT_TOKEN_PATTERN = re.compile("|".join(_FIELD_PATTERNS))
_TIME_PATTERN = (
    r"[ T](\d\d?):([0-5]\d)(?::([0-5]\d(?:\.\d{1,6})?))?"
    r"(?: ([AP])M|Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)


def strip_time(text: Column) -> Column:
    """Remove the time suffix from a datetime string."""
    return regexp_replace(text, _TIME_PATTERN, "")


@cache
def _month_names() -> Column:
    return split(lit(" ".join(f"{month} {month[:3]}" for month in _MONTHS)), " ")


def parse_date_part(date_text: Column, date_format: str) -> Column:
    """Parse a date-only string in one of the `DATE_FORMATS` to a midnight timestamp, or null if invalid."""
    pattern = (
        r"\A"
        + _FORMAT_TOKEN_PATTERN.sub(
            lambda token: _FIELD_PATTERNS[token[0]], date_format.replace(".", r"\.")
        )
        + r"\z"
    )
    parts = {}
    for group, field in enumerate(_FORMAT_TOKEN_PATTERN.findall(date_format), 1):
        field_text = regexp_extract(date_text, pattern, group)
        value = field_text.try_cast("int")
        match field:
            case "YYYY":
                value = when(value.between(*YEAR_RANGE), value)
            case "YY":
                value = TWO_DIGIT_YEAR_START + pmod(value - TWO_DIGIT_YEAR_START, 100)
            case "Mon":
                value = (
                    (array_position(_month_names(), lower(field_text)) + 1) / 2
                ).cast("int")
        parts[field[0]] = value
    return when(
        date_text.rlike(pattern),
        try_make_timestamp_ntz(*(parts[name] for name in "YMD"), *[lit(0)] * 3),
    )


def parse_time_part(text: Column) -> Column:
    """Parse the time as an interval minus its UTC offset. Return zero if absent, or null for an invalid hour."""
    hour, minute, second, am_pm, offset = (
        regexp_extract(text, _TIME_PATTERN, group) for group in range(1, 6)
    )
    hour = hour.try_cast("int")
    hour_from_12h = when(
        hour.between(1, 12), hour % 12 + (am_pm == "P").cast("int") * 12
    )
    hour_of_day = when(am_pm != "", hour_from_12h).when(hour < 24, hour)
    local_time = make_dt_interval(
        lit(0),
        hour_of_day,
        minute.try_cast("int"),
        zeroifnull(second.try_cast("decimal(8, 6)")),
    )
    zero_interval = make_dt_interval()
    utc_offset = when(offset == "", zero_interval).otherwise(
        offset.cast("interval hour to minute")
    )
    return when(text.rlike(_TIME_PATTERN), local_time - utc_offset).otherwise(
        zero_interval
    )
