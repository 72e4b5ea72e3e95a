"""String normalization for missing values, whitespace and contact details."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

# Strings that represent missing values in exports. Matching is exact and case-sensitive, with no trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters that have the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks from a file header."""
    return col("`" + name.replace("`", "``") + "`")


@cache
def _missing_markers_array() -> Column:
    return lit(list(MISSING_MARKERS))


def is_missing(text: Column) -> Column:
    """Return whether a value is null or a missing-value marker. The result is never null."""
    return text.isNull() | array_contains(_missing_markers_array(), text)


def missing_as_null(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~array_contains(_missing_markers_array(), text), text)


def strip_text(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace, unlike `trim`, which removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_email(email: Column) -> Column:
    """Lowercase and strip an email address for comparison. The address is not validated."""
    return strip_text(lower(email))


def phone_digits(phone: Column) -> Column:
    """Extract the ASCII digits of a phone number so that different formats compare equal."""
    return regexp_replace(phone, "[^0-9]+", "")


def words(text: Column) -> Column:
    """Tokenize text in any script into case-folded letter sequences and single symbols, such as emoji."""
    # Uppercasing normalizes variants like 'ß' and 'SS'. Spark would optimize it away if `lower` followed directly.
    return regexp_extract_all(
        lower(trim(upper(text))), lit(r"[\p{L}\p{M}]++|\p{So}"), 0
    )
