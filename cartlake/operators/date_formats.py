"""Date format inference that checks every value of a column in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    element_at,
    expr,
    inline,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    map_values,
    size,
    struct,
    try_element_at,
    when,
)

from cartlake.errors import InvalidDataError
from cartlake.functions.date_spellings import (
    DATE_FORMATS,
    strip_time,
    parse_date_part,
    parse_time_part,
)
from cartlake.functions.dates import parse_datetime
from cartlake.functions.text import quoted_col, is_missing
from cartlake.operators.joins import skew_safe_join

log = logging.getLogger(__name__)


# Cached because Column expressions are immutable and building one takes many JVM calls.
@cache
def _parse_with_all_formats() -> Column:
    candidates = (
        struct(lit(fmt), parse_date_part(col("_day"), fmt) + col("_time"))
        for fmt in DATE_FORMATS
    )
    return map_from_entries(
        F.filter(array(*candidates), lambda candidate: candidate["col2"].isNotNull())
    )


def with_parse_candidates(df: DataFrame, column: str) -> DataFrame:
    """Add `readings`, a map from each format that matches the column's value to the parsed timestamp."""
    text = quoted_col(column)
    parts = df.withColumns({"_day": strip_time(text), "_time": parse_time_part(text)})
    return parts.withColumn("readings", _parse_with_all_formats()).drop("_day", "_time")


def select_best_formats(
    df: DataFrame, column: str, group_cols: Sequence[str] = (), day_first: bool = False
) -> DataFrame:
    """Return the format that matches the most `present_values` per group, omitting groups with no values.

    The best match is `closest_format`, and also `date_format` if there are no mismatches (`misfits`), so a single
    `31/01/2024` rules out month-first. If two formats match every value, month-first is preferred unless `day_first`
    is set, and the group is flagged `ambiguous` if the choice changes any parsed value.
    """
    candidates = col("readings")
    values = with_parse_candidates(
        df.select(*group_cols, quoted_col(column)).filter(
            ~is_missing(quoted_col(column))
        ),
        column,
    )
    candidates_differ = (size(array_distinct(map_values(candidates))) > 1).alias(
        "differs"
    )
    format_set_counts = values.groupBy(
        *group_cols, map_keys(candidates).alias("formats"), candidates_differ
    ).count()

    preferred_formats = sorted(
        DATE_FORMATS, key=lambda fmt: day_first and fmt.startswith("M")
    )
    match_counts_sql = ", ".join(
        f"sum(if(array_contains(formats, '{fmt}'), count, 0))"
        for fmt in preferred_formats
    )
    group_stats = format_set_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("present_values"),
        expr(f"array({match_counts_sql})").alias("fits"),
        F.max("differs").alias("differs"),
    )
    max_matches = array_max("fits")
    closest_format = when(
        max_matches > 0,
        element_at(
            lit(preferred_formats), array_position("fits", max_matches).cast("int")
        ),
    )
    matches_all = max_matches == col("present_values")
    return group_stats.filter(col("present_values") > 0).select(
        *group_cols,
        when(matches_all, closest_format).alias("date_format"),
        (
            matches_all
            & col("differs")
            & (size(F.filter("fits", lambda count: count == max_matches)) > 1)
        ).alias("ambiguous"),
        closest_format.alias("closest_format"),
        "present_values",
        (col("present_values") - max_matches).alias("misfits"),
    )


def _resolve_column_format(
    raw_df: DataFrame, column: str, day_first: bool
) -> tuple[str | None, bool]:
    best_match = select_best_formats(raw_df, column, day_first=day_first).first()
    if best_match is None:
        return None, False
    if best_match.misfits:
        matches_format = map_contains_key("readings", best_match.closest_format or "")
        values = with_parse_candidates(
            raw_df.select(quoted_col(column)).filter(~is_missing(quoted_col(column))),
            column,
        )
        raise InvalidDataError(
            f"{column} is in no known date format: {values.filter(~matches_format).first()[0]!r} is not"
            f" {best_match.closest_format or 'a date'} ({best_match.misfits} of {best_match.present_values} values)"
        )
    if best_match.ambiguous:
        log.warning(
            "reading %s as %s, but day and month could be the other way round",
            column,
            best_match.date_format,
        )
    else:
        log.info("reading %s as %s", column, best_match.date_format)
    return best_match.date_format, best_match.ambiguous


def infer_date_format(
    raw_df: DataFrame, column: str, day_first: bool = False
) -> str | None:
    """Return the format that matches all values of a column (see `select_best_formats`), or None if it has no values.

    Logs a warning if the column is ambiguous. If no format matches every value, raises `InvalidDataError`
    with an example that the closest format cannot parse.
    """
    return _resolve_column_format(raw_df, column, day_first)[0]


def parse_undeclared_dates(
    raw_df: DataFrame,
    columns: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    day_first: bool = False,
) -> DataFrame:
    """Parse date columns with inferred formats and unpivot them to one row per value.

    Returns `passthrough_cols`, `column_name`, `raw_text`, the column's `date_format` and `ambiguous`, and `parsed`.
    """

    def build_parse_result(name: str) -> Column:
        date_format, ambiguous = _resolve_column_format(raw_df, name, day_first)
        return struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_text"),
            lit(date_format).cast("string").alias("date_format"),
            lit(ambiguous).alias("ambiguous"),
            parse_datetime(col(name), date_format, name).alias("parsed"),
        )

    return raw_df.select(
        *passthrough_cols, inline(array(*map(build_parse_result, columns)))
    )


def parse_by_group(
    df: DataFrame, column: str, formats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's `date_format` and `ambiguous`, and the `parsed` value (null if the group has no format)."""
    with_formats = with_parse_candidates(
        skew_safe_join(
            df, formats.select(*group_cols, "date_format", "ambiguous"), group_cols
        ),
        column,
    )
    return with_formats.withColumn(
        "parsed", try_element_at("readings", "date_format")
    ).drop("readings")
