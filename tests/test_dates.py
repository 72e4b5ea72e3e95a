"""Tests for date format inference and parsing. All values are handwritten except for the sample snapshot."""

import re
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from cartlake.errors import InvalidDataError
from cartlake.functions.date_spellings import DATE_FORMATS
from cartlake.functions.dates import try_parse_datetime
from cartlake.functions.text import MISSING_MARKERS
from cartlake.operators.date_formats import infer_date_format, parse_undeclared_dates
from cartlake.plans.partners import partner_date_formats, partner_order_dates
from tests.support import assert_rows_equal, read_snapshot_rows, sample_snapshot_path


def make_string_df(spark, **columns):
    return spark.createDataFrame(
        zip(*columns.values()), ", ".join(f"{name} string" for name in columns)
    )


def test_infers_format_matching_all_values_per_column(spark):
    df = make_string_df(
        spark,
        day_first=["01/02/2024", "NA", "31/01/2024"],
        either_way=["01/02/2024", "3/4/2024", None],
        same_both_ways=["1.1.2024", None, None],
        named=["Mar 10, 2024 2:30 AM", "SEPTEMBER 1, 2024 12:05 PM", ""],
        compact=["20240229", "19000101", None],
        some_times=["2024-01-05", "2024-01-06 10:00:00", "2024-01-05T10:00:00Z"],
        short_years=["13-01-74", "01-02-75", None],
        empty=[None, "null", ""],
    )
    parsed_df = parse_undeclared_dates(df, df.columns).dropna(subset="parsed")
    assert_rows_equal(
        parsed_df.select("column_name", "date_format", "ambiguous", "parsed"),
        [
            ("day_first", "D/M/YYYY", False, datetime(2024, 2, 1)),
            ("day_first", "D/M/YYYY", False, datetime(2024, 1, 31)),
            ("either_way", "M/D/YYYY", True, datetime(2024, 1, 2)),
            ("either_way", "M/D/YYYY", True, datetime(2024, 3, 4)),
            ("same_both_ways", "M.D.YYYY", False, datetime(2024, 1, 1)),
            ("named", "Mon D, YYYY", False, datetime(2024, 3, 10, 2, 30)),
            ("named", "Mon D, YYYY", False, datetime(2024, 9, 1, 12, 5)),
            ("compact", "YYYYMMDD", False, datetime(2024, 2, 29)),
            ("compact", "YYYYMMDD", False, datetime(1900, 1, 1)),
            ("some_times", "YYYY-M-D", False, datetime(2024, 1, 5)),
            ("some_times", "YYYY-M-D", False, datetime(2024, 1, 6, 10)),
            ("some_times", "YYYY-M-D", False, datetime(2024, 1, 5, 10)),
            ("short_years", "D-M-YY", False, datetime(2074, 1, 13)),
            ("short_years", "D-M-YY", False, datetime(1975, 2, 1)),
        ],
    )


def test_parses_times_and_offsets_and_returns_null_for_invalid_values(spark):
    expected = {
        "2024-3-10T2:30": datetime(2024, 3, 10, 2, 30),
        "2024-01-05 12:00:01.25 AM": datetime(2024, 1, 5, 0, 0, 1, 250_000),
        "2024-01-01T03:00:00+09:00": datetime(2023, 12, 31, 18),
        "2024-01-05 23:45-00:30": datetime(2024, 1, 6, 0, 15),
        "1678-01-01": datetime(1678, 1, 1),
    }
    invalid_values = [
        "1677-12-31",
        "2023-02-29",
        "2024-01-05 24:00",
        "2024-01-05 0:10 PM",
        "2024-01-05 1:00:60",
    ]
    invalid_values += [
        "2024-01-05Z",
        "2024-01-05 1:00+24:00",
        " 2024-01-05",
        "2024-01-05\n",
        "２０２４-01-05",
        "45000",
    ]
    expected |= dict.fromkeys(invalid_values)
    parsed_df = make_string_df(spark, day=list(expected)).withColumn(
        "parsed", try_parse_datetime(col("day"), "YYYY-M-D")
    )
    assert_rows_equal(parsed_df, expected.items())


def test_ambiguous_format_uses_day_first_preference_and_is_logged(spark, caplog):
    assert (
        infer_date_format(
            make_string_df(spark, day=["01/02/24"]), "day", day_first=True
        )
        == "D/M/YY"
    )
    assert "could be the other way round" in caplog.text
    assert (
        infer_date_format(
            make_string_df(spark, day=["01/02/24", "01/13/24"]), "day", day_first=True
        )
        == "M/D/YY"
    )


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        (["31/01/2024", "30/01/2024", "01/31/2024"], "'01/31/2024' is not D/M/YYYY"),
        (["2024.01.05", "2024.01.06", "pending"], "'pending' is not YYYY.M.D"),
        (["soon", "later"], "no known date format"),
    ],
)
def test_value_not_matching_column_format_raises(spark, values, complaint):
    with pytest.raises(InvalidDataError, match=complaint):
        infer_date_format(make_string_df(spark, day=values), "day")


def parse_with_strptime(text, date_format):
    """Parse text in the given format with Python's strptime, returning None if it is invalid."""
    date_part, time_part = re.fullmatch(
        r"(?s)(.*?)(?:[ T](\d+:\d\d.*))?", text
    ).groups()
    directives = {
        "YYYY": "%Y",
        "YY": "%y",
        "MM": "%m",
        "DD": "%d",
        "M": "%m",
        "D": "%d",
    }
    directives["Mon"] = "%B" if re.search("[A-Za-z]{4}", date_part) else "%b"
    pattern = re.sub("Y+|Mon|M+|D+", lambda match: directives[match[0]], date_format)
    if time_part:
        pattern += " %I:%M" if time_part.endswith("M") else " %H:%M"
        pattern += ":%S" * bool(re.match(r"\d+:\d+:", time_part)) + ".%f" * (
            "." in time_part
        )
        pattern += (
            " %p"
            if time_part.endswith("M")
            else "%z" * bool(re.search("[Z+-]", time_part))
        )
    try:
        parsed = datetime.strptime(
            f"{date_part} {time_part}" if time_part else date_part, pattern
        )
    except ValueError:
        return None
    if "%y" in pattern and parsed.year < 1975:
        parsed = parsed.replace(year=parsed.year + 100)
    if (
        not 1678 <= parsed.year <= 2261
        or text != text.strip()
        or (date_format == "YYYYMMDD" and len(date_part) != 8)
    ):
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def test_sample_partner_dates_match_strptime(spark):
    sample_path = sample_snapshot_path("sf0.01")
    values_by_column = defaultdict(dict)
    for row in read_snapshot_rows(sample_path, "partner_orders"):
        for name in ("order_date", "date_of_birth"):
            values_by_column[row["export_id"], name][row["record_id"]] = row[name]
    expected_formats, expected_dates = [], []
    for key, values in values_by_column.items():
        non_missing = {
            text
            for text in values.values()
            if text is not None and text not in MISSING_MARKERS
        }
        name = next(
            (
                fmt
                for fmt in DATE_FORMATS
                if all(parse_with_strptime(text, fmt) for text in non_missing)
            ),
            None,
        )
        expected_formats += [(*key, name)] * bool(non_missing)
        parsed = {
            text: name and parse_with_strptime(text, name) for text in non_missing
        }
        expected_dates += [
            (record_id, key[1], parsed.get(text)) for record_id, text in values.items()
        ]
    assert_rows_equal(
        partner_date_formats(spark, sample_path).select(
            "export_id", "column_name", "date_format"
        ),
        expected_formats,
    )
    assert_rows_equal(
        partner_order_dates(spark, sample_path).select(
            "record_id", "column_name", "parsed"
        ),
        expected_dates,
    )
