"""Edge-case tests for the column expressions. All values are synthetic, and some are deliberately malformed."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, explode, lit

from cartlake.functions import bands, dates, money, numbers, text
from tests.support import settings

INF = math.inf


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that asserts a column function maps inputs to expected outputs, with ANSI mode on and off."""

    def assert_outputs(column_fn, expected, dtype="string"):
        input_col = explode(
            array(*(lit(value).cast(dtype) for value in expected))
        ).alias("input")
        results = (
            spark.range(1).select(input_col).select(column_fn(col("input"))).collect()
        )
        assert dict(zip(expected, (row[0] for row in results))) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def test_missing_markers_match_exactly(check):
    unchanged = {value: value for value in (" NA", "na", "NONE", " ", "0")}
    check(
        text.missing_as_null,
        dict.fromkeys((None, "", "NA", "#N/A N/A", "-1.#QNAN", "<NA>")) | unchanged,
    )


def test_emails_are_lowercased_and_trimmed(check):
    check(
        text.normalize_email,
        {
            "\t Ann@X.EXAMPLE ": "ann@x.example",
            "\xa0ÖЖ@x\u3000\n": "öж@x",
            " \u2003": "",
            "a b": "a b",
            None: None,
        },
    )


def test_tokenization_casefolds_and_supports_unicode(check):
    check(
        text.words,
        {
            "Not GOOD, 2x!": ["not", "good", "x"],
            "Straße 좋아요👍": ["strasse", "좋아요", "👍"],
            " ": [],
        },
    )


def test_numeric_parsing_is_strict(check):
    valid_cases = {
        " 12 ": 12,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "1e3": 1000,
        "-7.35\t": -7.35,
        "inf": INF,
        "-InFinity": -INF,
    }
    invalid_values = (
        "1,000",
        "$5",
        "1d",
        "5f",
        "２",
        "NaN",
        "0x1p3",
        " inf",
        "1e999",
        "9" * 400,
        ".",
        "1.2.3",
        "",
        None,
    )
    check(numbers.coerce_numeric, valid_cases | dict.fromkeys(invalid_values))


def test_ids_are_parsed_without_precision_loss(check):
    valid_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        " +7\t": 7,
        "007": 7,
    }
    check(
        numbers.whole_number,
        valid_cases
        | dict.fromkeys((str(2**63), "1.5", "1e3", "1 2", "-", "x", "", None)),
    )


def test_default_format_accepts_only_valid_iso_datetimes(check):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    out_of_range = ("2023-02-29", "0000-01-01", "2024-01-01 24:00:00")
    malformed = ("2024-1-1", "2024-01-01T10:00:00", "2024-01-01\n", "2024")
    check(
        dates.try_parse_datetime, valid_cases | dict.fromkeys(out_of_range + malformed)
    )


def test_custom_date_format_ignores_daylight_saving(check):
    expected = {
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "01/01/1900 00:00": datetime(1900, 1, 1),
        "NA": None,
    }
    check(lambda value: dates.parse_datetime(value, "dd/MM/yyyy HH:mm"), expected)


def test_invalid_date_raises_and_missing_date_is_null(check):
    check(dates.parse_datetime, {"N/A": None, None: None})
    with pytest.raises(PySparkException, match="bad date in a date column: pending"):
        check(dates.parse_datetime, {"pending": None})


def test_age_uses_365_day_years_and_rounds_down(check):
    expected = {
        "2024-01-02": 1,
        "2024-01-02 00:00:01": 0,
        "2025-01-01": 0,
        "2025-01-01 00:00:01": -1,
        None: None,
    }
    check(
        lambda birth_date: dates.age_years(birth_date, date(2025, 1, 1)),
        expected,
        "timestamp_ntz",
    )


def test_shift_months_clamps_to_month_end():
    assert dates.shift_months(date(2025, 1, 1), -3) == date(2024, 10, 1)
    assert dates.shift_months(date(2023, 11, 30), 3) == date(2024, 2, 29)


def test_band_upper_bounds_are_inclusive(check):
    ages = {
        0: None,
        1: "18-25",
        25: "18-25",
        26: "26-35",
        50: "36-50",
        65: "51-65",
        66: "65+",
        100: "65+",
        101: None,
    }
    check(bands.age_group, ages | {None: None}, "bigint")
    prices = {
        -1: None,
        0: None,
        50: "Budget",
        50.01: "Mid-range",
        150: "Mid-range",
        500: "Premium",
        INF: "Luxury",
    }
    check(bands.price_category, prices | {None: None}, "double")


def test_every_rating_has_a_category(check):
    expected = {
        9: "Excellent",
        4.5: "Excellent",
        3.5: "Good",
        2.5: "Average",
        2.49: "Poor",
        None: "Poor",
    }
    check(bands.rating_category, expected, "double")


def test_cents_round_half_to_even(check):
    check(
        money.round_metric,
        {0.125: 0.12, 0.375: 0.38, 1.005: 1.0, 2.665: 2.66, INF: INF, None: None},
        "double",
    )


def test_undefined_line_total_is_null(check):
    check(
        lambda quantity: money.line_total(quantity, lit(INF)),
        {0: None, -2: -INF, None: None},
        "double",
    )


def test_exact_addition_has_no_rounding_error(check):
    check(
        lambda value: money.exact_add(value, lit(-13.485)),
        {13.49: 0.005, INF: INF, None: None},
        "double",
    )
    check(
        lambda value: money.exact_add(value, value),
        {1e-9: 2e-9, 1e305: 2e305},
        "double",
    )
    check(
        lambda value: money.exceeds(value, lit(0.7) * 3),
        {2.1: False, 2.100001: True},
        "double",
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_line_total_sums_match_decimal_arithmetic(spark, partitions):
    randrange = random.Random(1).randrange
    items = [
        (
            randrange(50),
            Decimal(randrange(-30, 99)) / 10,
            Decimal(randrange(10**7)) / 100,
        )
        for _ in range(3000)
    ]
    df = spark.createDataFrame(
        [(key, float(a), float(b)) for key, a, b in items],
        "key int, a double, b double",
    )
    totals_df = df.repartition(partitions).withColumn(
        "value", money.line_total(col("a"), col("b"))
    )
    expected = {
        key: float(sum(a * b for item_key, a, b in items if item_key == key))
        for key in range(50)
    }
    assert (
        dict(totals_df.groupBy("key").agg(money.exact_sum("value")).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("amounts", "total", "finite_total"),
    [
        ([None], 0, 0),
        ([0.1, 0.2, None], 0.3, 0.3),
        ([INF, 1.5], INF, 1.5),
        ([INF, -INF, 1.5], None, 1.5),
        ([1e15, 0.01, -1e15], 0.01, 0.01),
        ([2.0**1020, 2.0**1020], 2.0**1021, 2.0**1021),
        ([2.0**-40, 2.0**-40], 2.0**-39, 2.0**-39),
    ],
)
def test_sums_of_extreme_amounts(spark, amounts, total, finite_total):
    df = spark.range(1).select(
        explode(lit(amounts).cast("array<double>")).alias("amount")
    )
    assert df.agg(money.exact_sum("amount"), money.finite_sum("amount")).first() == (
        total,
        finite_total,
    )
