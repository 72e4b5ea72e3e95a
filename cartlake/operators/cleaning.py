"""Cleaning transformations for the five source datasets.

Cleaning is a projection: it keeps every row and column, casts the known columns in place and appends derived
columns. It needs no shuffle and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartlake.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    REVIEWS,
    Dataset,
    ColumnKind,
)
from cartlake.errors import InvalidDataError
from cartlake.functions.bands import age_group, price_category, rating_category
from cartlake.functions.dates import age_years, date_parts, parse_datetime
from cartlake.functions.money import line_total
from cartlake.functions.numbers import coerce_numeric, nan_to_null, whole_number
from cartlake.functions.text import (
    quoted_col,
    missing_as_null,
    normalize_email,
    strip_text,
)
from cartlake.operators.date_formats import infer_date_format

# A date format such as `D/M/YYYY` or a Spark datetime pattern, for all date columns or keyed by column name. Use
# `INFER` to detect it, or `INFER_DAY_FIRST` to also read ambiguous columns as day-first. None means ISO dates.
DateFormat = str | Mapping[str, str | None] | None
INFER = "infer"
INFER_DAY_FIRST = "infer-day-first"


def resolve_date_formats(
    raw_df: DataFrame, dataset: Dataset, date_format: DateFormat
) -> dict[str, str | None]:
    """Return the format of each string-typed date column. Inferring formats triggers a scan of those columns."""
    date_cols = [
        name
        for name in dataset.columns_of(ColumnKind.DATE)
        if (name, "string") in raw_df.dtypes
    ]
    if date_format in (INFER, INFER_DAY_FIRST):
        return {
            name: infer_date_format(raw_df, name, date_format == INFER_DAY_FIRST)
            for name in date_cols
        }
    return {
        name: date_format.get(name) if isinstance(date_format, Mapping) else date_format
        for name in date_cols
    }


# Cached because Column expressions are immutable and building one takes many JVM calls.
@cache
def _parse_column(
    dataset: str, name: str, dtype: str, date_format: str | None
) -> Column:
    raw_value = quoted_col(name)
    is_string = dtype == "string"
    match DATASETS[dataset].columns.get(name):
        case ColumnKind.ID if is_string:
            value = whole_number(raw_value)
        case ColumnKind.NUMBER:
            value = (
                coerce_numeric(raw_value)
                if is_string
                else nan_to_null(raw_value.cast("double"))
            )
        case ColumnKind.DATE:
            value = (
                parse_datetime(raw_value, date_format, f"{dataset}.{name}")
                if is_string
                else raw_value.cast("timestamp_ntz")
            )
        case _:
            value = missing_as_null(raw_value) if is_string else raw_value
    return value.alias(name)


def require_columns(raw_df: DataFrame, dataset: Dataset) -> None:
    """Fail unless the table has every required column under its exact name."""
    missing_cols = sorted(set(dataset.required) - set(raw_df.columns))
    if missing_cols:
        raise InvalidDataError(
            f"{dataset.name} lacks required columns: {', '.join(missing_cols)}"
        )


def parse_values(
    raw_df: DataFrame, dataset: Dataset, date_format: DateFormat = None
) -> DataFrame:
    """Parse ids, numbers and dates, and replace missing-value markers with nulls in every string column.

    A missing required column fails immediately. An invalid date fails lazily, in any job that uses its column.
    """
    require_columns(raw_df, dataset)
    formats = resolve_date_formats(raw_df, dataset, date_format)
    return raw_df.select(
        *(
            _parse_column(dataset.name, name, dtype, formats.get(name))
            for name, dtype in raw_df.dtypes
        )
    )


def with_age(customers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute `age` and `age_group` at `as_of`, which defaults to now."""
    customers_with_age = customers.withColumn(
        "age", age_years(col("date_of_birth"), as_of)
    )
    return customers_with_age.withColumn("age_group", age_group(col("age")))


def clean_customers(
    raw_df: DataFrame, as_of: date | None = None, date_format: DateFormat = None
) -> DataFrame:
    """Parse customers, normalize `email`, and add `age` and `age_group` at `as_of`, which defaults to now."""
    parsed = parse_values(raw_df, CUSTOMERS, date_format)
    return with_age(parsed.withColumn("email", normalize_email(col("email"))), as_of)


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Parse products, trim `product_name` and add `price_category`."""
    return parse_values(raw_df, PRODUCTS).withColumns(
        {
            "product_name": strip_text(col("product_name")),
            "price_category": price_category(col("price")),
        }
    )


def clean_orders(raw_df: DataFrame, date_format: DateFormat = None) -> DataFrame:
    """Parse orders and add `order_month` and `order_year`."""
    return parse_values(raw_df, ORDERS, date_format).withColumns(
        date_parts("order_date", "order")
    )


def clean_order_items(raw_df: DataFrame) -> DataFrame:
    """Parse order items and add the line total as `total_price`."""
    total_price = line_total(col("quantity"), col("unit_price"))
    return parse_values(raw_df, ORDER_ITEMS).withColumn("total_price", total_price)


def clean_reviews(raw_df: DataFrame, date_format: DateFormat = None) -> DataFrame:
    """Parse reviews and add `rating_category`."""
    return parse_values(raw_df, REVIEWS, date_format).withColumn(
        "rating_category", rating_category(col("rating"))
    )


def clean(
    raw_df: DataFrame,
    dataset: Dataset,
    as_of: date | None = None,
    date_format: DateFormat = None,
) -> DataFrame:
    """Apply the dataset's cleaning rules to a raw table."""
    cleaners = {
        CUSTOMERS.name: lambda: clean_customers(raw_df, as_of, date_format),
        PRODUCTS.name: lambda: clean_products(raw_df),
        ORDERS.name: lambda: clean_orders(raw_df, date_format),
        ORDER_ITEMS.name: lambda: clean_order_items(raw_df),
        REVIEWS.name: lambda: clean_reviews(raw_df, date_format),
    }
    return cleaners[dataset.name]()
