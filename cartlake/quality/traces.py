"""Traces of individual batch transformations, showing each input alongside its output.

Use these to follow a value's lineage when a published metric looks wrong.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cartlake.datasets import CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS, REVIEWS, Dataset
from cartlake.functions.money import round_metric
from cartlake.operators.cleaning import clean
from cartlake.operators.metrics import customer_totals, round_to_cents, product_totals
from cartlake.sources.snapshot import REPORT_DATE, Snapshot


def _trace_cleaning(
    snapshot: Snapshot,
    dataset: Dataset,
    key: str,
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Return each row's key, its unmodified `input_cols` (as `raw_<name>`) and its cleaned `output_cols`."""
    # Cleaning leaves structs untouched, which preserves the raw values, including missing-value markers.
    raw_df = snapshot.raw(dataset).withColumn("delivered", struct(*input_cols))
    raw_cols = [col("delivered")[name].alias(f"raw_{name}") for name in input_cols]
    return clean(raw_df, dataset, snapshot.as_of).select(key, *raw_cols, *output_cols)


def normalized_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's email before and after lowercasing and trimming."""
    return _trace_cleaning(
        Snapshot(spark, folder), CUSTOMERS, "customer_id", ["email"], ["email"]
    )


def stripped_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's name before and after trimming."""
    return _trace_cleaning(
        Snapshot(spark, folder),
        PRODUCTS,
        "product_id",
        ["product_name"],
        ["product_name"],
    )


def parsed_review_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's raw date string and parsed timestamp."""
    return _trace_cleaning(
        Snapshot(spark, folder), REVIEWS, "review_id", ["review_date"], ["review_date"]
    )


def parsed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's raw amount string and parsed value, which is null if the string is not numeric."""
    return _trace_cleaning(
        Snapshot(spark, folder), ORDERS, "order_id", ["total_amount"], ["total_amount"]
    )


def customer_ages(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each customer's date of birth and derived age."""
    return _trace_cleaning(
        Snapshot(spark, folder, as_of),
        CUSTOMERS,
        "customer_id",
        ["date_of_birth"],
        ["age"],
    )


def customer_age_groups(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each customer's date of birth, age and age group."""
    return _trace_cleaning(
        Snapshot(spark, folder, as_of),
        CUSTOMERS,
        "customer_id",
        ["date_of_birth"],
        ["age", "age_group"],
    )


def price_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's price and price category."""
    return _trace_cleaning(
        Snapshot(spark, folder),
        PRODUCTS,
        "product_id",
        ["price"],
        ["price", "price_category"],
    )


def order_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's date and its reporting month and year."""
    return _trace_cleaning(
        Snapshot(spark, folder),
        ORDERS,
        "order_id",
        ["order_date"],
        ["order_month", "order_year"],
    )


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's raw quantity, raw unit price and computed total."""
    return _trace_cleaning(
        Snapshot(spark, folder),
        ORDER_ITEMS,
        "order_id",
        ["quantity", "unit_price"],
        ["total_price"],
    )


def rating_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's rating and rating category."""
    return _trace_cleaning(
        Snapshot(spark, folder),
        REVIEWS,
        "review_id",
        ["rating"],
        ["rating", "rating_category"],
    )


def customer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer metrics for every customer ID with orders, before unknown customers are dropped."""
    return round_to_cents(
        customer_totals(Snapshot(spark, folder).orders()),
        "total_spent",
        "ave_order_value",
    )


def product_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product metrics for every product ID with sales, before unknown products are dropped."""
    return round_to_cents(
        product_totals(Snapshot(spark, folder).order_items()),
        "total_quantity_sold",
        "total_revenue",
    )


def rounded_order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's average order value before and after rounding to cents."""
    avg_order_value = col("ave_order_value")
    return customer_totals(Snapshot(spark, folder).orders()).select(
        "customer_id",
        avg_order_value.alias("unrounded"),
        round_metric(avg_order_value).alias("rounded"),
    )
