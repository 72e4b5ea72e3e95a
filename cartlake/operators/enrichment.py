"""Joins and aggregations over the cleaned tables, shared by several reports and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cartlake.functions.bands import age_group
from cartlake.functions.dates import age_years, days_until, timestamp_literal
from cartlake.functions.money import exact_sum, finite_sum
from cartlake.functions.numbers import is_finite
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.versions import min_values_per_key


def with_order_attributes(
    order_items: DataFrame, orders: DataFrame, *attributes: str
) -> DataFrame:
    """Inner join order items to orders whose attributes are all non-null. Orders are deduplicated to avoid fan-out."""
    return skew_safe_join(
        order_items,
        min_values_per_key(orders, "order_id", *attributes).dropna(),
        "order_id",
        "inner",
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's `category`, dropping rows without one. Products are deduplicated to avoid fan-out."""
    return skew_safe_join(
        df,
        min_values_per_key(products, "product_id", "category").dropna(),
        "product_id",
        "inner",
    )


def deduplicate_customers(
    customers: DataFrame, as_of: date, *attributes: str
) -> DataFrame:
    """Return one row per customer id, with the attributes and an `age_group` based on the earliest date of birth."""
    return min_values_per_key(
        customers, "customer_id", "date_of_birth", *attributes
    ).select(
        "customer_id",
        *attributes,
        age_group(age_years(col("date_of_birth"), as_of)).alias("age_group"),
    )


def customer_spend(orders: DataFrame) -> DataFrame:
    """Return the sum (`total_spent`) and count (`order_count`) of finite amounts per customer with at least one."""
    return (
        orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            finite_sum("total_amount").alias("total_spent"),
            count_if(is_finite(col("total_amount"))).alias("order_count"),
        )
        .filter(col("order_count") > 0)
    )


def product_revenue(order_items: DataFrame) -> DataFrame:
    """Sum finite line totals as `revenue` for each product that has order items."""
    return (
        order_items.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(finite_sum("total_price").alias("revenue"))
    )


def filter_paid_orders(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return the orders before `cutoff` that have a customer id and a finite, positive amount."""
    amount = col("total_amount")
    return orders.dropna(subset="customer_id").filter(
        (col("order_date") < timestamp_literal(cutoff))
        & (amount > 0)
        & is_finite(amount)
    )


def compute_rfm(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute `recency_days`, `frequency` and `spend` from each customer's paid orders before `as_of`."""
    return (
        filter_paid_orders(orders, as_of)
        .groupBy("customer_id")
        .agg(
            days_until(F.max("order_date"), as_of).alias("recency_days"),
            count("*").alias("frequency"),
            exact_sum("total_amount").alias("spend"),
        )
    )


def get_purchases(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order, product, customer and order date of each order item with a positive quantity."""
    purchased_items = (
        order_items.filter(col("quantity") > 0)
        .select("order_id", "product_id")
        .dropna()
    )
    return with_order_attributes(purchased_items, orders, "customer_id", "order_date")
