"""The three business metrics: customer lifetime value, product performance and monthly sales.

Facts are aggregated before the dimension join, so a hot customer or product key is reduced to one row per task
before the shuffle. Totals from separate batches can be merged incrementally, so no batch is read twice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from cartlake.functions.money import exact_sum, round_metric
from cartlake.operators.joins import join_totals


def round_to_cents(df: DataFrame, *columns: str) -> DataFrame:
    """Round the given columns to two decimal places."""
    return df.withColumns({name: round_metric(col(name)) for name in columns})


def _with_mean_order_value(totals: DataFrame) -> DataFrame:
    mean = try_divide("total_spent", "order_count").alias("ave_order_value")
    return totals.select(
        "customer_id", "total_spent", "order_count", mean, "first_order", "last_order"
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate unrounded spend and first and last order dates per customer. `order_count` counts non-null amounts."""
    return (
        orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            exact_sum("total_amount").alias("total_spent"),
            count("total_amount").alias("order_count"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .transform(_with_mean_order_value)
    )


def _null_totals_to_nan(totals: DataFrame, *amount_cols: str) -> DataFrame:
    """Replace null totals with NaN so later sums do not skip them. Null means undefined (opposite infinities)."""
    return totals.fillna(dict.fromkeys(amount_cols, math.nan))


def merge_customer_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `customer_totals` into overall totals per customer."""
    return (
        _null_totals_to_nan(totals, "total_spent")
        .groupBy("customer_id")
        .agg(
            exact_sum("total_spent").alias("total_spent"),
            F.sum("order_count").alias("order_count"),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        )
        .transform(_with_mean_order_value)
    )


def enrich_customer_totals(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Round customer totals and add the age group. Return one row per matching customer row, duplicates included."""
    rounded = round_to_cents(totals, "total_spent", "ave_order_value")
    return join_totals(
        rounded, customers.select("customer_id", "age_group"), "customer_id"
    )


def customer_metrics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer lifetime value from cleaned orders and customers."""
    return enrich_customer_totals(customer_totals(orders), customers)


def product_totals(order_items: DataFrame) -> DataFrame:
    """Aggregate unrounded units and revenue per product. `number_of_orders` counts lines with a non-null order id."""
    return (
        order_items.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            exact_sum("quantity").alias("total_quantity_sold"),
            exact_sum("total_price").alias("total_revenue"),
            count("order_id").alias("number_of_orders"),
        )
    )


def merge_product_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `product_totals` into overall totals per product."""
    amount_cols = "total_quantity_sold", "total_revenue"
    return (
        _null_totals_to_nan(totals, *amount_cols)
        .groupBy("product_id")
        .agg(
            *(exact_sum(name).alias(name) for name in amount_cols),
            F.sum("number_of_orders").alias("number_of_orders"),
        )
    )


def enrich_product_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Round product totals and add catalogue fields. Return one row per matching product row, duplicates included."""
    product_dim = products.select("product_id", "product_name", "category", "price")
    return join_totals(
        round_to_cents(totals, "total_quantity_sold", "total_revenue"),
        product_dim,
        "product_id",
    )


def product_metrics(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute product performance from cleaned order lines and products."""
    return enrich_product_totals(product_totals(order_items), products)


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Aggregate unrounded revenue per calendar month with orders. `order_count` counts non-null order ids."""
    return (
        orders.dropna(subset="order_year")
        .groupBy("order_year", "order_month")
        .agg(
            exact_sum("total_amount").alias("total_revenue"),
            count("order_id").alias("order_count"),
        )
    )


def merge_monthly_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `monthly_totals` into overall totals per month."""
    return (
        _null_totals_to_nan(totals, "total_revenue")
        .groupBy("order_year", "order_month")
        .agg(
            exact_sum("total_revenue").alias("total_revenue"),
            F.sum("order_count").alias("order_count"),
        )
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Compute monthly totals from cleaned orders, rounded to cents."""
    return round_to_cents(monthly_totals(orders), "total_revenue")


@dataclass(frozen=True)
class Metric:
    """A metric's build function and the names of its cleaned input tables."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


METRICS = {
    "customer_metrics": Metric(customer_metrics, ("orders_clean", "customers_clean")),
    "product_metrics": Metric(product_metrics, ("order_items_clean", "products_clean")),
    "monthly_sales": Metric(monthly_sales, ("orders_clean",)),
}


def available_metrics(cleaned_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build every metric whose inputs are all present in `cleaned_tables`."""
    return {
        name: metric.build(
            *(cleaned_tables[table_name] for table_name in metric.inputs)
        )
        for name, metric in METRICS.items()
        if cleaned_tables.keys() >= set(metric.inputs)
    }
