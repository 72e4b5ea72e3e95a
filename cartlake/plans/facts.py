"""Denormalized order line fact table that analysts can query without joins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.dates import date_parts
from cartlake.operators.enrichment import deduplicate_customers
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.versions import min_values_per_key
from cartlake.sources.lake import Lake
from cartlake.sources.snapshot import REPORT_DATE, Snapshot


def order_line_facts(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Store one row per order line, enriched with order, customer and product attributes where available.

    The table is partitioned by order year and month; lines with no order date go to a separate partition.
    """
    snapshot = Snapshot(spark, folder)
    orders = min_values_per_key(
        snapshot.orders(), "order_id", "customer_id", "order_date"
    )
    # Join customers to orders first, since there are far fewer orders than order lines.
    orders = skew_safe_join(
        orders, deduplicate_customers(snapshot.customers(), as_of), "customer_id"
    )
    products = min_values_per_key(
        snapshot.products(), "product_id", "category", "price"
    )
    facts = skew_safe_join(
        skew_safe_join(snapshot.order_items(), orders, "order_id"),
        products,
        "product_id",
    ).select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_price",
        "customer_id",
        "order_date",
        "age_group",
        "category",
        col("price").alias("list_price"),
    )
    with_date_parts = facts.withColumns(date_parts("order_date", "order"))
    partition_cols = ["order_year", "order_month"]
    return (
        Lake.at(spark, lake_root)
        .store("order_line_facts", with_date_parts, partition_by=partition_cols)
        .drop(*partition_cols)
    )
