"""Product and category sales reports: seasonality, rankings, ABC classes, dormancy and price elasticity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    lit,
    ln,
    map_from_entries,
    month,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from cartlake.functions.dates import days_until, timestamp_literal, truncate_to_month
from cartlake.functions.money import exact_add, exact_sum, exceeds
from cartlake.functions.numbers import is_finite, safe_ratio
from cartlake.operators.enrichment import (
    product_revenue,
    with_category,
    with_order_attributes,
)
from cartlake.operators.groups import LargeGroups, running_exact_sum, running_count
from cartlake.operators.versions import min_values_per_key, top_n_per_group
from cartlake.session import checkpoint
from cartlake.sources.snapshot import REPORT_DATE, Snapshot

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def _product_sales(snapshot: Snapshot, period: Column) -> DataFrame:
    """Aggregate line count, units and revenue by product and order date period, and add the product category."""
    order_lines = snapshot.order_items(
        "order_id", "product_id", "quantity", "total_price"
    ).filter(is_finite(col("total_price")))
    sales = (
        with_order_attributes(order_lines, snapshot.orders(), "order_date")
        .groupBy("product_id", period)
        .agg(
            F.count("*").alias("line_count"),
            exact_sum("quantity").alias("units"),
            exact_sum("total_price").alias("revenue"),
        )
    )
    return with_category(sales, snapshot.products())


def category_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and seasonal index per category and month of the year. An average month has an index of 1."""
    month_totals = try_element_at("months", col("month_of_year"))
    revenue = zeroifnull(month_totals["revenue"])
    return (
        _product_sales(Snapshot(spark, folder), month("order_date").alias("month"))
        .groupBy("category", "month")
        .agg(
            F.sum("line_count").alias("line_count"),
            exact_sum("revenue").alias("revenue"),
        )
        .groupBy("category")
        .agg(
            map_from_entries(
                collect_list(struct("month", struct("line_count", "revenue")))
            ).alias("months"),
            exact_sum("revenue").alias("whole_year"),
        )
        .withColumn("month_of_year", explode(sequence(lit(1), lit(12))))
        .select(
            "category",
            "month_of_year",
            zeroifnull(month_totals["line_count"]).alias("line_count"),
            revenue.alias("revenue"),
            safe_ratio(12 * revenue, col("whole_year")).alias("seasonal_index"),
        )
    )


def top_products_by_category(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue for each month and category."""
    sales = _product_sales(
        Snapshot(spark, folder), truncate_to_month("order_date").alias("sales_month")
    )
    return top_n_per_group(
        sales,
        ["sales_month", "category"],
        [desc("revenue"), "product_id"],
        count,
        "sales_rank",
    ).select("sales_month", "category", "sales_rank", "product_id", "units", "revenue")


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative revenue share."""
    revenue = col("revenue")
    products_with_revenue = checkpoint(
        product_revenue(Snapshot(spark, folder).order_items()).filter(revenue > 0)
    )
    (total_revenue,) = products_with_revenue.agg(exact_sum("revenue")).first()
    ranked = LargeGroups(keys=[]).windows(
        products_with_revenue.withColumn("descending", -revenue),
        ["descending", "product_id"],
        sales_rank=running_count(lit(1)),
        cumulative=running_exact_sum("revenue"),
    )

    def is_preceding_share_below(percent: int) -> Column:
        return exceeds(lit(percent * total_revenue), 100 * col("better"))

    abc_class = (
        when(is_preceding_share_below(CLASS_A_PERCENT), "A")
        .when(is_preceding_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return ranked.withColumn("better", exact_add(col("cumulative"), -revenue)).select(
        "product_id",
        "revenue",
        "sales_rank",
        safe_ratio(col("cumulative"), lit(total_revenue)).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def dormant_products(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    max_idle_days: int = 180,
) -> DataFrame:
    """Return catalog products with no sales in the `max_idle_days` before `as_of`, including those never sold."""
    snapshot = Snapshot(spark, folder)
    last_sales = (
        with_order_attributes(
            snapshot.order_items().filter(col("quantity") > 0),
            snapshot.orders(),
            "order_date",
        )
        .filter(col("order_date") < timestamp_literal(as_of))
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_sale"))
    )
    return (
        min_values_per_key(snapshot.products(), "product_id", "category")
        .join(last_sales, "product_id", "left")
        .withColumn("idle_days", days_until("last_sale", as_of))
        .filter(col("last_sale").isNull() | (col("idle_days") > max_idle_days))
    )


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price elasticity per category: the percent change in order line quantity per 1% change in price.

    This is the least-squares slope of log quantity on log price with a per-product intercept, computed from each
    product's centered sums of squares. It is null if no product in the category sold at more than one price.
    """
    snapshot = Snapshot(spark, folder)
    quantity = col("quantity")
    price = col("unit_price")
    product_stats = (
        snapshot.order_items("product_id", "quantity", "unit_price")
        .filter((quantity > 0) & is_finite(quantity) & (price > 0) & is_finite(price))
        .withColumns({"x": ln(price), "y": ln(quantity)})
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            regr_sxy("y", "x").alias("sxy"),
            regr_sxx("y", "x").alias("sxx"),
            (F.min(price) < F.max(price)).alias("price_varies"),
        )
    )
    return (
        with_category(product_stats, snapshot.products())
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("product_count"),
            when(bool_or("price_varies"), safe_ratio(F.sum("sxy"), F.sum("sxx"))).alias(
                "elasticity"
            ),
        )
    )
