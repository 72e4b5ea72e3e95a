"""Approximate aggregates from fixed-size, mergeable sketches, where an exact result would shuffle every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    left,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from cartlake.functions.dates import truncate_to_day, month_label, truncate_to_month
from cartlake.functions.numbers import is_finite
from cartlake.operators.enrichment import with_category, with_order_attributes
from cartlake.session import checkpoint, spread
from cartlake.sources.lake import Lake
from cartlake.sources.snapshot import Snapshot

# Sketches with 2**14 entries estimate distinct counts with a standard error below 1%.
SKETCH_SIZE_LOG2 = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Maps each grain to the length of the `YYYY-MM-DD` prefix that identifies its period.
_GRAINS = {"day": 10, "month": 7, "year": 4}
_OVERALL = "all"


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """For each `day`, count the order rows that have a customer and build a HyperLogLog `sketch` of customer IDs."""
    return (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy(truncate_to_day("order_date").alias("day"))
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("customer_id", SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )


def roll_up_customer_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, month, year and overall, using only the daily sketches."""
    periods = {
        grain: left(col("day").cast("string"), lit(length))
        for grain, length in _GRAINS.items()
    }
    periods[_OVERALL] = lit(_OVERALL)
    rollup_keys = [
        struct(lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    return (
        daily_sketches.select(inline(array(*rollup_keys)), "order_rows", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_active_customers(
    spark: SparkSession, folder: str, lake_root: str | None = None
) -> DataFrame:
    """Store one customer sketch per day and roll the sketches up to estimate distinct buyers per period."""
    sketches = daily_customer_sketches(
        Snapshot(spark, folder).orders("customer_id", "order_date")
    )
    return roll_up_customer_sketches(
        Lake.at(spark, lake_root).store("daily_customer_sketches", sketches)
    )


def approx_order_value_quantiles(
    spark: SparkSession, folder: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of finite order amounts per month and overall. Each result is an observed amount."""
    estimates = percentile_approx(
        "total_amount", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return (
        Snapshot(spark, folder)
        .sales()
        .filter(is_finite(col("total_amount")))
        .select(truncate_to_month("order_date").alias("month"), "total_amount")
        .dropna(subset="month")
        .rollup("month")
        .agg(
            count("*").alias("value_count"),
            estimates.alias("amount"),
            lit(list(percents)).alias("pct"),
        )
        .select(
            coalesce(month_label("month"), lit(_OVERALL)).alias("period"),
            "value_count",
            inline(arrays_zip("pct", "amount")),
        )
        .select("period", "pct", "value_count", "amount")
    )


def approx_best_sellers(
    spark: SparkSession, folder: str, one_in: int = 1000
) -> DataFrame:
    """Find products that account for at least `1 / one_in` of order lines, without keeping a counter per product.

    A frequent-items sketch with `2 * one_in` counters yields candidates with no false negatives, regardless of
    row order. A second pass counts only those candidates, so the reported counts are exact.
    """
    order_lines = Snapshot(spark, folder).order_items().select("product_id").dropna()
    frequent_items = order_lines.freqItems(["product_id"], 1 / (2 * one_in))
    candidates = frequent_items.select(
        explode("product_id_freqItems").alias("candidate")
    )
    is_candidate = col("product_id") == col("candidate")
    counts = (
        order_lines.join(broadcast(candidates), is_candidate, "left")
        .groupBy("candidate")
        .count()
    )
    return (
        counts.select("*", F.sum("count").over(Window.partitionBy()))
        .toDF("product_id", "estimated_lines", "total_lines")
        .filter(
            col("product_id").isNotNull()
            & (col("estimated_lines") * one_in >= col("total_lines"))
        )
    )


def approx_category_buyer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of categories, estimate how many customers bought from either and from both.

    Customers are aggregated into one theta sketch per category, and sketches are combined once per output row.
    """
    snapshot = Snapshot(spark, folder)
    order_lines = with_order_attributes(
        snapshot.order_items().select("order_id", "product_id"),
        snapshot.orders(),
        "customer_id",
    )
    sketches = checkpoint(
        with_category(order_lines, snapshot.products())
        .groupBy("category")
        .agg(theta_sketch_agg("customer_id", SKETCH_SIZE_LOG2).alias("sketch"))
    )
    category_indices = sketches.select(
        "category", row_number().over(Window.orderBy("category")).alias("number")
    )
    indexed_sketches = sketches.join(category_indices, "category")
    preceding_index = explode(sequence(lit(1), col("number") - 1))
    pairs = (
        spread(category_indices.filter(col("number") > 1), "number")
        .select(preceding_index, "number")
        .toDF("a", "b")
    )
    for side in "ab":
        pairs = pairs.join(
            indexed_sketches.toDF(f"category_{side}", f"sketch_{side}", side), side
        )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", SKETCH_SIZE_LOG2)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.withColumn("either_buyers", union_size).select(
        "category_a",
        "category_b",
        "either_buyers",
        least(intersection_size, "either_buyers").alias("shared_buyers"),
    )
