"""Market basket analysis. A basket is the set of distinct products in one order, with no size limit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, size, try_divide

from cartlake.operators.baskets import (
    count_baskets_per_item,
    get_basket_items,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from cartlake.operators.graphs import symmetrize_edges, page_rank
from cartlake.operators.joins import skew_safe_join
from cartlake.sources.snapshot import Snapshot


def _ordered_products(spark: SparkSession, folder: str) -> DataFrame:
    return get_basket_items(
        Snapshot(spark, folder).order_items(), "order_id", "product_id"
    )


def products_bought_together(
    spark: SparkSession, folder: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with confidence and lift."""
    items = _ordered_products(spark, folder)
    total_baskets = items.agg(count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(items, min_baskets)
    for side in "ab":
        pairs = skew_safe_join(
            pairs,
            count_baskets_per_item(items).toDF(f"item_{side}", f"orders_{side}"),
            f"item_{side}",
            "inner",
        )
    pair_orders, orders_a, orders_b = (
        col(name).cast("double") for name in ("shared", "orders_a", "orders_b")
    )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        "orders_a",
        "orders_b",
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (pair_orders * total_baskets / (orders_a * orders_b)).alias("lift"),
    )


def product_copurchase_rank(
    spark: SparkSession, folder: str, min_baskets: int = 2, iterations: int = 20
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    pairs = find_frequent_pairs(_ordered_products(spark, folder), min_baskets)
    edges = symmetrize_edges(
        pairs.withColumnRenamed("shared", "weight"), "item_a", "item_b", "weight"
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "product_id")


def frequent_product_sets(
    spark: SparkSession, folder: str, min_baskets: int = 5, one_in: int = 2000
) -> DataFrame:
    """Return itemsets of any size that occur in at least `min_baskets` baskets with support of at least `1 / one_in`.

    Only individually frequent products are collected into baskets. There are at most `one_in` times the mean
    basket size of those, which bounds the size of even the largest basket.
    """
    items = _ordered_products(spark, folder)
    total_baskets = items.select("basket").distinct().count()
    return find_frequent_itemsets(
        items, max(min_baskets, math.ceil(total_baskets / one_in))
    ).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )
