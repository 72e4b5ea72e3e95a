"""Reports that combine reviews with sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from cartlake.functions.bands import (
    POOR_RATING_CATEGORY,
    RATING_CATEGORIES,
    valid_rating,
)
from cartlake.functions.money import exact_sum
from cartlake.operators.as_of import as_of_join
from cartlake.operators.enrichment import product_revenue, get_purchases
from cartlake.session import checkpoint
from cartlake.sources.snapshot import Snapshot


def product_review_scorecard(
    spark: SparkSession, folder: str, prior_reviews: int = 10
) -> DataFrame:
    """Return rating statistics and revenue for every catalog product, to find poorly rated best sellers.

    `adjusted_rating` is a Bayesian average: it adds `prior_reviews` ratings at the global mean, so a product
    cannot rank first on only a few reviews.
    """
    snapshot = Snapshot(spark, folder)
    category = col("rating_category")
    count_aggs = {
        "review_count": count("*"),
        **{
            f"{name.lower()}_count": count_if(category == name)
            for name in (*RATING_CATEGORIES, POOR_RATING_CATEGORY)
        },
        "rated_count": count("valid_rating"),
    }
    rating_stats = checkpoint(
        snapshot.reviews()
        .withColumn("valid_rating", valid_rating(col("rating")))
        .groupBy("product_id")
        .agg(
            *(expr.alias(name) for name, expr in count_aggs.items()),
            exact_sum("valid_rating").alias("points"),
        )
    )
    global_mean = rating_stats.agg(
        try_divide(exact_sum("points"), F.sum("rated_count"))
    ).scalar()
    adjusted_rating = try_divide(
        col("points") + prior_reviews * global_mean, col("rated_count") + prior_reviews
    )
    return (
        snapshot.products()
        .select("product_id")
        .dropna()
        .distinct()
        .join(product_revenue(snapshot.order_items()), "product_id", "left")
        .join(rating_stats, "product_id", "left")
        .fillna(0)
        .select(
            "product_id",
            "revenue",
            *count_aggs,
            try_divide("points", "rated_count").alias("mean_rating"),
            adjusted_rating.alias("adjusted_rating"),
        )
    )


def verified_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Join each review to its author's latest purchase of the product as of the review date; `verified` if matched."""
    snapshot = Snapshot(spark, folder)
    reviews = snapshot.reviews("review_id", "product_id", "customer_id", "review_date")
    purchases = get_purchases(snapshot.order_items(), snapshot.orders())
    joined = as_of_join(
        reviews, purchases, ["customer_id", "product_id"], "review_date", "order_date"
    )
    return joined.select(
        *reviews.columns,
        col("order_id").isNotNull().alias("verified"),
        "order_id",
        "order_date",
    )
