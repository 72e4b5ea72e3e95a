"""Predict customer ratings of products with a baseline model of product and customer offsets (biases)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from cartlake.functions.bands import NEUTRAL_RATING, clamp_rating, valid_rating
from cartlake.functions.dates import timestamp_literal, shift_months
from cartlake.functions.money import exact_sum
from cartlake.operators.joins import skew_safe_join
from cartlake.session import checkpoint
from cartlake.sources.lake import MODEL_ZONE, Lake
from cartlake.sources.snapshot import REPORT_DATE, Snapshot
from cartlake.sources.swaps import replace_folder

BACKTEST_MONTHS = 6
# Smoothing pseudo-counts: the number of prior reviews at the expected rating assumed per product and customer.
PRIOR_REVIEWS = {"product_id": 2, "customer_id": 3}


def fit_rating_offsets(reviews: DataFrame, path: str) -> None:
    """Fit and save the global mean rating, product offsets from it, and customer offsets on the remaining residuals.

    Offsets are shrunk towards zero, so predictions for an ID with few reviews stay close to the baseline.
    The three tables replace the previous model together, and only after all of them are written.
    """
    replace_folder(
        reviews.sparkSession, path, lambda folder: _write_offsets(reviews, folder)
    )


def _write_offsets(reviews: DataFrame, path: str) -> None:
    residuals = checkpoint(reviews.select(*PRIOR_REVIEWS, col("rating").alias("rest")))
    spark = residuals.sparkSession
    mean = coalesce(try_divide(exact_sum("rest"), count("*")), lit(NEUTRAL_RATING))
    residuals.agg(F.round(mean, 6).alias("mean")).write.parquet(f"{path}/mean")
    residuals = residuals.withColumn(
        "rest", col("rest") - _load_mean_rating(spark, path)
    )
    for key, prior_count in PRIOR_REVIEWS.items():
        offset = exact_sum("rest") / (count("*") + prior_count)
        residuals.dropna(subset=key).groupBy(key).agg(
            offset.alias("offset")
        ).write.parquet(f"{path}/{key}")
        residuals = _with_offset(residuals, path, key).withColumn(
            "rest", col("rest") - col("offset")
        )


def predict_ratings(pairs: DataFrame, path: str) -> DataFrame:
    """Add `predicted_rating` using the saved offsets. Null or unseen IDs get an offset of zero."""
    scored = pairs.withColumn(
        "estimate", lit(_load_mean_rating(pairs.sparkSession, path))
    )
    for key in PRIOR_REVIEWS:
        scored = _with_offset(scored, path, key).withColumn(
            "estimate", col("estimate") + col("offset")
        )
    return scored.select(
        *pairs.columns, clamp_rating(col("estimate")).alias("predicted_rating")
    )


def _load_mean_rating(spark: SparkSession, path: str) -> float:
    return spark.read.schema("mean double").parquet(f"{path}/mean").first()[0]


def _with_offset(df: DataFrame, path: str, key: str) -> DataFrame:
    offsets = df.sparkSession.read.schema(f"{key} bigint, offset double").parquet(
        f"{path}/{key}"
    )
    return skew_safe_join(df.drop("offset"), offsets, key).fillna({"offset": 0})


def rating_prediction(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    as_of: date = REPORT_DATE,
    cutoff: date | None = None,
) -> DataFrame:
    """Train on valid ratings before the cutoff, and predict each later rating from its product and customer."""
    cutoff = cutoff or shift_months(as_of, -BACKTEST_MONTHS)
    reviews = Snapshot(spark, folder).reviews(
        "review_id", "product_id", "customer_id", "review_date", "rating"
    )
    reviews = reviews.filter(valid_rating(col("rating")).isNotNull())
    is_before_cutoff = col("review_date") < timestamp_literal(cutoff)
    path = Lake.at(spark, lake_root).path(MODEL_ZONE, "rating_offsets")
    fit_rating_offsets(reviews.filter(is_before_cutoff), path)
    return predict_ratings(reviews.filter(~is_before_cutoff).drop("review_date"), path)
