"""Rating prediction from review text, for reviews with a missing or invalid rating."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from cartlake.functions.bands import NEUTRAL_RATING, clamp_rating, valid_rating
from cartlake.functions.dates import timestamp_literal, shift_months
from cartlake.functions.text import words
from cartlake.models.saving import fit_or_constant, save_and_reload
from cartlake.session import checkpoint
from cartlake.sources.lake import Lake
from cartlake.sources.snapshot import REPORT_DATE, Snapshot

BACKTEST_MONTHS = 6
# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 2**16
_RIDGE_PENALTY = 0.05
_ITERATIONS = 15


def with_text_features(reviews: DataFrame) -> DataFrame:
    """Add `features`: hashed, L2-normalized unigram and bigram counts of the full text. Bigrams capture negation."""
    tokenized = reviews.withColumn("words", words(col("review_text")))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    terms = with_bigrams.withColumn("terms", concat("words", "pairs"))
    term_counts = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="terms", outputCol="counts"
    ).transform(terms)
    return (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(term_counts)
        .select(*reviews.columns, "features")
    )


def review_sentiment_model(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    as_of: date = REPORT_DATE,
    cutoff: date | None = None,
) -> DataFrame:
    """Train a ridge regression on review texts with a valid rating before the cutoff, and score all other texts."""
    cutoff = cutoff or shift_months(as_of, -BACKTEST_MONTHS)
    reviews = Snapshot(spark, folder).reviews(
        "review_id", "review_date", "rating", "review_text"
    )
    reviews = reviews.dropna(subset="review_text").withColumn(
        "rating", valid_rating(col("rating"))
    )
    is_training_row = coalesce(
        col("rating").isNotNull() & (col("review_date") < timestamp_literal(cutoff)),
        lit(False),
    )
    training_data = with_text_features(
        reviews.filter(is_training_row).select("review_text", "rating")
    )
    estimator = LinearRegression(
        labelCol="rating", regParam=_RIDGE_PENALTY, maxIter=_ITERATIONS
    )
    fitted_model = fit_or_constant(
        estimator, checkpoint(training_data.drop("review_text")), default=NEUTRAL_RATING
    )
    model = save_and_reload(Lake.at(spark, lake_root), "review_sentiment", fitted_model)
    return model.transform(with_text_features(reviews.filter(~is_training_row))).select(
        "review_id",
        "review_date",
        "rating",
        clamp_rating(F.round("prediction", 4)).alias("text_rating"),
    )
