"""Repeat purchase and customer spend prediction models.

Both models train on historical windows: features are computed per customer as of an earlier date, and labels come
from the period that follows. They always use two windows, the same season a year earlier and the most recent
period. An indicator feature distinguishes the two so that the forecast reflects the correct season.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, greatest, lit, log1p, when

from cartlake.functions.dates import (
    DAYS_PER_YEAR,
    days_until,
    timestamp_literal,
    shift_months,
)
from cartlake.functions.money import exact_sum, round_metric
from cartlake.models.saving import fit_or_constant, save_and_reload
from cartlake.operators.enrichment import filter_paid_orders
from cartlake.operators.joins import union_all
from cartlake.session import checkpoint
from cartlake.sources.lake import Lake
from cartlake.sources.snapshot import REPORT_DATE, Snapshot

# Half-lives, in days, of the exponentially decayed order count and spend features.
_HALF_LIVES = {"recent": 90, "steady": 365}
_RIDGE_PENALTY = 1e-3


def _forecast_period(
    as_of: date, cutoff: date | None, months: int
) -> tuple[date, date]:
    return (
        (shift_months(as_of, -months), as_of)
        if cutoff is None
        else (cutoff, shift_months(cutoff, months))
    )


def _build_customer_snapshot(
    orders: DataFrame, snapshot_date: date, horizon: timedelta
) -> DataFrame:
    """Compute features as of `snapshot_date` and labels over the next `horizon` for customers with prior orders."""
    is_past = col("age") > 0
    past_age = when(is_past, col("age"))
    weights = {
        name: F.pow(0.5, past_age / half_life)
        for name, half_life in _HALF_LIVES.items()
    }
    return (
        orders.filter(col("order_date") < timestamp_literal(snapshot_date + horizon))
        .withColumn("age", days_until("order_date", snapshot_date))
        .groupBy("customer_id")
        .agg(
            count(past_age).alias("past_orders"),
            F.min(past_age).alias("days_idle"),
            F.max(past_age).alias("days_known"),
            *(
                F.sum(weight).alias(f"{name}_orders")
                for name, weight in weights.items()
            ),
            *(
                F.sum(weight * col("total_amount")).alias(f"{name}_spend")
                for name, weight in weights.items()
            ),
            exact_sum("total_amount", is_past).alias("past_spend"),
            bool_or(~is_past).alias("ordered_again"),
            exact_sum("total_amount", ~is_past).alias("actual_spend"),
        )
        .filter(col("past_orders") > 0)
    )


def _feature_vector(features: Sequence[Column], off_season: bool) -> Column:
    return array_to_vector(array(*features, lit(float(off_season)))).alias("features")


def _build_training_examples(
    orders: DataFrame,
    features: Sequence[Column],
    label_col: str,
    cutoff: date,
    end_date: date,
) -> DataFrame:
    """Build training rows of `features`, `label` and `past_orders`, using only labels observed by the cutoff."""
    horizon = end_date - cutoff
    seasonal_lag = timedelta(DAYS_PER_YEAR * math.ceil(horizon.days / DAYS_PER_YEAR))
    label = col(label_col).cast("double").alias("label")

    def build_examples(lag: timedelta) -> DataFrame:
        customers = _build_customer_snapshot(orders, cutoff - lag, horizon)
        return customers.select(
            _feature_vector(features, lag != seasonal_lag), label, "past_orders"
        )

    return checkpoint(union_all(map(build_examples, sorted({seasonal_lag, horizon}))))


def _score(
    model: Transformer,
    orders: DataFrame,
    features: Sequence[Column],
    cutoff: date,
    end_date: date,
) -> DataFrame:
    customers = _build_customer_snapshot(orders, cutoff, end_date - cutoff)
    return model.transform(
        customers.select("*", _feature_vector(features, off_season=False))
    )


def repeat_purchase_model(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    as_of: date = REPORT_DATE,
    cutoff: date | None = None,
    months: int = 3,
) -> DataFrame:
    """Predict each existing customer's order probability in the `months` after the cutoff by logistic regression."""
    cutoff, end_date = _forecast_period(as_of, cutoff, months)
    orders = Snapshot(spark, folder).sales().dropna(subset="customer_id")
    features = [
        log1p(name)
        for name in (
            "past_orders",
            "days_idle",
            "days_known",
            "recent_orders",
            "steady_orders",
        )
    ]
    estimator = GeneralizedLinearRegression(family="binomial", regParam=_RIDGE_PENALTY)
    fitted = fit_or_constant(
        estimator,
        _build_training_examples(orders, features, "ordered_again", cutoff, end_date),
        default=0.5,
    )
    model = save_and_reload(Lake.at(spark, lake_root), "repeat_purchase", fitted)
    return _score(model, orders, features, cutoff, end_date).select(
        "customer_id",
        "past_orders",
        F.round("prediction", 6).alias("probability"),
        "ordered_again",
    )


def customer_value_forecast(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    as_of: date = REPORT_DATE,
    cutoff: date | None = None,
    months: int = 6,
) -> DataFrame:
    """Predict each existing buyer's spend in the `months` after the cutoff by weighted least squares.

    Frequent buyers have higher spend variance, so they are downweighted to keep any one account from dominating
    the fit.
    """
    cutoff, end_date = _forecast_period(as_of, cutoff, months)
    orders = filter_paid_orders(Snapshot(spark, folder).sales(), end_date)
    features = [
        col(name)
        for name in ("recent_orders", "steady_orders", "recent_spend", "steady_spend")
    ]
    training_df = _build_training_examples(
        orders, features, "actual_spend", cutoff, end_date
    )
    estimator = GeneralizedLinearRegression(weightCol="weight", regParam=_RIDGE_PENALTY)
    fitted = fit_or_constant(
        estimator, training_df.withColumn("weight", 1 / col("past_orders")), default=0.0
    )
    model = save_and_reload(Lake.at(spark, lake_root), "customer_value", fitted)
    predicted = round_metric(greatest("prediction", lit(0.0))).alias("predicted_spend")
    return _score(model, orders, features, cutoff, end_date).select(
        "customer_id", "past_spend", predicted, "actual_spend"
    )
