"""Monthly unit demand forecasts per product."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cartlake.functions.dates import calendar_months_between, shift_months
from cartlake.functions.money import exact_sum
from cartlake.functions.numbers import is_finite
from cartlake.operators.enrichment import with_order_attributes
from cartlake.session import checkpoint
from cartlake.sources.snapshot import REPORT_DATE, Snapshot

# Half-life of the exponential decay applied to monthly sales when computing a product's share.
HALF_LIFE_MONTHS = 4


def _forecast_total_units(totals: Mapping[int, float], month_offset: int) -> float:
    """Forecast shop-wide units for a future month as level * growth * seasonal factor.

    Months are offsets from the cutoff, so `totals` has negative keys. The level is the mean of the last twelve
    months with sales, and growth is their year-over-year ratio. The seasonal factor is the same month in the prior
    year divided by the level. Growth and the seasonal factor each default to 1 when there is no baseline.
    """
    recent_months = sorted(totals)[-12:]
    level = sum(totals[month] for month in recent_months) / max(len(recent_months), 1)
    yoy_months = [month for month in recent_months if month - 12 in totals]
    growth = _ratio_or_one(
        sum(totals[month] for month in yoy_months),
        sum(totals[month - 12] for month in yoy_months),
    )
    return (
        level * growth * _ratio_or_one(totals.get(month_offset % 12 - 12, level), level)
    )


def _ratio_or_one(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 1.0


def product_demand_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    cutoff: date | None = None,
    months: int = 3,
) -> DataFrame:
    """Return monthly forecast and actual units, starting at the cutoff month, for each product sold before it.

    Most products have sales too sparse to estimate their own seasonality, so the forecast is top-down: seasonality
    and growth are estimated shop-wide, and the total is allocated to products by their recent share of units sold.
    """
    snapshot = Snapshot(spark, folder)
    quantity = col("quantity")
    month = col("month")
    units = col("units")
    cutoff = cutoff or shift_months(as_of, -months)
    first_month = lit(cutoff.replace(day=1))
    items = snapshot.order_items("order_id", "product_id", "quantity").filter(
        (quantity > 0) & is_finite(quantity)
    )
    monthly_sales = checkpoint(
        with_order_attributes(items, snapshot.orders(), "order_date")
        .dropna(subset="product_id")
        .groupBy(
            "product_id",
            calendar_months_between(first_month, "order_date").alias("month"),
        )
        .agg(exact_sum("quantity").alias("units"))
    )
    totals = dict(
        monthly_sales.filter(month < 0).groupBy(month).agg(exact_sum("units")).collect()
    )
    decay = 0.5 ** (1 / HALF_LIFE_MONTHS)
    latest_month = max(totals, default=0)
    weighted_total = sum(
        totals[past_month] * decay ** (latest_month - past_month)
        for past_month in sorted(totals)
    )

    share = try_divide(
        F.sum(when(month < 0, units * F.pow(decay, latest_month - month))),
        lit(weighted_total),
    )
    forecasts = [
        struct(
            add_months(first_month, month_offset).alias("forecast_month"),
            F.round(share * _forecast_total_units(totals, month_offset), 4).alias(
                "predicted_units"
            ),
            zeroifnull(F.max(when(month == month_offset, units))).alias("actual_units"),
        )
        for month_offset in range(months)
    ]
    return (
        monthly_sales.groupBy("product_id")
        .agg(F.min(month).alias("first_sold"), array(*forecasts).alias("forecasts"))
        .filter(col("first_sold") < 0)
        .select("product_id", inline("forecasts"))
    )
