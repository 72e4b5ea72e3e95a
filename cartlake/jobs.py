"""Registries of the jobs available from the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from cartlake.models import (
    demand,
    outlook,
    ratings,
    recommendations,
    segments,
    sentiment,
    topics,
)
from cartlake.plans import changes, deliveries, facts, partners, publish
from cartlake.quality import audits, keys, profiles, reconciliation, traces
from cartlake.reports import (
    baskets,
    customers,
    identity,
    products,
    reviews,
    sales,
    sketches,
)
from cartlake.streaming import accounts, orders, refresh


def _build_job_registry(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


# Each job takes a SparkSession and a snapshot folder, and returns a DataFrame.
SNAPSHOT_JOBS = _build_job_registry(
    publish.clean_customers,
    publish.clean_products,
    publish.clean_orders,
    publish.clean_order_items,
    publish.clean_reviews,
    publish.customer_metrics,
    publish.product_metrics,
    publish.monthly_sales,
    traces.normalized_emails,
    traces.stripped_names,
    traces.parsed_review_dates,
    traces.parsed_amounts,
    traces.customer_ages,
    traces.customer_age_groups,
    traces.price_categories,
    traces.order_months,
    traces.line_totals,
    traces.rating_categories,
    traces.rounded_order_values,
    traces.customer_order_totals,
    traces.product_sales_totals,
    audits.cleaning_summary,
    audits.metrics_overview,
    audits.record_counts,
    profiles.raw_column_profile,
    profiles.csv_type_inference,
    keys.duplicate_key_report,
    keys.orphan_key_report,
    reconciliation.order_total_reconciliation,
    reconciliation.revenue_reconciliation,
    deliveries.orders_quarantine,
    deliveries.orders_upsert,
    deliveries.customer_metrics_incremental,
    deliveries.monthly_sales_restatement,
    changes.catalog_snapshot_diff,
    changes.customer_history,
    facts.order_line_facts,
    partners.partner_date_formats,
    partners.partner_order_dates,
    customers.age_group_value,
    customers.top_customers_by_age_group,
    customers.customer_rfm_scores,
    customers.customer_running_value,
    customers.registration_conversion,
    customers.order_amount_outliers,
    identity.customer_identity_clusters,
    sales.cohort_retention_value,
    sales.new_and_returning_sales,
    sales.monthly_sales_growth,
    sales.daily_sales_trend,
    sales.sales_cube,
    products.category_seasonality,
    products.top_products_by_category,
    products.product_abc_classes,
    products.dormant_products,
    products.price_elasticity,
    reviews.product_review_scorecard,
    reviews.verified_reviews,
    baskets.products_bought_together,
    baskets.product_copurchase_rank,
    baskets.frequent_product_sets,
    sketches.approx_active_customers,
    sketches.approx_order_value_quantiles,
    sketches.approx_best_sellers,
    sketches.approx_category_buyer_overlap,
    segments.customer_segments,
    outlook.repeat_purchase_model,
    outlook.customer_value_forecast,
    demand.product_demand_forecast,
    recommendations.product_recommendations,
    ratings.rating_prediction,
    sentiment.review_sentiment_model,
    topics.review_topics,
)

# Each job takes a lake's `Feeds` and returns the streaming queries it started.
STREAMS = _build_job_registry(
    refresh.refresh_from_exports,
    refresh.refresh_clean,
    refresh.refresh_customer_metrics,
    refresh.refresh_product_metrics,
    refresh.refresh_monthly_sales,
    accounts.upsert_customers,
    orders.deduplicate_orders,
    orders.track_daily_sales,
    orders.match_order_lines,
)
