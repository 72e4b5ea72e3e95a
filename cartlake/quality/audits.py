"""Row counts and control totals for verifying that a run did not drop or duplicate data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cartlake.datasets import DATASETS
from cartlake.functions.dates import month_label
from cartlake.functions.money import finite_sum
from cartlake.operators.cleaning import clean
from cartlake.operators.joins import union_all
from cartlake.operators.metrics import METRICS, available_metrics
from cartlake.session import run_concurrently
from cartlake.sources.lake import OUTPUTS, Lake
from cartlake.sources.snapshot import Snapshot


def _control_total_aggregates(name: str) -> list[Column]:
    return [
        count("*").alias("row_count"),
        finite_sum(OUTPUTS[name].measure).alias("control_total"),
    ]


def audit_outputs(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read each batch job output and return its row count and control total (the sum of finite measure values).

    For an unpublished output, both are null and `written` is false.
    """
    lake = Lake(spark, lake_root)

    def audit_output(name: str) -> DataFrame:
        is_published = lake.is_published(name)
        if is_published:
            stats = lake.read(name).agg(*_control_total_aggregates(name))
        else:
            stats = spark.sql(
                "SELECT CAST(NULL AS bigint) AS row_count, CAST(NULL AS double) AS control_total"
            )
        metadata = {
            "dataset": name,
            "location": OUTPUTS[name].location,
            "written": is_published,
        }
        return stats.select(
            *(lit(value).alias(column) for column, value in metadata.items()), "*"
        )

    return union_all(run_concurrently(spark, audit_output, OUTPUTS).values())


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in every table at the load, clean and metric stages."""
    snapshot = Snapshot(spark, folder)
    raw_tables = {name: snapshot.raw(dataset) for name, dataset in DATASETS.items()}
    cleaned_tables = {
        dataset.clean_name: clean(raw_tables[name], dataset, snapshot.as_of)
        for name, dataset in DATASETS.items()
    }
    tables_by_stage = {
        "load": raw_tables,
        "clean": cleaned_tables,
        "metric": available_metrics(cleaned_tables),
    }
    return union_all(
        df.agg(
            lit(stage).alias("stage"),
            lit(name).alias("dataset"),
            count("*").alias("records"),
        )
        for stage, tables in tables_by_stage.items()
        for name, df in tables.items()
    )


def summarize_cleaned(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each cleaned table's row count and control total, grouped by the label derived during cleaning."""
    label_cols = {
        "customers_clean": col("age_group"),
        "products_clean": col("price_category"),
        "orders_clean": month_label("order_date"),
        "order_items_clean": lit(None).cast("string"),
        "reviews_clean": col("rating_category"),
    }
    return union_all(
        df.groupBy(lit(name).alias("dataset"), label_cols[name].alias("label")).agg(
            *_control_total_aggregates(name)
        )
        for name, df in cleaned_tables.items()
    )


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all five exports and summarize them, without publishing anything."""
    return summarize_cleaned(Snapshot(spark, folder).all_cleaned())


def union_metrics(metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the metrics into a common schema. Monthly rows are keyed by year * 100 + month."""
    columns_by_metric = {
        "customer_metrics": ("customer_id", "total_spent", "order_count"),
        "product_metrics": ("product_id", "total_revenue", "number_of_orders"),
        "monthly_sales": (
            (col("order_year") * 100 + col("order_month")).cast("bigint"),
            "total_revenue",
            "order_count",
        ),
    }
    return union_all(
        df.select(lit(name), *columns_by_metric[name]).toDF(
            "metric", "metric_key", "revenue", "order_count"
        )
        for name, df in metrics.items()
    )


def read_published_metrics(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read and union all published metrics."""
    lake = Lake(spark, lake_root)
    metrics = {name: lake.read(name) for name in METRICS if lake.is_published(name)}
    if not metrics:
        return spark.createDataFrame(
            [], "metric string, metric_key bigint, revenue double, order_count bigint"
        )
    return union_metrics(metrics)


def metrics_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Build and union all three metrics, without publishing anything."""
    return union_metrics(available_metrics(Snapshot(spark, folder).all_cleaned()))
