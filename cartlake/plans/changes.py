"""Change tracking for the product catalogue and customer accounts across exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from cartlake.datasets import PRODUCTS
from cartlake.operators.cleaning import clean_products
from cartlake.operators.groups import (
    MAX_GROUP_ROWS,
    Groups,
    lead_value,
    apply_per_group,
    lag_value,
    running_count,
)
from cartlake.operators.versions import max_row_per_key, min_values_per_key
from cartlake.sources.lake import Lake
from cartlake.sources.snapshot import Snapshot

_COMPARED_COLUMNS = ("name", "category", "price")
_TRACKED_COLUMNS = ("email", "date_of_birth", "city")


def diff_catalogs(old_products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Return the products added, removed, or changed in name, category or price between two catalogues."""

    def prepare_catalog(products: DataFrame, side: str) -> DataFrame:
        deduplicated = min_values_per_key(
            products.withColumn("name", col("product_name")),
            "product_id",
            *_COMPARED_COLUMNS,
        )
        return deduplicated.select("product_id", struct(*_COMPARED_COLUMNS).alias(side))

    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    value_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _COMPARED_COLUMNS
        for side in ("old", "new")
    ]
    return (
        prepare_catalog(old_products, "old")
        .join(prepare_catalog(new_products, "new"), "product_id", "full")
        .filter(~before.eqNullSafe(after))
        .select("product_id", change_type.alias("change_type"), *value_cols)
    )


def catalog_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed from the current to the incoming catalogue, ignoring differences that cleaning removes."""
    snapshot = Snapshot(spark, folder)
    return diff_catalogs(
        snapshot.products(), clean_products(snapshot.incoming(PRODUCTS))
    )


def build_account_history(
    customers: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of an account's email, date of birth and city.

    Validity periods are contiguous and run from `valid_from` up to `valid_to`, which is null for the current version.
    """
    tracked_values = struct(*_TRACKED_COLUMNS)

    def build_versions(records: DataFrame, groups: Groups) -> DataFrame:
        deduplicated = max_row_per_key(
            records, ["customer_id", "valid_from"], _TRACKED_COLUMNS
        )
        with_previous = groups.windows(
            deduplicated, ["valid_from"], before=lag_value(tracked_values)
        )
        changes = with_previous.filter(~tracked_values.eqNullSafe(col("before"))).drop(
            "before"
        )
        return groups.windows(
            changes,
            ["valid_from"],
            version_no=running_count(lit(1)),
            valid_to=lead_value(col("valid_from")),
        )

    records = customers.dropna(subset="customer_id").select(
        "customer_id", *_TRACKED_COLUMNS, col("landed_at").alias("valid_from")
    )
    return apply_per_group(
        records, ["customer_id"], build_versions, max_group_rows
    ).select(
        "customer_id",
        col("version_no").cast("int"),
        *_TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
    )


def customer_history(
    spark: SparkSession, folder: str, lake_root: str | None = None
) -> DataFrame:
    """Store and return the history of every customer account, built from successive exports."""
    history = build_account_history(Snapshot(spark, folder).customers())
    return Lake.at(spark, lake_root).store("customer_history", history)
