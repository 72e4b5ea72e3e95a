"""Duplicate and orphan key checks. The exports enforce no key constraints, and the metrics use the keys as is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, sha2, when

from cartlake.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    REVIEWS,
)
from cartlake.functions.text import quoted_col
from cartlake.operators.joins import union_all
from cartlake.sources.snapshot import Snapshot

PRIMARY_KEYS = (
    (CUSTOMERS, "customer_id"),
    (PRODUCTS, "product_id"),
    (ORDERS, "order_id"),
    (REVIEWS, "review_id"),
)

# Each entry is (child dataset, foreign key column, parent dataset).
FOREIGN_KEYS = (
    (ORDERS, "customer_id", CUSTOMERS),
    (REVIEWS, "customer_id", CUSTOMERS),
    (ORDER_ITEMS, "product_id", PRODUCTS),
    (REVIEWS, "product_id", PRODUCTS),
    (ORDER_ITEMS, "order_id", ORDERS),
)

_DIGEST_LENGTH = 64


def _hash_long_text(text: Column) -> Column:
    """Hash strings at least as long as a SHA-256 digest, so they can be compared without shuffling the full text."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def find_duplicate_keys(raw_df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct versions, ignoring `landed_at`."""
    value_cols = [
        _hash_long_text(quoted_col(name)) if dtype == "string" else quoted_col(name)
        for name, dtype in raw_df.dtypes
        if name not in (key, "landed_at")
    ]
    return (
        raw_df.dropna(subset=key)
        .groupBy(col(key).alias("id_value"), *value_cols)
        .agg(count("*").alias("_copies"))
        .groupBy("id_value")
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate primary keys per export. One version means exact duplicates; more mean conflicting rows."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        find_duplicate_keys(snapshot.raw(dataset), key).select(
            lit(f"raw_{dataset.name}").alias("table_name"), "*"
        )
        for dataset, key in PRIMARY_KEYS
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return `key` values unmatched in `parent_df`, including null, with row counts and first/last landing times."""
    key_stats = child_df.groupBy(key).agg(
        count("*").alias("row_count"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return key_stats.join(
        parent_df.select(key).distinct(), key, "left_anti"
    ).withColumnRenamed(key, "id_value")


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphan foreign keys, whose rows the metrics silently drop."""
    snapshot = Snapshot(spark, folder)
    raw_dfs = {name: snapshot.raw(dataset) for name, dataset in DATASETS.items()}
    return union_all(
        find_orphan_keys(raw_dfs[child.name], raw_dfs[parent.name], key).select(
            lit(f"{child.name}.{key}").alias("relation"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    )
