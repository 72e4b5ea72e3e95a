"""Deduplication by key and top-N selection per group.

Each operator reduces its groups before the shuffle, so a hot key contributes only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def min_values_per_key(df: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return one row per non-null key, with the minimum non-null value of each attribute.

    Reports join to this instead of the export, so duplicate keys cannot fan out fact rows.
    """
    return (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(*(F.min(name).alias(name) for name in attributes))
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the maximum row per key, comparing the `order_by` columns in sequence. Nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("winner")
    )
    return max_rows.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the row number limit in each map task when `n` is below
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
