"""Joins that stay parallel when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_ROUTE_COLUMN = "_route"

# Approximate row count at which a key is considered hot. Skew detection samples about 100 rows of such a key.
HOT_KEY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 100


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on their partitioning. Aggregating by the join key just before or after the join
    prevents this. Adding the key's hash to the join keys gives the join its own shuffles.
    No broadcast is forced: Spark chooses a broadcast join when one side is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    joined = left.withColumn(_ROUTE_COLUMN, key_hash).join(
        right.withColumn(_ROUTE_COLUMN, key_hash), [*keys, _ROUTE_COLUMN], how
    )
    return joined.drop(_ROUTE_COLUMN)


def join_totals(
    totals: DataFrame, dimension: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Inner-join totals just aggregated by `key` to a dimension table that may have duplicate keys.

    A plain join reuses the aggregation's shuffle, but its skewed partitions cannot be split. If a sample of
    `dimension` shows a hot key, use `skew_safe_join` at the cost of one extra shuffle. The result is the same.
    """
    sampled_keys = (
        dimension.select(key)
        .dropna()
        .sample(min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_rows), seed=0)
    )
    if (
        sampled_keys.groupBy(key)
        .count()
        .filter(col("count") >= _SAMPLES_PER_HOT_KEY)
        .isEmpty()
    ):
        return totals.join(dimension, key)
    return skew_safe_join(totals, dimension, key, "inner")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
