"""Exact co-occurrence counting and frequent itemset mining for baskets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cartlake.operators.joins import skew_safe_join, union_all
from cartlake.operators.versions import top_n_per_group
from cartlake.session import checkpoint, spread, stage

# Baskets with more items than this count as large, and are processed in chunks of about this size.
CHUNK_SIZE = 256

_PAIR_COLUMNS = ["item_a", "item_b"]


def get_basket_items(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return the distinct, non-null (`basket`, `item`) pairs from two columns, materialized for reuse."""
    return stage(
        df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )


def count_baskets_per_item(items: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each item."""
    return items.groupBy("item").agg(count("*").alias("baskets"))


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each pair `item_a < item_b` that occurs in at least `min_baskets` baskets, with its count as `shared`.

    Generating all pairs in a basket is quadratic in its size, so candidates are losslessly pruned first:

    * infrequent items are dropped, since they cannot be in a frequent pair;
    * each item is excluded from up to `min_baskets - 1` of its large baskets, largest first. A frequent pair
      still co-occurs in the smallest basket it shares (prefix filtering, Chaudhuri et al., 2006), and the
      excluded baskets are only probed for the resulting candidates. An order that contains the
      whole catalogue therefore generates no candidates.
    """
    frequent_items = count_baskets_per_item(items).filter(col("baskets") >= min_baskets)
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = stage(basket_sizes.filter(col("size") > chunk_size))
    items = skew_safe_join(items, frequent_items, "item", "left_semi")
    if large_baskets.isEmpty():
        return _count_pairs(_tile_small_baskets(items)).filter(
            col("shared") >= min_baskets
        )

    large_basket_items = stage(skew_safe_join(items, large_baskets, "basket", "inner"))
    excluded_items = top_n_per_group(
        large_basket_items, ["item"], [desc("size"), "basket"], min_baskets - 1, "place"
    )
    excluded_items = stage(excluded_items.select("basket", "item"))
    tiles = _tile_small_baskets(
        skew_safe_join(items, large_baskets, "basket", "left_anti")
    ).unionByName(
        _tile_large_baskets(
            skew_safe_join(
                large_basket_items, excluded_items, ["basket", "item"], "left_anti"
            ),
            chunk_size,
        )
    )
    candidates = stage(_count_pairs(tiles))
    return (
        candidates.unionByName(
            _find_uncounted_cooccurrences(
                candidates, excluded_items, large_basket_items
            )
        )
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_baskets)
    )


def _tile_small_baskets(items: DataFrame) -> DataFrame:
    """Build one tile (`left` and `right` item arrays) per basket. The baskets must be small."""
    return (
        items.groupBy("basket")
        .agg(collect_list("item").alias("left"))
        .selectExpr("left", "left AS right")
    )


def _tile_large_baskets(items: DataFrame, chunk_size: int) -> DataFrame:
    """Build one tile per pair of chunks in each large basket, distributed evenly across the cluster."""
    chunks = (
        items.withColumn("chunks", ceil(col("size") / chunk_size))
        .withColumn("chunk", pmod(xxhash64("item"), "chunks"))
        .transform(spread, "basket", "chunk")
        .groupBy("basket", "chunks", "chunk")
        .agg(collect_list("item").alias("right"))
    )
    chunk_ids = explode(sequence(lit(0), col("chunks") - 1)).alias("chunk")
    replicated_chunks = spread(
        chunks.select("basket", col("right").alias("left"), chunk_ids),
        "basket",
        "chunk",
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might otherwise broadcast.
    return replicated_chunks.join(chunks.hint("merge"), ["basket", "chunk"]).select(
        "left", "right"
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count candidate pairs with map-side aggregation, so that only partial counts are shuffled."""
    return (
        tiles.select(explode("left").alias("item_a"), "right")
        .select("item_a", explode("right").alias("item_b"))
        .filter(col("item_a") < col("item_b"))
        .groupBy(_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )


def _find_uncounted_cooccurrences(
    candidates: DataFrame, excluded_items: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket from which prefix filtering excluded either item."""

    def probe(excluded_col: str, other_col: str) -> DataFrame:
        lookups = skew_safe_join(
            candidates,
            excluded_items.withColumnRenamed("item", excluded_col),
            excluded_col,
            "inner",
        )
        matches = skew_safe_join(
            lookups,
            large_basket_items.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )
        return matches.select(*_PAIR_COLUMNS, "basket")

    cooccurrences = union_all(
        [probe(*_PAIR_COLUMNS), probe(*reversed(_PAIR_COLUMNS))]
    ).distinct()
    return cooccurrences.select(*_PAIR_COLUMNS, lit(1).alias("shared"))


def _extend_itemset() -> Column:
    return array_append("items", col("item")).alias("items")


def _expand_suffixes(suffixes: DataFrame, chunk_size: int) -> DataFrame:
    """Extend each itemset with each item of its suffix except the last, keeping the subsequent items as `rest`.

    This is quadratic in the suffix length, so long suffixes are split into chunks and distributed across tasks.
    """
    length = size("rest")
    chunk_starts = explode(sequence(lit(1), length, lit(chunk_size)))
    long_suffixes = suffixes.filter(length > chunk_size).withColumn(
        "start", chunk_starts
    )
    long_suffixes = spread(
        long_suffixes.withColumn("rest", F.slice("rest", "start", length)).drop("start")
    )
    return (
        suffixes.filter(length <= chunk_size)
        .unionByName(long_suffixes)
        .select(
            "*", posexplode(F.slice("rest", 1, chunk_size)).alias("position", "item")
        )
        .filter(col("position") < length - 1)
        .select(
            _extend_itemset(),
            F.slice("rest", col("position") + 2, length).alias("rest"),
            "baskets",
        )
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return every itemset (`items`), of any size, whose support count (`baskets`) is at least `min_baskets`.

    Frequent itemsets are extended by one item per iteration, rarest first. Each itemset tracks its basket suffixes:
    the later items that still yield a frequent itemset. Identical suffixes are merged. Suffix length is bounded
    by the number of frequent items, so `min_baskets` should scale with the data.

    MLlib's FP-Growth is not used because its recursive tree overflows the stack on a very large basket.
    """
    frequent_items = stage(
        count_baskets_per_item(items).filter(col("baskets") >= min_baskets)
    )
    levels = [frequent_items.select(array("item").alias("items"), "baskets")]
    items_by_support = sort_array(collect_list(struct("baskets", "item")))["item"]
    suffixes = (
        skew_safe_join(items, frequent_items, "item", "inner")
        .groupBy("basket")
        .agg(items_by_support.alias("rest"))
        .select(F.slice("rest", 1, 0).alias("items"), "rest", lit(1).alias("baskets"))
    )
    support = F.sum("baskets").alias("baskets")
    while True:
        suffixes = checkpoint(
            _expand_suffixes(suffixes, chunk_size).groupBy("items", "rest").agg(support)
        )
        counts = (
            suffixes.withColumn("item", explode("rest"))
            .groupBy("items", "item")
            .agg(support)
        )
        extensions = stage(counts.filter(col("baskets") >= min_baskets))
        if extensions.isEmpty():
            return union_all(levels).withColumn("items", sort_array("items"))
        levels.append(extensions.select(_extend_itemset(), "baskets"))
        allowed_items = extensions.groupBy("items").agg(
            collect_list("item").alias("allowed")
        )
        suffixes = skew_safe_join(suffixes, allowed_items, "items", "inner").select(
            "items", array_intersect("rest", "allowed").alias("rest"), "baskets"
        )
