"""Product recommendations from a multinomial mixture model.

Each cluster is a probability distribution over all products. Customers are assigned to a fixed number of clusters by
expectation maximization (EM), and are recommended their cluster's most likely products that they have not purchased.
The cost is linear in the number of purchases: customers are never scored against the catalogue or each other.

Customers are hash-partitioned into a few large blocks. A product's per-cluster values are shuffled to and from each
block once, regardless of how many customers in the block bought the product.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from cartlake.functions.dates import timestamp_literal, shift_months
from cartlake.operators.enrichment import get_purchases
from cartlake.operators.groups import LargeGroups, running_count
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.versions import top_n_per_group
from cartlake.session import checkpoint, spread, stage
from cartlake.sources.lake import Lake
from cartlake.sources.snapshot import REPORT_DATE, Snapshot

BACKTEST_MONTHS = 3
NUM_CLUSTERS = 24
ITERATIONS = 2
# Smoothing prior: pseudo-counts per cluster, split by overall popularity, so no product has zero probability.
PRIOR_PURCHASES = 200

_PURCHASES_PER_BLOCK = 5_000_000
# Number of top products to broadcast per cluster, which is enough for all but the heaviest buyers.
_SHORTLIST_SIZE = 500
_RANKS_PER_TASK = 10_000


def _group_buyers_by_block(purchases: DataFrame, num_blocks: int) -> DataFrame:
    """Collect the `customers` who bought each product, per `block`."""
    partitioned = purchases.withColumn(
        "block", pmod(F.hash("customer_id"), num_blocks)
    ).repartitionById(num_blocks, col("block"))
    return checkpoint(
        partitioned.groupBy("block", "product_id").agg(
            collect_list("customer_id").alias("customers")
        )
    )


def _compute_product_likelihoods(
    purchases: DataFrame, memberships: DataFrame, cluster_cols: list[str]
) -> tuple[DataFrame, list[float]]:
    """Return each product's probability per cluster, and each cluster's smoothed purchase count (the M-step)."""
    counts = checkpoint(
        purchases.join(memberships.hint("merge"), "customer_id")
        .groupBy("product_id")
        .agg(
            *(expr(f"sum({cluster}) AS {cluster}") for cluster in cluster_cols),
            F.count("*").alias("buyers"),
        )
    )
    *cluster_sizes, total = counts.groupBy().sum(*cluster_cols, "buyers").first()
    cluster_sizes = [size + PRIOR_PURCHASES for size in cluster_sizes]
    prior = f"buyers * {PRIOR_PURCHASES / total}D"
    likelihood_exprs = [
        f"({cluster} + {prior}) / {size}D AS {cluster}"
        for cluster, size in zip(cluster_cols, cluster_sizes)
    ]
    return counts.selectExpr("product_id", *likelihood_exprs), cluster_sizes


def _compute_joint_log_probs(
    buyers: DataFrame,
    num_blocks: int,
    likelihoods: DataFrame,
    cluster_cols: list[str],
    cluster_sizes: list[float],
) -> DataFrame:
    """Return each customer's product count (`owns`) and unnormalized joint log-probability with each cluster."""
    log_likelihoods = likelihoods.selectExpr(
        "product_id", *(f"ln({cluster}) AS {cluster}" for cluster in cluster_cols)
    )
    log_prob_exprs = [
        expr(f"sum({cluster}) + {math.log(size)}D AS {cluster}")
        for cluster, size in zip(cluster_cols, cluster_sizes)
    ]
    # Force a sort-merge join: Spark underestimates array sizes and would otherwise broadcast the purchases.
    return (
        buyers.join(log_likelihoods.hint("merge"), "product_id")
        .repartitionById(num_blocks, col("block"))
        .select("block", explode("customers").alias("customer_id"), *cluster_cols)
        .groupBy("block", "customer_id")
        .agg(*log_prob_exprs, F.count("*").alias("owns"))
    )


def _compute_memberships(log_probs: DataFrame, cluster_cols: list[str]) -> DataFrame:
    """Apply softmax to each customer's log-probabilities to get membership weights that sum to 1."""
    return (
        log_probs.selectExpr(
            "*", f"array_max(array({', '.join(cluster_cols)})) AS best"
        )
        .selectExpr(
            "customer_id",
            *(f"exp({cluster} - best) AS {cluster}" for cluster in cluster_cols),
        )
        .selectExpr("*", f"{' + '.join(cluster_cols)} AS total")
        .selectExpr(
            "customer_id",
            *(f"{cluster} / total AS {cluster}" for cluster in cluster_cols),
        )
    )


def fit_customer_clusters(
    purchases: DataFrame, count: int = NUM_CLUSTERS, iterations: int = ITERATIONS
) -> tuple[DataFrame, DataFrame]:
    """Fit the mixture model to a non-empty set of distinct (`customer_id`, `product_id`) pairs.

    Returns each customer's most likely cluster (`taste`) and product count, and the `score` of every product in
    every cluster. Each cluster is initialized from the buyers of one best seller, so no random seed is needed.
    """
    best_sellers = (
        purchases.groupBy("product_id")
        .count()
        .orderBy(desc("count"), "product_id")
        .take(count)
    )
    cluster_cols = [f"taste_{i}" for i in range(len(best_sellers))]
    # Less popular best sellers are more informative, so they weigh more. Unpurchased ones get a tiny non-zero weight.
    initial_log_probs = [
        expr(
            f"max(if(product_id = {product_id}L, {-math.log(num_buyers)}D, -100D)) AS {cluster}"
        )
        for cluster, (product_id, num_buyers) in zip(cluster_cols, best_sellers)
    ]
    num_blocks = max(
        purchases.sparkSession.sparkContext.defaultParallelism,
        math.ceil(purchases.count() / _PURCHASES_PER_BLOCK),
    )
    by_customer = purchases.repartition(num_blocks, "customer_id")
    by_product = _group_buyers_by_block(purchases, num_blocks)
    memberships = _compute_memberships(
        by_customer.groupBy("customer_id").agg(*initial_log_probs), cluster_cols
    )
    for _ in range(iterations):
        likelihoods, cluster_sizes = _compute_product_likelihoods(
            by_customer, memberships, cluster_cols
        )
        log_probs = _compute_joint_log_probs(
            by_product, num_blocks, likelihoods, cluster_cols, cluster_sizes
        )
        memberships = _compute_memberships(
            log_probs.repartition(num_blocks, "customer_id"), cluster_cols
        )

    # Cast to single precision so that rounding noise, which depends on summation order, does not break ties.
    cluster_values = array(*cluster_cols).cast("array<float>")
    best_cluster = (
        array_position(cluster_values, array_max(cluster_values)).cast("int") - 1
    )
    return (
        log_probs.select("customer_id", "owns", best_cluster.alias("taste")),
        likelihoods.select(
            "product_id",
            posexplode(cluster_values.cast("array<double>")).alias("taste", "score"),
        ),
    )


def _recommend_from_shortlists(
    purchases: DataFrame, customers: DataFrame, scores: DataFrame, count: int
) -> DataFrame:
    """Recommend products to customers who cannot exhaust a shortlist, without shuffling the candidates."""
    top_products = stage(
        top_n_per_group(
            scores, ["taste"], [desc("score"), "product_id"], _SHORTLIST_SIZE, "place"
        )
    )
    ranked_ids = sort_array(collect_list(struct("place", "product_id")))["product_id"]
    shortlists = top_products.groupBy("taste").agg(ranked_ids.alias("shortlist"))
    purchased = (
        purchases.join(broadcast(top_products), "product_id", "left_semi")
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(collect_list("product_id").alias("owned"))
    )
    unpurchased = array_except(
        F.slice("shortlist", 1, col("owns") + count), coalesce("owned", array())
    )
    return (
        customers.join(purchased, "customer_id", "left")
        .join(broadcast(shortlists), "taste")
        .select(
            "customer_id",
            "taste",
            posexplode(unpurchased).alias("position", "product_id"),
        )
        .filter(col("position") < count)
        .join(broadcast(top_products), ["taste", "product_id"])
        .select(
            "customer_id",
            (col("position") + 1).alias("rec_rank"),
            "product_id",
            "score",
        )
    )


def _recommend_from_full_rankings(
    purchases: DataFrame, customers: DataFrame, scores: DataFrame, count: int
) -> DataFrame:
    """Recommend products to customers who may own most of the catalogue, splitting their candidates across tasks."""
    ranking = LargeGroups(["taste"]).windows(
        scores.withColumn("descending", -col("score")),
        ["descending", "product_id"],
        place=running_count(lit(1)),
    )
    max_rank = col("owns") + count
    start = col("start")
    candidate_ranks = (
        customers.withColumn(
            "start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_TASK)))
        )
        .transform(spread, "customer_id", "start")
        .withColumn(
            "place",
            explode(sequence(start, least(start + _RANKS_PER_TASK - 1, max_rank))),
        )
    )
    candidates = skew_safe_join(candidate_ranks, ranking, ["taste", "place"], "inner")
    purchased = skew_safe_join(purchases, customers, "customer_id", "left_semi")
    unpurchased = candidates.join(purchased, ["customer_id", "product_id"], "left_anti")
    recommendations = top_n_per_group(
        unpurchased, ["customer_id"], ["place"], count, "rec_rank"
    )
    return recommendations.select("customer_id", "rec_rank", "product_id", "score")


def recommend_top_unpurchased(
    purchases: DataFrame, customers: DataFrame, scores: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top `count` unpurchased products, ranked by their cluster's scores.

    For a customer with n products, these are all in the cluster's top n + `count`, so only those are considered.
    """
    customers = stage(customers)
    is_heavy_buyer = col("owns") + count > _SHORTLIST_SIZE
    recommendations = _recommend_from_shortlists(
        purchases, customers.filter(~is_heavy_buyer), scores, count
    )
    heavy_buyers = stage(customers.filter(is_heavy_buyer))
    return (
        recommendations
        if heavy_buyers.isEmpty()
        else recommendations.unionByName(
            _recommend_from_full_rankings(purchases, heavy_buyers, scores, count)
        )
    )


def product_recommendations(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    as_of: date = REPORT_DATE,
    cutoff: date | None = None,
    count: int = 10,
) -> DataFrame:
    """Store and return product recommendations for every customer with a purchase before the cutoff."""
    cutoff = cutoff or shift_months(as_of, -BACKTEST_MONTHS)
    snapshot = Snapshot(spark, folder)
    purchase_history = get_purchases(snapshot.order_items(), snapshot.orders()).filter(
        col("order_date") < timestamp_literal(cutoff)
    )
    purchases = checkpoint(
        purchase_history.select("customer_id", "product_id").distinct()
    )
    if purchases.isEmpty():
        recommendations = purchases.selectExpr(
            "customer_id", "1 AS rec_rank", "product_id", "0D AS score"
        )
    else:
        recommendations = recommend_top_unpurchased(
            purchases, *fit_customer_clusters(purchases), count
        )
    return Lake.at(spark, lake_root).store("product_recommendations", recommendations)
