"""Connected components, community detection and PageRank on edge DataFrames."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cartlake.operators.joins import skew_safe_join
from cartlake.session import checkpoint, spread, stage

# Target bucket size when salting a node's outgoing edges.
EDGES_PER_SALT_BUCKET = 100_000
_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Expand each undirected edge into two directed edges from `node` to `neighbour`."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ((src_col, dst_col), (dst_col, src_col))
    ]
    return edges.select(inline(array(*directions)), *extra_cols)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz et al., 2020): each node is relabelled to whichever of itself and its
    neighbours has the lowest hash. Each iteration removes a constant fraction of the nodes, so even a long chain
    converges in a logarithmic number of iterations, each on a smaller graph. The hash is reseeded every second
    iteration, because using the same hash twice collapses a star of any size in two iterations.
    """
    remaining_edges = edges.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    label_mappings = []
    # Materialize to Parquet: a checkpoint would inherit join size estimates, which multiply until planning stalls.
    for iteration in count():
        remaining_edges = stage(remaining_edges.filter(col("a") != col("b")).distinct())
        if remaining_edges.isEmpty():
            break
        candidates = symmetrize_edges(remaining_edges, "a", "b").withColumn(
            "candidate", explode(array("node", "neighbour"))
        )
        representative = min_by("candidate", xxhash64(lit(iteration // 2), "candidate"))
        label_mapping = stage(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        label_mappings.append(label_mapping)
        remaining_edges = _relabel_nodes(
            _relabel_nodes(remaining_edges, "a", label_mapping), "b", label_mapping
        ).select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))

    components = remaining_edges.toDF("node", "component")
    for label_mapping in reversed(label_mappings):
        components = _relabel_nodes(label_mapping, "component", components)
    return components


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        df,
        label_mapping.select(col("node").alias(column), col("component").alias("_new")),
        column,
    )
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` a `community`, identified by a member node, using greedy modularity (Newman, 2004).

    `edges` must have `node`, `neighbour` and a positive `weight`, and contain every edge in both directions. In each
    iteration, every community selects the neighbour with the highest modularity gain. Mutual pairs merge, along with
    any community that selected one of the pair and has no greater strength (weighted degree) than the one it
    selected. This repeats on the contracted graph until no merge improves modularity.
    """
    # Decimal sums are order-independent, so both endpoints of an edge always compute the same gain.
    edges = edges.select("node", "neighbour", col("weight").cast("decimal(28, 9)"))
    total_weight = edges.agg(F.sum("weight").cast("double")).first()[0]
    memberships = edges.select("node", col("node").alias("community")).distinct()
    while True:
        strengths = edges.groupBy("node").agg(
            F.sum("weight").cast("double").alias("strength")
        )
        cross_edges = skew_safe_join(
            edges.filter(col("node") != col("neighbour")), strengths, "node"
        )
        cross_edges = skew_safe_join(
            cross_edges, strengths.toDF("neighbour", "its_strength"), "neighbour"
        )
        gain = (
            col("weight").cast("double")
            - col("strength") * col("its_strength") / total_weight
        )
        is_lighter = (col("strength") <= col("its_strength")).alias("is_lighter")
        best_neighbour = F.max(struct(gain, "neighbour", is_lighter)).alias("choice")
        candidates = cross_edges.filter(gain > 0).groupBy("node").agg(best_neighbour)
        candidates = stage(
            candidates.select("node", "choice.neighbour", "choice.is_lighter")
        )
        if candidates.isEmpty():
            return memberships

        mutual_pairs = candidates.select("node", "neighbour").intersect(
            candidates.select("neighbour", "node")
        )
        merge_targets = mutual_pairs.selectExpr(
            "neighbour", "node AS partner", "least(node, neighbour) AS component"
        )
        merges = skew_safe_join(candidates, merge_targets, "neighbour", "inner").filter(
            "is_lighter OR node = partner"
        )
        label_mapping = stage(merges.select("node", "component"))
        memberships = stage(_relabel_nodes(memberships, "community", label_mapping))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", label_mapping), "neighbour", label_mapping
        )
        edges = stage(
            relabelled.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
        )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute weighted PageRank, returning each `node` with its degree (`neighbours`) and `score`. Scores sum to 1.

    `edges` must have `node`, `neighbour` and `weight`, and contain every edge in both directions, so there are no
    dangling nodes. Edges are partitioned once and cached; iterations shuffle only the scores.
    """
    edges = checkpoint(edges)
    nodes = checkpoint(
        edges.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    node_count = max(nodes.count(), 1)

    def count_salt_buckets(degree_col: str) -> Column:
        return ceil(col(degree_col) / edges_per_lane)

    neighbour_degrees = nodes.select(
        col("node").alias("neighbour"), col("neighbours").alias("its_neighbours")
    )
    salted_edges = (
        skew_safe_join(
            skew_safe_join(edges, nodes, "node", "inner"),
            neighbour_degrees,
            "neighbour",
            "inner",
        )
        .select(
            "node",
            pmod(xxhash64("neighbour"), count_salt_buckets("neighbours")).alias("lane"),
            "neighbour",
            "its_neighbours",
            (col("weight") / col("strength")).alias("share"),
        )
        .transform(spread, "node", "lane")
        .sortWithinPartitions("node", "lane")
        .persist()
    )
    exploded_salt = explode(
        sequence(lit(0), count_salt_buckets("neighbours") - 1)
    ).alias("lane")
    new_score = (1 - damping) / node_count + damping * F.sum(
        col("score") * col("share")
    )
    scores = nodes.select("node", "neighbours", lit(1 / node_count).alias("score"))
    try:
        for iteration in range(1, iterations + 1):
            scores = (
                salted_edges.join(
                    scores.select("node", "score", exploded_salt), ["node", "lane"]
                )
                .groupBy("neighbour", "its_neighbours")
                .agg(new_score)
                .toDF("node", "neighbours", "score")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    finally:
        salted_edges.unpersist()
    return scores
