"""Near-duplicate detection with similarity sketches, LSH banding and exact verification.

Only connected components are needed, so a bucket is never expanded into all of its pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's hub. The resulting edges form partial components (the `part`
   column), which resolves pairs and most duplicate clusters.
3. In buckets that still span several components, members that share too few shingles with other components are
   pruned using an upper bound on their overlap.
4. The remaining members are compared in tiles (pairs of blocks) of bounded size. Each tile returns only a spanning
   forest, and blocks of the bucket's largest component are not paired with each other.

The resulting components are identical to those of an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cartlake.llm.corpus import (
    rows_to_columns,
    broadcast_if_small,
    deduplicate_by_id,
    map_slices,
    semi_join_ids,
    text_or_empty,
    anti_join_ids,
)
from cartlake.llm.sketches import JaccardSimilarity
from cartlake.operators.graphs import connected_components
from cartlake.operators.joins import skew_safe_join
from cartlake.session import stage

# Approximate documents per block; a tile has two blocks. Long documents count once per `_BYTES_PER_WEIGHT` bytes.
BLOCK_DOCUMENTS = 400
_BYTES_PER_WEIGHT = 8192

# Members still unresolved after this many pruning passes are compared in tiles.
_MAX_PRUNING_PASSES = 3

_BUCKET_STATS_COLUMNS = ("core", "core_weight", "other_weight")


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        rows = []
        for text in batch["text"].to_pylist():
            shingles = similarity.shingles(text)
            weight = 1 + len(text) // _BYTES_PER_WEIGHT
            rows.append(
                (
                    len(shingles),
                    weight,
                    xxh3_128_digest(shingles),
                    similarity.band_keys(shingles),
                )
            )
        return [batch["doc_id"], *rows_to_columns(rows, 4)]

    schema = "doc_id bigint, n_shingles bigint, weight int, set_digest binary, buckets array<bigint>"
    return map_slices(texts, sketch_batch, schema)


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return members of multi-document buckets. The `standing` sort key orders by most collisions, then by id."""
    entries = representatives.select(
        "doc_id", "n_shingles", "weight", explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    collision_count = F.sum(col("count") - 1).over(Window.partitionBy("doc_id"))
    sort_key = struct((-collision_count).alias("rank"), "doc_id").alias("standing")
    return skew_safe_join(entries, shared_buckets, "bucket", "inner").select(
        "bucket", "doc_id", "n_shingles", "weight", sort_key
    )


def _link_to_hubs(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compare each document with its buckets' hubs and return the verified (`doc_id`, `hub_id`) edges."""
    hubs = members.groupBy("bucket").agg(F.min("standing").alias("hub"))
    pairs = skew_safe_join(members, hubs, "bucket", "inner").select(
        "doc_id", col("hub.doc_id").alias("hub_id")
    )
    pairs = pairs.filter(col("doc_id") != col("hub_id")).distinct()
    hub_texts = texts.toDF("hub_id", "hub_text")

    def verify_pairs(batch: pa.RecordBatch) -> list:
        get_shingles = cache(similarity.shingles)
        text_pairs = zip(batch["text"].to_pylist(), batch["hub_text"].to_pylist())
        is_similar = [
            similarity.holds(get_shingles(text), get_shingles(hub_text))
            for text, hub_text in text_pairs
        ]
        return (
            batch.select(["doc_id", "hub_id"])
            .filter(pa.array(is_similar, pa.bool_()))
            .columns
        )

    pairs_with_text = skew_safe_join(pairs, hub_texts, "hub_id", "inner").join(
        texts, "doc_id"
    )
    return map_slices(
        pairs_with_text,
        verify_pairs,
        "doc_id bigint, hub_id bigint",
        ["text", "hub_text"],
    )


def _merge_components(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by the two-column `edges` and return each `doc_id` with its updated `part`."""
    components = stage(connected_components(edges, *edges.columns)).toDF(
        "part", "component"
    )
    return stage(
        skew_safe_join(assignments, components, "part").select(
            "doc_id", coalesce("component", "part").alias("part")
        )
    )


def _find_unresolved_members(members: DataFrame, min_size: int) -> DataFrame:
    """Return members of multi-component buckets, with `core` (largest by weight), `core_weight` and `other_weight`."""
    component_stats = members.groupBy("bucket", "part").agg(
        count("*").alias("size"),
        F.sum("weight").alias("weight"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        bit_xor("roster").alias("roster"),
        F.max(struct("weight", "part"))["part"].alias("core"),
        F.max("weight").alias("core_weight"),
        (F.sum("weight") - F.max("weight")).alias("other_weight"),
    )
    # Many bands group the same documents, so deduplicate buckets with identical members.
    distinct_buckets = (
        bucket_stats.filter((col("size") >= min_size) & (col("other_weight") > 0))
        .groupBy("size", "roster", *_BUCKET_STATS_COLUMNS)
        .agg(F.min("bucket").alias("bucket"))
    )
    return skew_safe_join(
        members,
        distinct_buckets.select("bucket", *_BUCKET_STATS_COLUMNS),
        "bucket",
        "inner",
    )


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep members that share enough shingles with other components for a match in their bucket to be possible.

    This avoids tiling two kinds of large bucket: those caused by boilerplate shared across many unrelated documents,
    and those holding large duplicate clusters that resemble each other but fall below the similarity threshold.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingle_sets = [
            similarity.shingles(text).view(np.int64)
            for text in batch["text"].to_pylist()
        ]
        sizes = list(map(len, shingle_sets))
        return [
            *(np.repeat(batch[name].to_numpy(), sizes) for name in ("doc_id", "part")),
            np.concatenate(shingle_sets),
        ]

    member_texts = texts.join(
        broadcast_if_small(members.select("doc_id", "part").distinct()), "doc_id"
    )
    shingles = map_slices(
        member_texts, explode_shingles, "doc_id bigint, part bigint, shingle bigint"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("part") != F.max("part")).alias("in_several_parts")
    )
    shared_shingles = broadcast_if_small(
        shingle_flags.filter("in_several_parts").select("shingle")
    )
    shared_counts = (
        skew_safe_join(shingles, shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(count("*").alias("shareable"))
    )

    size = col("n_shingles")
    max_overlap = col("shareable")
    candidates = stage(
        members.join(shared_counts, "doc_id").filter(
            similarity.is_reached(max_overlap, size + max_overlap)
        )
    )
    with_min_size = skew_safe_join(
        candidates,
        candidates.groupBy("bucket").agg(F.min(size).alias("smallest")),
        "bucket",
    )
    return with_min_size.filter(
        similarity.is_reached(max_overlap, size + col("smallest"))
    ).select(members.columns)


def _prune_unresolved_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_documents: int,
) -> DataFrame:
    """Return the unresolved members that remain after pruning by overlap bound.

    Removing members tightens the bound for the rest, as fewer shingles count as shared. Pruning repeats while any
    bucket has more than one block of non-core members, because the tile count is quadratic in that number.
    """
    # Two-member buckets are already resolved by the hub comparison.
    unresolved = stage(_find_unresolved_members(members, min_size=3))
    for _ in range(_MAX_PRUNING_PASSES):
        unresolved = stage(
            _find_unresolved_members(
                stage(
                    _prune_by_overlap_bound(
                        unresolved.drop(*_BUCKET_STATS_COLUMNS), texts, similarity
                    )
                ),
                min_size=2,
            )
        )
        if unresolved.filter(col("other_weight") > block_documents).isEmpty():
            break
    return unresolved


def _assign_tiles(unresolved: DataFrame, block_documents: int) -> DataFrame:
    """Replicate each member to every tile (`bucket`, `low`, `high`) that includes its block.

    Core members get negative block ids and the rest get non-negative ids. A tile pairs any block with a non-core
    block and compares all of their members, so no block needs to be paired with itself.
    """
    core_blocks, other_blocks = (
        ceil(col(name) / block_documents) for name in ("core_weight", "other_weight")
    )
    member_hash = xxhash64("doc_id", "bucket")
    in_core = col("part") == col("core")
    low = least("block", "partner").alias("low")
    high = greatest("block", "partner").alias("high")
    block = when(in_core, -1 - pmod(member_hash, core_blocks)).otherwise(
        pmod(member_hash, other_blocks)
    )
    return (
        unresolved.withColumn("block", block)
        .withColumn(
            "partner",
            explode(
                sequence(when(in_core, 0).otherwise(-core_blocks), other_blocks - 1)
            ),
        )
        .filter(col("block") != col("partner"))
        .select("bucket", low, high, "doc_id", "part")
    )


def _links_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each tile's spanning forest as edges between components that contain similar documents."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [similarity.shingles(text.as_py()) for text in tile["text"]]
        edges = np.array(
            list(similarity.spanning_links(shingle_sets, tile["part"].to_numpy())),
            np.int64,
        ).reshape(-1, 2)
        endpoints = tile["part"].to_numpy()[edges]
        return pa.table({"part": endpoints[:, 0], "other_part": endpoints[:, 1]})

    tiles_with_text = skew_safe_join(tiles, texts, "doc_id", "inner")
    return tiles_with_text.groupBy("bucket", "low", "high").applyInArrow(
        find_tile_edges, "part bigint, other_part bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster directly or transitively similar documents, marking the smallest `doc_id` of each cluster as kept.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept` for each document. Every edge is verified against the
    full shingle sets of both untruncated texts. `block_documents` controls task size and does not affect the result.

    Texts that are null or contain no words never match. Rows with a null id are dropped, rows are deduplicated by
    id, and other columns are ignored. Empty input returns no rows.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", text_or_empty().cast("binary")
    )
    sketches = stage(_compute_sketches(texts, similarity))
    by_shingle_set = sketches.filter(col("n_shingles") > 0).groupBy(
        "set_digest", "n_shingles", "buckets"
    )
    representatives = stage(
        by_shingle_set.agg(
            F.min("doc_id").alias("doc_id"), min_by("weight", "doc_id").alias("weight")
        )
    )

    members = stage(_find_shared_buckets(representatives))
    candidates = stage(semi_join_ids(texts, members.select("doc_id").distinct()))
    assignments = candidates.select("doc_id", col("doc_id").alias("part"))
    assignments = _merge_components(
        assignments, _link_to_hubs(members, candidates, similarity)
    )
    unresolved = _prune_unresolved_members(
        members.drop("standing").join(assignments, "doc_id"),
        candidates,
        similarity,
        block_documents,
    )
    assignments = _merge_components(
        assignments,
        _links_in_tiles(
            _assign_tiles(unresolved, block_documents), candidates, similarity
        ),
    )

    min_doc_ids = assignments.groupBy("part").agg(F.min("doc_id").alias("smallest"))
    component_by_doc = skew_safe_join(assignments, min_doc_ids, "part").select(
        "doc_id", "smallest"
    )
    component_by_digest = representatives.join(
        component_by_doc, "doc_id", "left"
    ).select("set_digest", coalesce("smallest", "doc_id"))
    clustered = skew_safe_join(
        sketches, component_by_digest.toDF("set_digest", "smallest"), "set_digest"
    )
    result = clustered.select(
        "doc_id", "n_shingles", coalesce("smallest", "doc_id").alias("component_id")
    )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, deduplicated by id and with all their columns."""
    docs = deduplicate_by_id(docs)
    return anti_join_ids(
        docs,
        find_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id"),
    )
