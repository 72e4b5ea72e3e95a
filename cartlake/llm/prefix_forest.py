"""Approximate nearest neighbour search by cosine similarity with an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a 64-bit random-hyperplane signature and is stored as a sorted array of those
signatures. A query descends every tree to its longest matching prefix. The prefix is then shortened one bit at a
time across all trees, until any vector as close as the current k-th best would most likely have been retrieved
(Aumüller et al., 2019). Recall is therefore configurable, and the cost adapts to how close the neighbours are.

Rows are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each shard is an independent
forest, searched by blocks of queries in two passes. The first pass only descends. Its top results across all shards
give the second pass a score lower bound, which avoids searching a shard for neighbours that cannot reach the top k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    length,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cartlake.llm.arrays import concat_ranges
from cartlake.llm.corpus import rows_to_columns, deduplicate_by_id, map_slices
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.versions import top_n_per_group
from cartlake.session import stage

NUM_TREES = 60
# A task holds one shard and one query block, each with roughly this many bytes of vectors and signatures.
PARTITION_BYTES = 16 << 20
TARGET_RECALL = 0.95

_HASH_BITS = 64
_HASH_BATCH_SIZE = 256
_TILE_KEYS = ["dimension", "shard", "block"]
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to prevent overflow without changing cosines."""
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _decode_hash_strings(table: pa.Table) -> np.ndarray:
    return (
        np.frombuffer(b"".join(table["strings"].to_pylist()), ">u8")
        .astype(np.uint64)
        .reshape(len(table), -1)
    )


class ForestShard:
    """The LSH Forest for one shard, stored as a single sorted array of keys prefixed with the tree index."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, signatures: np.ndarray
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self._trees = signatures.shape[1]
        self._depth = _HASH_BITS - self._trees.bit_length()
        keys = self._keyed(signatures).ravel()
        order = np.argsort(keys)
        self._keys, self._rows = keys[order], (order // self._trees).astype(np.int32)

    def _keyed(self, signatures: np.ndarray) -> np.ndarray:
        return (np.arange(self._trees, dtype=np.uint64) << self._depth) | (
            signatures >> (_HASH_BITS - self._depth)
        )

    def _descend(self, keys: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the query's insertion point in each tree and the longest prefix length shared with an adjacent key."""
        positions = np.searchsorted(self._keys, keys)
        adjacent_keys = self._keys[
            np.clip([positions - 1, positions], 0, len(self._keys) - 1)
        ]
        return positions, self._depth - int((adjacent_keys ^ keys).min()).bit_length()

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        signatures: np.ndarray,
        score_bound: float,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the `k` nearest rows found, excluding `query_id`.

        The `recall` guarantee applies to neighbours with a similarity of at least `score_bound`.
        """
        keys = self._keyed(signatures)
        norm = math.sqrt(np.einsum("i,i", vector, vector))
        low, max_depth = self._descend(keys)
        high, unvisited = low, self._ids != query_id
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for depth in range(max_depth, -1, -1):
            suffix_mask = np.uint64((1 << (self._depth - depth)) - 1)
            new_low = np.searchsorted(self._keys, keys & ~suffix_mask)
            new_high = np.searchsorted(self._keys, keys | suffix_mask, "right")
            added_counts = np.concatenate([low - new_low, new_high - high])
            if added_counts.any():
                is_candidate = np.zeros(len(unvisited), bool)
                is_candidate[
                    self._rows[
                        concat_ranges(np.concatenate([new_low, high]), added_counts)
                    ]
                ] = True
                rows = np.flatnonzero(is_candidate & unvisited)
                low, high, unvisited[rows] = new_low, new_high, False
                # Unlike a matrix product, einsum rounds identical rows identically, which preserves ties.
                cosines = np.einsum("ij,j->i", self._vectors[rows], vector) / (
                    self._norms[rows] * norm
                )
                meets_cutoff = cosines >= (scores[-1] if len(scores) == k else -np.inf)
                ids = np.append(ids, self._ids[rows[meets_cutoff]])
                scores = np.append(scores, cosines[meets_cutoff])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
            if (
                len(scores) == k
                and self._chance_met(max(score_bound, scores[-1]), depth) >= recall
            ):
                break
        return ids, scores

    def _chance_met(self, cosine: float, depth: int) -> float:
        bit_collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self._trees


def build_hash_index(
    embeddings: DataFrame, num_trees: int = NUM_TREES, seed: int = 0
) -> DataFrame:
    """Build a persistable index of `vec_id`, `embedding`, `dimension` and signatures (`strings`) for valid vectors.

    More trees use more storage but leave fewer candidates to compare. The index requires no training.

    Null, empty and all-zero vectors are excluded, as are those with a null or non-finite component. Rows with a null
    id are dropped, rows are deduplicated by id, and other columns are ignored.
    """

    def hash_vectors(batch: pa.RecordBatch) -> list:
        dimensions = batch["dimension"].to_numpy()
        signatures = np.empty((len(batch), num_trees * _HASH_BITS // 8), np.uint8)
        for dimension in np.unique(dimensions):
            hyperplanes = np.random.RandomState(seed).standard_normal(
                (dimension, num_trees * _HASH_BITS)
            )
            row_indices = np.flatnonzero(dimensions == dimension)
            for chunk in np.array_split(
                row_indices, math.ceil(len(row_indices) / _HASH_BATCH_SIZE)
            ):
                signatures[chunk] = np.packbits(
                    _to_scaled_matrix(batch["embedding"].take(chunk)) @ hyperplanes > 0,
                    axis=1,
                )
        return [*batch.columns, [signature.tobytes() for signature in signatures]]

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    embeddings = deduplicate_by_id(embeddings.select("vec_id", "embedding"), "vec_id")
    valid_embeddings = embeddings.filter(
        forall("embedding", is_finite) & exists("embedding", lambda value: value != 0)
    )
    schema = f"vec_id bigint, embedding {dict(embeddings.dtypes)['embedding']}, dimension int, strings binary"
    return map_slices(
        valid_embeddings.withColumn("dimension", size("embedding")),
        hash_vectors,
        schema,
        ["embedding"],
    )


def _search_tile(
    index_rows: pa.Table, query_rows: pa.Table, k: int, recall: float
) -> pa.Table:
    matches = []
    if len(index_rows) and len(query_rows):
        shard = ForestShard(
            index_rows["vec_id"].to_numpy(),
            _to_scaled_matrix(index_rows["embedding"]),
            _decode_hash_strings(index_rows),
        )
        ids = query_rows["vec_id"].to_pylist()
        score_bounds = query_rows["floor"].to_pylist()
        for query_id, *query in zip(
            ids,
            _to_scaled_matrix(query_rows["embedding"]),
            _decode_hash_strings(query_rows),
            score_bounds,
        ):
            matches += [
                (query_id, *neighbour)
                for neighbour in zip(*shard.nearest(query_id, *query, k, recall))
            ]
    return pa.table(rows_to_columns(matches, 3), schema=_MATCH_SCHEMA)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and exact cosine `score` for each query's `k` nearest rows found.

    Both inputs must come from `build_hash_index` with the same settings, and should be materialized because they are
    read more than once. Each true neighbour is found with probability at least `recall`. Ties go to the smaller id.
    A query is compared only with vectors of the same dimension, excluding its own id. If there are fewer than `k`
    candidates, all are returned; a query with none produces no rows.
    """

    def count_partitions(df: DataFrame, output_col: str) -> DataFrame:
        total_bytes = F.sum(8 * col("dimension") + length("strings"))
        return df.groupBy("dimension").agg(
            ceil(total_bytes / part_bytes).alias(output_col)
        )

    partition_counts = stage(
        count_partitions(index, "shards").join(
            count_partitions(queries, "blocks"), "dimension"
        )
    )

    def group_by_tile(
        df: DataFrame, partition_col: str, replication_col: str
    ) -> GroupedData:
        partitioned = skew_safe_join(
            df, partition_counts, "dimension", "inner"
        ).withColumn(partition_col, pmod(xxhash64("vec_id"), f"{partition_col}s"))
        replicated = partitioned.withColumn(
            replication_col, explode(sequence(lit(0), col(f"{replication_col}s") - 1))
        )
        columns = ["shard", "block", *df.columns]
        # Re-alias the columns to avoid self-join ambiguity when the queries are derived from the index.
        return replicated.select(*columns).toDF(*columns).groupBy(*_TILE_KEYS)

    def search(pass_queries: DataFrame, target_recall: float) -> DataFrame:
        def search_tile(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            return _search_tile(index_rows, query_rows, k, target_recall)

        tiles = group_by_tile(index, "shard", "block").cogroup(
            group_by_tile(pass_queries, "block", "shard")
        )
        matches = tiles.applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score double"
        )
        return top_n_per_group(
            matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )

    initial_matches = search(
        queries.withColumn("floor", lit(-math.inf)), target_recall=0.0
    )
    score_bounds = (
        initial_matches.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    queries_with_bounds = queries.join(score_bounds, "vec_id", "left").fillna(
        -math.inf, "floor"
    )
    return search(queries_with_bounds, recall).select(
        "query_id", "rank", "vec_id", "score"
    )
