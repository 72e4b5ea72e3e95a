"""Tests for approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm.prefix_forest import build_hash_index, find_nearest_neighbours
from cartlake.llm.queries import forest_neighbours
from cartlake.session import stage
from tests.llm.support import with_edge_cases, write_table
from tests.support import assert_rows_equal, read_snapshot_rows, sample_snapshot_path


def make_embeddings_table(vectors):
    return pa.table(
        {
            "vec_id": list(vectors),
            "embedding": pa.array(vectors.values(), pa.list_(pa.float64())),
        }
    )


def compute_recall(result, vectors):
    """Assert that the ranks and cosine scores are exact, then return recall@5."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    result = result.toPandas().sort_values("rank")
    hits = []
    for query_id in ids[ids % 50 == 0]:
        cosines = dict(zip(ids, matrix @ matrix[ids == query_id][0])) | {query_id: -2}
        neighbours = result[result.query_id == query_id]
        assert (
            list(neighbours["rank"]) == [1, 2, 3, 4, 5]
            and neighbours.score.is_monotonic_decreasing
        )
        assert list(neighbours.score) == pytest.approx(
            [cosines[vec_id] for vec_id in neighbours.vec_id], abs=1e-12
        )
        hits += list(neighbours.vec_id.isin(sorted(cosines, key=cosines.get)[-5:]))
    return np.mean(hits)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, scale):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_snapshot_rows(sample_snapshot_path(scale), "embeddings")
    }
    assert (
        compute_recall(forest_neighbours(spark, sample_snapshot_path(scale)), vectors)
        >= 0.9
    )


def test_recall_over_many_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (
                rng.normal(size=(200, 24)).repeat(20, 0)
                + rng.normal(size=(4000, 24)) / 2
            ).tolist()
        )
    )
    index = stage(
        build_hash_index(spark.createDataFrame(make_embeddings_table(vectors)))
    )
    result = find_nearest_neighbours(
        index, index.where("vec_id % 50 = 0"), 5, part_bytes=50_000
    )
    assert compute_recall(result, vectors) >= 0.95


def test_handles_ties_invalid_vectors_and_mixed_dimensions(spark, tmp_path):
    vectors = {
        0: [3.0, 4.0],
        **{n: [6.0, 8.0] for n in range(49, 10, -1)},
        1: None,
        2: [],
        3: [0.0, -0.0],
    }
    vectors |= {
        4: [3.0, None],
        5: [3.0, math.nan],
        6: [-math.inf, 4.0],
        50: [0.0, 0.0],
        100: [1.0],
    }
    vectors |= {-50: [1e300, 0.0, 0.0], 7: [-1e-300, 0.0, 0.0], 8: [0.0, 2.0, 0.0]}
    result = forest_neighbours(
        spark,
        write_table(
            tmp_path, with_edge_cases(make_embeddings_table(vectors)), "embeddings"
        ),
    )
    assert_rows_equal(
        result,
        [
            *((0, rank, 10 + rank, 1.0) for rank in range(1, 6)),
            (-50, 1, 8, 0.0),
            (-50, 2, 7, -1.0),
        ],
    )
