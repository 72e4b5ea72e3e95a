"""Tests for near-duplicate detection on synthetic texts, checked against an all-pairs comparison."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartlake.llm import near_duplicates as steps
from cartlake.llm.near_duplicates import find_near_duplicates
from cartlake.llm.queries import minhash_dedup
from cartlake.llm.sketches import compute_fast_sketch
from cartlake.llm.statements import NEAR_DUPLICATES_SQL
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_df,
    generate_text,
)


def make_borderline_corpus():
    """Build groups with similarities on both sides of the threshold, so hub comparisons alone cannot cluster them."""
    rng, texts = random.Random(4), []
    for group in range(3):
        versions = [generate_text(group, 120).split()]
        for _ in range(70):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(1, 6)):
                words[rng.randrange(len(words))] = str(rng.random())
            versions.append(words)
        texts += map(" ".join, versions)
    chain_words = generate_text("chain", 400).split()
    boundary_words = generate_text("border", 84).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(boundary_words[:length]) for length in (84, 64, 48)]
    texts += [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        "x " * 5,
        "x " * 9,
        "x " * 4,
    ]
    texts += [
        generate_text("long", 30_000),
        generate_text("long", 29_000),
        *[generate_text("copy", 50)] * 40,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("block_documents", [400, 5], ids=["one-block", "many-blocks"])
def test_connected_components_match_all_pairs_comparison(spark, block_documents):
    texts = make_borderline_corpus()
    result = find_near_duplicates(
        make_edge_case_df(spark, texts), block_documents=block_documents
    )
    assert_matches_sql(result, NEAR_DUPLICATES_SQL, documents=documents(texts))


def make_overlapping_clusters(size):
    """Build two near-duplicate clusters sharing 65% of their shingles, plus outliers too dissimilar to join either."""
    common_words = generate_text("common", 160).split()
    texts = []
    for cluster in ("one", "other"):
        words = common_words + generate_text(cluster, 40).split()
        texts += [" ".join([*words, f"{cluster}{i}"]) for i in range(size)]
        texts += [" ".join([*words, generate_text((cluster, i), 70)]) for i in range(3)]
    return dict(enumerate(texts))


def test_large_clusters_sharing_buckets_skip_pairwise_comparison(spark):
    texts = make_overlapping_clusters(100)
    with patch.object(
        steps, "_links_in_tiles", wraps=steps._links_in_tiles
    ) as compare_spy:
        result = find_near_duplicates(
            make_edge_case_df(spark, texts), block_documents=10
        )
    assert_matches_sql(result, NEAR_DUPLICATES_SQL, documents=documents(texts))
    assert compare_spy.call_args.args[0].count() == 0


@pytest.mark.parametrize("size", [1, 5, 100, 5000])
def test_sketches_fill_all_bins_and_are_unbiased_with_low_variance(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(200):
        elements = rng.integers(2**63, size=4 * size, dtype=np.uint64)
        full_sketch = compute_fast_sketch(elements, 128)
        subset_sketch = compute_fast_sketch(elements[size:], 128)
        assert full_sketch.max() < 256 << 48
        estimates.append(np.mean(full_sketch == subset_sketch))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) <= 1.15 * (0.75 * 0.25 / 128) ** 0.5


def test_sample_corpus_matches_sql(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet")
    assert_matches_sql(
        minhash_dedup(spark, sample), NEAR_DUPLICATES_SQL, documents=table
    )
