"""Tests for source mixing on synthetic texts."""

import random
from collections import Counter

import numpy as np
import pytest

from cartlake.llm.mixing import mix_blocks, mix_documents, plan_mix
from cartlake.llm.queries import source_mix
from tests.llm.support import (
    documents,
    make_edge_case_df,
    generate_text,
    with_edge_cases,
    split_words,
    write_table,
)
from tests.support import assert_rows_equal, read_snapshot_rows

WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(sizes):
    """Compute target word counts by capping one source at a time at three epochs and redistributing the remainder."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source in allocations if allocations[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        del weights[over_cap[0]]


def assert_mixed_to_target(result, rows):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = expected_targets(sizes)
    expected = [
        (row["doc_id"], len(split_words(row["text"])), sizes[row["source"]])
        for row in rows
    ]
    assert_rows_equal([row[:3] for row in result], expected)
    for row in result:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def corpus(counts):
    rng = random.Random(1)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        {"doc_id": i, "source": source, "text": "w " * rng.randint(1, 60)}
        for i, source in enumerate(sources)
    ]


def test_sample_corpus_meets_mix_targets(spark, sample):
    assert_mixed_to_target(
        source_mix(spark, sample).collect(), read_snapshot_rows(sample, "documents")
    )


def test_caps_small_sources_at_three_epochs_and_is_deterministic(spark, tmp_path):
    rows = corpus({"": 1, "-": 30, "B": 400, "a": 90, "\uffee": 2, "😀": 50, None: 3})
    rows += [
        {"doc_id": -i, "source": "blank", "text": text}
        for i, text in enumerate([None, "", " \t"], 1)
    ]
    rows += [{"doc_id": 2**63 - 1, "source": "B", "text": "long\u00a0word " * 30_000}]
    result = source_mix(
        spark, write_table(tmp_path, with_edge_cases(documents(rows)))
    ).collect()
    assert_mixed_to_target(result, rows)
    assert_rows_equal(
        source_mix(spark, write_table(tmp_path, documents(reversed(rows)))), result
    )


def test_blocks_have_equal_size_and_every_prefix_has_target_proportions(spark):
    docs = spark.createDataFrame(
        documents(corpus({"a": 300, "b": 300, "c": 300, "unweighted": 9}))
    )
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    mix = plan_mix(
        docs, spark.createDataFrame(shares.items(), WEIGHTS_SCHEMA), block_words=16
    )
    segments = (
        mix.stretches.join(mix.documents, "doc_id")
        .orderBy("slot", "position")
        .toPandas()
    )
    assert (
        segments.groupby("slot").n_words.cumsum() - segments.n_words
        == segments.position
    ).all()
    assert (
        segments.groupby(["doc_id", "epoch"]).n_words.cumsum() - segments.n_words
        == segments.first_word
    ).all()

    slots = segments.groupby("slot").agg({"source": "first", "n_words": "sum"})
    assert set(slots.source) == shares.keys() and (slots.n_words != 16).sum() <= 3
    for source, share in shares.items():
        assert np.abs(np.cumsum((slots.source == source) - share)).max() < 5


def test_mix_documents_upsamples_whole_documents(spark):
    docs = make_edge_case_df(
        spark,
        [{"doc_id": n, "source": "ab"[n > 0], "text": "one two"} for n in range(8)],
    )
    mixed = mix_documents(
        docs,
        spark.createDataFrame([("a", 9.0), ("b", 1.0), ("b", None)], WEIGHTS_SCHEMA),
    )
    rows = mixed.collect()
    assert mixed.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert sorted(Counter(row.doc_id for row in rows).values()) == [1, 1, 1, 1, 1, 3]


def test_blocks_in_slot_order_reconstruct_documents(spark):
    texts = {
        n: " " + generate_text(n, 1 + 7 * n).replace(". ", ".\n\t") for n in range(12)
    }
    texts |= {20: None, 21: "", 22: " \n", 23: generate_text("long", 20_000)}
    weights = spark.createDataFrame([(None, 1.0)], WEIGHTS_SCHEMA)
    blocks = sorted(
        mix_blocks(make_edge_case_df(spark, texts), weights, block_words=50).collect()
    )
    reconstructed = {}
    for block in blocks:
        assert block.n_words == sum(
            len(split_words(passage.text)) for passage in block.passages
        )
        for doc_id, text in block.passages:
            reconstructed[doc_id] = reconstructed.get(doc_id, "") + text
    assert {block.n_words for block in blocks[:-1]} == {50}
    assert reconstructed == {
        doc_id: text.lstrip() for doc_id, text in texts.items() if split_words(text)
    }
    assert mix_blocks(make_edge_case_df(spark, texts).limit(0), weights).collect() == []
