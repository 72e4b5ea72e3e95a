"""Test the invariants shared by all corpus operators."""

from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from cartlake.llm import corpus, queries
from tests.llm.support import documents, with_edge_cases, write_table
from tests.support import assert_rows_equal, get_executed_plan, settings

QUERIES = [
    queries.sentence_span_dedup,
    queries.exact_dedup,
    queries.language_id,
    queries.url_filter,
    queries.bpe_round_trip,
    queries.minhash_dedup,
    queries.suffix_array_dedup,
    queries.forest_neighbours,
    queries.source_mix,
    queries.license_scan,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, sample, tmp_path, query):
    for name in ("documents", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_deduplicates_by_id_regardless_of_other_columns(spark):
    rows = [
        ("a", 1, {"k": 1}),
        ("b", 1, None),
        (None, 2, None),
        (None, 2, None),
        ("c", None, None),
        ("d", 3, {}),
    ]
    df = spark.createDataFrame(
        rows, "text string, doc_id bigint, `row` map<string, int>"
    )
    assert_rows_equal(
        corpus.deduplicate_by_id(df), [("b", 1, None), (None, 2, None), ("d", 3, {})]
    )


@pytest.mark.parametrize(
    ("bound", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_broadcasts_ids_only_within_row_limit(spark, monkeypatch, bound, join):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", bound)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        unmatched_df = corpus.anti_join_ids(spark.range(5), spark.range(3))
        assert join in get_executed_plan(unmatched_df)
    assert_rows_equal(unmatched_df, [(3,), (4,)])


def test_slices_respect_byte_limit_and_preserve_row_count(spark):
    texts = spark.createDataFrame(
        pa.table({"text": ["x" * 100] * 200 + [None, "y" * 5000]})
    ).coalesce(1)
    row_counts = (
        corpus.map_slices(
            texts, lambda batch: [[len(batch)]], "n int", slice_bytes=1000
        )
        .toPandas()
        .n
    )
    assert row_counts.sum() == 202 and row_counts.max() <= 10


def test_arrow_batches_respect_byte_limit(spark):
    texts = spark.range(200, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    batch_bytes = (
        corpus.map_slices(
            texts, lambda batch: [[batch.nbytes]], "n int", slice_bytes=10**9
        )
        .toPandas()
        .n
    )
    assert batch_bytes.max() <= 1.1 * corpus.BATCH_BYTES


def test_repartitions_single_row_group_without_data_loss(spark, tmp_path):
    table = with_edge_cases(
        documents(
            {doc_id: [None, "", f"text {doc_id}"][doc_id % 3] for doc_id in range(3000)}
        )
    )
    with patch.object(SparkContext, "defaultParallelism", 8):
        docs = queries.read_documents(spark, write_table(tmp_path, table))
        assert len(docs.inputFiles()) == 8
        assert corpus.ensure_read_parallelism(docs) is docs
    assert docs.columns == table.column_names
    assert_rows_equal(docs, [tuple(row.values()) for row in table.to_pylist()])
