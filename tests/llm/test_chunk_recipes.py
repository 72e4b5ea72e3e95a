"""Test exact deduplication on synthetic texts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from cartlake.llm.chunk_recipes import (
    MAX_SEGMENTS_PER_CHUNK,
    find_exact_duplicates,
    with_chunks,
)
from cartlake.llm.queries import exact_dedup
from cartlake.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_df,
    generate_text,
)

LONG_TEXT = generate_text("long", 30_000)
EDGE_CASE_TEXTS = [
    "Ärger",
    "ärger",
    "ÄRGER",
    None,
    "",
    " ",
    "a b",
    "A B",
    "a  b",
    ".",
    "..",
    "\n",
    "😀" * 700,
    "😀" * 701,
]
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            LONG_TEXT.replace("a", "A"),
            LONG_TEXT + " ",
            LONG_TEXT[::-1],
            *["x" * 40_000] * 30,
        ],
        -3,
    )
)


@pytest.mark.parametrize(
    "digest", [xxhash64, lambda chunk: xxhash64(chunk) % 2], ids=["strong", "colliding"]
)
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, digest):
    result = find_exact_duplicates(make_edge_case_df(spark, TEXTS), digest=digest)
    assert_matches_sql(result, EXACT_DUPLICATES_SQL, documents=documents(TEXTS))


def test_chunks_are_lossless_bounded_and_stable_after_insertion(spark):
    texts = {0: LONG_TEXT, 1: f"Something new. {LONG_TEXT}", 2: "😀" * 100_000, 3: ""}
    chunks = dict(
        with_chunks(spark.createDataFrame(documents(texts)))
        .select("doc_id", "chunks")
        .collect()
    )
    assert {doc_id: "".join(parts) for doc_id, parts in chunks.items()} == texts
    assert len(chunks[0]) > 100 and len(set(chunks[0]) - set(chunks[1])) <= 2
    assert max(map(len, chunks[2])) <= 257 * MAX_SEGMENTS_PER_CHUNK


def test_matches_reference_sql_on_sample_corpus(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet")
    assert_matches_sql(
        exact_dedup(spark, sample), EXACT_DUPLICATES_SQL, documents=table
    )
