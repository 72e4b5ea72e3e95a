"""Helpers for building small test corpora. All texts, URLs and vectors built here are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "key",
    "size",
    "kept",
    "score",
    "words",
    "spans",
    "digest",
    "bucket",
    "times",
    "weight",
    "host",
    "rule",
    "owner",
    "dimension",
    "token_ids",
    "col",
    "_route",
    "_text",
    "a.b",
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object, num_words: int, alphabet: str = string.ascii_lowercase + "éß"
) -> str:
    """Generate reproducible random text with eight words per sentence."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 8 == 7) for index, word in enumerate(words))


def with_edge_cases(table: pa.Table) -> pa.Table:
    """Append duplicates of the first rows, copies of those rows with null IDs, and columns with conflicting names."""
    duplicate_rows = table.slice(0, 3)
    null_id_rows = duplicate_rows.set_column(
        0, table.schema.field(0), pa.nulls(len(duplicate_rows), pa.int64())
    )
    table = pa.concat_tables([table, duplicate_rows, null_id_rows])
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def documents(texts: Mapping[int, str | None] | Iterable[dict]) -> pa.Table:
    """Build a documents table from an ID-to-text mapping or from row dicts. Omitted columns are null."""
    if isinstance(texts, Mapping):
        texts = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    return pa.Table.from_pylist(list(texts), DOCUMENTS_SCHEMA)


def make_edge_case_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(with_edge_cases(documents(texts)))


def write_table(folder: Path, table: pa.Table, name: str = "documents") -> str:
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_texts(folder: str) -> dict[int, str | None]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_matches_sql(actual: DataFrame, sql: str, **tables: pa.Table) -> None:
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())
