"""Queries that run each corpus operator with production settings on a full table from a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from cartlake.llm import bpe, licenses
from cartlake.llm.chunk_recipes import find_exact_duplicates
from cartlake.llm.corpus import (
    deduplicate_by_id,
    create_literal_df,
    ensure_read_parallelism,
)
from cartlake.llm.languages import fit_languages, identify_languages
from cartlake.llm.mixing import assign_round_robin_weights, plan_mix
from cartlake.llm.near_duplicates import find_near_duplicates
from cartlake.llm.prefix_forest import build_hash_index, find_nearest_neighbours
from cartlake.llm.repeated_bytes import remove_repeated_bytes
from cartlake.llm.sentence_spans import remove_repeated_spans
from cartlake.llm.url_filters import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from cartlake.llm.vocabulary import Vocabulary
from cartlake.session import stage

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Phrases whose occurrences are counted in the license report, mapped to their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
NUM_FOLDS = 5
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table with enough partitions to use every core."""
    return ensure_read_parallelism(read_table(spark, folder, "documents"))


def load_word_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the BPE vocabulary with end-of-word markers. The folder defaults to `TOKENIZER_DIR`."""
    return Vocabulary.from_file(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from language ID training. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus and report how much was removed per document."""
    return remove_repeated_spans(read_documents(spark, folder))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its group of exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_documents(spark, folder))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_documents(spark, folder)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate `URL_RULES` for every page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, folder, "pages"),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(
        read_documents(spark, folder),
        load_word_vocabulary(tokenizer_folder),
        round_trip=True,
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a 0.75 Jaccard threshold on five-word shingles."""
    return find_near_duplicates(read_documents(spark, folder))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's removal counts and remaining-text digest."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def forest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    index = stage(build_hash_index(read_table(spark, folder, "embeddings")))
    return find_nearest_neighbours(
        index, index.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count drawn from each document in a corpus-sized mix with round-robin source weights 5, 2, 1."""
    docs = read_documents(spark, folder)
    usage = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's `BASE_PHRASES` matches, all detected license labels and the top score (0 if none)."""
    docs = deduplicate_by_id(read_documents(spark, folder).select("doc_id", "text"))
    templates = [
        *((label, phrase, 1.0) for phrase, label in BASE_PHRASES.items()),
        *licenses.COMMON_TEMPLATES,
    ]
    matches = licenses.find_licenses(
        docs, create_literal_df(spark, templates, licenses.TEMPLATE_SCHEMA)
    )
    is_base = col("wording").isin(*BASE_PHRASES)
    base_start = when(is_base, col("first_word").cast("bigint"))

    def concat_distinct_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    match_stats = matches.groupBy("doc_id").agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_distinct_labels(when(is_base, col("label"))).alias("base_labels"),
        concat_distinct_labels(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    report = docs.select("doc_id", licenses.word_count().alias("n_words")).join(
        match_stats, "doc_id", "left"
    )
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
