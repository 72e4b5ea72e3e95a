"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries and represented by a recipe: the ordered list of its chunk ids.
Chunks are shuffled once, after map-side deduplication, to check for hash collisions. Documents are then compared
by their recipes, which are about 1% of their size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    map_from_entries,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cartlake.llm.corpus import (
    ascii_lower,
    deduplicate_by_id,
    semi_join_ids,
    text_or_empty,
    anti_join_ids,
)
from cartlake.operators.joins import skew_safe_join
from cartlake.session import stage

# A chunk may end after any segment. Segments end at a period or newline, or after 256 characters.
_SEGMENT_PATTERN = r"[^.\n]{1,256}[.\n]?|[.\n]"
MEAN_SEGMENTS_PER_CHUNK = 16
MAX_SEGMENTS_PER_CHUNK = 64


def with_chunks(df: DataFrame) -> DataFrame:
    """Split `text` into a `chunks` column. Boundaries depend on segment hashes, so edits only affect nearby chunks."""
    segments = col("pieces")
    boundaries = col("ends")

    def boundary_after(segment: Column, index: Column) -> Column:
        return when(
            (xxhash64(segment) % MEAN_SEGMENTS_PER_CHUNK == 0)
            | (index == size(segments) - 1),
            index + 1,
        )

    def build_chunks(end: Column, index: Column) -> Column:
        def concat_segments(start: Column) -> Column:
            segment_indices = sequence(
                start, least(start + MAX_SEGMENTS_PER_CHUNK, end) - 1
            )
            return concat_ws("", transform(segment_indices, lambda i: segments[i]))

        return transform(
            sequence(
                coalesce(get(boundaries, index - 1), lit(0)),
                end - 1,
                lit(MAX_SEGMENTS_PER_CHUNK),
            ),
            concat_segments,
        )

    return (
        df.withColumn("pieces", regexp_extract_all("text", lit(_SEGMENT_PATTERN), 0))
        .withColumn("ends", array_compact(transform(segments, boundary_after)))
        .select(
            *df.columns, flatten(transform(boundaries, build_chunks)).alias("chunks")
        )
    )


def build_chunk_recipes(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return `doc_id`, `text_sha256` and `recipe`, the ordered chunk ids of the normalized text.

    A chunk id consists of the chunk's `digest` and a `variant` number that resolves hash collisions, so two
    recipes are equal if and only if the normalized texts are, even with a weak hash function.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))

    def normalize_and_chunk(df: DataFrame) -> DataFrame:
        return with_chunks(df.withColumn("text", normalize(text_or_empty())))

    def explode_chunks(df: DataFrame) -> DataFrame:
        # A non-outer explode would make Spark infer a filter that chunks every text a second time.
        exploded = normalize_and_chunk(df).select(
            "doc_id", posexplode_outer("chunks").alias("position", "chunk")
        )
        return exploded.filter(col("chunk").isNotNull()).withColumn(
            "digest", digest(col("chunk"))
        )

    digests = transform("chunks", lambda chunk: digest(chunk)).alias("digests")
    hashed_docs = stage(
        normalize_and_chunk(docs).select(
            "doc_id", sha2("text", 256).alias("text_sha256"), digests
        )
    )
    distinct_chunks = explode_chunks(docs).select("digest", "chunk").distinct()
    colliding_digests = stage(
        distinct_chunks.groupBy("digest")
        .count()
        .filter(col("count") > 1)
        .select("digest")
    )

    if colliding_digests.isEmpty():
        hashed_docs = hashed_docs.withColumn(
            "variants", lit(None).cast("map<int, int>")
        )
    else:
        doc_collisions = skew_safe_join(
            hashed_docs.select("doc_id", explode("digests").alias("digest")),
            colliding_digests,
            "digest",
            "left_semi",
        )
        candidate_chunks = explode_chunks(
            semi_join_ids(docs, doc_collisions.select("doc_id").distinct())
        )
        hashed_docs = hashed_docs.join(
            _resolve_digest_collisions(
                stage(
                    skew_safe_join(
                        candidate_chunks, colliding_digests, "digest", "left_semi"
                    )
                )
            ),
            "doc_id",
            "left",
        )

    def build_chunk_id(chunk_digest: Column, position: Column) -> Column:
        variant = coalesce(try_element_at("variants", position), lit(0))
        return struct(chunk_digest.alias("digest"), variant.alias("variant"))

    return hashed_docs.select(
        "doc_id", "text_sha256", transform("digests", build_chunk_id).alias("recipe")
    )


def _resolve_digest_collisions(colliding_chunks: DataFrame) -> DataFrame:
    """For each document, map the position of each colliding chunk to its variant number within that digest."""
    variant_number = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    chunk_variants = (
        colliding_chunks.select("digest", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    variants = map_from_entries(collect_list(struct("position", "variant"))).alias(
        "variants"
    )
    return (
        skew_safe_join(colliding_chunks, chunk_variants, ["digest", "chunk"])
        .groupBy("doc_id")
        .agg(variants)
    )


def find_exact_duplicates(
    docs: DataFrame, **options: Callable[[Column], Column]
) -> DataFrame:
    """Group documents with identical normalized text and mark the largest `doc_id` in each group as kept.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document. `options` are passed to
    `build_chunk_recipes`.

    Null and empty texts form one group. Texts are never truncated. Rows with a null id are dropped, duplicate ids
    count once, and other columns are ignored. Empty input returns no rows.
    """
    recipes = build_chunk_recipes(docs, **options)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return skew_safe_join(recipes, groups, "recipe").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, one row each, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return anti_join_ids(
        docs, find_exact_duplicates(docs).filter(~col("kept")).select("doc_id")
    )
