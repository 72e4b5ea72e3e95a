"""Topic extraction from reviews, and each topic's association with poor ratings per category.

Reviews are too short for document-level topic models, so topics are detected as communities in a sentence-level
word co-occurrence graph. The graph is built from all sentences, with no sampling or vocabulary limit, and stays
distributed.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.bands import POOR_RATING_CATEGORY, valid_rating
from cartlake.functions.money import exact_sum
from cartlake.functions.text import words
from cartlake.operators.baskets import count_baskets_per_item, find_frequent_pairs
from cartlake.operators.enrichment import with_category
from cartlake.operators.graphs import symmetrize_edges, detect_communities
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.versions import top_n_per_group
from cartlake.session import stage
from cartlake.sources.snapshot import Snapshot

# Two words share an edge if they co-occur at least this multiple of the expected count, plus two standard deviations.
MIN_LIFT = 1.25
# Words with fewer co-occurrences per sentence than this, summed over their edges, are generic, like "honestly".
MIN_COOCCURRENCE_RATIO = 1 / 3
# A community with a higher average correlation than this is a fixed phrase: its words rarely occur separately.
MAX_CORRELATION = 0.7
NUM_TOP_TERMS = 8

_SENTENCE_END_PATTERN = r"[.!?。\n]+"


def _build_word_graph(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the symmetric edges (`node`, `neighbour`, `weight`) and the `sentences` count of each `node`.

    The weight is the correlation of the two words across sentences, so frequency alone does not increase it.
    """
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    sentences = reviews.select(
        explode(split("review_text", _SENTENCE_END_PATTERN)).alias("sentence")
    )
    terms = sentences.withColumn("basket", monotonically_increasing_id()).select(
        "basket",
        posexplode(array_except(words(col("sentence")), stop_words)).alias(
            "position", "item"
        ),
    )
    terms = stage(terms)
    num_sentences = terms.filter(col("position") == 0).count()
    items = terms.drop("position")
    sentence_counts = stage(count_baskets_per_item(items).toDF("node", "sentences"))

    pairs = symmetrize_edges(
        find_frequent_pairs(items, min_baskets=2), "item_a", "item_b", "shared"
    )
    pairs = skew_safe_join(
        skew_safe_join(pairs, sentence_counts, "node"),
        sentence_counts.toDF("neighbour", "its_sentences"),
        "neighbour",
    )
    p_node = col("sentences") / max(num_sentences, 1)
    p_neighbour = col("its_sentences") / max(num_sentences, 1)
    expected = p_node * p_neighbour * num_sentences
    correlation = (
        (col("shared") - expected)
        / num_sentences
        / sqrt((p_node * (1 - p_node)) * (p_neighbour * (1 - p_neighbour)))
    )
    significant_pairs = pairs.filter(
        col("shared") >= MIN_LIFT * expected + 2 * sqrt(expected)
    )
    edges = stage(
        significant_pairs.select(
            "node", "neighbour", correlation.alias("weight"), "shared", "sentences"
        )
    )

    cooccurrence_ratios = edges.groupBy("node").agg(
        F.sum(col("shared") / col("sentences")).alias("company")
    )
    topical_words = cooccurrence_ratios.filter(
        col("company") >= MIN_COOCCURRENCE_RATIO
    ).select("node")
    edges = skew_safe_join(
        skew_safe_join(edges, topical_words, "node", "left_semi"),
        topical_words.toDF("neighbour"),
        "neighbour",
        "left_semi",
    )
    return stage(edges.select("node", "neighbour", "weight")), sentence_counts


def find_topics(reviews: DataFrame) -> DataFrame:
    """Return each topic `word` with its `sentences` count and `topic`, named after the topic's most frequent word."""
    edges, sentence_counts = _build_word_graph(reviews)
    weight = col("weight")
    strengths = edges.groupBy("node").agg(
        F.sum(weight).alias("strength"), F.sum(weight * weight).alias("squares")
    )
    members = stage(
        detect_communities(edges).join(strengths, "node").join(sentence_counts, "node")
    )
    topics = members.groupBy("community").agg(
        F.min(struct(-col("sentences"), "node"))["node"].alias("topic"),
        (
            (count("*") > 1) & (F.sum("squares") / F.sum("strength") <= MAX_CORRELATION)
        ).alias("is_varied"),
    )
    topic_words = skew_safe_join(
        members, topics.filter("is_varied"), "community", "inner"
    )
    return stage(topic_words.select(col("node").alias("word"), "sentences", "topic"))


def _review_aggregates() -> list[Column]:
    return [
        count("*").alias("reviews"),
        (exact_sum("rating") / count("*")).alias("mean_rating"),
        (count_if(col("rating_category") == POOR_RATING_CATEGORY) / count("*")).alias(
            "poor_share"
        ),
    ]


def review_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the reviews that mention each topic with their category's baseline, using only valid ratings.

    `excess_poor_reviews` is the number of Poor reviews above that expected at the category's overall rate, and
    `concern_rank` ranks a category's topics by it. `rating_gap` is the difference in mean rating.
    """
    snapshot = Snapshot(spark, folder)
    reviews = snapshot.reviews(
        "product_id", "rating", "rating_category", "review_text"
    ).dropna(subset="review_text")
    topic_words = find_topics(reviews)
    top_words = top_n_per_group(
        topic_words, ["topic"], [desc("sentences"), "word"], NUM_TOP_TERMS, "place"
    )
    terms = array_join(sort_array(collect_list(struct("place", "word")))["word"], ", ")
    labels = top_words.groupBy("topic").agg(terms.alias("top_terms"))

    rated = reviews.filter(valid_rating(col("rating")).isNotNull())
    rated = rated.withColumn("words", array_distinct(words(col("review_text")))).drop(
        "review_text"
    )
    rated = stage(with_category(rated, snapshot.products()).drop("product_id"))
    rated = rated.withColumn(
        "review", struct(xxhash64("_metadata.file_path"), "_metadata.row_index")
    )
    matched_words = skew_safe_join(
        rated.withColumn("word", explode("words")),
        topic_words.select("word", "topic"),
        "word",
        "inner",
    )
    mentions = matched_words.select(
        "review", "category", "topic", "rating", "rating_category"
    ).distinct()
    # Each category also gets a null-topic row, which is the baseline for its topics.
    metrics = (
        mentions.unionByName(rated, allowMissingColumns=True)
        .groupBy("category", "topic")
        .agg(*_review_aggregates())
    )
    category_window = Window.partitionBy("category")

    def subtract_baseline(metric: str) -> Column:
        return col(metric) - F.max(when(col("topic").isNull(), col(metric))).over(
            category_window
        )

    ranked = (
        metrics.withColumn("rating_gap", subtract_baseline("mean_rating"))
        .withColumn(
            "excess_poor_reviews", subtract_baseline("poor_share") * col("reviews")
        )
        .filter(col("topic").isNotNull())
        .withColumn(
            "concern_rank",
            row_number().over(
                category_window.orderBy(desc("excess_poor_reviews"), "topic")
            ),
        )
    )
    return ranked.join(labels, "topic").select(*ranked.columns, "top_terms")
