"""Tests for model accuracy on held-out data and for leakage of data from after the training cutoff."""

from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from cartlake.models.demand import product_demand_forecast
from cartlake.models.outlook import customer_value_forecast, repeat_purchase_model
from cartlake.models.ratings import rating_prediction
from cartlake.models.recommendations import (
    recommend_top_unpurchased,
    fit_customer_clusters,
    product_recommendations,
)
from cartlake.models.segments import customer_segments
from cartlake.models.sentiment import review_sentiment_model
from cartlake.models.topics import review_topics
from cartlake.session import stage
from cartlake.sources.snapshot import REPORT_DATE
from tests.support import (
    assert_rows_equal,
    fetch_rows,
    read_snapshot_rows,
    sample_snapshot_path,
    settings,
    get_shuffle_write_bytes,
    write_snapshot,
)

PURCHASES_SQL = """SELECT customer_id, list(DISTINCT product_id) FROM parsed_lines JOIN one_order USING (order_id)
    WHERE quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL AND order_date %s '2024-10-01'
    GROUP BY customer_id"""

# Maps each model to (prediction column, minimum allowed value, maximum allowed value, SQL for its other columns).
KNOWN_COLUMNS = {
    customer_segments: ("segment", 0, 4, "FROM {result recency_frequency_spend}"),
    repeat_purchase_model: (
        "probability",
        0,
        1,
        """SELECT customer_id, count(*) FILTER (order_date < '2024-10-01') AS past, bool_or(order_date >= '2024-10-01')
        FROM parsed_orders WHERE customer_id IS NOT NULL AND order_date < '2025-01-01' GROUP BY 1 HAVING past > 0""",
    ),
    customer_value_forecast: (
        "predicted_spend",
        0,
        1e9,
        """SELECT customer_id, {finite_sum CASE WHEN order_date < '2024-07-01' THEN total_amount END} AS past,
            {finite_sum CASE WHEN order_date >= '2024-07-01' THEN total_amount END}
        FROM parsed_orders WHERE customer_id IS NOT NULL AND order_date < '2025-01-01' AND total_amount > 0
        GROUP BY 1 HAVING past > 0""",
    ),
    product_demand_forecast: (
        "predicted_units",
        0,
        1e9,
        """WITH sold AS (SELECT product_id, {month order_date} AS sales_month, quantity
            FROM parsed_lines JOIN one_order USING (order_id) WHERE isfinite(quantity) AND quantity > 0)
        SELECT product_id, sales_month, {finite_sum quantity}
        FROM (SELECT DISTINCT product_id, make_date(2024, unnest([10, 11, 12]), 1) FROM sold
            WHERE product_id IS NOT NULL AND sales_month < '2024-10-01') AS wanted (product_id, sales_month)
        LEFT JOIN sold USING (product_id, sales_month) GROUP BY 1, 2""",
    ),
    rating_prediction: (
        "predicted_rating",
        1,
        5,
        """SELECT review_id, product_id, customer_id, rating FROM parsed_reviews
        WHERE rating BETWEEN 1 AND 5 AND review_date >= '2024-07-01'""",
    ),
    review_sentiment_model: (
        "text_rating",
        1,
        5,
        """SELECT review_id, review_date, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS on_scale
        FROM parsed_reviews
        WHERE review_text IS NOT NULL AND (on_scale IS NULL OR review_date IS NULL OR review_date >= '2024-07-01')""",
    ),
}


@pytest.fixture(scope="module")
def sample():
    return sample_snapshot_path("sf0.01")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sized_sample(request):
    return sample_snapshot_path(request.param)


@pytest.fixture(scope="module")
def fitted(spark):
    """Return a helper that runs a model on a snapshot and caches the result as an Arrow table."""
    cache = {}

    def get_result(model, snapshot):
        if (model, snapshot) not in cache:
            cache[model, snapshot] = model(spark, snapshot).toArrow()
        return cache[model, snapshot]

    return get_result


def rows_of(table):
    return [row.values() for row in table.to_pylist()]


def mean_squared_error(predicted, actual):
    return float(((predicted - actual) ** 2).mean())


@pytest.mark.parametrize("model", KNOWN_COLUMNS, ids=lambda model: model.__name__)
def test_every_row_has_a_prediction_in_range(fitted, snapshot, model):
    prediction_col, min_value, max_value, query = KNOWN_COLUMNS[model]
    result = fitted(model, snapshot)
    assert_rows_equal(
        rows_of(result.drop_columns(prediction_col)), fetch_rows(snapshot, query)
    )
    assert all(
        min_value <= value <= max_value for value in result[prediction_col].to_pylist()
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "outcomes"),
    [
        (repeat_purchase_model, "2024-10-01", ["ordered_again"]),
        (customer_value_forecast, "2024-07-01", ["actual_spend"]),
        (product_demand_forecast, "2024-10-01", ["actual_units"]),
        (product_recommendations, "2024-10-01", []),
    ],
    ids=["repeat", "value", "demand", "recommendations"],
)
def test_post_cutoff_orders_do_not_leak_into_predictions(
    fitted, sample, tmp_path, model, cutoff, outcomes
):
    orders = read_snapshot_rows(sample, "raw_orders")
    order_items = read_snapshot_rows(sample, "raw_order_items")
    training_orders = [
        order for order in orders if (order["order_date"] or "") < cutoff
    ]
    training_snapshot = write_snapshot(
        tmp_path, raw_orders=training_orders, raw_order_items=order_items
    )
    assert_rows_equal(
        *(
            rows_of(fitted(model, path).drop_columns(outcomes))
            for path in (training_snapshot, sample)
        )
    )


@pytest.mark.parametrize("model", [rating_prediction, review_sentiment_model])
def test_post_cutoff_ratings_do_not_leak_into_predictions(
    fitted, sample, tmp_path, model
):
    reviews = read_snapshot_rows(sample, "raw_reviews")
    for review in reviews:
        if review["rating"] == "5" and (review["review_date"] or "") >= "2024-07-01":
            review["rating"] = "1"
    modified_snapshot = write_snapshot(tmp_path, raw_reviews=reviews)
    assert_rows_equal(
        *(
            rows_of(fitted(model, path).drop_columns("rating"))
            for path in (modified_snapshot, sample)
        )
    )


def test_cutoff_at_end_of_data_forecasts_future_spend(spark, sample):
    result = customer_value_forecast(
        spark, sample, cutoff=REPORT_DATE, months=3
    ).toPandas()
    assert result.actual_spend.sum() == 0 < result.predicted_spend.sum()


def test_repeat_purchase_probability_is_stable_when_adding_one_customer(
    spark, tmp_path
):
    def compute_mean_probability(num_customers):
        # Synthetic orders: half of the customers reordered a year ago, and a tenth in the latest quarter.
        date_steps = [("2023-06-01", 1), ("2023-11-01", 2), ("2024-08-01", 10)]
        orders = [
            {"customer_id": n, "order_date": day}
            for day, step in date_steps
            for n in range(0, num_customers, step)
        ]
        result = repeat_purchase_model(
            spark, write_snapshot(tmp_path / str(num_customers), raw_orders=orders)
        )
        return result.agg({"probability": "avg"}).first()[0]

    assert compute_mean_probability(199) == pytest.approx(
        compute_mean_probability(200), abs=0.01
    )


def test_constant_training_label_is_predicted_exactly(spark, tmp_path):
    # The reviews are synthetic.
    reviews = [
        {"review_date": "2024-01-01", "review_text": "good", "rating": "5"},
        {"review_text": "bad"},
    ]
    result = review_sentiment_model(
        spark, write_snapshot(tmp_path, raw_reviews=reviews)
    )
    assert_rows_equal(result.select("text_rating"), [(5.0,)])


def test_segments_have_low_within_cluster_variance(fitted, sample):
    result = fitted(customer_segments, sample).to_pandas()
    features = np.log1p(result[["recency_days", "frequency", "spend"]].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_repeat_purchase_model_meets_auc_and_brier_score_thresholds(
    fitted, sized_sample
):
    result = fitted(repeat_purchase_model, sized_sample).to_pandas()
    labels = result.ordered_again
    num_positives = result.ordered_again.sum()
    auc = (result.probability.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(result) - num_positives
    )
    assert auc >= 0.75
    assert mean_squared_error(result.probability, labels) <= 0.9 * mean_squared_error(
        labels.mean(), labels
    )


def test_spend_forecast_rank_correlation_and_total_are_within_bounds(
    fitted, sized_sample
):
    result = fitted(customer_value_forecast, sized_sample).to_pandas()
    assert result.predicted_spend.rank().corr(result.actual_spend.rank()) >= 0.35
    assert 0.5 <= result.predicted_spend.sum() / result.actual_spend.sum() <= 2


def test_demand_forecast_beats_last_month_baseline(fitted, sized_sample):
    result = fitted(product_demand_forecast, sized_sample).to_pandas()
    query = """SELECT product_id, {finite_sum quantity} FROM parsed_lines JOIN one_order USING (order_id)
        WHERE quantity > 0 AND {month order_date} = '2024-09-01' GROUP BY 1"""
    baseline_units = result.product_id.map(
        dict(fetch_rows(sized_sample, query))
    ).fillna(0)
    assert mean_squared_error(
        result.predicted_units, result.actual_units
    ) < mean_squared_error(baseline_units, result.actual_units)
    monthly_totals = result.groupby("forecast_month").sum()
    assert list(monthly_totals.predicted_units) == pytest.approx(
        list(monthly_totals.actual_units), rel=0.35
    )


@pytest.mark.parametrize(
    ("model", "share"), [(rating_prediction, 0.93), (review_sentiment_model, 0.85)]
)
def test_rating_predictions_beat_mean_baseline(fitted, sized_sample, model, share):
    result = fitted(model, sized_sample).to_pandas().dropna(subset="rating")
    query = "SELECT avg(rating) FROM parsed_reviews WHERE rating BETWEEN 1 AND 5 AND review_date < '2024-07-01'"
    [(mean_rating,)] = fetch_rows(sized_sample, query)
    assert mean_squared_error(
        result[KNOWN_COLUMNS[model][0]], result.rating
    ) <= share**2 * mean_squared_error(mean_rating, result.rating)


def test_sentiment_model_uses_full_text_ignores_case_and_is_saved(
    spark, lake, tmp_path
):
    # The reviews are synthetic.
    training_examples = [
        ("not late", "5"),
        ("late", "1"),
        ("not good", "1"),
        ("good", "5"),
    ] * 9
    padding = "so " * 5000
    unlabeled_texts = [
        "good",
        "\u3000GOOD\n",
        "not good",
        padding + "good",
        padding + "late",
    ]
    reviews = [
        {"review_date": "2024-01-01", "review_text": text, "rating": rating}
        for text, rating in training_examples
    ]
    reviews += [
        {"review_id": review_id, "review_text": text}
        for review_id, text in enumerate(unlabeled_texts)
    ]
    result = review_sentiment_model(
        spark, write_snapshot(tmp_path / "shop", raw_reviews=reviews), lake.root
    )
    lowercase, uppercase, negated, long_positive, long_negative = (
        row.text_rating for row in result.orderBy("review_id").collect()
    )
    assert lowercase == uppercase > 4 and negated < 2 and long_positive > long_negative
    assert Path(lake.path("models/review_sentiment/data")).is_dir()


def collect_recommendations(result):
    recommendations = {}
    for row in result.sort_by("rec_rank").to_pylist():
        recommendations.setdefault(row["customer_id"], []).append(row)
    return recommendations


def test_recommends_up_to_ten_unpurchased_products_per_customer(fitted, snapshot):
    purchased = {
        customer: set(products)
        for customer, products in fetch_rows(snapshot, PURCHASES_SQL % "<")
    }
    sold_products = set().union(*purchased.values())
    recommendations = collect_recommendations(fitted(product_recommendations, snapshot))
    assert recommendations.keys() == {
        customer for customer in purchased if sold_products - purchased[customer]
    }
    for customer, rows in recommendations.items():
        products, scores = {row["product_id"] for row in rows}, [
            row["score"] for row in rows
        ]
        unpurchased = sold_products - purchased[customer]
        assert products <= unpurchased and len(products) == min(10, len(unpurchased))
        assert [row["rec_rank"] for row in rows] == list(range(1, len(products) + 1))
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(fitted, sample):
    purchased = dict(fetch_rows(sample, PURCHASES_SQL % "<"))
    holdout = dict(fetch_rows(sample, PURCHASES_SQL % ">="))
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = collect_recommendations(fitted(product_recommendations, sample))
    hits = baseline_hits = 0
    for customer in purchased.keys() & holdout.keys():
        hits += sum(
            row["product_id"] in holdout[customer] for row in recommendations[customer]
        )
        unpurchased = [
            product for product in best_sellers if product not in purchased[customer]
        ]
        baseline_hits += sum(
            product in holdout[customer] for product in unpurchased[:10]
        )
    assert hits >= 1.1 * baseline_hits


def test_customer_clustering_limits_shuffle_bytes_per_purchase(spark):
    ids_df = spark.range(10_000 * spark.sparkContext.defaultParallelism)
    purchases_df = stage(
        ids_df.selectExpr(
            "id div 40 AS customer_id", "pmod(xxhash64(id), 500) AS product_id"
        ).distinct()
    )
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 64,
    }
    with settings(spark, large_scale_conf):
        shuffle_bytes_before = get_shuffle_write_bytes(spark)
        num_purchases = sum(
            customer.owns
            for customer in fit_customer_clusters(purchases_df)[0].collect()
        )
        assert (
            get_shuffle_write_bytes(spark) - shuffle_bytes_before < 150 * num_purchases
        )
    assert num_purchases == purchases_df.count()


def test_recommends_top_unpurchased_products_for_short_and_long_purchase_histories(
    spark,
):
    history_sizes = [1, 490, 491, 595, 600]
    ranking = sorted(range(600), key=lambda product: (-(product % 7), product))
    purchased = {0: ranking[-1:]} | {size: ranking[:size] for size in history_sizes}
    purchase_rows = [
        (customer, product)
        for customer, products in purchased.items()
        for product in products
    ]
    purchases_df = spark.createDataFrame(
        purchase_rows, "customer_id bigint, product_id bigint"
    )
    customers_df = (
        purchases_df.groupBy("customer_id")
        .count()
        .selectExpr("customer_id", "count AS owns", "0 AS taste")
    )
    scores_df = spark.range(600).selectExpr(
        "id AS product_id", "0 AS taste", "double(id % 7) AS score"
    )
    expected = [
        (customer, rank, product, float(product % 7))
        for customer, products in purchased.items()
        for rank, product in enumerate(
            [product for product in ranking if product not in products][:10], 1
        )
    ]
    assert_rows_equal(
        recommend_top_unpurchased(purchases_df, customers_df, scores_df, 10), expected
    )


def make_themed_reviews(topic_terms, rating):
    """Generate one synthetic review for each combination of three topic terms."""
    texts = (f"Well, the {' '.join(terms)}." for terms in combinations(topic_terms, 3))
    return [{"product_id": 1, "rating": rating, "review_text": text} for text in texts]


def test_recovers_synthetic_topics_and_ranks_low_rated_topic_first(spark, tmp_path):
    topics = [[f"{prefix}x{suffix}" for suffix in "abcdef"] for prefix in "pqrstuv"]
    reviews = [
        review
        for topic in topics
        for review in make_themed_reviews(topic, "1" if topic is topics[0] else "5")
    ]
    products = [{"product_id": 1, "category": "Toys"}] * 2
    snapshot_path = write_snapshot(
        tmp_path, raw_reviews=[*reviews, {}], raw_products=products
    )
    result = review_topics(spark, snapshot_path).orderBy("concern_rank").collect()
    assert [row.top_terms.split(", ") for row in result] == topics
    assert (result[0].reviews, result[0].poor_share) == (20, 1)
    assert result[0].excess_poor_reviews == pytest.approx(20 * 6 / 7)


def test_recovers_rare_and_dominant_topics_from_1200_word_vocabulary(spark, tmp_path):
    prefixes = [
        first + second for first in "abcdefghij" for second in "abcdefghijklmnopqrst"
    ]
    rare_topic, dominant_topic, *other_topics = topics = [
        [f"{prefix}x{suffix}" for suffix in "abcdef"] for prefix in prefixes
    ]
    reviews = (
        make_themed_reviews(rare_topic, "1")
        + make_themed_reviews(dominant_topic, "5") * 200
    )
    reviews += [
        review
        for topic in other_topics
        for review in make_themed_reviews(topic, "5") * 2
    ]
    snapshot_path = write_snapshot(
        tmp_path,
        raw_reviews=reviews,
        raw_products=[{"product_id": 1, "category": "Toys"}],
    )
    result = review_topics(spark, snapshot_path).orderBy("concern_rank").collect()
    actual_topics = [row.top_terms.split(", ") for row in result]
    assert actual_topics[0] == rare_topic and sorted(actual_topics) == topics


def test_sample_yields_five_topics_without_boilerplate_terms(fitted, sized_sample):
    topics = {
        frozenset(terms.split(", "))
        for terms in fitted(review_topics, sized_sample)["top_terms"].to_pylist()
    }
    expected_keywords = {"material", "price", "size", "support", "delivery"}
    assert sorted(", ".join(topic & expected_keywords) for topic in topics) == sorted(
        expected_keywords
    )
    assert not {"honestly", "week", "gift", "café", "fine"} & frozenset().union(*topics)


def test_topic_metrics_are_consistent(fitted, snapshot):
    for row in fitted(review_topics, snapshot).to_pylist():
        assert (
            row["top_terms"]
            and 0 <= row["poor_share"] <= 1
            and abs(row["excess_poor_reviews"]) <= row["reviews"]
        )
