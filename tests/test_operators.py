"""Test the skew-safe operators against pure Python references, with thresholds low enough to split every group."""

import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit
from cartlake.operators import groups
from cartlake.operators.as_of import as_of_join
from cartlake.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from cartlake.operators.graphs import symmetrize_edges, connected_components, page_rank
from tests.brute_force import count_pairs, count_sets, iterate_page_rank
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "strategy",
    [groups.SmallGroups(["key"]), groups.LargeGroups(["key"], slices=17)],
    ids=str,
)
def test_window_functions(spark, strategy):
    choice = random.Random(1).choice
    rows = [
        (
            choice([None, "hot", "hot", "hot", "b", "c"]),
            n,
            choice([None] * 20 + [1, 2, 3]),
        )
        for n in range(200)
    ]
    rows.append(("alone", 0, None))
    result = strategy.windows(
        spark.createDataFrame(rows, "key string, n bigint, mark bigint").withColumn(
            "amount", col("n") / 100
        ),
        ["n"],
        running=groups.running_count("n"),
        whole=groups.group_count("n"),
        spent=groups.running_exact_sum("amount"),
        latest=groups.last_non_null(col("mark")),
        before=groups.lag_value(col("n")),
        after=groups.lead_value(col("n")),
    )
    expected = []
    for key in {row[0] for row in rows}:
        _, numbers, marks = zip(*(row for row in rows if row[0] == key))
        filled_marks = accumulate(marks, lambda acc, mark: mark or acc)
        for n, total, *rest in zip(
            numbers,
            accumulate(numbers),
            filled_marks,
            (None, *numbers),
            (*numbers[1:], None),
        ):
            expected.append((key, n, total, sum(numbers), total / 100, *rest))
    assert_rows_equal(result.drop("mark", "amount"), expected)


def test_quantiles_of_split_groups_are_exact(spark):
    randrange = random.Random(2).randrange
    values = {
        None: [1.5],
        "pair": [0.1, 0.2],
        "ties": [float(randrange(4)) for _ in range(99)],
        "wide": [randrange(9999) / 100 for _ in range(300)],
    }
    rows = [(key, value) for key, group in values.items() for value in [*group, None]]
    df = spark.createDataFrame(rows, "key string, value double")
    result = groups.LargeGroups(["key"], slices=9).quantiles(
        df, "value", low=0.0, median=0.5, p90=0.9, high=1.0
    )
    expected = [
        (key, len(group), *np.quantile(group, [0, 0.5, 0.9, 1]).tolist())
        for key, group in values.items()
    ]
    assert_rows_equal(result, expected, tolerance=1e-12)


@pytest.mark.parametrize("max_group_rows", [5, 1000])
def test_as_of_join(spark, max_group_rows):
    choice = random.Random(3).choice
    keys = [None, 1, 1, 1, 1, 2, 3]
    times = [None, *range(40)]
    rows = [(choice([*keys, 4]), choice(times)) for _ in range(120)]
    events = [(choice(keys), choice(times), event_id) for event_id in range(50)]
    result = as_of_join(
        spark.createDataFrame(rows, "key int, asked int"),
        spark.createDataFrame(events, "key int, happened int, event int"),
        ["key"],
        "asked",
        "happened",
        max_group_rows,
    )

    def get_latest_event(key, as_of):
        candidates = [
            (time, event_id)
            for k, time, event_id in events
            if None not in (key, as_of, time) and k == key
        ]
        return max(
            (event for event in candidates if event[0] <= as_of), default=(None, None)
        )

    assert_rows_equal(result, [(*row, *get_latest_event(*row)) for row in rows])


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket int, item int")


@pytest.mark.parametrize(
    ("min_baskets", "chunk_size"), [(1, 4), (2, 4), (3, 4), (3, 1000)]
)
def test_pair_counts_are_exact_with_large_baskets(spark, min_baskets, chunk_size):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(-5, 55), size)
        for size in [60, 30, 30, 12, 9, 5, 5, *[1, 2, 3, 4] * 15]
    ]
    expected = [
        (*pair, count) for pair, count in count_pairs(baskets, min_baskets).items()
    ]
    assert_rows_equal(
        find_frequent_pairs(
            make_basket_items_df(spark, baskets), min_baskets, chunk_size
        ),
        expected,
    )


def test_full_catalogue_basket_does_not_generate_all_pairs(spark):
    catalogue = spark.range(200_000).toDF("item")
    items = catalogue.withColumn(
        "basket", explode(array(lit(-1), floor(col("item") / 2)))
    )
    assert find_frequent_pairs(items, min_baskets=2).count() == 100_000


def test_frequent_itemsets_with_thousands_of_frequent_items_in_one_basket(spark):
    baskets = [
        list(range(2400)),
        *(list(range(start, start + 3)) for start in range(0, 2400, 3)),
    ]
    subsets = [
        subset
        for basket in baskets[1:]
        for size in (1, 2, 3)
        for subset in combinations(basket, size)
    ]
    expected = [(list(subset), 2) for subset in subsets]
    assert_rows_equal(
        find_frequent_itemsets(make_basket_items_df(spark, baskets), min_baskets=2),
        expected,
    )


def test_frequent_itemsets_are_unaffected_by_chunking(spark):
    rng = random.Random(2)
    baskets = [rng.sample(range(12), rng.randint(1, 9)) for _ in range(40)]
    assert_rows_equal(
        find_frequent_itemsets(
            make_basket_items_df(spark, baskets), min_baskets=7, chunk_size=2
        ),
        count_sets(baskets, 7),
    )


def test_connected_components_of_long_chain_star_and_loops(spark):
    chain = [(n, n + 1) for n in range(1500)]
    star = [(-1, -n) for n in range(2, 300)]
    loops = [(7000, 7000), (8001, 8000), (8000, 8001)]
    edges = spark.createDataFrame(
        [*chain, *star, *star[:9], *loops], "x bigint, y bigint"
    )
    stats = (
        connected_components(edges, "x", "y")
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_rows_equal(
        stats.drop("component"), [(0, 1500, 1501), (-299, -1, 299), (8000, 8001, 2)]
    )


def test_page_rank_with_hub_edges_split_across_buckets(spark):
    weights = {(0, n): n for n in range(1, 30)} | {(1, 2): 5, (40, 41): 1}
    edges = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "a int, b int, weight int",
    )
    result = page_rank(
        symmetrize_edges(edges, "a", "b", "weight"), iterations=7, edges_per_lane=4
    )
    assert_rows_equal(result, iterate_page_rank(weights, 7), tolerance=1e-12)
