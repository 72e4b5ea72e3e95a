"""Tests for reports with no SQL equivalent, checked against brute force or their error bounds."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from cartlake.reports import baskets, sketches
from tests.brute_force import count_pairs, count_sets, iterate_page_rank
from tests.support import assert_rows_equal, fetch_rows, sample_snapshot_path


@pytest.fixture(params=["sample", "awkward", "empty"])
def larger_snapshot(request):
    """Return a snapshot path. The sample has more customers than a sketch has entries, which forces approximation."""
    if request.param == "sample":
        return sample_snapshot_path("sf0.1")
    return request.getfixturevalue(f"{request.param}_snapshot")


def read_baskets(snapshot):
    query = """SELECT list(DISTINCT product_id) FROM raw_order_items
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id"""
    return [items for (items,) in fetch_rows(snapshot, query)]


def test_copurchase_rank_matches_brute_force(spark, snapshot):
    expected = iterate_page_rank(count_pairs(read_baskets(snapshot), 2), 20)
    assert_rows_equal(
        baskets.product_copurchase_rank(spark, snapshot), expected, tolerance=1e-12
    )


def test_frequent_itemsets_match_brute_force(spark, snapshot):
    order_baskets = read_baskets(snapshot)
    itemsets = count_sets(order_baskets, max(5, math.ceil(len(order_baskets) / 2000)))
    expected = [
        (items, len(items), count, count / len(order_baskets))
        for items, count in itemsets
    ]
    assert_rows_equal(baskets.frequent_product_sets(spark, snapshot), expected)


def test_active_customer_estimates_are_within_five_percent(
    spark, lake, larger_snapshot
):
    query = """SELECT period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([day[:10], day[:7], day[:4], 'all']) AS period
            FROM (SELECT customer_id, order_date::VARCHAR AS day FROM parsed_orders))
        WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY period"""
    exact_counts = {
        period: counts for period, *counts in fetch_rows(larger_snapshot, query)
    }
    estimates = sketches.approx_active_customers(
        spark, larger_snapshot, lake.root
    ).collect()
    assert sorted(row.period for row in estimates) == sorted(exact_counts)
    for grain, period, order_rows, customers in estimates:
        assert grain == {10: "day", 7: "month", 4: "year", 3: "all"}[len(period)]
        assert order_rows == exact_counts[period][0]
        assert customers == pytest.approx(exact_counts[period][1], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_thousandth(spark, larger_snapshot):
    query = """SELECT period, list(total_amount ORDER BY total_amount)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM parsed_orders)
        WHERE order_date IS NOT NULL AND isfinite(total_amount) GROUP BY period"""
    amounts = dict(fetch_rows(larger_snapshot, query))
    estimates = sketches.approx_order_value_quantiles(spark, larger_snapshot).collect()
    assert_rows_equal(
        [row[:2] for row in estimates],
        [(period, pct) for period in amounts for pct in (25, 50, 75, 90, 99)],
    )
    for period, pct, count, amount in estimates:
        min_rank = bisect_left(amounts[period], amount) + 1
        max_rank = bisect_right(amounts[period], amount)
        tolerance = count / 1000 + 1
        assert count == len(amounts[period]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_category_overlap_error_is_within_five_percent_of_union(spark, larger_snapshot):
    query = """SELECT category, list(DISTINCT customer_id) FROM {result order_line_facts}
        WHERE category IS NOT NULL AND customer_id IS NOT NULL GROUP BY category"""
    buyers = {
        category: set(customers)
        for category, customers in fetch_rows(larger_snapshot, query)
    }
    estimates = sketches.approx_category_buyer_overlap(spark, larger_snapshot).collect()
    assert_rows_equal([row[:2] for row in estimates], combinations(sorted(buyers), 2))
    for left, right, approx_union, approx_intersection in estimates:
        exact_union = len(buyers[left] | buyers[right])
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, len(buyers[left] & buyers[right])), abs=0.05 * exact_union + 2
        )
        assert 0 <= approx_intersection <= approx_union
