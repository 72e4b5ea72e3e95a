"""Tests for the cleaning operators and the three metrics, using synthetic rows with hand-computed results."""

from datetime import date, datetime

import pytest

from cartlake.datasets import CUSTOMERS, DATASETS, ORDERS, ORDER_ITEMS, PRODUCTS
from cartlake.errors import InvalidDataError
from cartlake.operators import cleaning, metrics
from tests.support import assert_rows_equal, make_raw_df

AS_OF = date(2025, 1, 1)


@pytest.mark.parametrize("dataset", DATASETS.values(), ids=DATASETS)
def test_missing_required_column_fails_fast(spark, dataset):
    raw_df = make_raw_df(spark, dataset, []).drop(dataset.required[-1])
    with pytest.raises(InvalidDataError, match=dataset.required[-1]):
        cleaning.clean(raw_df, dataset)


def test_unknown_columns_pass_through_in_original_order(spark):
    columns = [
        "sales.channel",
        "quantity",
        "note",
        "order_id",
        "product_id",
        "unit_price",
    ]
    raw_df = spark.sql("SELECT ' web ', '2', 'NA', '7', 1L, 1.5D").toDF(*columns)
    cleaned_df = cleaning.clean_order_items(raw_df)
    assert cleaned_df.columns == [*raw_df.columns, "total_price"]
    assert_rows_equal(cleaned_df, [(" web ", 2.0, None, 7, 1, 1.5, 3.0)])


def test_age_is_computed_as_of_today_by_default(spark):
    raw_df = make_raw_df(
        spark, CUSTOMERS, [{"date_of_birth": f"{date.today().year - 30}-06-15"}]
    )
    assert cleaning.clean_customers(raw_df).first().age in (29, 30)


def test_customer_metrics_count_non_null_amounts_and_keep_duplicate_customers(spark):
    orders_df = cleaning.clean_orders(
        make_raw_df(
            spark,
            ORDERS,
            [
                {
                    "order_id": 1,
                    "customer_id": 1,
                    "order_date": "2024-01-05",
                    "total_amount": "0.10",
                },
                {"order_id": 2, "customer_id": 1, "total_amount": "0.15"},
                {
                    "order_id": 3,
                    "customer_id": 2,
                    "order_date": "2024-01-06",
                    "total_amount": "TBD",
                },
                {"customer_id": 9, "order_date": "2024-03-01", "total_amount": "4"},
            ],
        )
    )
    customer_rows = [
        {"customer_id": 1, "date_of_birth": "1990-01-01"},
        *({"customer_id": n} for n in (1, 2, 3)),
    ]
    customers_df = cleaning.clean_customers(
        make_raw_df(spark, CUSTOMERS, customer_rows), AS_OF
    )
    jan_5 = datetime(2024, 1, 5)
    jan_6 = datetime(2024, 1, 6)
    assert_rows_equal(
        metrics.customer_metrics(orders_df, customers_df),
        [
            (1, 0.25, 2, 0.12, jan_5, jan_5, "26-35"),
            (1, 0.25, 2, 0.12, jan_5, jan_5, None),
            (2, 0.0, 0, None, jan_6, jan_6, None),
        ],
    )
    assert_rows_equal(
        metrics.monthly_sales(orders_df), [(2024, 1, 0.1, 2), (2024, 3, 4.0, 0)]
    )


def test_product_metrics_count_line_items(spark):
    item = {"order_id": 1, "product_id": 5, "quantity": "1.5", "unit_price": "2"}
    items_df = cleaning.clean_order_items(
        make_raw_df(
            spark, ORDER_ITEMS, [item, item, {"product_id": 5, "quantity": "-1"}]
        )
    )
    products_df = cleaning.clean_products(
        make_raw_df(spark, PRODUCTS, [{"product_id": 5, "product_name": " \t"}, {}])
    )
    assert_rows_equal(
        metrics.product_metrics(items_df, products_df),
        [(5, 2.0, 6.0, 2, "", None, None)],
    )
