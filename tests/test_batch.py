"""Tests for the batch job on a lake of synthetic files, covering successful runs and injected failures."""

from datetime import date, datetime
from pathlib import Path

import pytest

from cartlake.errors import InvalidDataError
from cartlake.plans import retries
from cartlake.plans.batch import BatchJob
from cartlake.plans.retries import StageRetryPolicies
from cartlake.quality.audits import audit_outputs, read_published_metrics
from cartlake.session import get_shared_dir
from tests.csv_model import write_files
from tests.support import assert_rows_equal

CUSTOMERS_HEADER = "email,customer_id,date_of_birth,registration_date,tier\n"
ORDERS_HEADER = "order_id,customer_id,order_date,total_amount\n"
FILES = {
    "customers.csv": CUSTOMERS_HEADER + " A@x.example,1,1990-01-01,2020-01-01,gold\n",
    "products.csv": 'product_id,product_name,category,price\n7," Mug\n",Home,inf\n',
    "orders-1.csv": ORDERS_HEADER + "1,1,2024-01-05,10.005\n2,2,2024-02-01,5\n",
    "orders-2.csv": "order_date,order_id,customer_id\n2024-02-02,3,1\n",
    "order_items.csv": "order_id,product_id,quantity,unit_price\n1,7,2,4.5\n",
    "reviews.csv": "review_date,rating\n2024-03-01,4.5\n,\n",
}
ORDERS_ONLY_FILES = {"orders.csv": FILES["orders-1.csv"]}


def run(lake, files=None, job_class=BatchJob):
    write_files(lake.raw_zone, files or {})
    return job_class(
        lake.spark,
        lake.root,
        date(2025, 1, 1),
        retries=StageRetryPolicies().without_delays(),
    ).run()


def read_published_files(lake):
    return {
        file: file.read_bytes()
        for file in Path(lake.path("processed")).rglob("*")
        if file.is_file()
    }


def test_run_publishes_eight_outputs_and_removes_temp_files(spark, lake, caplog):
    caplog.set_level("INFO", "cartlake")
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    report = run(lake, FILES)
    assert report.ok
    assert set(Path(get_shared_dir(spark)).iterdir()) == paths_before
    assert_rows_equal(
        audit_outputs(spark, lake.root).select(
            "location", "row_count", "control_total"
        ),
        [
            ("processed/customers_clean", 1, 35.0),
            ("processed/products_clean", 1, 0.0),
            ("processed/orders_clean", 3, 15.005),
            ("processed/order_items_clean", 1, 9.0),
            ("processed/reviews_clean", 2, 4.5),
            ("processed/metrics/customer_metrics", 1, 10.01),
            ("processed/metrics/product_metrics", 1, 9.0),
            ("processed/metrics/monthly_sales", 2, 15.01),
        ],
    )
    expected_customer = (
        "a@x.example",
        1,
        datetime(1990, 1, 1),
        datetime(2020, 1, 1),
        "gold",
        35,
        "26-35",
    )
    assert_rows_equal(lake.read("customers_clean"), [expected_customer])
    expected_counts = {
        "load orders: 3",
        "clean orders_clean: 3",
        "metric monthly_sales: 2",
        "write monthly_sales: 2",
    }
    assert {f"{count} records" for count in expected_counts} <= set(caplog.messages)


def test_run_requires_lake_root_and_input_data(spark, lake):
    with pytest.raises(ValueError):
        BatchJob(spark, "")
    assert read_published_metrics(spark, lake.root).isEmpty()
    assert "no raw zone" in run(lake).error
    assert "no data set could be loaded" in run(lake, {"orders.csv": ""}).error


def test_publishes_nothing_when_input_is_truncated_during_run(lake):
    class TruncatingBatchJob(BatchJob):
        def load(self):
            tables = super().load()
            write_files(lake.raw_zone, {"orders.csv": ORDERS_HEADER})
            return tables

    assert (
        "changed while they were being read"
        in run(lake, ORDERS_ONLY_FILES, TruncatingBatchJob).error
    )
    assert not read_published_files(lake)


@pytest.mark.parametrize("stage", ["load", "clean", "measure"])
def test_retries_stage_after_transient_failure(lake, monkeypatch, stage):
    original_method = getattr(BatchJob, stage)
    failures = [ConnectionError("outage")]

    def fail_once(*args):
        result = original_method(*args)
        if failures:
            raise failures.pop()
        return result

    monkeypatch.setattr(BatchJob, stage, fail_once)
    assert run(lake, ORDERS_ONLY_FILES).ok


@pytest.mark.parametrize(
    ("stage", "error", "waits"),
    [
        ("load", OSError, [30, 30]),
        ("clean", OSError, [0]),
        ("metrics", OSError, [0]),
        ("write", OSError, [45, 45]),
        ("load", InvalidDataError, []),
    ],
)
def test_retry_policy_applies_delays_and_raises_when_exhausted(
    monkeypatch, stage, error, waits
):
    recorded_delays = []
    monkeypatch.setattr(retries, "sleep", recorded_delays.append)

    def fail():
        raise error("made to fail")

    with pytest.raises(error):
        getattr(StageRetryPolicies(), stage).run(stage, fail)
    assert recorded_delays == waits
