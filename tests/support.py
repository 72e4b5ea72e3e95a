"""Test helpers for building small snapshots and comparing results. All rows generated here are synthetic."""

from __future__ import annotations

import csv
import math
import os
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake.crosscheck import expand_macros
from cartlake.datasets import DATASETS, ORDERS, PRODUCTS, Dataset
from cartlake.session import build_session

DEFAULT_LANDED_AT = datetime(2024, 6, 1)

SCHEMAS = {
    **{
        f"raw_{name}": to_arrow_schema(dataset.raw_schema)
        for name, dataset in DATASETS.items()
    },
    "incoming_orders": to_arrow_schema(ORDERS.raw_schema),
    "incoming_products": to_arrow_schema(PRODUCTS.raw_schema),
    "drop_files": pa.schema(
        {
            "file_path": pa.string(),
            "file_text": pa.string(),
            "modified_at": pa.timestamp("us"),
        }
    ),
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def start_session(shared_dir: Path) -> SparkSession:
    """Start a local Spark session in a time zone with daylight saving time, to expose any time zone dependence."""
    test_conf = {
        "spark.checkpoint.dir": str(shared_dir),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", test_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark configuration values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def read_csv_parts(directory: str) -> list[dict]:
    """Read a directory's CSV part files in filename order with Python's csv module."""
    rows = []
    for part_file in sorted(Path(directory).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as lines:
            rows += csv.DictReader(lines)
    return rows


def sample_snapshot_path(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_snapshot_rows(snapshot_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/{table}.parquet").to_pylist()


def _make_arrow_table(rows: Iterable[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {"landed_at": DEFAULT_LANDED_AT, "modified_at": DEFAULT_LANDED_AT, **row}
            for row in rows
        ],
        schema,
    )


def make_raw_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the dataset's raw schema. Data columns omitted from a row are null."""
    return spark.createDataFrame(
        _make_arrow_table(rows, SCHEMAS[f"raw_{dataset.name}"]), dataset.raw_schema
    )


def write_snapshot(snapshot_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a snapshot with the given rows and return its path. Omitted tables are written empty."""
    snapshot_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(tables.get(name, []), schema),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def write_edge_case_snapshot(snapshot_dir: Path, seed: int = 7) -> str:
    """Write a snapshot sampled from small value pools, so nulls, duplicates, ties, boundary values and infinities co-occur."""
    random_choice = random.Random(seed).choice
    customer_ids = [None, *range(-2, 40), 2**63 - 1]
    product_ids = [None, *range(25), 2**53 + 1]
    order_ids = [None, *range(150)]
    amounts = [
        None,
        "",
        "NA",
        "TBD",
        "1d",
        "1,000",
        "0",
        "-0",
        "5",
        "5.0",
        " 5",
        "+5",
        ".5",
        "1e3",
        "0.1",
        "0.2",
        "0.3",
        "0.125",
        "1.005",
        "2.665",
        "-7.35",
        "50",
        "50.01",
        "150",
        "500",
        "8.99",
        "13.49",
        "1e999",
    ] * 5 + ["inf", "-Infinity"]
    quantities = [None, "two", "0", "-1", "1", "1", "1", "1.5", "2", "3"] * 10 + ["inf"]
    timestamps = [
        None,
        "N/A",
        "2022-11-30",
        "2023-01-31 23:59:59",
        "2023-02-01",
        "2023-11-05 01:30:00",
        "2024-01-31",
        "2024-02-29 12:00:00",
        "2024-03-10 02:30:00",
        "2024-05-29",
        "2024-06-30 23:59:59",
        "2024-07-05",
        "2024-10-01",
        "2024-12-31 23:59:59",
        "2025-01-01",
    ]
    birth_dates = [
        None,
        "null",
        "1900-01-01",
        "1950-06-01",
        "1989-01-09",
        "1999-01-08",
        "2024-01-02",
        "2025-01-02",
    ]
    landing_times = [
        datetime(2024, 3, 10, 2, 30) + timedelta(minutes=delay)
        for delay in (0, 2, 1440, 1442, 2880, 90_000)
    ]
    emails = [
        None,
        " ",
        "NA",
        "nobody",
        *["shared@shop.example"] * 6,
        "\tÄNN@shop.example\xa0",
        "änn@shop.example",
    ]
    emails += [f"user{number}@shop.example" for number in range(120)]
    texts = [None, "", " ", "None", " NA ", 'a "b", c', "x\\", "one\n\ntwo\r\n"]
    texts += ["\u3000Mug\t", "mug", "좋아요 👍", "\uffee"]

    def generate_rows(count: int, **choices: Sequence) -> list[dict]:
        pools = {"landed_at": landing_times, **choices}
        rows = [
            {name: random_choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    def generate_products() -> list[dict]:
        categories = [None, "n/a", "Toys", "toys", "Toys ", "Sports, Outdoors"]
        return generate_rows(
            30,
            product_id=product_ids,
            product_name=texts,
            category=categories,
            price=amounts,
            description=texts,
        )

    def generate_orders(count: int, dates: Sequence) -> list[dict]:
        statuses = [None, "NULL", "placed", "Placed"]
        skewed_customer_ids = customer_ids + [0] * 20
        return generate_rows(
            count,
            order_id=order_ids,
            customer_id=skewed_customer_ids,
            order_date=dates,
            total_amount=amounts,
            order_status=statuses,
        )

    return write_snapshot(
        snapshot_dir,
        raw_customers=generate_rows(
            80,
            customer_id=customer_ids,
            email=emails,
            date_of_birth=birth_dates,
            registration_date=timestamps,
            full_name=texts,
            phone=[
                None,
                "none",
                "+999 10 001",
                "99910-001",
                *(f"999 {number}" for number in range(200)),
            ],
            city=[None, "", "Aton", "Beton"],
        ),
        raw_products=generate_products(),
        incoming_products=generate_products(),
        raw_orders=generate_orders(300, timestamps),
        incoming_orders=generate_orders(
            60,
            [*timestamps, "pending", "2024-02-30", "2024-01-01T10:00:00", "2021-05-05"],
        ),
        raw_order_items=generate_rows(
            500,
            order_id=order_ids,
            product_id=product_ids,
            quantity=quantities,
            unit_price=amounts,
        ),
        raw_reviews=generate_rows(
            200,
            review_id=order_ids,
            product_id=product_ids,
            customer_id=customer_ids + [0] * 20,
            review_date=timestamps,
            rating=[
                None,
                "NaN",
                "five",
                "inf",
                "0",
                "1",
                "2.49",
                "2.5",
                "3.5",
                "4.5",
                "5",
                "6",
            ],
            review_text=texts,
        ),
    )


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_rows(snapshot_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may use the parsed tables and macros of the cross-check SQL."""
    return connect_duckdb(snapshot_dir).sql(expand_macros(query)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 0,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, snapshot_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connect_duckdb(snapshot_dir).sql(sql)
    types = [_SPARK_TYPES.get(str(name), str(name).lower()) for name in expected.types]
    assert actual.dtypes == list(
        zip(expected.columns, types)
    ), f"{actual.dtypes} != {expected.columns} {types}"
    assert_rows_equal(actual, expected.fetchall(), tolerance=1e-12)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()
