"""Read a snapshot of the shop's raw exports from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from cartlake.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    REVIEWS,
    Dataset,
    ColumnKind,
)
from cartlake.operators.cleaning import clean

# Default as-of date for age and recency calculations in reports.
REPORT_DATE = date(2025, 1, 1)


@dataclass(frozen=True)
class Snapshot:
    """Historical data in `raw_<dataset>.parquet` and the incoming batch in `incoming_<dataset>.parquet`."""

    spark: SparkSession
    folder: str
    as_of: date = REPORT_DATE

    def table(self, name: str) -> DataFrame:
        """Read the named Parquet table from the snapshot folder."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's raw historical data."""
        return self.table(f"raw_{dataset.name}")

    def incoming(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's incoming batch, which has not been validated yet."""
        return self.table(f"incoming_{dataset.name}")

    def cleaned(self, dataset: Dataset, *columns: str) -> DataFrame:
        """Return a dataset's cleaned historical data. Only the columns that a job uses are read and parsed.

        Jobs that filter on parsed values should pass `columns`. Otherwise Spark pushes the filter below the
        parsing step and parses a value again for each reference to it in the predicate.
        """
        df = clean(self.raw(dataset), dataset, self.as_of)
        if not columns:
            return df
        id_columns = [
            name for name in columns if dataset.columns.get(name) is ColumnKind.ID
        ]
        parsed_columns = [name for name in columns if name not in id_columns]
        # The generator blocks predicate pushdown on parsed columns. ID filters still reach the Parquet scan.
        return df.select(*id_columns, inline(array(struct(*parsed_columns)))).select(
            *columns
        )

    def all_cleaned(self) -> dict[str, DataFrame]:
        """Return all five cleaned tables, keyed by published name."""
        return {
            dataset.clean_name: self.cleaned(dataset) for dataset in DATASETS.values()
        }

    def customers(self, *columns: str) -> DataFrame:
        return self.cleaned(CUSTOMERS, *columns)

    def products(self, *columns: str) -> DataFrame:
        return self.cleaned(PRODUCTS, *columns)

    def orders(self, *columns: str) -> DataFrame:
        return self.cleaned(ORDERS, *columns)

    def order_items(self, *columns: str) -> DataFrame:
        return self.cleaned(ORDER_ITEMS, *columns)

    def reviews(self, *columns: str) -> DataFrame:
        return self.cleaned(REVIEWS, *columns)

    def sales(self) -> DataFrame:
        """Return each order's ID, customer, date and amount, the only columns that most reports need."""
        return self.orders("order_id", "customer_id", "order_date", "total_amount")
