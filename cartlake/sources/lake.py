"""Data lake zones and the tables published to them as CSV."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from cartlake.datasets import (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    REVIEWS,
    Dataset,
    ColumnKind,
)
from cartlake.errors import NoInputError
from cartlake.session import new_scratch_path
from cartlake.sources import storage
from cartlake.sources.csv_tables import is_complete, publish_csv, read_csv
from cartlake.sources.stored_table import write_partitioned
from cartlake.sources.swaps import readable_path, replace_folder

RAW_ZONE = "raw-data"
CLEAN_ZONE = "processed"
METRIC_ZONE = "processed/metrics"
QUARANTINE_ZONE = "quarantine"
STORED_ZONE = "tables"
MODEL_ZONE = "models"
DROP_ZONE = "drops"
STREAM_STATE_ZONE = "stream-state"


@dataclass(frozen=True)
class OutputSpec:
    """Specification of a table published by the batch job.

    `types` maps non-string columns to their Spark types. `measure` is the column that audits sum.
    """

    name: str
    zone: str
    types: dict[str, str]
    measure: str
    sorted_by: tuple[str, ...] = ()

    @property
    def location(self) -> str:
        """The output's folder, relative to the lake root."""
        return f"{self.zone}/{self.name}"


def _cleaned_output(dataset: Dataset, measure: str, **derived_types: str) -> OutputSpec:
    type_by_kind = {
        ColumnKind.ID: "bigint",
        ColumnKind.NUMBER: "double",
        ColumnKind.DATE: "timestamp_ntz",
    }
    types = {
        name: type_by_kind[kind]
        for name, kind in dataset.columns.items()
        if kind in type_by_kind
    }
    return OutputSpec(dataset.clean_name, CLEAN_ZONE, types | derived_types, measure)


OUTPUTS = {
    output.name: output
    for output in (
        _cleaned_output(CUSTOMERS, "age", age="bigint"),
        _cleaned_output(PRODUCTS, "price"),
        _cleaned_output(ORDERS, "total_amount", order_month="int", order_year="int"),
        _cleaned_output(ORDER_ITEMS, "total_price", total_price="double"),
        _cleaned_output(REVIEWS, "rating"),
        OutputSpec(
            "customer_metrics",
            METRIC_ZONE,
            {
                "customer_id": "bigint",
                "total_spent": "double",
                "order_count": "bigint",
                "ave_order_value": "double",
                "first_order": "timestamp_ntz",
                "last_order": "timestamp_ntz",
            },
            measure="total_spent",
            sorted_by=("customer_id",),
        ),
        OutputSpec(
            "product_metrics",
            METRIC_ZONE,
            {
                "product_id": "bigint",
                "total_quantity_sold": "double",
                "total_revenue": "double",
                "number_of_orders": "bigint",
                "price": "double",
            },
            measure="total_revenue",
            sorted_by=("product_id",),
        ),
        OutputSpec(
            "monthly_sales",
            METRIC_ZONE,
            {
                "order_year": "int",
                "order_month": "int",
                "total_revenue": "double",
                "order_count": "bigint",
            },
            measure="total_revenue",
            sorted_by=("order_year", "order_month"),
        ),
    )
}


class Lake:
    """A data lake under a single root path, on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root:
            raise ValueError("a lake root is required")
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at `root`, or a new, empty lake in the session's shared folder if `root` is None."""
        return cls(spark, new_scratch_path(spark, "lake") if root is None else root)

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root, *parts))

    @property
    def raw_zone(self) -> str:
        return self.path(RAW_ZONE)

    def output_path(self, name: str) -> str:
        """Return the folder of the named entry in `OUTPUTS`."""
        return self.path(OUTPUTS[name].location)

    def publish(self, name: str, df: DataFrame) -> None:
        """Overwrite an output, keeping the existing version until the new one is fully written.

        Metric tables are globally sorted by key when their part files are read in file name order.
        """
        sort_keys = OUTPUTS[name].sorted_by
        # The partition ID acts as a salt, so the rows of a skewed key can be spread across several part files.
        publish_csv(
            df.orderBy(*sort_keys, spark_partition_id()) if sort_keys else df,
            self.output_path(name),
        )

    def is_published(self, name: str) -> bool:
        """Return whether an output has been fully written."""
        return is_complete(
            self.spark, readable_path(self.spark, self.output_path(name))
        )

    def read(self, name: str, verbatim: bool = False) -> DataFrame:
        """Read a published output and restore its column types. Pass-through columns remain strings."""
        if not self.is_published(name):
            raise NoInputError(f"{name} is not published in {self.root}")
        df = read_csv(
            self.spark,
            readable_path(self.spark, self.output_path(name)),
            verbatim=verbatim,
        )
        types = OUTPUTS[name].types
        return df.withColumns(
            {
                column: df[column].cast(types[column])
                for column in types.keys() & df.columns
            }
        )

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table for downstream use, with the same safe swap as `publish`, and read it back."""

        def write(folder: str) -> None:
            if partition_by:
                write_partitioned(df, folder, partition_by)
            else:
                df.write.parquet(folder)

        path = self.path(STORED_ZONE, name)
        replace_folder(self.spark, path, write)
        return self.spark.read.schema(df.schema).parquet(path)

    def is_stored(self, name: str) -> bool:
        """Return whether a Parquet table with this name exists."""
        return storage.has_data(
            self.spark, readable_path(self.spark, self.path(STORED_ZONE, name))
        )

    def stored(self, name: str) -> DataFrame:
        """Read a Parquet table, merging the schemas of its files."""
        return self.spark.read.parquet(
            readable_path(self.spark, self.path(STORED_ZONE, name)), mergeSchema=True
        )
