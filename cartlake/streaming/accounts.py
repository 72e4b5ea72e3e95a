"""Maintain the current state of each customer account from a stream of account exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.datasets import CUSTOMERS
from cartlake.operators.versions import max_row_per_key
from cartlake.sources.lake import STORED_ZONE, Lake
from cartlake.sources.layered_table import LayeredTable
from cartlake.streaming.feeds import Batch, Feeds

# Keep the export with the latest `landed_at`. The other columns break ties, so processing order never matters.
_PRECEDENCE_COLUMNS = (
    "landed_at",
    "email",
    "date_of_birth",
    "registration_date",
    "full_name",
    "phone",
    "city",
)


def _get_latest_versions(exports: DataFrame) -> DataFrame:
    return max_row_per_key(exports, ["customer_id"], _PRECEDENCE_COLUMNS)


def current_customers(lake: Lake) -> LayeredTable:
    """Return the current customers table, with one cleaned row per customer ID."""
    schema = (
        "customer_id bigint, email string, date_of_birth timestamp_ntz, registration_date timestamp_ntz,"
        " full_name string, phone string, city string, landed_at timestamp_ntz"
    )
    return LayeredTable(
        lake.spark,
        lake.path(STORED_ZONE, "current_customers"),
        schema,
        _get_latest_versions,
    )


def upsert_customers(feeds: Feeds) -> list[StreamingQuery]:
    """Upsert each batch of account exports into `current_customers`. Stale and replayed exports have no effect."""

    def upsert_batch(batch: Batch) -> None:
        exports = (
            batch.cleaned(CUSTOMERS)
            .select(*CUSTOMERS.columns)
            .dropna(subset="customer_id")
        )
        current_customers(feeds.lake).add(
            f"batch {batch.number}", _get_latest_versions(exports)
        )

    return [feeds.on_drops("current_customers", [CUSTOMERS], upsert_batch)]
