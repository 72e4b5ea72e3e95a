"""Date parsing for partner order exports. Formats are undeclared, so they are inferred per export and column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.date_formats import select_best_formats, parse_by_group
from cartlake.sources.snapshot import Snapshot

_EXPORT_COLUMN_KEYS = ["export_id", "column_name"]


def _unpivot_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    orders = Snapshot(spark, folder).table("partner_orders")
    return orders.unpivot(
        ["record_id", "export_id"],
        ["order_date", "date_of_birth"],
        "column_name",
        "raw_text",
    )


def partner_date_formats(
    spark: SparkSession, folder: str, day_first: bool = False
) -> DataFrame:
    """Infer the date format per partner export and column, flagging those that are ambiguous or fit no single format."""
    return select_best_formats(
        _unpivot_date_columns(spark, folder), "raw_text", _EXPORT_COLUMN_KEYS, day_first
    )


def partner_order_dates(
    spark: SparkSession, folder: str, day_first: bool = False
) -> DataFrame:
    """Parse every date in the partner orders using the format inferred for its export and column.

    A malformed export does not block the others: if no format matches an entire column, all its values stay unparsed.
    """
    formats = partner_date_formats(spark, folder, day_first)
    parsed = parse_by_group(
        _unpivot_date_columns(spark, folder), "raw_text", formats, _EXPORT_COLUMN_KEYS
    )
    return parsed.select(
        "record_id",
        *_EXPORT_COLUMN_KEYS,
        "raw_text",
        "date_format",
        "ambiguous",
        "parsed",
    )
