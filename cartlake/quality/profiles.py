"""Profiling of raw columns: value counts, parse failures and inferred types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from cartlake.datasets import DATASETS, ColumnKind
from cartlake.functions.dates import try_parse_datetime
from cartlake.functions.numbers import coerce_numeric, whole_number
from cartlake.functions.text import missing_as_null
from cartlake.operators.joins import union_all
from cartlake.sources.raw_files import RawFiles, scan_file_table
from cartlake.sources.snapshot import Snapshot


def profile_column(raw_df: DataFrame, column: str, kind: ColumnKind) -> DataFrame:
    """Return one row with the counts of missing, parsed and rejected values in a numeric or date column.

    `top_rejected` is the most frequent unparseable string, with ties broken by the smallest value.
    """
    text = col(column)
    value = col("value")
    rejected = col("rejected")
    parsed = (
        coerce_numeric(text) if kind is ColumnKind.NUMBER else try_parse_datetime(text)
    )
    conditions = {
        "total_rows": lit(True),
        "missing_values": value.isNull() & rejected.isNull(),
        "parsed_values": value.isNotNull(),
        "rejected_values": rejected.isNotNull(),
    }
    top_rejected = F.min(when(rejected.isNotNull(), struct(-col("count"), rejected)))
    return (
        raw_df.select(text, parsed.alias("value"))
        .groupBy(value, when(value.isNull(), missing_as_null(text)).alias("rejected"))
        .count()
        .agg(
            *(
                zeroifnull(F.sum(when(condition, col("count")))).alias(name)
                for name, condition in conditions.items()
            ),
            count(value).alias("distinct_values"),
            top_rejected["rejected"].alias("top_rejected"),
        )
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every numeric and date column of the five exports. Invalid dates are counted and do not raise."""
    snapshot = Snapshot(spark, folder)
    profiles = []
    for dataset in DATASETS.values():
        raw_df = snapshot.raw(dataset)
        for column in dataset.columns_of(ColumnKind.NUMBER, ColumnKind.DATE):
            labels = lit(f"raw_{dataset.name}").alias("table_name"), lit(column).alias(
                "column_name"
            )
            profiles.append(
                profile_column(raw_df, column, dataset.columns[column]).select(
                    *labels, "*"
                )
            )
    return union_all(profiles)


def count_column_values(files: RawFiles) -> DataFrame:
    """Return the `records`, `present`, `numbers` and `integers` counts for each header field of each readable file.

    `is_first` marks the first occurrence of a `column_name` in the header.
    """
    value = col("value")
    counts = (
        files.rows_of(files.readable)
        .select("file_path", posexplode("fields").alias("position", "field"))
        .withColumn("value", missing_as_null(col("field")))
        .withColumn("number", coerce_numeric(value))
        .groupBy("file_path", "position")
        .agg(
            count(value).alias("present"),
            count("number").alias("numbers"),
            count(whole_number(when(col("number").isNotNull(), value))).alias(
                "integers"
            ),
        )
    )
    header_fields = files.readable.select(
        "*", posexplode("header").alias("position", "column_name")
    )
    is_first = (
        array_position("header", col("column_name")) == col("position") + 1
    ).alias("is_first")
    columns = header_fields.select(
        "dataset", "file_path", "records", "position", "column_name", is_first
    )
    return columns.join(counts, ["file_path", "position"], "left").fillna(0)


def inferred_type() -> Column:
    """Return the type a reader without a schema would infer, given the counts from `count_column_values`.

    The type is `bigint` if every record holds a 64-bit integer, `double` if every non-missing value is numeric,
    and `string` otherwise or if there are no records.
    """
    return (
        when((col("records") == 0) | (col("numbers") < col("present")), "string")
        .when(col("integers") == col("records"), "bigint")
        .otherwise("double")
    )


def infer_column_types(files: RawFiles) -> DataFrame:
    """Return the `inferred_type` of each column in each readable file."""
    return count_column_values(files).select(
        "file_path",
        (col("position") + 1).alias("column_position"),
        "column_name",
        inferred_type().alias("inferred_type"),
        col("present").alias("present_values"),
        (col("records") - col("present")).alias("missing_values"),
    )


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types for the export files in a snapshot's `drop_files` table, to reveal schema drift."""
    return infer_column_types(
        scan_file_table(Snapshot(spark, folder).table("drop_files"))
    )
