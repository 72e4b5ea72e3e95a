"""Detect schema drift in the exports between runs, to warn before a change breaks a metric."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, when, zeroifnull

from cartlake.datasets import DATASETS
from cartlake.quality.profiles import count_column_values, inferred_type
from cartlake.session import stage
from cartlake.sources import storage
from cartlake.sources.lake import Lake
from cartlake.sources.raw_files import RawFiles, scan_raw_files

log = logging.getLogger(__name__)

STORED_SCHEMA_TABLE = "raw_columns"

_COLUMN_KEYS = ["dataset", "column_name"]


def _dataset_sizes(files: RawFiles) -> DataFrame:
    """Return file and record counts per dataset. The result has at most five rows, so it is broadcast."""
    sizes = files.readable.groupBy("dataset").agg(
        count("*").alias("all_files"), F.sum("records").alias("records")
    )
    return broadcast(sizes)


def infer_dataset_schemas(files: RawFiles) -> DataFrame:
    """Infer each column's `type` across its dataset's readable files, and count the `files` that contain it.

    A column absent from a file counts as missing values. For duplicate header names, the first occurrence is used.
    """
    count_aggs = (
        F.sum(name).alias(name) for name in ("present", "numbers", "integers")
    )
    columns = (
        count_column_values(files)
        .filter("is_first")
        .groupBy(_COLUMN_KEYS)
        .agg(count("*").alias("files"), *count_aggs)
    )
    return columns.join(_dataset_sizes(files), "dataset").select(
        *_COLUMN_KEYS, inferred_type().alias("type"), "files"
    )


def detect_schema_drift(spark: SparkSession, folder: str, lake_root: str) -> DataFrame:
    """Compare the schemas of the data files in `folder` with the previous run's, then store the current schemas.

    Each column is `added`, `removed`, `retyped` or `same`; on a lake's first run, all are `added`. A required column
    that is removed, retyped or absent from any file is logged and flagged with `warning`. Drift never fails the job.
    """
    lake = Lake(spark, lake_root)
    old_type = col("old_type")
    new_type = col("new_type")
    change_type = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .when(old_type != new_type, "retyped")
        .otherwise("same")
    )
    files_lacking = zeroifnull("all_files") - zeroifnull("files")
    required = [
        f"{name}.{column}"
        for name, dataset in DATASETS.items()
        for column in dataset.required
    ]
    should_warn = concat_ws(".", *_COLUMN_KEYS).isin(required) & (
        change_type.isin("removed", "retyped") | (files_lacking > 0)
    )

    with storage.scratch_folder(spark) as scratch_dir:
        files = scan_raw_files(spark, folder, scratch=scratch_dir)
        current = stage(infer_dataset_schemas(files), f"{scratch_dir}/columns")
        previous = (
            lake.stored(STORED_SCHEMA_TABLE)
            if lake.is_stored(STORED_SCHEMA_TABLE)
            else current.limit(0)
        )
        report = stage(
            previous.select(*_COLUMN_KEYS, col("type").alias("old_type"))
            .join(current.withColumnRenamed("type", "new_type"), _COLUMN_KEYS, "full")
            .join(_dataset_sizes(files), "dataset", "left")
            .withColumns(
                {
                    "change_type": change_type,
                    "files_lacking": files_lacking,
                    "warning": should_warn,
                }
            )
            .select(
                *_COLUMN_KEYS,
                old_type,
                new_type,
                "change_type",
                "files_lacking",
                "warning",
            )
        )
        lake.store(STORED_SCHEMA_TABLE, current)

    for row in report.filter("warning").collect():
        log.warning(
            "required column %s.%s was %s, is %s (%s), and is lacking in %d files",
            *row[:-1],
        )
    return report
