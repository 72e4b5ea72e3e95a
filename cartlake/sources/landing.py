"""Land export files in the raw zone and list its contents."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from cartlake.errors import LandingError, NoInputError
from cartlake.operators.joins import union_all
from cartlake.session import checkpoint, repartition_by_size, spread
from cartlake.sources import storage
from cartlake.sources.file_tasks import PARTIAL_COPY_SUFFIX, copy_files, list_entries
from cartlake.sources.lake import RAW_ZONE, Lake

log = logging.getLogger(__name__)

BYTES_PER_MIB = 1024 * 1024

# Matches non-data files created by the storage layer: success markers, checksums and partial copies.
_AUXILIARY_FILE_PATTERN = (
    rf"(?:^|/)(?:_SUCCESS|\.[^/]*\.crc|[^/]*{re.escape(PARTIAL_COPY_SUFFIX)})\z"
)


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List the relative `path` and `size_bytes` of each file. Subfolders at the same depth are listed in parallel."""
    if not storage.exists(spark, folder):
        raise NoInputError(f"there is no folder {folder}")
    root = storage.qualify_path(spark, folder)
    levels = [
        checkpoint(
            list_entries(
                spark.range(1, numPartitions=1).select(lit("").alias("path")), root
            )
        )
    ]
    while recursive and not (subfolders := levels[-1].filter("is_folder")).isEmpty():
        levels.append(checkpoint(list_entries(spread(subfolders, "path"), root)))
    return (
        union_all(levels)
        .filter(~col("is_folder") & ~col("path").rlike(_AUXILIARY_FILE_PATTERN))
        .drop("is_folder")
    )


def land_files(spark: SparkSession, source_folder: str, lake_root: str) -> DataFrame:
    """Copy every top-level `*.csv` in the source folder to the raw zone, preserving names and contents.

    Existing files are overwritten, so landing is idempotent. A failed copy does not stop the others, but
    `LandingError` is raised at the end if any copy failed or is not listed in the zone at its expected size.
    Returns the `lake_key`, `size_bytes` and `sha256` of each landed file.
    """
    zone = Lake(spark, lake_root).raw_zone
    source_files = list_files(spark, source_folder).filter(col("path").endswith(".csv"))
    if source_files.isEmpty():
        raise NoInputError(f"there is no CSV file in {source_folder}")
    storage.make_folder(spark, zone)
    source = storage.qualify_path(spark, source_folder)
    target = storage.qualify_path(spark, zone)
    copy_results = checkpoint(
        copy_files(repartition_by_size(source_files, "size_bytes"), source, target)
    )

    target_files = list_files(spark, zone).withColumnRenamed(
        "size_bytes", "listed_bytes"
    )
    size_error = when(
        ~col("size_bytes").eqNullSafe(col("listed_bytes")),
        "not listed at its full size",
    )
    failures = (
        copy_results.join(target_files, "path", "left")
        .select("path", coalesce("error", size_error))
        .dropna()
    )
    if failure_count := failures.count():
        for path, error in failures.toLocalIterator():
            log.error("could not land %s: %s", path, error)
        raise LandingError(
            f"{failure_count} of {copy_results.count()} files did not arrive in {zone}"
        )
    return copy_results.select(
        concat(lit(f"{RAW_ZONE}/"), "path").alias("lake_key"), "size_bytes", "sha256"
    )


def raw_inventory(spark: SparkSession, lake_root: str) -> DataFrame:
    """Recursively list the raw zone's files and their sizes, with the file count and total size on each row."""
    zone = Lake(spark, lake_root).raw_zone
    files = list_files(spark, zone, recursive=True)
    file_count, total_bytes = files.agg(count("*"), F.sum("size_bytes")).first()
    if not file_count:
        raise NoInputError(f"there is no file in {zone}")
    log.info(
        "%s holds %d files, %.2f MiB", zone, file_count, total_bytes / BYTES_PER_MIB
    )
    return files.select(
        concat(lit(f"{RAW_ZONE}/"), "path").alias("lake_key"),
        "size_bytes",
        (col("size_bytes") / BYTES_PER_MIB).alias("size_mib"),
        lit(file_count).cast("bigint").alias("file_count"),
        lit(total_bytes / BYTES_PER_MIB).alias("total_mib"),
    )
