"""Small-file compaction for Parquet tables with frequent appends."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, islice

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    lit,
    pmod,
    regexp_replace,
    struct,
    substr,
    xxhash64,
)

from cartlake.errors import LakeError, NoInputError
from cartlake.operators.joins import skew_safe_join
from cartlake.session import stage
from cartlake.sources import storage, swaps

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Number of partitions rewritten by one Spark job before they are swapped in.
PARTITIONS_PER_BATCH = 1000
# File-to-task assignments are broadcast for up to this many files. Above that, a sort-merge join shuffles the rows.
MAX_BROADCAST_FILES = 400_000

_FOLDER_COLUMN = "compacted_folder"


def _list_data_files(spark: SparkSession, table: str) -> DataFrame:
    """List each data file's path (`file`), size (`bytes`) and `partition` directory relative to the table root."""
    listing = spark.read.load(table, "binaryFile", recursiveFileLookup=True)
    relative_path = substr("path", lit(len(storage.qualify_path(spark, table)) + 2))
    partition = regexp_replace(relative_path, r"/?[^/]+\z", "").alias("partition")
    return listing.select(
        col("_metadata.file_path").alias("file"),
        col("length").alias("bytes"),
        partition,
    )


def _partition_stats(files: DataFrame) -> DataFrame:
    return files.groupBy("partition").agg(
        count("*").alias("files"), F.sum("bytes").alias("bytes")
    )


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition that has more files than its size requires, without changing its rows.

    Other partitions are left untouched. Each partition is swapped as a whole, and an interrupted compaction is safe
    to rerun. The table must have no concurrent writers. Returns each `partition` with its `files_before`,
    `bytes_before`, `files_after` and `bytes_after`.
    """
    table = table.rstrip("/")
    journal_path = f"{table}/_compacting"
    for partition in [
        "",
        *_read_interrupted_partitions(storage.read_text(spark, journal_path)),
    ]:
        swaps.finish_swap(spark, f"{table}/{partition}")
    if not storage.exists(spark, table):
        raise NoInputError(f"there is no table at {table}")
    if storage.exists(spark, f"{table}/_spark_metadata"):
        raise LakeError(
            f"{table} is the output of a file sink, whose log would still name the old files"
        )

    files = stage(_list_data_files(spark, table))
    stats = _partition_stats(files).withColumn(
        "wanted", ceil(col("bytes") / target_bytes)
    )
    fragmented_partitions = stats.filter(col("files") > col("wanted")).toLocalIterator()
    while batch := list(islice(fragmented_partitions, PARTITIONS_PER_BATCH)):
        storage.write_text(
            spark, journal_path, json.dumps([row.partition for row in batch]) + "\n"
        )
        _rewrite_partitions(table, files, batch)
        log.info(
            "merged %d files of %d partitions of %s",
            sum(row.files for row in batch),
            len(batch),
            table,
        )

    stats_before = _partition_stats(files).toDF(
        "partition", "files_before", "bytes_before"
    )
    stats_after = _partition_stats(_list_data_files(spark, table)).toDF(
        "partition", "files_after", "bytes_after"
    )
    return stage(stats_before.join(stats_after, "partition"))


def _read_interrupted_partitions(journal_text: str) -> list[str]:
    """Parse the journal. An entry with no trailing newline was truncated before any partition was modified."""
    return json.loads(journal_text) if journal_text.endswith("\n") else []


def _rewrite_partitions(
    table: str, files: DataFrame, partitions: Sequence[Row]
) -> None:
    """Rewrite each partition by splitting its concatenated files into `wanted` equal byte ranges, one per task.

    Row order is preserved, which maintains compression and narrow per-file min/max ranges.
    """
    spark = files.sparkSession
    task_offsets = [0, *accumulate(row.wanted for row in partitions)]
    plan = spark.createDataFrame(
        [
            (row.partition, i, task_offsets[i], row.wanted / row.bytes)
            for i, row in enumerate(partitions)
        ],
        "partition string, number int, first_task int, tasks_per_byte double",
    )
    start_offset = F.sum("bytes").over(
        Window.partitionBy("partition").orderBy("file")
    ) - col("bytes")
    assignment = struct(
        "number", "first_task", "tasks_per_byte", "bytes", start_offset.alias("start")
    )
    assignments = files.join(broadcast(plan), "partition").select(
        col("file").alias("_file"), assignment.alias("_place")
    )
    # Without a hint, Spark shuffles the rows, then switches to a broadcast join and gives one task all the largest files.
    assignments = assignments.hint(
        "broadcast"
        if sum(row.files for row in partitions) <= MAX_BROADCAST_FILES
        else "merge"
    )

    partition_dirs = [f"{table}/{row.partition}" for row in partitions]
    source_df = spark.read.parquet(
        *partition_dirs, mergeSchema=True, recursiveFileLookup=True
    )
    indexed_df = source_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    byte_offset = col("_place.start") + pmod(xxhash64("_row"), "_place.bytes")
    task_id = (
        col("_place.first_task") + floor(byte_offset * col("_place.tasks_per_byte"))
    ).cast("int")
    # A file's start offset sorts in the same order as its path and is a much smaller sort key.
    routing_cols = {
        "_task": task_id,
        _FOLDER_COLUMN: col("_place.number"),
        "_file": col("_place.start"),
    }
    assigned_df = skew_safe_join(indexed_df, assignments, "_file", "inner").withColumns(
        routing_cols
    )
    repartitioned_df = assigned_df.drop("_place").repartitionById(
        task_offsets[-1], col("_task")
    )

    with storage.scratch_folder(spark, swaps.staging_path(table)) as scratch_dir:
        sorted_df = repartitioned_df.sortWithinPartitions(
            _FOLDER_COLUMN, "_file", "_row"
        ).drop("_task", "_file", "_row")
        sorted_df.write.partitionBy(_FOLDER_COLUMN).parquet(scratch_dir)
        for index, partition_dir in enumerate(partition_dirs):
            staged_dir = f"{scratch_dir}/{_FOLDER_COLUMN}={index}"
            if not storage.exists(spark, staged_dir):
                source_df.limit(0).write.parquet(staged_dir)
            swaps.replace_folder(
                spark, partition_dir, partial(storage.move, spark, staged_dir)
            )
