"""SparkSession setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

Key = TypeVar("Key")
Result = TypeVar("Result")

SHARED_DIR_CONF = "spark.checkpoint.dir"
# If set, intermediate tables are written to this subdirectory of the shared directory.
RUN_DIR_CONF = "spark.cartlake.runFolder"

# These settings do not affect results; they speed up jobs and limit the memory and disk usage of long-running ones.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("cartlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster, `spark.checkpoint.dir` must be set. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _dir_lock:
        shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not _is_local_mode(spark):
                raise ValueError(
                    f"set {SHARED_DIR_CONF} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="cartlake-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{spark.conf.get(RUN_DIR_CONF, None) or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, so they are computed once and remain usable after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet directory (in the shared directory by default) and read them back.

    Unlike `checkpoint`, this lets Spark prune columns and plan joins from the actual size, not an inherited estimate.
    """
    path = path or new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _task_count(spark: SparkSession) -> int:
    cores = spark.sparkContext.defaultParallelism
    # An autoscaling cluster may currently have far fewer cores than it can scale up to.
    return (
        cores
        if _is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism so each task lists many files, unless the session already configures it.

    By default Spark starts one task per file, and each result sent to the driver is several times the size of the
    file's listing entry.
    """
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_CONF, _task_count(spark))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores, for rows that cost much more to process than their size suggests."""
    return rows.repartition(_task_count(rows.sparkSession), *keys)


def repartition_by_size(rows: DataFrame, size_col: str) -> DataFrame:
    """Distribute rows round-robin across all cores, largest first, to roughly balance the `size_col` total per task."""
    num_partitions = _task_count(rows.sparkSession)
    partition_id = (
        (monotonically_increasing_id() + spark_partition_id()) % num_partitions
    ).cast("int")
    sorted_df = rows.sortWithinPartitions(desc(size_col), *rows.columns)
    return (
        sorted_df.withColumn("_turn", partition_id)
        .repartitionById(num_partitions, col("_turn"))
        .drop("_turn")
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run one independent Spark job per key concurrently, to avoid idle executors.

    Waits for all jobs to finish before returning or raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
