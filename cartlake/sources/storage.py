"""File system utilities for operations that Spark's readers and writers do not cover.

They use the session's Hadoop file systems, so they see the same paths and credentials as Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from cartlake.session import RUN_DIR_CONF, get_shared_dir


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, escaped URI, matching Spark's `_metadata.file_path`."""
    return _resolve(spark, qualify_path(spark, path))[1].toUri().toString()


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input file URIs (see `to_uri`) in a `file` column, including empty files that Spark skips."""
    spark = scan_df.sparkSession
    # Stay in the JVM: `DataFrame.inputFiles` would transfer the paths to Python one at a time.
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        regexp_replace("value", "^([^:/]+):///", "$1:/").alias("file")
    )


def with_option(scan_df: DataFrame, name: str, value: str) -> DataFrame:
    """Copy an untransformed file scan, overriding one reader option. Both scans share the same file listing."""
    spark = scan_df.sparkSession
    relation = scan_df._jdf.queryExecution().analyzed().relation()
    relation_args = (
        relation.location(),
        relation.partitionSchema(),
        relation.dataSchema(),
        relation.bucketSpec(),
        relation.fileFormat(),
    )
    new_relation = relation.copy(
        *relation_args, relation.options().updated(name, value), spark._jsparkSession
    )
    return DataFrame(spark._jsparkSession.baseRelationToDataFrame(new_relation), spark)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains anything other than the hidden entries that Spark's readers ignore."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return False
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to `target`, which must not already exist."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def scratch_folder(
    spark: SparkSession, parent: str | None = None, keep_on_error: bool = False
) -> Iterator[str]:
    """Yield a temporary folder path under `parent` or the shared folder, and delete it on exit."""
    folder = f"{parent or get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    skip_cleanup = keep_on_error
    try:
        yield folder
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            fs.delete(hadoop_path, True)


@contextmanager
def run_folder(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables of the session's jobs on exit. Results must be consumed inside the block."""
    with scratch_folder(spark) as folder:
        spark.conf.set(RUN_DIR_CONF, folder)
        try:
            yield
        finally:
            spark.conf.unset(RUN_DIR_CONF)
