"""Read and write the CSV dialect of published tables: UTF-8, header row, doubled quotes, nulls as empty fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.functions.text import quoted_col, missing_as_null
from cartlake.sources import storage
from cartlake.sources.swaps import replace_folder

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads "" as null unless `nullValue` is overridden, so use a sentinel that never occurs in real text.
_NO_NULL_MARKER = "\uffff\ufffe"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files to a new folder. Values round-trip through any standard CSV reader."""
    # A cast includes fractional seconds only when present; a timestamp format would include them always or never.
    timestamp_casts = {
        name: quoted_col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(timestamp_casts).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.csv(path, lineSep="\n", **CSV_OPTIONS)


def publish_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` using `write_csv`, keeping the existing data until all new part files are written."""
    replace_folder(df.sparkSession, path, lambda folder: write_csv(df, folder))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last `write_csv` to this folder completed, based on its `_SUCCESS` marker."""
    return storage.exists(spark, f"{path}/_SUCCESS")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    verbatim: bool = False,
) -> DataFrame:
    """Read the output of `write_csv`, one task per part file. Without a schema, every column is a string.

    Missing-value markers are converted to null, as in any CSV input. With `verbatim`, only empty fields are
    null, so quoted empty strings and values such as `NA` are preserved.
    """
    df = spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        nullValue=_NO_NULL_MARKER,
        **CSV_OPTIONS,
    )
    string_columns = (
        [] if verbatim else [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return df.withColumns(
        {name: missing_as_null(quoted_col(name)) for name in string_columns}
    )
