"""Load datasets from the CSV files in a raw zone.

Data files are at the top level of the zone and are named `<dataset>.csv` or `<dataset>-<anything>.csv`.
Spark-style folders with such a name that contain `part-*.csv` files are also supported. Every file has its
own header, and columns are matched by name. A file is unreadable, and is skipped entirely, if it has no header,
an unclosed quote, or a record with more fields than the header. Files are therefore read twice: once to
validate them and once to load their rows. They must not be replaced between the two reads.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    url_decode,
    when,
    zeroifnull,
)

from cartlake.datasets import DATASETS, Dataset, ColumnKind
from cartlake.errors import NoInputError
from cartlake.functions.numbers import whole_number
from cartlake.functions.text import missing_as_null
from cartlake.operators.joins import skew_safe_join, union_all
from cartlake.session import new_scratch_path, stage
from cartlake.sources import csv_records, storage

log = logging.getLogger(__name__)

# Files up to this size are read whole; larger files are split across tasks.
SMALL_FILE_BYTES = 8 * 1024 * 1024
# Paths and headers are broadcast up to this total size (about 400,000 files). Above that, they are joined
# to the records with a shuffle.
BROADCAST_LISTING_BYTES = 128 * 1024 * 1024

LISTING_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": True,
    # Landed files have no checksum files, and the lookup fails on a local disk if the file name has a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Disable globbing so that characters such as `*` in paths are treated literally.
_SCAN_OPTIONS = {**LISTING_OPTIONS, "lineSep": "\n", "__globPaths__": False}

# Data file paths relative to a zone: either named after a dataset, or anywhere under a folder with its name.
DATASET_FILE_PATTERN = (
    rf"\A(?:{'|'.join(DATASETS)})(?:[-.][^/]*)?\.csv(?:/part-[^/]*\.csv)?\z"
)
DATASET_FOLDER_PATTERN = rf"\A(?:{'|'.join(DATASETS)})/"


@dataclass(frozen=True)
class RawFiles:
    """The inspected data files of a raw zone.

    `files` has one row per file, with its `file_path`, `dataset`, `header`, number of `records` and `error`.
    `columns` and `record_counts` have an entry for each dataset with a readable file. In `files` and `records`,
    `file` is `prefix` followed by the URL-encoded path. Records from large files with quoted line breaks are held
    separately per dataset in `rejoined`, because a downstream filter could not prune those files from the scan.
    """

    files: DataFrame
    records: DataFrame
    rejoined: dict[str, DataFrame]
    prefix: str
    columns: dict[str, list[str]]
    record_counts: dict[str, int]
    listing_bytes: int

    @property
    def readable(self) -> DataFrame:
        """The rows of `files` that have no error."""
        return self.files.filter(col("error").isNull())

    def rows_of(self, files: DataFrame, name_prefix: str = "") -> DataFrame:
        """Return one row per data record in `files`, with the file's metadata and the record's unquoted `fields`.

        Pass the files' common `name_prefix` to prune other files from the scan.
        """
        rejoined = (
            records
            for name, records in self.rejoined.items()
            if name.startswith(name_prefix)
        )
        records = union_all(
            [
                _filter_by_name_prefix(self.records, self.prefix, [name_prefix]),
                *rejoined,
            ]
        )
        # Lines from plain files have no `is_header` flag, but the header's text is unique within the file.
        is_header = coalesce("is_header", col("text") == col("header_text"))
        if self.listing_bytes <= BROADCAST_LISTING_BYTES:
            files = broadcast(files)
        rows = skew_safe_join(records, files, "file", "inner").filter(~is_header)
        # The generator blocks predicate pushdown. Date filters would otherwise fail on headers and unreadable files.
        return rows.select(
            *files.columns,
            explode(array(csv_records.fields_of("text"))).alias("fields"),
        )

    def table(
        self,
        dataset: Dataset,
        columns: Sequence[str] | None = None,
        with_path: bool = False,
    ) -> DataFrame:
        """Load a dataset's readable files, with IDs as numbers and all other columns as strings.

        `columns` defaults to the union of all files' columns. Missing values, and fields absent from a file or
        record, are null. If the files have `modified_at`, the arrival time is cast to a timestamp and defaults to it.
        """
        columns = self.columns[dataset.name] if columns is None else columns
        column_positions = array(
            *(array_position("header", name) for name in columns)
        ).cast("array<int>")
        dataset_files = self.readable.filter(col("dataset") == dataset.name).withColumn(
            "places", column_positions
        )
        field_exprs = [
            f"get(fields, places[{i}] - 1) AS field_{i}" for i in range(len(columns))
        ]

        def parse_field(name: str, field: Column) -> Column:
            match dataset.columns.get(name):
                case ColumnKind.ID:
                    return whole_number(field)
                case ColumnKind.ARRIVAL if "modified_at" in self.files.columns:
                    return coalesce(field.try_cast("timestamp_ntz"), "modified_at")
            return missing_as_null(field)

        metadata_columns = ["file_path"] if with_path else []
        aliases = _disambiguate_column_names(
            columns, known=dataset.columns, taken=metadata_columns
        )
        values = [
            parse_field(name, col(f"field_{i}")) for i, name in enumerate(columns)
        ]
        rows = self.rows_of(dataset_files, dataset.name).selectExpr("*", *field_exprs)
        return rows.select(*metadata_columns, *values).toDF(
            *metadata_columns, *(aliases[name] for name in columns)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each dataset with at least one readable file."""
        return {
            name: self.table(dataset)
            for name, dataset in DATASETS.items()
            if name in self.columns
        }

    def report(self) -> DataFrame:
        """For each data file, whether it loaded, with how many records, and which required columns it lacks."""
        required_columns = coalesce(
            *(
                when(col("dataset") == name, lit(sorted(dataset.required)))
                for name, dataset in DATASETS.items()
            )
        )
        is_loaded = col("error").isNull()
        return self.files.select(
            "file_path",
            "dataset",
            is_loaded.alias("loaded"),
            when(is_loaded, col("records")).alias("records"),
            when(
                is_loaded, array_join(array_except(required_columns, "header"), ",")
            ).alias("absent_columns"),
        )


def scan_raw_files(
    spark: SparkSession,
    folder: str,
    datasets: Sequence[str] = tuple(DATASETS),
    scratch: str | None = None,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> RawFiles:
    """Inspect the data files in `folder` and log any that are unreadable.

    The result depends on intermediate data written to `scratch`, a new folder (by default in the shared folder).
    """
    if not storage.exists(spark, folder):
        raise NoInputError(f"there is no raw zone at {folder}")
    prefix = f"{storage.to_uri(spark, folder)}/"
    texts, lines = (
        _filter_by_name_prefix(df, prefix, datasets)
        for df in _scan(spark, [folder], small_file_bytes)
    )
    listing = filter_data_files(
        _filter_by_name_prefix(storage.list_input_files(lines), prefix, datasets),
        prefix,
        DATASET_FILE_PATTERN,
    )
    return _inspect_files(
        listing,
        csv_records.records_from_texts(texts),
        lines,
        prefix,
        scratch or new_scratch_path(spark, "raw-scan"),
    )


def scan_dataset_folder(
    spark: SparkSession, zone: str, dataset: Dataset, scratch: str
) -> RawFiles:
    """Like `scan_raw_files`, but recursively scan all CSV files in one dataset's folder within the zone."""
    prefix = f"{storage.to_uri(spark, zone)}/"
    texts, lines = _scan(spark, [f"{zone}/{dataset.name}"], SMALL_FILE_BYTES)
    listing = filter_data_files(
        storage.list_input_files(lines), prefix, DATASET_FOLDER_PATTERN
    )
    return _inspect_files(
        listing, csv_records.records_from_texts(texts), lines, prefix, scratch
    )


def with_small_file_text(files: DataFrame) -> DataFrame:
    """Replace a binary file scan's `size`, `content` and `path` with `text` for small files, else `large_path`."""
    is_small = col("size") <= SMALL_FILE_BYTES
    small_files = files.filter(is_small).withColumn(
        "text", col("content").cast("string")
    )
    large_files = files.filter(~is_small).withColumn("large_path", col("path"))
    return small_files.unionByName(large_files, allowMissingColumns=True).drop(
        "size", "content", "path"
    )


def scan_listed_files(
    spark: SparkSession, listing: DataFrame, prefix: str, scratch: str
) -> RawFiles:
    """Like `scan_raw_files`, but for a bounded listing built with `filter_data_files` and `with_small_file_text`.

    The listing is read once and its records are materialized under `scratch`. Only large files are scanned again,
    so that they can be split.
    """
    split_texts = csv_records.split_file_texts(listing)
    split_texts.write.parquet(f"{scratch}/cuts")
    split_texts = spark.read.schema(split_texts.schema).parquet(f"{scratch}/cuts")
    files = split_texts.filter(zeroifnull("position") == 0).drop("position", "text")
    large_paths = [path for (path,) in files.select("large_path").dropna().collect()]
    _, lines = _scan(spark, large_paths, SMALL_FILE_BYTES)
    return _inspect_files(
        files.drop("large_path"),
        csv_records.records_from_split_texts(split_texts),
        lines,
        prefix,
        scratch,
    )


def filter_data_files(files: DataFrame, prefix: str, pattern: str) -> DataFrame:
    """Add `file_path`, the URL-decoded path relative to `prefix`, and keep the files where it matches `pattern`."""
    encoded_path = regexp_replace("file", rf"\A\Q{prefix}\E", "")
    # A plus sign in a path is literal and must not be decoded as a space.
    relative_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return files.withColumn("file_path", relative_path).filter(
        col("file_path").rlike(pattern)
    )


def _inspect_files(
    listing: DataFrame, records: DataFrame, lines: DataFrame, prefix: str, scratch: str
) -> RawFiles:
    """Profile and validate the listed files, given the `records` of small files and the `lines` of large files."""
    file_stats = csv_records.describe_records(records)
    if lines.isEmpty():
        return _summarize_files(
            _validate_files(listing, file_stats, f"{scratch}/files"), records, prefix
        )

    files = _validate_files(
        listing,
        file_stats.unionByName(csv_records.describe_lines(lines)),
        f"{scratch}/files",
    )
    plain_flags = (
        files.dropna(subset="is_plain")
        .select("dataset", "is_plain")
        .distinct()
        .collect()
    )
    plain_datasets, non_plain_datasets = (
        [name for name, is_plain in plain_flags if is_plain == flag]
        for flag in (True, False)
    )
    plain_lines = csv_records.strip_line_endings(
        _filter_by_name_prefix(lines, prefix, plain_datasets)
    ).drop("block")
    rejoined = {}
    if non_plain_datasets:
        non_plain_files = files.filter(~col("is_plain")).select("file")
        file_stats = files.join(non_plain_files, "file", "left_anti").select(
            file_stats.columns
        )
        for name in non_plain_datasets:
            dataset_lines = _filter_by_name_prefix(lines, prefix, [name])
            rejoined[name], rejoined_stats = csv_records.records_from_lines(
                dataset_lines, non_plain_files, f"{scratch}/{name}"
            )
            file_stats = file_stats.unionByName(rejoined_stats)
        files = _validate_files(listing, file_stats, f"{scratch}/all-files")
        plain_lines = skew_safe_join(plain_lines, non_plain_files, "file", "left_anti")
    return _summarize_files(
        files,
        records.unionByName(plain_lines, allowMissingColumns=True),
        prefix,
        rejoined,
    )


def scan_file_table(files: DataFrame) -> RawFiles:
    """Like `scan_raw_files`, but for small files stored as rows of `file_path` and `file_text`."""
    top_level_files = files.filter(
        ~col("file_path").contains("/") & col("file_path").rlike(DATASET_FILE_PATTERN)
    )
    texts = top_level_files.selectExpr(
        "file_path AS file", "file_path", "file_text AS text"
    )
    records = csv_records.records_from_texts(texts)
    return _summarize_files(
        _validate_files(texts.drop("text"), csv_records.describe_records(records)),
        records,
        prefix="",
    )


def _scan(
    spark: SparkSession, paths: list[str], small_file_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Read small files whole and large files by line, from a single listing. Both have `file`, `block` and `text`."""
    lines = spark.read.options(**_SCAN_OPTIONS).text(paths)
    texts = storage.with_option(lines, "wholetext", "true")
    is_small = col("_metadata.file_size") <= small_file_bytes
    columns = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS text",
    ]
    return texts.filter(is_small).selectExpr(columns), lines.filter(
        ~is_small
    ).selectExpr(columns)


def _filter_by_name_prefix(
    df: DataFrame, prefix: str, name_prefixes: Iterable[str]
) -> DataFrame:
    """Keep rows whose file name starts with one of `name_prefixes`. On a scan, other files are pruned unopened."""
    return df.filter(
        reduce(
            or_,
            (
                col("file").startswith(prefix + name_prefix)
                for name_prefix in name_prefixes
            ),
            lit(False),
        )
    )


def _validate_files(
    listing: DataFrame, file_stats: DataFrame, path: str | None = None
) -> DataFrame:
    """Materialize each file's stats together with its `dataset`, parsed `header` and validation `error`."""
    error = (
        when(col("unclosed"), "a quote is never closed")
        .when(col("header").isNull(), "there is no header")
        .when(
            col("widest") > size("header"), "a record has more fields than the header"
        )
    )
    files = (
        listing.join(file_stats, "file", "left")
        .withColumn("header", csv_records.fields_of("header_text"))
        .withColumns(
            {"dataset": regexp_extract("file_path", r"\A[^-./]*", 0), "error": error}
        )
    )
    return stage(files, path)


def _column_names(files: DataFrame) -> DataFrame:
    """Return one row per `dataset` and column `name`, plus a row with a null name for a dataset's unreadable files.

    Sorting by `place` orders the columns as in the header with the most records. Each file's `records` and
    metadata size (`bytes`) are counted once, under its first column.
    """
    valid_header = when(col("error").isNull(), col("header")).alias("header")
    metadata_bytes = F.sum(
        octet_length(concat_ws("", "file", "file_path", "header_text", "header"))
    ).alias("bytes")
    header_stats = files.groupBy("dataset", valid_header).agg(
        F.sum("records").alias("records"), metadata_bytes
    )
    header_columns = header_stats.select(
        "*", posexplode_outer("header").alias("position", "name")
    )
    is_first = (zeroifnull("position") == 0).cast("int")
    return header_columns.groupBy("dataset", "name").agg(
        F.min(struct(-col("records"), "header", "position")).alias("place"),
        *(
            F.sum(is_first * col(metric)).alias(metric)
            for metric in ("records", "bytes")
        ),
    )


def _summarize_files(
    files: DataFrame,
    records: DataFrame,
    prefix: str,
    rejoined: dict[str, DataFrame] | None = None,
) -> RawFiles:
    """Log unreadable files and build a `RawFiles` with each dataset's columns and record count."""
    column_stats = _column_names(files).collect()
    if any(column.name is None for column in column_stats):
        for failed_file in (
            files.dropna(subset="error").select("file_path", "error").toLocalIterator()
        ):
            log.warning("skipping %s: %s", failed_file.file_path, failed_file.error)

    columns: dict[str, list[str]] = {}
    record_counts: Counter[str] = Counter()
    for column in sorted(
        (column for column in column_stats if column.name is not None),
        key=lambda column: column.place,
    ):
        columns.setdefault(column.dataset, []).append(column.name)
        record_counts[column.dataset] += column.records
    listing_bytes = sum(column.bytes for column in column_stats)
    return RawFiles(
        files,
        records,
        rejoined or {},
        prefix,
        columns,
        dict(record_counts),
        listing_bytes,
    )


def _disambiguate_column_names(
    names: Sequence[str], known: Container[str], taken: Sequence[str]
) -> dict[str, str]:
    """Map column names to aliases that are unique ignoring case, as Spark requires. `known` names take priority."""
    used_names = {name.lower() for name in taken}
    aliases = {}
    for name in sorted(names, key=lambda name: name not in known):
        alias = name or "unnamed"
        while alias.lower() in used_names:
            alias += "_"
        used_names.add(alias.lower())
        aliases[name] = alias
    return aliases
