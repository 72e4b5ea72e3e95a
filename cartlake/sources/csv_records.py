"""Split CSV files of any size into records.

A quoted field may contain line breaks, so a line is not always a record. Spark's CSV reader handles this by
reading each file in a single task, and it silently accepts unclosed quotes. Raw exports can be both huge and
truncated, so this module detects their record boundaries instead:

* Small files are split with a single regular expression.
* Large files are read line by line, in as many blocks (input splits) as Spark chooses. Most are plain: each
  line is a record, so no shuffle is needed.
* Otherwise each block is reduced to a quote state transition, which determines whether the next block starts
  inside quotes. Lines are then joined within their partition, and only records that span blocks are shuffled.

Record DataFrames have the columns `file`, `is_header` and `text`. Line DataFrames come directly from a text
scan and have the columns `file`, `block` and `text`, where `block` is the byte offset of the input split.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lag,
    last,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cartlake.datasets import DATASETS
from cartlake.session import stage
from cartlake.sources.line_tasks import join_lines, summarize_blocks

# Block states are broadcast up to this many blocks (about 130 TB of input). Above that, the lines are shuffled.
MAX_BROADCAST_BLOCKS = 1_000_000

_QUOTE = '"'

# A quote is only significant at the start of a field. Possessive quantifiers keep matching linear.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_FILE_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\n]*+'
_FILE_RECORD_PATTERN = rf"\G(?:\A\x{{FEFF}})?+(?:\r*+\n)*+(?!\r*+\z)({_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+)"
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_KNOWN_COLUMNS_PATTERN = "|".join(
    sorted({name for dataset in DATASETS.values() for name in dataset.columns})
)
_HEADER_PATTERN = rf'\A(?!"?[0-9])(?s:.*,)?"?(?:{_KNOWN_COLUMNS_PATTERN})"?(?:,|\z)'

_BLOCK_KEYS = ["file", "block"]
_RECORD_COLUMNS = ["file", "is_header", "text"]


def _ends_in_quotes(text: Column) -> Column:
    """Check whether `text`, parsed from the start of a record, ends inside a quoted field."""
    return text.contains(_QUOTE) & ~text.rlike(_COMPLETE_RECORD_PATTERN)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return when(record.contains(_QUOTE), raw_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    unescaped = concat(replace(quoted, lit(_QUOTE * 2), lit(_QUOTE)), suffix)
    return (
        when(~field.startswith(_QUOTE), field)
        .when(~inner.contains(_QUOTE), inner)
        .otherwise(unescaped)
    )


@cache
def fields_of(column: str) -> Column:
    """Parse the CSV record in `column` into an array of unquoted fields."""
    record = col(column)
    return when(
        record.contains(_QUOTE), transform(_split_fields(record), _unquote)
    ).otherwise(split(record, ","))


def strip_line_endings(rows: DataFrame) -> DataFrame:
    """Strip trailing carriage returns from `text` and drop the rows left empty."""
    text = col("text")
    trimmed = when(text.endswith("\r"), rtrim(text, lit("\r"))).otherwise(text)
    return rows.withColumn("text", trimmed).filter(text != "")


def split_file_texts(files: DataFrame) -> DataFrame:
    """Explode each file's `text` into a `position` and `text` per record. Both are null if it has no records."""
    exploded_records = posexplode_outer(
        regexp_extract_all("text", lit(_FILE_RECORD_PATTERN))
    ).alias("position", "text")
    return files.select(*files.drop("text").columns, exploded_records)


def records_from_split_texts(split_texts: DataFrame) -> DataFrame:
    """Convert the output of `split_file_texts` to records."""
    return strip_line_endings(
        split_texts.withColumn("is_header", col("position") == 0).select(
            _RECORD_COLUMNS
        )
    )


def records_from_texts(files: DataFrame) -> DataFrame:
    """Extract records from small files, given one row per `file` with its full `text`."""
    return records_from_split_texts(split_file_texts(files))


def _record_stats_aggregates() -> list[Column]:
    text = col("text")
    return [
        count("*").alias("rows"),
        F.max(size(_split_fields(text))).alias("widest"),
        F.max(_ends_in_quotes(text)).alias("unclosed"),
    ]


def _merged_stats_aggregates() -> list[Column]:
    return [
        F.sum("rows").alias("rows"),
        F.max("widest").alias("widest"),
        F.max("unclosed").alias("unclosed"),
    ]


def _select_file_stats(
    file_stats: DataFrame, header_column: str, is_plain: Column
) -> DataFrame:
    return file_stats.select(
        "file",
        col(header_column).alias("header_text"),
        (col("rows") - 1).alias("records"),
        "widest",
        "unclosed",
        is_plain.alias("is_plain"),
    )


def _compute_partial_stats(records: DataFrame, *keys: Column) -> DataFrame:
    # Group by the header text instead of aggregating it, so Spark can still use a hash aggregation.
    return records.groupBy(
        "file", when(col("is_header"), col("text")).alias("header"), *keys
    ).agg(*_record_stats_aggregates())


def _merge_partial_stats(partial_stats: DataFrame) -> DataFrame:
    file_stats = partial_stats.groupBy("file").agg(
        F.max("header").alias("header"), *_merged_stats_aggregates()
    )
    return _select_file_stats(file_stats, "header", is_plain=lit(None).cast("boolean"))


def describe_records(records: DataFrame) -> DataFrame:
    """Compute per-file stats: `header_text`, `records` count, max field count (`widest`) and `unclosed` quote flag."""
    return _merge_partial_stats(_compute_partial_stats(records))


def describe_lines(lines: DataFrame) -> DataFrame:
    """Compute the `describe_records` stats, treating each line as a record. Only valid where `is_plain` is true.

    In a plain file, the header must also be identifiable by its text alone. To check this in a single pass,
    header candidates (lines with a field that matches a known column name) are grouped by text and counted.
    """
    text = col("text")
    file_stats = (
        strip_line_endings(lines)
        .withColumn("line", monotonically_increasing_id())
        .groupBy(
            *_BLOCK_KEYS, when(text.rlike(_HEADER_PATTERN), text).alias("candidate")
        )
        .agg(F.min("line").alias("line"), *_record_stats_aggregates())
        .groupBy("file", "candidate")
        .agg(
            F.min(struct("block", "line")).alias("position"),
            *_merged_stats_aggregates(),
        )
        .groupBy("file")
        .agg(
            min_by(struct("candidate", "rows"), "position").alias("first"),
            *_merged_stats_aggregates(),
        )
    )
    has_unique_header = col("first.candidate").isNotNull() & (col("first.rows") == 1)
    return _select_file_stats(
        file_stats, "first.candidate", is_plain=~col("unclosed") & has_unique_header
    )


def records_from_lines(
    lines: DataFrame, files: DataFrame, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records of `files`, including multiline records, and their `describe_records` stats.

    Only a few rows per block are materialized under `scratch`.
    """
    text = col("text")
    line_flags = {
        "opens": _ends_in_quotes(text),
        "stays_open": ~text.contains(_QUOTE)
        | _ends_in_quotes(concat(lit(_QUOTE), text)),
        "has_text": text.rlike(r"[^\r]"),
    }
    lines = _with_fixed_splits(lines).withColumns(line_flags)
    blocks = stage(
        _resolve_block_states(summarize_blocks(lines).join(files, "file", "left_semi")),
        f"{scratch}/blocks",
    )
    joined_lines = join_lines(
        _with_block_states(lines.drop("has_text"), blocks.filter(~col("unclosed")))
    )

    # A single pass aggregates the complete records and captures the fragments of those that span blocks.
    is_fragment = col("starts_open") | col("ends_open")
    fragment = when(
        is_fragment, struct("block", "starts_open", "is_header", "text")
    ).alias("fragment")
    partial_stats = stage(
        _compute_partial_stats(
            joined_lines.filter(is_fragment | text.rlike(r"[^\r]")), fragment
        ),
        f"{scratch}/tallies",
    )
    cross_block_records = _join_fragments(
        partial_stats.dropna(subset="fragment").select("file", "fragment.*")
    )
    # A record with an unclosed quote would run to the end of the file, so use a lone quote as a placeholder.
    unclosed_records = blocks.filter("unclosed").select(
        "file", lit(False).alias("is_header"), lit(_QUOTE).alias("text")
    )
    combined_stats = (
        partial_stats.filter(col("fragment").isNull())
        .drop("fragment")
        .union(_compute_partial_stats(cross_block_records.union(unclosed_records)))
    )
    file_stats = _merge_partial_stats(
        combined_stats.withColumn("header", rtrim("header", lit("\r")))
    )
    return (
        strip_line_endings(
            joined_lines.filter(~is_fragment)
            .select(_RECORD_COLUMNS)
            .union(cross_block_records)
        ),
        file_stats,
    )


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's input splits across passes. Spark would otherwise resize them based on the available cores."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _resolve_block_states(blocks: DataFrame) -> DataFrame:
    """Determine whether each block starts inside quotes, has the header, and is in a file with an unclosed quote.

    If `opens` equals `stays_open`, the block sets the quote state to that value. Otherwise it keeps or flips it.
    """
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("block")
    opens = col("opens")
    stays_open = col("stays_open")
    flipped = col("flipped")
    base_state = last(
        when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(ordered_window)
    return (
        blocks.withColumn(
            "flipped", count_if(opens & ~stays_open).over(ordered_window) % 2 == 1
        )
        .withColumn("ends_open", coalesce(base_state, lit(False)) != flipped)
        .select(
            *_BLOCK_KEYS,
            lag("ends_open", default=False).over(ordered_window).alias("starts_open"),
            (col("has_text") & (count_if("has_text").over(ordered_window) == 1)).alias(
                "has_header"
            ),
            max_by("ends_open", "block").over(file_window).alias("unclosed"),
        )
    )


def _with_block_states(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Inner join lines to their block's `starts_open` and `has_header`, keeping each block contiguous and ordered."""
    block_key = struct(xxhash64(*_BLOCK_KEYS), F.hash(*_BLOCK_KEYS)).alias("key")
    states = blocks.select(block_key, "starts_open", "has_header")
    if states.count() <= MAX_BROADCAST_BLOCKS:
        return lines.select("*", block_key).join(broadcast(states), "key").drop("key")
    numbered_lines = lines.select(
        "*", block_key, monotonically_increasing_id().alias("line")
    )
    lines_with_states = numbered_lines.repartition("key").join(
        states.hint("merge"), "key"
    )
    return lines_with_states.sortWithinPartitions("key", "line").drop("key", "line")


def _join_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records by appending each fragment that starts inside quotes to the previous one."""
    ordered_window = Window.partitionBy("file").orderBy("block", desc("starts_open"))
    texts = sort_array(collect_list(struct("block", "text")))["text"]
    return (
        fragments.withColumn(
            "record", count_if(~col("starts_open")).over(ordered_window)
        )
        .groupBy("file", "record")
        .agg(
            F.max("is_header").alias("is_header"), array_join(texts, "\n").alias("text")
        )
        .select(_RECORD_COLUMNS)
    )
