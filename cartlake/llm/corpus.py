"""What the corpus operators share: ids, ASCII case folding, and Python work in slices of bounded size."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm.arrays import lengths_to_offsets
from cartlake.session import spread, stage

# The most rows of a few numbers each that are broadcast. Larger tables are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 64
_MIN_ROWS_TO_REPARTITION = 2_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. `lower` does that much faster, but only for pure ASCII."""
    folded = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(folded)


def text_or_empty() -> Column:
    """The `text` column, in which null counts as empty."""
    return coalesce("text", lit(""))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """A few constant rows, as a table that needs no Python on the executors."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )


def ensure_read_parallelism(scan: DataFrame) -> DataFrame:
    """The rows of a Parquet table, stored anew in more files if its own would leave most cores idle.

    Spark cannot split a row group, and many writers put a whole corpus into one. Every pass over the texts would
    then run in a single task. A table of many files is returned as it is, without running a job.
    """
    enough = scan.sparkSession.sparkContext.defaultParallelism // 2
    # `DataFrame.inputFiles` would fetch the names into Python one by one.
    if len(scan._jdf.inputFiles()) >= enough:
        return scan
    loads = scan.groupBy(spark_partition_id()).count()
    busy_tasks, heaviest = loads.agg(count("*"), zeroifnull(F.max("count"))).first()
    return (
        scan
        if busy_tasks >= enough or heaviest <= _MIN_ROWS_TO_REPARTITION
        else stage(spread(scan))
    )


def broadcast_if_small(numbers: DataFrame) -> DataFrame:
    """Store a table of fixed-width columns, and mark it for broadcasting if its row count allows."""
    stored = stage(numbers)
    return broadcast(stored) if stored.count() <= MAX_BROADCAST_ROWS else stored


def _join_on_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    (key,) = ids.columns
    ids = broadcast_if_small(ids)
    return rows.join(ids, rows[key] == ids[key], how)


def semi_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in the single column of `ids`, with their columns as they are."""
    return _join_on_ids(rows, ids, "left_semi")


def anti_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is not in the single column of `ids`, with their columns as they are."""
    return _join_on_ids(rows, ids, "left_anti")


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per non-null id. Of rows that share an id, the one whose JSON form sorts last stays.

    Finding such rows costs one pass over the ids. Where there are none, that is all it costs.
    """
    rows = rows.where(col(key).isNotNull())
    repeated = rows.select(key).groupBy(key).count().where(col("count") > 1).select(key)
    if repeated.isEmpty():
        return rows
    versions = semi_join_ids(rows, repeated).select(key, struct("*").alias("row"))
    chosen = (
        versions.groupBy(key)
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return anti_join_ids(rows, repeated).union(chosen)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `work`, which returns the columns of `schema`, to runs of rows of about `slice_bytes`.

    Cutting Spark's batches by the length of the columns `sized_by` bounds the working memory of a task by the slice
    and the longest single value. The batches themselves are held several times outside the heap, so this also
    lowers the session's limit on them, unless one was chosen.
    """
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    columns = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(columns)

    def lengths(values: pa.Array) -> np.ndarray:
        if pa.types.is_list(values.type):
            return (
                pc.list_value_length(values).fill_null(0).to_numpy()
                * values.type.value_type.byte_width
            )
        return pc.binary_length(values).fill_null(0).to_numpy()

    def results(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ends = lengths_to_offsets(
            sum(lengths(batch[name]) for name in sized_by) + _BYTES_PER_ROW
        )
        even_shares = np.linspace(
            0, ends[-1], 1 + max(1, round(ends[-1] / slice_bytes))
        )
        for start, end in pairwise(np.unique(np.searchsorted(ends, even_shares))):
            yield pa.record_batch(
                list(work(batch.slice(start, end - start))), schema=arrow_schema
            )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(map(results, batches))
        # A Python worker outlives its task, and would otherwise keep its peak memory for good.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    task.__name__ = work.__name__
    return rows.mapInArrow(task, columns)


def rows_to_columns(rows: Iterable[Sequence], width: int) -> list[Sequence]:
    """Rows of `width` values as that many columns, also when there are no rows."""
    return list(zip(*rows)) or [()] * width
