"""Test overwrites and compaction on synthetic data, with and without simulated crashes."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import assert_true, col, lit, xxhash64

from cartlake.errors import NoInputError
from cartlake.models.saving import save_and_reload
from cartlake.sources import compaction, storage
from cartlake.sources.compaction import compact_table
from tests.support import assert_rows_equal, settings, get_shuffle_write_bytes


@contextmanager
def stopped_at_rename(number):
    """Simulate a process crash just before the n-th rename (1-based)."""
    original_move = storage.move
    rename_counter = count(1)

    def move_or_crash(*args):
        if next(rename_counter) == number:
            raise SystemExit
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(storage, "move", move_or_crash)
        yield


def get_data_file_sizes(directory):
    data_files = (
        file
        for file in Path(directory).rglob("*.parquet")
        if "/_" not in f"/{file.relative_to(directory)}"
    )
    return {file: file.stat().st_size for file in data_files}


def test_task_failure_during_write_leaves_output_unchanged(spark, lake):
    def read_lake_files():
        return {
            file: file.read_bytes()
            for file in Path(lake.root).rglob("*")
            if file.is_file()
        }

    lake.publish("orders_clean", spark.range(5).toDF("order_id"))
    files_before = read_lake_files()
    failing_df = spark.range(50_000, numPartitions=1).filter(
        assert_true(col("id") < 40_000).isNull()
    )
    with pytest.raises(PySparkException):
        lake.publish("orders_clean", failing_df.toDF("order_id"))
    assert read_lake_files() == files_before


@pytest.mark.parametrize(("rename", "rows_seen"), [(1, 5), (2, 5), (3, 7)])
def test_crash_during_swap_leaves_complete_old_or_new_output(
    spark, lake, rename, rows_seen
):
    lake.publish("orders_clean", spark.range(5))
    with stopped_at_rename(rename):
        lake.publish("orders_clean", spark.range(7))
    assert lake.read("orders_clean").count() == rows_seen
    lake.publish("orders_clean", spark.range(9))
    assert spark.read.csv(lake.output_path("orders_clean"), header=True).count() == 9


def test_crash_during_save_preserves_previous_model(lake):
    old_model, new_model = (
        SQLTransformer(statement=f"SELECT {value} FROM __THIS__") for value in (1, 2)
    )
    save_and_reload(lake, "constant", old_model)
    with stopped_at_rename(1):
        save_and_reload(lake, "constant", new_model)
    assert (
        SQLTransformer.load(lake.path("models/constant")).getStatement()
        == old_model.getStatement()
    )
    assert (
        save_and_reload(lake, "constant", new_model).getStatement()
        == new_model.getStatement()
    )


@pytest.fixture
def scattered(tmp_path):
    """Write a table with two fragmented partitions and one already compact partition, and return its path.

    One fragmented partition has an oversized file; the other has a file with an extra column.
    """
    for partition, row_counts in {
        "day=a%3A 1": [500] * 20 + [30_000],
        "day=b": [3, 3, 0],
        "day=c": [9],
    }.items():
        (tmp_path / "my table" / partition).mkdir(parents=True)
        for file_index, n_rows in enumerate(row_counts):
            table = pa.table(
                {
                    "id": pa.array(
                        [i * 2_654_435_761 % 2**40 or None for i in range(n_rows)],
                        pa.int64(),
                    )
                }
            )
            table = (
                table.append_column("extra", table["id"])
                if (n_rows, file_index) == (3, 1)
                else table
            )
            pq.write_table(
                table, tmp_path / "my table" / partition / f"{file_index}.parquet"
            )
    return str(tmp_path / "my table")


def rows_of(spark, path):
    return (
        spark.read.parquet(path, mergeSchema=True)
        .select("day", "id", "extra")
        .collect()
    )


def test_compaction_preserves_rows_meets_target_size_and_skips_compact_partitions(
    spark, scattered
):
    rows = rows_of(spark, scattered)
    compact_files = get_data_file_sizes(f"{scattered}/day=c")
    target_bytes = 60_000
    report = compact_table(spark, scattered, target_bytes).collect()
    assert_rows_equal(rows_of(spark, scattered), rows)
    assert {row.partition: row.files_before for row in report} == {
        "day=a%3A 1": 21,
        "day=b": 3,
        "day=c": 1,
    }
    assert all(
        row.files_after == -(-row.bytes_before // target_bytes) for row in report
    )
    assert (
        max(get_data_file_sizes(scattered).values()) <= 2 * target_bytes
        and get_data_file_sizes(f"{scattered}/day=c") == compact_files
    )


def test_compaction_shuffles_rows_only_once(spark, tmp_path):
    path = str(tmp_path / "wide")
    hash_columns = (xxhash64("id", lit(i)).alias(f"hash_{i}") for i in range(16))
    spark.range(20_000, numPartitions=10).select(*hash_columns).write.parquet(path)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100_000}):
        (report,) = compact_table(spark, path, 1_000_000).collect()
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < 1.5 * report.bytes_before
    )
    assert report.files_after == 3


def test_compaction_with_file_count_above_broadcast_limit(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_BROADCAST_FILES", 5)
    rows = rows_of(spark, scattered)
    assert [row.files_after for row in compact_table(spark, scattered).collect()] == [
        1,
        1,
        1,
    ]
    assert_rows_equal(rows_of(spark, scattered), rows)


@pytest.mark.parametrize("rename", [2, 3, 4, 8])
def test_compaction_can_be_retried_after_crash(spark, scattered, rename):
    rows = rows_of(spark, scattered)
    with stopped_at_rename(rename):
        compact_table(spark, scattered)
    compact_table(spark, scattered)
    assert_rows_equal(rows_of(spark, scattered), rows)
    assert len(list(Path(scattered).rglob("*.parquet"))) == 3


def test_compaction_of_missing_and_unpartitioned_tables(spark, tmp_path):
    path = str(tmp_path / "flat")
    with pytest.raises(NoInputError):
        compact_table(spark, path)
    spark.range(100, numPartitions=5).write.parquet(path)
    assert_rows_equal(
        compact_table(spark, path).select("partition", "files_before", "files_after"),
        [("", 5, 1)],
    )
    assert [row.id for row in spark.read.parquet(path).collect()] == list(range(100))
