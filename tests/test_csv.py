"""Tests for reading raw CSV files and publishing CSV output. Inputs are synthetic, and some are deliberately malformed."""

import csv
import random
from datetime import datetime
from itertools import permutations

import pytest
from pyspark.errors import AnalysisException

from cartlake.datasets import DATASETS, ORDERS, REVIEWS
from cartlake.errors import NoInputError
from cartlake.quality.profiles import infer_column_types, csv_type_inference
from cartlake.sources import csv_records
from cartlake.sources.csv_records import fields_of, records_from_lines
from cartlake.sources.csv_tables import publish_csv, read_csv, write_csv
from cartlake.sources.raw_files import SMALL_FILE_BYTES, scan_raw_files
from tests import csv_model
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    read_csv_parts,
    sample_snapshot_path,
    settings,
    get_shuffle_write_bytes,
)

EDGE_CASE_FILES = {
    "reviews.csv": 'review_id,rating,review_text\n1,5,"a ""b"", c"\n2,NA,"one\n\ntwo\r\n"\n3,"",x\\\n',
    "reviews- (2)+%20.csv": '\ufeff\r\n"review_text",review_id\r\n  6" nail ,9223372036854775807\r\n\r\n \r\nx,1.5',
    "reviews-twice.csv": "rating,rating,channel\n1,2,web\nrating,rating,channel\n3\n",
    "reviews-digits.csv": "2nd,rating\n1e3,inf\n 4 ,-1\n",
    "reviews-header-only.csv": "review_date,rating\n",
    "reviews-empty.csv": "",
    "reviews-blank.csv": "\ufeff\n\r\n",
    "reviews-unclosed.csv": 'review_id,review_text\n1,fine\n2,"cut short\n3,more\n',
    "reviews-wide.csv": "review_id,rating\n1,5\n2,4,\n",
    "orders.2024.csv": "order_id,total_amount\n1,2\n",
    "orders-10:30 [a]*.csv": "order_id\n2\n",
    "orders-upper.CSV": "order_id\n1\n",
    "orders-draft.csv.tmp": "order_id\n1\n",
    "orders_old.csv": "order_id\n1\n",
    "day=1/orders.csv": "order_id\n1\n",
    "coupons.csv": "code\nA\n",
}


def generate_random_files(count: int) -> dict[str, str]:
    """Generate CSV contents with many quotes and line breaks. About half of the files are parseable."""
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", ',"', '",', "\n", "\n", "\r\n", "a", "é", "7", " "]
    header = "review_id,rating,review_text,a,b,c,d,e\n"
    return {
        f"reviews-{n}.csv": header + "".join(rng.choices(tokens, k=rng.randrange(90)))
        for n in range(count)
    }


def assert_load_matches_reference(scan, files):
    assert_rows_equal(scan.report(), csv_model.expected_load_report(files))
    assert_rows_equal(infer_column_types(scan), csv_model.column_types(files))
    for dataset_name in scan.columns:
        df, expected = scan.table(
            DATASETS[dataset_name], with_path=True
        ), csv_model.load(files, dataset_name)
        assert_rows_equal(
            df, [[row.get(column) for column in df.columns] for row in expected]
        )
        assert scan.record_counts[dataset_name] == len(expected)


@pytest.mark.parametrize(
    "files", [EDGE_CASE_FILES, generate_random_files(120)], ids=["awkward", "random"]
)
@pytest.mark.parametrize("small_file_bytes", [10**6, 0], ids=["whole", "by-line"])
def test_whole_file_and_line_based_reads_match_reference(
    spark, tmp_path, files, small_file_bytes
):
    raw_dir = csv_model.write_files(tmp_path / "raw é+zone", files)
    assert_load_matches_reference(
        scan_raw_files(spark, raw_dir, small_file_bytes=small_file_bytes), files
    )


@pytest.mark.parametrize(
    ("lines_per_block", "broadcast_blocks"),
    [(1, 10**6), (2, 0), (5, 10**6), (40, 10**6)],
)
def test_records_are_parsed_across_block_boundaries(
    spark, tmp_path, monkeypatch, lines_per_block, broadcast_blocks
):
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    files = {
        path: text
        for path, text in (EDGE_CASE_FILES | generate_random_files(600)).items()
        if csv_model.parse_csv(text)
    }
    lines = [
        (path, line_number // lines_per_block, line)
        for path, text in files.items()
        for line_number, line in enumerate(text.removeprefix("\ufeff").split("\n"))
    ]
    lines_df = spark.createDataFrame(
        lines, "file string, block bigint, text string"
    ).coalesce(1)
    expected = [
        (path, n == 0, fields)
        for path in files
        for n, fields in enumerate(csv_model.parse_csv(files[path]))
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        records_df, file_stats_df = records_from_lines(
            lines_df, lines_df.select("file"), str(tmp_path)
        )
        assert_rows_equal(
            records_df.select("file", "is_header", fields_of("text")), expected
        )
    assert_rows_equal(
        file_stats_df.select("file", "records"),
        [(path, len(csv_model.parse_csv(files[path])) - 1) for path in files],
    )


def test_large_multiline_file_is_not_copied_or_shuffled(spark, tmp_path):
    rng = random.Random(5)
    csv_path = tmp_path / "zone" / "reviews.csv"
    rows = [
        (n, "\n".join(f'"{rng.randbytes(30).hex()}",' for _ in range(1 + n % 6)))
        for n in range(45_000)
    ]
    csv_path.parent.mkdir()
    with csv_path.open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows([("review_id", "review_text"), *rows])
    file_size = csv_path.stat().st_size
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert file_size > SMALL_FILE_BYTES
    df = scan_raw_files(
        spark, str(csv_path.parent), scratch=str(tmp_path / "scratch")
    ).table(REVIEWS)
    assert sorted(df.collect()) == rows
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < file_size / 100
    assert (
        sum(path.stat().st_size for path in (tmp_path / "scratch").rglob("*"))
        < file_size / 100
    )


def test_small_single_line_and_split_multiline_files_load_together(spark, tmp_path):
    header = "review_id,review_text\r\n"
    multiline_records = "".join(
        f'{n},"' + 'a ""line"", of text\n' * (n * 37 % 300) + '"\r\n' for n in range(12)
    )
    files = {
        "reviews-small.csv": header + "1,a\n",
        "reviews-plain.csv": header + '2,"b, c"\n' * 900,
        "reviews-long.csv": header + multiline_records,
        "reviews-truncated.csv": header + multiline_records[:-9],
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        scan = scan_raw_files(
            spark, csv_model.write_files(tmp_path, files), small_file_bytes=100
        )
        assert_load_matches_reference(scan, files)


def test_sample_exports_match_reference(spark, tmp_path):
    files = csv_model.drop_files(sample_snapshot_path("sf0.1"))
    assert_load_matches_reference(
        scan_raw_files(spark, csv_model.write_files(tmp_path, files)), files
    )
    assert_rows_equal(
        csv_type_inference(spark, sample_snapshot_path("sf0.1")),
        csv_model.column_types(files),
    )


def test_values_are_unquoted_and_otherwise_preserved(spark, tmp_path):
    scan = scan_raw_files(
        spark,
        csv_model.write_files(
            tmp_path, {"reviews.csv": EDGE_CASE_FILES["reviews.csv"]}
        ),
    )
    assert_rows_equal(
        scan.table(REVIEWS),
        [(1, "5", 'a "b", c'), (2, None, "one\n\ntwo\r\n"), (3, None, "x\\")],
    )


def test_malformed_files_are_logged_with_skip_reason(spark, tmp_path, caplog):
    scan_raw_files(spark, csv_model.write_files(tmp_path, EDGE_CASE_FILES))
    assert sorted(caplog.messages) == [
        "skipping reviews-blank.csv: there is no header",
        "skipping reviews-empty.csv: there is no header",
        "skipping reviews-unclosed.csv: a quote is never closed",
        "skipping reviews-wide.csv: a record has more fields than the header",
    ]


def test_column_names_differing_only_in_case_are_disambiguated(spark, tmp_path):
    raw_dir = csv_model.write_files(
        tmp_path, {"orders.csv": "Order_ID,order_id,,a.b\nx,1,y,z\n"}
    )
    df = scan_raw_files(spark, raw_dir).table(ORDERS)
    assert df.first().asDict() == {
        "Order_ID_": "x",
        "order_id": 1,
        "unnamed": "y",
        "a.b": "z",
    }


def test_large_file_of_single_line_records_is_read_in_parallel_without_shuffle(
    spark, tmp_path
):
    raw_dir = csv_model.write_files(
        tmp_path, {"orders.csv": "order_id\n" + "".join(f"{n}\n" for n in range(5000))}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        df = scan_raw_files(spark, raw_dir, small_file_bytes=1000).table(ORDERS)
        assert "ShuffleQueryStage" not in get_executed_plan(df)
        assert df.rdd.getNumPartitions() > 10
    assert_rows_equal(df, [(n,) for n in range(5000)])


def test_raw_zone_is_listed_once(spark, tmp_path):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    files = {f"orders-{n}.csv": "order_id\n" + "1\n" * n for n in range(100)}
    count_before = files_discovered.getCount()
    scan = scan_raw_files(
        spark, csv_model.write_files(tmp_path, files), small_file_bytes=100
    )
    assert scan.table(ORDERS).count() == sum(range(100))
    assert len(files) <= files_discovered.getCount() - count_before < 1.5 * len(files)


def test_column_order_follows_header_with_most_records(spark, tmp_path):
    files = {
        f"orders-{n}.csv": ",".join(columns) + "\n1\n"
        for n, columns in enumerate(permutations("abcd"))
    }
    scan = scan_raw_files(
        spark, csv_model.write_files(tmp_path, files | {"orders.csv": "d,b,d\n1\n2\n"})
    )
    assert (scan.columns, scan.record_counts) == (
        {"orders": ["d", "b", "a", "c"]},
        {"orders": 26},
    )


def test_missing_raw_zone_raises_and_empty_raw_zone_has_no_tables(spark, tmp_path):
    assert scan_raw_files(spark, str(tmp_path)).tables() == {}
    with pytest.raises(NoInputError):
        scan_raw_files(spark, str(tmp_path / "absent"))


def test_published_csv_round_trips_through_both_readers(spark, tmp_path):
    texts = [
        " padded\t",
        'a "b", c',
        '"',
        "\\",
        'x\\"y',
        "one\n\ntwo\r\n",
        "\r",
        "#note",
    ]
    texts += ["좋아요 👍", "x" * 50_000, "NA", "", None]
    rows = [
        (2**63 - 1 - n, text, float("-inf"), datetime(2024, 3, 10, 2, 30, 0, n))
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 4],
        "id bigint, text string, amount double, time timestamp_ntz",
    )
    path = str(tmp_path / "table")
    write_csv(df, path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(df, path)
    publish_csv(df, path)
    assert [row["text"] for row in read_csv_parts(path)] == [
        text or "" for text in [*texts, None]
    ]
    assert_rows_equal(read_csv(spark, path, df.schema, verbatim=True), df.collect())
    assert read_csv(spark, path).dropna(subset="text").count() == len(texts) - 3
