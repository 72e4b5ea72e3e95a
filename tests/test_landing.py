"""Tests for landing synthetic export files and listing the raw zone."""

import hashlib
from pathlib import Path

import pytest

from cartlake.errors import LandingError, NoInputError
from cartlake.sources.landing import land_files, raw_inventory
from tests.csv_model import write_files
from tests.support import assert_rows_equal

LANDED_FILES = {
    "orders-1 (copy)%20.csv": '\ufeffa,b\r\n"unclosed',
    "empty.csv": "",
    "_coupons.csv": "é\n",
    "big.csv": "x" * 5_000_000,
}
IGNORED_FILES = dict.fromkeys(
    [
        "orders.CSV",
        "orders.csv.tmp",
        "archive/deep/orders.csv",
        "folder.csv/inner.csv.gz",
    ],
    "a",
)


def test_csv_files_are_copied_byte_for_byte_and_overwrite_existing_files(
    spark, tmp_path
):
    source_dir = write_files(tmp_path / "my exports", LANDED_FILES | IGNORED_FILES)
    raw_zone = Path(
        write_files(
            tmp_path / "my lake" / "raw-data", {"empty.csv": "an earlier export"}
        )
    )
    expected = [
        (
            f"raw-data/{name}",
            len(text.encode()),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for name, text in LANDED_FILES.items()
    ]
    for _ in range(2):
        assert_rows_equal(land_files(spark, source_dir, str(raw_zone.parent)), expected)
    assert {
        file.name: file.read_bytes().decode() for file in raw_zone.iterdir()
    } == LANDED_FILES


def test_failed_copy_does_not_block_other_files(spark, lake, tmp_path, caplog):
    source_dir = write_files(
        tmp_path / "exports", {"a.csv": "1", "blocked.csv": "2", "c.csv": "3"}
    )
    write_files(lake.raw_zone, {"blocked.csv/in-the-way": ""})
    with pytest.raises(LandingError, match="1 of 3 files"):
        land_files(spark, source_dir, lake.root)
    assert sorted(
        file.name for file in Path(lake.raw_zone).iterdir() if file.is_file()
    ) == ["a.csv", "c.csv"]
    assert "could not land blocked.csv" in caplog.text


@pytest.mark.parametrize("files", [{}, IGNORED_FILES], ids=["absent", "no-csv"])
def test_landing_requires_source_directory_with_csv_files(spark, lake, tmp_path, files):
    with pytest.raises(NoInputError):
        land_files(spark, write_files(tmp_path / "exports", files), lake.root)


def test_inventory_lists_all_files_except_metadata(spark, lake):
    files = LANDED_FILES | IGNORED_FILES
    write_files(lake.raw_zone, files | {"_SUCCESS": "", "archive/.orders.csv.crc": "x"})
    sizes = {f"raw-data/{name}": len(text.encode()) for name, text in files.items()}
    expected = [
        (key, size, size / 2**20, len(sizes), sum(sizes.values()) / 2**20)
        for key, size in sizes.items()
    ]
    assert_rows_equal(raw_inventory(spark, lake.root), expected)


def test_inventory_raises_on_empty_raw_zone(spark, lake):
    Path(lake.raw_zone, "archive").mkdir(parents=True)
    with pytest.raises(NoInputError, match="no file"):
        raw_inventory(spark, lake.root)
