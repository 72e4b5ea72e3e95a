"""Test the command-line interface on synthetic documents."""

from pathlib import Path

import pytest

from cartlake.llm.cli import JOBS, main
from cartlake.session import get_shared_dir
from tests.llm.support import documents, write_table
from tests.support import assert_rows_equal


def test_job_writes_output_and_cleans_up_intermediate_tables(spark, tmp_path):
    shared_dir = Path(get_shared_dir(spark))
    output_path = str(tmp_path / "groups")
    entries_before = set(shared_dir.iterdir())
    main(
        [
            "exact_dedup",
            write_table(tmp_path, documents({1: "Same", 2: "same", 3: "other"})),
            output_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_path).select("doc_id", "keep_id"),
        [(1, 2), (2, 2), (3, 3)],
    )
    assert set(shared_dir.iterdir()) == entries_before


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
