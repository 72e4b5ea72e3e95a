"""End-to-end CLI tests, from a directory of synthetic exports to published tables."""

from pathlib import Path

import pytest

from cartlake.cli import main
from cartlake.session import get_shared_dir
from tests.csv_model import write_files

ORDERS_CSV = "order_id,customer_id,order_date,total_amount\n1,1,01/02/2024,10\n2,1,29/02/2024,5\n"


def test_commands_clean_up_intermediate_tables(spark, lake, tmp_path, capsys):
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    assert (
        main(
            [
                "drift",
                write_files(tmp_path / "exports", {"orders.csv": ORDERS_CSV}),
                "--lake",
                lake.root,
            ]
        )
        == 0
    )
    assert "added" in capsys.readouterr().out
    assert main(["compact", lake.path("tables/raw_columns")]) == 0
    assert set(Path(get_shared_dir(spark)).iterdir()) == paths_before


@pytest.mark.parametrize(("command", "entry"), [("stream", "match_order_lines")])
def test_help_lists_available_jobs(capsys, command, entry):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert entry in capsys.readouterr().out
