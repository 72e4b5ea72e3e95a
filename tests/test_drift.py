"""Tests for schema drift detection between two sets of exports."""

from cartlake.quality.drift import detect_schema_drift
from tests import csv_model
from tests.support import assert_rows_equal


def test_reports_each_change_type_against_stored_schema(spark, lake, tmp_path, caplog):
    # The files are synthetic, and the unparseable ones are deliberately malformed.
    previous_files = {
        "orders.csv": "order_id,customer_id,total_amount,note\n1,1,2,a\n",
        "reviews.csv": "rating\n",
    }
    current_files = {
        "orders.csv": "order_id,Customer_ID,total_amount,order_id,note\n1,1,2.5,x,a\n",
        "orders-2.csv": "total_amount,order_id\n3,2\n",
        "orders-3.csv": 'ignored\n"',
        "reviews.csv": "",
    }
    initial_drift_df = detect_schema_drift(
        spark, csv_model.write_files(tmp_path / "exports", previous_files), lake.root
    )
    assert_rows_equal(
        initial_drift_df.select("change_type", "warning").distinct(), [("added", False)]
    )
    expected = [
        ("orders", "order_id", "bigint", "bigint", "same", 0, False),
        ("orders", "customer_id", "bigint", None, "removed", 2, True),
        ("orders", "Customer_ID", None, "double", "added", 1, False),
        ("orders", "total_amount", "bigint", "double", "retyped", 0, True),
        ("orders", "note", "string", "string", "same", 1, False),
        ("reviews", "rating", "string", None, "removed", 0, True),
    ]
    assert_rows_equal(
        detect_schema_drift(
            spark, csv_model.write_files(tmp_path / "exports", current_files), lake.root
        ),
        expected,
    )
    assert_rows_equal(csv_model.column_drift(previous_files, current_files), expected)
    assert caplog.text.count("required column") == 3
