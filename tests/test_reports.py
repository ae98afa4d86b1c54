"""Tests for reading and writing the CSV reports used by dashboards."""

import pytest
from pyspark.errors import PySparkException

from stayscout.operators import dashboard
from stayscout.operators.investment import REPORT_SCHEMA
from stayscout.operators.pulse import PULSE_SCHEMA
from stayscout.sources.reports import read_report, write_report
from tests.support import assert_same_rows


def test_missing_or_empty_directory_returns_no_rows(spark, tmp_path, caplog):
    for report_dir in (tmp_path, tmp_path / "missing"):
        pulse_df = read_report(spark, str(report_dir), PULSE_SCHEMA)
        assert (
            dashboard.history(pulse_df).isEmpty()
            and dashboard.latest_card(pulse_df).isEmpty()
        )
    assert caplog.text.count("There is no report") == 2


def test_reads_all_csv_files_and_logs_missing_centre_columns(spark, tmp_path, caplog):
    (tmp_path / "one.csv").write_text('zone_id,market_status\n1,"a, b"\n')
    (tmp_path / "two.csv").write_text("zone_id,market_status\n2,\n")
    (tmp_path / "notes.txt").write_text("not\na report\n")
    markers_df = dashboard.zone_markers(
        read_report(spark, str(tmp_path), REPORT_SCHEMA)
    )
    actual_df = markers_df.select("zone_id", "latitude", "market_status")
    assert_same_rows(actual_df, [(1, None, "a, b"), (2, None, None)])
    assert "lacks the columns center_lat, center_lon" in caplog.text


def test_failed_overwrite_preserves_previous_report(spark, tmp_path):
    for row_count in (2, 3):
        write_report(spark.range(row_count), str(tmp_path), "id")
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
    with pytest.raises(PySparkException):
        write_report(failing_df, str(tmp_path), "id")
    assert [file.read_text() for file in tmp_path.rglob("*.csv")] == ["id\n0\n1\n2\n"]
    assert read_report(spark, str(tmp_path), "id long").count() == 3
