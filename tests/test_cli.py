from datetime import date

import pytest

from stocktide.cli import discover_jobs, main
from tests.compare import to_sorted_tuples


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "dates")
    options = ["--fiscal-start-month", "4", "--holidays", "2024-05-01", "2024-12-25"]
    assert main(["dim_date", awkward_dir, "--output", output_path, *options]) == 0
    holidays_df = spark.read.parquet(output_path).filter("is_holiday")
    expected = [(date(2024, 5, 1), 2), (date(2024, 12, 25), 9)]
    assert to_sorted_tuples(holidays_df, "date_value", "fiscal_period") == expected


def test_naive_timestamp_is_parsed_as_utc(awkward_dir, capsys):
    assert main(["dq_freshness", awkward_dir, "--as-of", "2025-07-01T00:08"]) == 0
    assert "|7.0 " in capsys.readouterr().out


def test_failed_quality_gate_returns_nonzero_exit_code(awkward_dir):
    assert main(["dq_star_constraints", awkward_dir]) == 0
    assert main(["dq_star_constraints", awkward_dir, "--gate"]) == 1


def test_verify_restore_passes_only_if_restored_data_matches_original(
    awkward_dir, empty_dir
):
    command = ["verify_restore", awkward_dir, "--gate"]
    assert main([*command, "--restored-dir", awkward_dir]) == 0
    assert main([*command, "--restored-dir", empty_dir]) == 1
    with pytest.raises(SystemExit):
        main(command)
