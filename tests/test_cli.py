"""Tests for the command-line interface."""

import pytest

from martwright.cli import main
from martwright.jobs import JOBS
from tests.support import assert_matches_reference


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


def test_run_writes_complete_job_output(spark, odd_folder, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "sales_by_line_quarter",
                "--landing",
                odd_folder,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_reference(
        spark.read.parquet(output_path), odd_folder, "sales_by_line_quarter"
    )


def test_create_append_and_reset_staging(spark, tmp_path):
    def run_staging_command(command, *args):
        return main(
            [
                "--staging-name",
                "typed_in",
                command,
                "--staging",
                str(tmp_path / "staging"),
                *args,
            ]
        )

    (tmp_path / "forecast.csv").write_text(
        "product_number,year,month,expected_volume\n1,2020,1,5\n"
    )
    assert run_staging_command("create-staging") == 0
    assert (
        run_staging_command(
            "append-feed", "product_forecast", str(tmp_path / "forecast.csv")
        )
        == 0
    )
    assert spark.table("typed_in.product_forecast").count() == 1
    assert run_staging_command("reset-staging") == 0
    assert spark.table("typed_in.product_forecast").isEmpty()


def test_check_feed_validates_without_loading(spark, tmp_path, caplog):
    path = tmp_path / "forecast.csv"
    path.write_text("product_number,year,month,expected_volume\n1,2020,1,n/a\n")
    assert main(["check-feed", "product_forecast", str(path)]) == 1
    assert "line 2, column expected_volume: not_whole" in caplog.text


def test_rejected_source_returns_nonzero_exit_code(spark, refused_folder, tmp_path):
    args = [
        "refresh-staging",
        "--landing",
        refused_folder,
        "--staging",
        str(tmp_path / "staging"),
    ]
    assert main(["--staging-name", "refused", *args]) == 1


def test_refresh_requires_all_sources(tmp_path):
    with pytest.raises(SystemExit):
        main(["refresh-staging", "--staging", str(tmp_path), "--sales", "sales.sqlite"])


def test_failed_cycle_is_audited_and_leaves_warehouse_unchanged(
    spark, refused_folder, tmp_path
):
    database_args = ["--staging-name", "cycle_staging", "--warehouse-name", "cycled"]
    path_args = [
        "--landing",
        refused_folder,
        "--staging",
        str(tmp_path / "one"),
        "--warehouse",
        str(tmp_path / "other"),
    ]
    assert (
        main([*database_args, "run-cycle", *path_args, "--load-date", "2024-03-01"])
        == 1
    )
    (audit_row,) = spark.table("cycled_audit.cycle_audit").collect()
    assert (str(audit_row.load_date), audit_row.status, audit_row.failed_source) == (
        "2024-03-01",
        "failed",
        "sales",
    )
    assert (
        "repeated_keys" in audit_row.error
        and spark.sql("SHOW TABLES IN cycled").filter("NOT isTemporary").isEmpty()
    )
