"""Tests that the CLI exposes every job and forwards its options."""

import pytest

from grantlens import cli
from grantlens.jobs import JOBS
from grantlens.sources.tables import read_published


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert "input_dir" in capsys.readouterr().out
    assert "leaver_access" in parser.format_help()


def test_policy_options_are_forwarded_to_job_that_writes_output(
    spark, tidy, tmp_path, capsys
):
    options = [
        "--as-of",
        "2026-09-03",
        "--dormant-days",
        "181",
        "--exempt-owners",
        "IT Ops",
        "Sales",
    ]
    cli.main(["audit_suite", tidy, "--output-dir", str(tmp_path), *options])
    assert "entitlements_per_application" in capsys.readouterr().out
    assert read_published(spark, str(tmp_path), "dormant_access").count() == 3
    assert read_published(spark, str(tmp_path), "mover_access").count() == 1


def test_save_options_write_job_result(spark, tidy, tmp_path):
    save_options = ["--save-to", str(tmp_path), "--save-as", "csv"]
    cli.main(["dormancy_threshold_sweep", tidy, "--limits", "1", "400", *save_options])
    saved_rows = read_published(
        spark, str(tmp_path), "dormancy_threshold_sweep"
    ).collect()
    assert [(row.min_days, row.assignments) for row in saved_rows] == [
        ("1", "43"),
        ("400", "1"),
    ]


@pytest.mark.parametrize(
    ("options", "message"),
    [(["--role-threshold", "70"], "between 0 and 1"), ([], "holds no table employees")],
)
def test_invalid_input_exits_with_one_line_error(
    spark, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["business_roles", str(tmp_path), *options])
    (line,) = capsys.readouterr().err.splitlines()
    assert message in line
