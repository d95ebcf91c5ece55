import re
from pathlib import Path

import pytest

from tests.support.results import rows
from tillhouse.cli import discover_jobs, main

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert {"nightly_run", "stream_shopping_trips"} <= discover_jobs().keys()
    assert all(f"\n  {name}\n" in help_text for name in discover_jobs())


def test_job_catalogue_matches_discovered_jobs():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", catalogue, re.MULTILINE)) == sorted(
        discover_jobs()
    )


def test_arguments_set_output_path_and_export_result(spark, inputs, tmp_path):
    options = [
        "--mode",
        "prod",
        "--run-date",
        "2021-08-06",
        "--output-root",
        str(tmp_path / "out"),
    ]
    assert (
        main(
            [
                "customer_status",
                inputs(),
                *options,
                "--export",
                str(tmp_path / "export"),
            ]
        )
        == 0
    )
    assert (tmp_path / "out/prod/atlantic/core_transactions/2021-08-06").is_dir()
    assert rows(spark.read.parquet(str(tmp_path / "export"))) == [("Ann", 1, 1, 1)]


def test_dry_run_prints_rows_without_writing_output(inputs, tmp_path, capsys):
    options = ["--dry-run", "--output-root", str(tmp_path / "out")]
    assert main(["customer_status", inputs(), *options]) == 0
    assert "Ann" in capsys.readouterr().out
    assert not (tmp_path / "out").exists()


def test_errors_print_message_and_return_nonzero_exit_code(tmp_path, capsys):
    assert main(["rfm_segments", str(tmp_path), "--dry-run"]) == 1
    assert "rfm_segments has no option" in capsys.readouterr().err
    assert main(["stream_customer_status", str(tmp_path), "--every", "5 minutes"]) == 1
    assert "has no option every" in capsys.readouterr().err
    assert main(["nightly_run", str(tmp_path)]) == 1
    assert "--output-root" in capsys.readouterr().err
    assert main(["rfm_segments", str(tmp_path), "--output-root", str(tmp_path)]) == 1
    assert "txn_lines cannot be read" in capsys.readouterr().err
