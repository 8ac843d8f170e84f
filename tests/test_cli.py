from __future__ import annotations

import pytest

from firmatlas import cli
from firmatlas.jobs import find_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_all_jobs_have_docstrings_and_help_renders():
    assert all(job.__doc__ for job in find_jobs().values())
    assert "establishment_lookup" in cli.build_parser().format_help()


def test_parses_options_as_string_or_json():
    argv = [
        "company_name_search",
        "--source",
        "1",
        "--phrases",
        '["a b"]',
        "--month",
        "01",
    ]
    options = vars(cli.build_parser().parse_args(argv))
    assert (options["source"], options["phrases"], options["month"]) == (
        "1",
        ["a b"],
        "01",
    )
    assert "year" not in options


def test_save_option_writes_parquet(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "largest_branch_networks",
                "--source",
                awkward,
                "--top",
                "3",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 3


def test_failed_archive_returns_nonzero_exit_code(awkward):
    assert cli.main(["fetch_archives", "--source", awkward]) == 1
