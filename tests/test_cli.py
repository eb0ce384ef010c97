"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from loadcast.cli import build_parser, main
from loadcast.jobs import all_jobs
from tests.books import contract, profile
from tests.comparison import values


def test_every_job_is_listed_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_options_are_passed_to_job(spark, books, output):
    folder = books(contracts=[contract(1, recalc=0)], usage_profile=profile(1))
    options = [
        "--run-time",
        "2016-07-01T00:00",
        "--calendar",
        "2016-07:2016-08",
        "--full",
    ]
    main(["rollup_fixed", folder, *options, "--save", output])
    assert values(spark.read.parquet(output), "mo", "tot_usg") == [(7, 1000), (8, 900)]


def test_run_time_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["ingest_enrollments", "books"])
    assert "required: --run-time" in capsys.readouterr().err
