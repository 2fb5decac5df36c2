"""Test that the CLI parses options and passes them to the jobs."""

import inspect
from datetime import date

import pytest

from shelfcensus import cli
from shelfcensus.catalog import QUERIES
from shelfcensus.jobs.reports import InputPaths
from shelfcensus.streaming.runner import TriggerConfig
from tests.support import (
    assert_matches_sql,
    read_file_fields,
    list_part_files,
    write_text,
)

INPUT_OPTIONS = "--watchlist w --prices p --city-codes k --cities c --demography d"


@pytest.fixture
def arguments_of(spark, monkeypatch):
    """Return a function that runs a command with its job stubbed and returns the captured arguments."""

    def run_command(command_line: str) -> dict:
        command = command_line.split()[0]
        captured_args = {}

        def stub_job(session, **kwargs):
            captured_args.update(
                stub_job.__signature__.bind(session, **kwargs).arguments
            )

        stub_job.__signature__, stub_job.__doc__ = (
            inspect.signature(cli.COMMANDS[command]),
            "Records.",
        )
        monkeypatch.setitem(cli.COMMANDS, command, stub_job)
        cli.main(command_line.split())
        return captured_args

    return run_command


def test_parses_paths_dates_and_flags(arguments_of):
    path_options = f"{INPUT_OPTIONS} --products n --output-dir o"
    args = arguments_of(
        f"all-reports --report-day 2022-10-26 {path_options} --no-single-file"
    )
    assert args["inputs"] == InputPaths("w", "p", "k", "c", "d", "n")
    assert (args["report_day"], args["output_dir"], args["single_file"]) == (
        date(2022, 10, 26),
        "o",
        False,
    )


def test_parses_date_lists(arguments_of):
    args = arguments_of(
        f"backfill --report-days 2022-08-26 2022-09-26 {INPUT_OPTIONS} --output-dir o"
    )
    assert (args["report_days"], args["rebuild"]) == (
        [date(2022, 8, 26), date(2022, 9, 26)],
        False,
    )


def test_parses_streaming_trigger_config(arguments_of):
    assert arguments_of(
        "stream-price-files --landing l --output o --files-per-batch 3"
    )["pace"] == TriggerConfig("", 3)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_reports_missing_required_options(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    assert "required: --" in capsys.readouterr().err


def test_price_report_end_to_end(spark, tmp_path):
    watchlist_path = write_text(tmp_path / "watchlist", "watchlist", [(1,)])
    prices_path = write_text(tmp_path / "prices", "prices", [(1, 1, 1.0), (2, 1, 1.01)])
    cli.main(
        [
            "price-stat",
            "--watchlist",
            watchlist_path,
            "--prices",
            prices_path,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    (part_file,) = list_part_files(tmp_path / "out")
    assert read_file_fields(part_file) == [
        ["product_id", "min_price", "max_price", "price_avg"],
        ["1", "1.0", "1.01", "1.01"],
    ]


def test_query_command_writes_parquet_table(spark, statements, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "city_profile",
            "--data-dir",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), statements["city_profile"], awkward_dir
    )


def test_queries_are_listed(capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
