"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from shelfcensus.catalog import QUERIES
from shelfcensus.jobs import (
    editions,
    exports,
    loads,
    merges,
    refreshes,
    reports,
    workflow,
)
from shelfcensus.session import build_session
from shelfcensus.sources.schemas import TABLES
from shelfcensus.storage import write_table
from shelfcensus.streaming import alerts, cities, ingest, price_stats


def run_query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a query over a data folder and write the result as Parquet, or show its first rows if no output is set."""
    if name not in QUERIES:
        raise ValueError(f"unknown query {name!r}; the command 'queries' lists them")
    result_df = QUERIES[name](spark, data_dir)
    if output:
        write_table(result_df, output)
    else:
        result_df.show()


COMMANDS: dict[str, Callable[..., Any]] = {
    "price-stat": reports.run_price_stat,
    "city-demography": reports.run_city_demography,
    "product-stat": reports.run_product_stat,
    "all-reports": reports.run_all_reports,
    "workflow": workflow.run_workflow,
    "backfill": workflow.backfill_city_demography,
    "import-table": loads.import_table,
    "load-prices": loads.run_price_load,
    "load-demography": loads.run_demography_load,
    "dedup-demography": loads.run_demography_dedup,
    "clean-catalogue": loads.run_catalogue_cleanup,
    "export-products": exports.export_products,
    "export-price-lists": exports.export_price_lists,
    "export-weekly-snapshots": exports.export_weekly_snapshots,
    "merge-prices": merges.merge_prices,
    "merge-demography": merges.merge_demography,
    "refresh-price-stat": refreshes.refresh_price_stat,
    "refresh-city-history": refreshes.refresh_city_history,
    "refresh-reports": editions.refresh_reports,
    "stream-price-files": ingest.ingest_price_files,
    "stream-price-stat": price_stats.track_price_stat,
    "stream-weekly-price-stat": price_stats.track_weekly_price_stat,
    "stream-alerts": alerts.raise_alerts,
    "stream-city-profile": cities.track_city_profile,
    "stream-city-price-spread": cities.track_city_price_spread,
    "query": run_query,
}

# argparse settings for each supported parameter type. Parameters of other types keep their default.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "+"},
}

_INPUT_HELP = (
    "file or folder: delimited text for the reports and the backfill, otherwise Parquet"
)
_OPTION_HELP = {
    **dict.fromkeys(TABLES, _INPUT_HELP),
    "price_stat": "folder of the stored first report",
    "city_demography": "folder of the stored second report",
    "files": "file or folder of headerless delimited text",
    "landing": "folder in which new files arrive, each complete at once",
    "data_dir": "folder that holds each table as NAME.parquet",
    "table": "folder of the stored table; for an import, the table's name",
    "quarantine": "folder for the updates that are set aside",
    "output": "folder to write to",
    "output_dir": "folder that gets a subfolder for each output",
    "wanted": f"one of {', '.join(reports.REPORT_LAYOUTS)}",
    "name": "as listed by the command 'queries'",
    "report_day": "the day that ages are counted to",
    "report_days": "the days that ages are counted to",
    "weeks": "replace only the weeks that start on these Mondays",
    "single_file": "write a report as one file, or else in parallel parts",
    "rebuild": "also replace outputs that are complete",
    "late_hours": "an update that is received later than this is set aside",
    "folders_are_files": "take each folder directly in the landing folder for the parts of one large file",
    "every": "keep running with this interval, such as '5 minutes'; by default stop when done",
    "files_per_batch": "further files wait for the next batch",
}


def _get_doc_summary(func: Callable[..., Any]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_options(parser: argparse.ArgumentParser, func: Callable[..., Any]) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                help=_OPTION_HELP[name],
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                **kwargs,
            )


def _build_arguments(
    func: Callable[..., Any], options: dict[str, Any]
) -> dict[str, Any]:
    kwargs = {}
    for name, parameter in inspect.signature(func).parameters.items():
        if is_dataclass(parameter.annotation):
            kwargs[name] = parameter.annotation(
                **_build_arguments(parameter.annotation, options)
            )
        elif name in options:
            kwargs[name] = options[name]
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        "shelfcensus", description="Retail price and city demography jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=_get_doc_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    subparsers.add_parser(
        "queries", help="List the queries, each with what it answers."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        print(
            "\n".join(
                f"{name:33}{_get_doc_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcensus").setLevel(logging.INFO)
    job = COMMANDS[command]
    job(build_session(f"shelfcensus {command}"), **_build_arguments(job, options))
