"""Jobs that read delimited input files and write the three reports as ';'-delimited files with a header.

Each report is written as a single file by default. The price report has one row per watchlist product;
if that is too large for one file, ``single_file=False`` writes part files in parallel.
"""

from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcensus.plans.reports import recipes
from shelfcensus.session import run_concurrently
from shelfcensus.sources import schemas
from shelfcensus.sources.delimited import (
    TextLayout,
    read_delimited,
    read_input,
    write_delimited,
)
from shelfcensus.storage import (
    releases_scratch,
    create_scratch_folder,
    scratch_scope,
    checkpoint_to_scratch,
)

REPORT_LAYOUTS = {
    "price_stat": TextLayout(schemas.PRICE_STAT, ";", header=True),
    "city_demography": TextLayout(schemas.CITY_DEMOGRAPHY, ";", header=True),
    "product_stat": TextLayout(schemas.PRODUCT_STAT, ";", header=True),
}


@dataclass(frozen=True)
class InputPaths:
    """Paths to the six headerless text inputs; each is a file or a directory of files."""

    watchlist: str
    prices: str
    city_codes: str
    cities: str
    demography: str
    products: str


def _read_inputs(spark: SparkSession, **paths: str) -> dict[str, DataFrame]:
    return {name: read_input(spark, name, path) for name, path in paths.items()}


def read_report(spark: SparkSession, report: str, path: str) -> DataFrame:
    """Read the named report from ``path`` using its fixed schema."""
    return read_delimited(spark, path, REPORT_LAYOUTS[report])


def write_report(
    rows: DataFrame, report: str, path: str, single_file: bool = True
) -> DataFrame:
    """Overwrite the report at ``path`` and read it back. The city report is sorted by user count, descending."""
    sort_order = recipes.city_report_order() if report == "city_demography" else []
    write_delimited(
        rows, path, REPORT_LAYOUTS[report], order_by=sort_order, single_file=single_file
    )
    return read_report(rows.sparkSession, report, path)


def run_price_stat(
    spark: SparkSession,
    watchlist: str,
    prices: str,
    output: str,
    single_file: bool = True,
) -> DataFrame:
    """Write the minimum, maximum and mean price of every watchlist product."""
    report_df = recipes.price_stat(
        **_read_inputs(spark, watchlist=watchlist, prices=prices)
    )
    return write_report(report_df, "price_stat", output, single_file)


def run_city_demography(
    spark: SparkSession,
    report_day: date,
    price_stat: str,
    prices: str,
    city_codes: str,
    cities: str,
    demography: str,
    output: str,
    single_file: bool = True,
) -> DataFrame:
    """Write user, age and gender statistics for cities with prices below the stored price report's averages."""
    inputs = _read_inputs(
        spark,
        prices=prices,
        city_codes=city_codes,
        cities=cities,
        demography=demography,
    )
    with scratch_scope(spark):
        report_df = recipes.city_demography(
            read_report(spark, "price_stat", price_stat),
            **inputs,
            report_day=report_day,
        )
        return write_report(report_df, "city_demography", output, single_file)


def run_product_stat(
    spark: SparkSession,
    city_demography: str,
    prices: str,
    cities: str,
    products: str,
    output: str,
    single_file: bool = True,
) -> DataFrame:
    """Write the cheapest and most expensive products for cities with extreme values in the stored city report."""
    inputs = _read_inputs(spark, prices=prices, cities=cities, products=products)
    with scratch_scope(spark):
        report_df = recipes.product_stat(
            read_report(spark, "city_demography", city_demography), **inputs
        )
        return write_report(report_df, "product_stat", output, single_file)


def run_all_reports(
    spark: SparkSession,
    report_day: date,
    inputs: InputPaths,
    output_dir: str,
    single_file: bool = True,
) -> dict[str, DataFrame]:
    """Write all three reports to directories named after them, passing each result directly to the next step.

    Every report scans the prices, so they are parsed once and checkpointed to a scratch table.
    """
    tables = _read_inputs(spark, **asdict(inputs))
    with scratch_scope(spark):
        tables["prices"] = checkpoint_to_scratch(tables["prices"])
        report_dfs = recipes.build_all_reports(**tables, report_day=report_day)
        writes = [
            partial(write_report, df, name, f"{output_dir}/{name}", single_file)
            for name, df in report_dfs.items()
        ]
        return dict(zip(report_dfs, run_concurrently(spark, writes)))


@releases_scratch
def city_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city report as one sorted ';'-delimited file and read it back, as the product job would."""
    report_df = recipes.recipe_city_demography(spark, data_dir)
    return write_report(
        report_df, "city_demography", create_scratch_folder(spark, "report")
    )
