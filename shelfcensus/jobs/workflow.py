"""Resumable workflows that compute only the missing reports.

An output is complete once its write has finished, even if it has no rows. Partial output from an
interrupted job is recomputed and overwritten.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import age_years
from shelfcensus.jobs import reports
from shelfcensus.jobs.reports import (
    REPORT_LAYOUTS,
    InputPaths,
    read_report,
    write_report,
)
from shelfcensus.operators.joins import prefilter
from shelfcensus.operators.people import aggregate_demographics
from shelfcensus.plans.reports import recipes
from shelfcensus.session import run_concurrently
from shelfcensus.sources import schemas
from shelfcensus.sources.delimited import read_input
from shelfcensus.storage import (
    list_complete_folders,
    is_complete,
    materialize,
    create_scratch_folder,
    scratch_scope,
    checkpoint_to_scratch,
)

_log = logging.getLogger(__name__)


def get_or_compute_report(
    spark: SparkSession,
    report: str,
    path: str,
    compute: Callable[[], DataFrame],
    rebuild: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Return the report at ``path``, calling ``compute`` only if it is incomplete or ``rebuild`` is set."""
    if rebuild or not is_complete(spark, path):
        with scratch_scope(spark):
            write_report(compute(), report, path, single_file)
    return read_report(spark, report, path)


def materialized_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the price report, then read it from the stored table as a downstream step would."""

    def fail_on_recompute() -> DataFrame:
        raise RuntimeError(f"the table at {scratch_dir} was not reused")

    scratch_dir = create_scratch_folder(spark, "step")
    materialize(
        spark, scratch_dir, partial(recipes.recipe_price_report, spark, data_dir)
    )
    return materialize(spark, scratch_dir, fail_on_recompute)


def run_workflow(
    spark: SparkSession,
    wanted: str,
    report_day: date,
    inputs: InputPaths,
    output_dir: str,
    single_file: bool = True,
    rebuild: bool = False,
    on_step: Callable[[str, str], None] = partial(_log.info, "%s: %s"),
) -> DataFrame:
    """Build the ``wanted`` report and its upstream reports, skipping any whose output is complete.

    ``rebuild`` disables skipping. ``on_step`` is called with each report's name and status: either
    ``skipped``, or ``started`` followed by ``ran``.
    """
    if wanted not in REPORT_LAYOUTS:
        raise ValueError(
            f"unknown report {wanted!r}; choose from {', '.join(REPORT_LAYOUTS)}"
        )
    price_output, city_output, product_output = (
        f"{output_dir}/{report}" for report in REPORT_LAYOUTS
    )
    steps = {
        "price_stat": (
            reports.run_price_stat,
            [inputs.watchlist, inputs.prices],
            price_output,
        ),
        "city_demography": (
            reports.run_city_demography,
            [
                report_day,
                price_output,
                inputs.prices,
                inputs.city_codes,
                inputs.cities,
                inputs.demography,
            ],
            city_output,
        ),
        "product_stat": (
            reports.run_product_stat,
            [city_output, inputs.prices, inputs.cities, inputs.products],
            product_output,
        ),
    }
    for report, (job, args, output) in steps.items():
        if is_complete(spark, output) and not rebuild:
            on_step(report, "skipped")
        else:
            on_step(report, "started")
            job(spark, *args, output, single_file)
            on_step(report, "ran")
        if report == wanted:
            break
    return read_report(spark, wanted, output)


def backfill_city_demography(
    spark: SparkSession,
    report_days: Sequence[date],
    watchlist: str,
    prices: str,
    city_codes: str,
    cities: str,
    demography: str,
    output_dir: str,
    rebuild: bool = False,
) -> list[date]:
    """Write the city report for each day without a complete output, or for every day if ``rebuild`` is set.

    Only ages depend on the report day, so cities are selected once and users are pre-aggregated by
    city, gender and birth date; each day then needs only one pass over those counts. Returns the days
    that were written.
    """
    partition_paths = {day: f"{output_dir}/report_day={day}" for day in report_days}
    pending_days = [
        day
        for day, path in partition_paths.items()
        if rebuild or not is_complete(spark, path)
    ]
    if not pending_days:
        return pending_days

    prices_df = read_input(spark, "prices", prices)
    price_stat_df = recipes.price_stat(
        read_input(spark, "watchlist", watchlist), prices_df
    )
    city_lookups = read_input(spark, "city_codes", city_codes), read_input(
        spark, "cities", cities
    )
    with scratch_scope(spark):
        places_df = checkpoint_to_scratch(
            recipes.find_below_average_places(price_stat_df, prices_df, *city_lookups)
        )
        city_ids_df = places_df.select(F.col("ok_city_id").alias("city_id"))
        users_df = prefilter(
            read_input(spark, "demography", demography), city_ids_df, "city_id"
        )
        user_counts_df = checkpoint_to_scratch(
            users_df.groupBy("city_id", "gender", "birth_date").count()
        )

        def write_daily_report(day: date) -> None:
            demographics_df = aggregate_demographics(
                user_counts_df,
                ["city_id"],
                age_years("birth_date", day),
                weight=F.col("count"),
            )
            write_report(
                recipes.build_place_profiles(places_df, demographics_df),
                "city_demography",
                partition_paths[day],
            )

        run_concurrently(
            spark, [partial(write_daily_report, day) for day in pending_days]
        )
    return pending_days


def read_backfill(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the complete partitions of a backfill as one DataFrame, including the report_day column."""
    layout = REPORT_LAYOUTS["city_demography"]
    partition_paths = [
        f"{output_dir}/{name}" for name in list_complete_folders(spark, output_dir)
    ]
    reader = spark.read.options(basePath=output_dir, **layout.options)
    df = reader.csv(
        partition_paths, schema=schemas.struct(layout.schema, report_day=schemas.DATE)
    )
    return df.select("report_day", *layout.schema.names)
