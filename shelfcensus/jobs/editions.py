"""Refresh all three reports from both change feeds and publish them atomically as a numbered edition.

Edition N stores its three reports in ``reports/N`` and its diff against the previous edition in ``changes/N``.
The diff is written last, and its completion commits the edition. Published editions are immutable, so
readers always see a consistent set of reports, even after an interrupted run.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import REPORT_DAY
from shelfcensus.jobs.merges import merge_demography, merge_prices
from shelfcensus.jobs.reports import REPORT_LAYOUTS, read_report, write_report
from shelfcensus.plans.reports.recipes import (
    REPORT_INPUTS,
    build_all_reports,
    union_reports,
)
from shelfcensus.session import run_concurrently
from shelfcensus.sources.tables import read_tables, table_path
from shelfcensus.storage import (
    list_complete_folders,
    create_scratch_folder,
    scratch_scope,
    checkpoint_to_scratch,
    write_table,
)

Reports = dict[str, DataFrame]


def diff_reports(old: Reports, new: Reports) -> DataFrame:
    """Return the report rows whose occurrence counts differ between editions, with ``old_cnt`` and ``new_cnt``."""
    df = (
        union_reports(old)
        .withColumn("is_new", F.lit(False))
        .union(union_reports(new).withColumn("is_new", F.lit(True)))
    )
    counts = F.count_if(~F.col("is_new")).alias("old_cnt"), F.count_if("is_new").alias(
        "new_cnt"
    )
    return (
        df.groupBy(df.drop("is_new").columns).agg(*counts).where("old_cnt != new_cnt")
    )


def get_published_edition(spark: SparkSession, output_dir: str) -> str | None:
    """Return the latest edition number as it appears in folder names, or None if nothing is published yet."""
    return max(list_complete_folders(spark, f"{output_dir}/changes"), default=None)


def read_edition(spark: SparkSession, output_dir: str, edition: str) -> Reports:
    """Read the three reports of an edition, keyed by name."""
    return {
        name: read_report(spark, name, f"{output_dir}/reports/{edition}/{name}")
        for name in REPORT_LAYOUTS
    }


def _publish_edition(
    reports: Reports,
    changes_df: DataFrame,
    output_dir: str,
    number: int,
    single_file: bool,
) -> str:
    edition = f"{number:06d}"
    paths = {name: f"{output_dir}/reports/{edition}/{name}" for name in reports}
    write_tasks = [
        partial(write_report, df, name, paths[name], single_file)
        for name, df in reports.items()
    ]
    run_concurrently(changes_df.sparkSession, write_tasks)
    write_table(changes_df, f"{output_dir}/changes/{edition}")
    return edition


def refresh_reports(
    spark: SparkSession,
    report_day: date,
    data_dir: str,
    output_dir: str,
    single_file: bool = True,
) -> DataFrame:
    """Merge both feeds, and publish the three reports as a new edition if any of their rows has changed.

    The first run also publishes edition 0, built from the tables before any updates. Returns the current
    edition's diff. The job is idempotent: a rerun writes nothing and returns the same result.
    """
    tables = dict(zip(REPORT_INPUTS, read_tables(spark, data_dir, *REPORT_INPUTS)))
    get_path = partial(table_path, data_dir)
    price_paths = f"{output_dir}/prices", f"{output_dir}/quarantine"

    def get_or_create_edition() -> str:
        if edition := get_published_edition(spark, output_dir):
            return edition
        baseline = build_all_reports(**tables, report_day=report_day)
        return _publish_edition(
            baseline,
            diff_reports(baseline, baseline).limit(0),
            output_dir,
            0,
            single_file,
        )

    tasks = [
        get_or_create_edition,
        partial(
            merge_prices,
            spark,
            get_path("prices"),
            get_path("price_updates"),
            *price_paths,
        ),
        partial(
            merge_demography,
            spark,
            get_path("demography"),
            get_path("demography_updates"),
            f"{output_dir}/demography",
        ),
    ]
    with scratch_scope(spark):
        edition, prices_df, users_df = run_concurrently(spark, tasks)
        merged_tables = {
            "prices": checkpoint_to_scratch(prices_df.drop("update_id")),
            "demography": users_df,
        }
        new_reports = build_all_reports(**tables | merged_tables, report_day=report_day)
        changes_df = checkpoint_to_scratch(
            diff_reports(read_edition(spark, output_dir, edition), new_reports)
        )
        if not changes_df.isEmpty():
            edition = _publish_edition(
                new_reports, changes_df, output_dir, int(edition) + 1, single_file
            )
    return spark.read.schema(changes_df.schema).parquet(
        f"{output_dir}/changes/{edition}"
    )


def reports_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the two change feeds add to or remove from the three reports."""
    return refresh_reports(
        spark, REPORT_DAY, data_dir, create_scratch_folder(spark, "editions")
    )
