"""Load raw input files into clean, typed tables.

A load parses each line once, and a single write routes it to the ``outcome=loaded`` or ``outcome=quarantined``
partition of the output, so the table and its quarantine always come from the same run.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.plans.quality.catalogue import unique_products
from shelfcensus.plans.quality.repeats import deduplicate_users
from shelfcensus.plans.quality.validation import (
    OK,
    validate_price_lines,
    validate_profile_lines,
)
from shelfcensus.sources.delimited import read_input, read_lines
from shelfcensus.sources.tables import read_parquet, read_table, table_path
from shelfcensus.storage import create_scratch_folder, scratch_scope, write_table

LOADED, QUARANTINED = "loaded", "quarantined"


class LoadResult(NamedTuple):
    """The two outputs of a load. Each input line appears in exactly one of them, with its lineage columns."""

    table: DataFrame
    quarantine: DataFrame


def with_outcome(validated_df: DataFrame) -> DataFrame:
    """Add the ``outcome`` column. Loaded rows keep typed values; quarantined rows keep raw text and a ``reason``."""
    is_valid = F.col("status") == OK
    output_cols = {
        "line_text": F.when(~is_valid, F.col("line_text")),
        "reason": F.when(~is_valid, F.col("status")),
        "outcome": F.when(is_valid, LOADED).otherwise(QUARANTINED),
    }
    return validated_df.withColumns(output_cols).drop("status")


def split_by_outcome(lines_df: DataFrame) -> LoadResult:
    """Split stored lines into the typed table and the quarantine; each scans only its own partition."""
    loaded_df, quarantined_df = (
        lines_df.where(F.col("outcome") == outcome) for outcome in (LOADED, QUARANTINED)
    )
    lineage_cols = [
        name for name in ("line_id", "file_name") if name in lines_df.columns
    ]
    return LoadResult(
        loaded_df.drop("line_text", "reason", "outcome"),
        quarantined_df.select(*lineage_cols, "line_text", "reason"),
    )


def write_load_result(validated_df: DataFrame, output: str) -> LoadResult:
    """Overwrite both outputs, so that reruns are idempotent, and return them as stored."""
    return split_by_outcome(
        write_table(with_outcome(validated_df), output, partition_by=["outcome"])
    )


def run_price_load(spark: SparkSession, files: str, output: str) -> LoadResult:
    """Load raw price files into a Parquet table, and quarantine each invalid line with a reason."""
    return write_load_result(validate_price_lines(read_lines(spark, files)), output)


def run_demography_load(
    spark: SparkSession, report_day: date, files: str, output: str
) -> LoadResult:
    """Load raw profile files into a Parquet table, and quarantine each invalid line with a reason."""
    return write_load_result(
        validate_profile_lines(read_lines(spark, files), report_day), output
    )


def import_table(
    spark: SparkSession, table: str, files: str, data_dir: str
) -> DataFrame:
    """Import a table from delimited text into a data folder, using the same permissive parsing as the reports."""
    return write_table(read_input(spark, table, files), table_path(data_dir, table))


def run_demography_dedup(
    spark: SparkSession, demography: str, output: str
) -> DataFrame:
    """Deduplicate a Parquet table of overlapping profile exports, keeping the most complete row per user."""
    return write_table(
        deduplicate_users(read_parquet(spark, demography, "demography")), output
    )


def run_catalogue_cleanup(spark: SparkSession, products: str, output: str) -> DataFrame:
    """Deduplicate a Parquet catalogue to one row per product, and group the product ids that share a name."""
    with scratch_scope(spark):
        return write_table(
            unique_products(read_parquet(spark, products, "products")), output
        )


def _audit_load(validated_df: DataFrame) -> DataFrame:
    """Load into a scratch folder and return each line's status, read back from the stored outputs."""
    table, quarantined_df = write_load_result(
        validated_df, create_scratch_folder(validated_df.sparkSession, "load")
    )
    loaded_df = table.select(
        "line_id",
        F.lit(OK).alias("status"),
        *table.drop("line_id", "file_name").columns
    )
    return loaded_df.unionByName(
        quarantined_df.select("line_id", F.col("reason").alias("status")),
        allowMissingColumns=True,
    )


def price_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price line with its parsed values if loaded, or its quarantine reason."""
    return _audit_load(validate_price_lines(read_table(spark, data_dir, "price_lines")))


def demography_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw profile line with its parsed values if loaded, or its quarantine reason."""
    return _audit_load(
        validate_profile_lines(read_table(spark, data_dir, "demography_lines"))
    )


def demography_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, so that row counts equal user counts."""
    return run_demography_dedup(
        spark, table_path(data_dir, "demography"), create_scratch_folder(spark, "users")
    )


def product_catalogue_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its same-name group, so that name lookups don't duplicate report rows."""
    return run_catalogue_cleanup(
        spark,
        table_path(data_dir, "products"),
        create_scratch_folder(spark, "catalogue"),
    )
