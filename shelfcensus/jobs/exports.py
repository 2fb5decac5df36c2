"""Export jobs for downstream consumers: the product catalogue, price lists and weekly snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.operators.ordering import numbered_in_place
from shelfcensus.plans.feeds.weeks import forward_fill_weekly_prices
from shelfcensus.plans.pricing.shelves import filter_complete_prices
from shelfcensus.session import get_shuffle_partitions
from shelfcensus.sources import schemas
from shelfcensus.sources.delimited import TextLayout, read_delimited, write_delimited
from shelfcensus.sources.tables import read_parquet, table_path
from shelfcensus.storage import releases_scratch, create_scratch_folder, write_table

CATALOGUE_LAYOUT = TextLayout(schemas.PRODUCTS, ";", header=True)
PRICE_LIST_LAYOUT = TextLayout(schemas.PRICE_LIST, ";", header=True)

# Part file numbers have five digits; beyond that, file names no longer sort in partition order.
_MAX_PARTS = 100_000


def export_products(spark: SparkSession, products: str, output: str) -> DataFrame:
    """Export the catalogue as ';'-delimited text. Names round-trip unchanged, except that empty ones become null."""
    write_delimited(read_parquet(spark, products, "products"), output, CATALOGUE_LAYOUT)
    return read_delimited(spark, output, CATALOGUE_LAYOUT)


def product_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the catalogue, including names with special characters, through the text export."""
    return export_products(
        spark,
        table_path(data_dir, "products"),
        create_scratch_folder(spark, "catalogue"),
    )


def export_price_lists(spark: SparkSession, prices: str, output: str) -> None:
    """Export price lists as ';'-delimited files partitioned by city, with rows numbered by descending price.

    Rows are range-partitioned across all cities, so a large city such as the capital is written by many
    tasks. Reading its files in name order preserves the sort order.
    """
    prices_df = filter_complete_prices(
        read_parquet(spark, prices, "prices")
    ).withColumn("origin", F.spark_partition_id())
    sort_cols = [F.asc("city_id"), F.desc("price"), F.asc("product_id")]
    # Use the source partition id as a tiebreaker so a long run of identical rows can span partitions.
    partitioned_df = prices_df.repartitionByRange(
        min(get_shuffle_partitions(spark), _MAX_PARTS), *sort_cols, "origin"
    )
    with numbered_in_place(
        partitioned_df.drop("origin").sortWithinPartitions(*sort_cols),
        "city_id",
        "line_no",
    ) as lines_df:
        write_delimited(lines_df, output, PRICE_LIST_LAYOUT, partition_by=["city_id"])


def read_price_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported price lists into a single DataFrame."""
    schema = schemas.struct(PRICE_LIST_LAYOUT.schema, city_id=schemas.LONG)
    return (
        spark.read.options(**PRICE_LIST_LAYOUT.options)
        .csv(path, schema=schema)
        .select("city_id", *PRICE_LIST_LAYOUT.schema.names)
    )


@releases_scratch
def city_price_lists_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each city's full price list in descending price order and read it back."""
    output_dir = create_scratch_folder(spark, "price-lists")
    export_price_lists(spark, table_path(data_dir, "prices"), output_dir)
    return read_price_lists(spark, output_dir)


def export_weekly_snapshots(
    spark: SparkSession, price_updates: str, output: str, weeks: Sequence[date] = ()
) -> DataFrame:
    """Export end-of-week price snapshots as Parquet, partitioned by week.

    If ``weeks`` lists week start dates (Mondays), only those partitions are overwritten.
    """
    snapshots_df = forward_fill_weekly_prices(
        read_parquet(spark, price_updates, "price_updates")
    )
    if not weeks:
        return write_table(snapshots_df, output, partition_by=["week_start"])
    for week_start in weeks:
        week_df = snapshots_df.where(F.col("week_start") == week_start).drop(
            "week_start"
        )
        write_table(week_df, f"{output}/week_start={week_start}")
    return (
        spark.read.schema(snapshots_df.schema)
        .parquet(output)
        .select(snapshots_df.columns)
    )


def weekly_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-week price snapshots, forward-filled across weeks with no observations."""
    return export_weekly_snapshots(
        spark,
        table_path(data_dir, "price_updates"),
        create_scratch_folder(spark, "weeks"),
    )
