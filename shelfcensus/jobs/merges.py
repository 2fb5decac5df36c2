"""Merge the change feeds into the stored price and user tables in monthly batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcensus.session import run_concurrently
from shelfcensus.sources.journal import Journal
from shelfcensus.sources.merged import PRICE_FEED, PROFILE_FEED, MergedTable
from shelfcensus.sources.tables import read_parquet, table_path
from shelfcensus.storage import create_scratch_folder, write_table


def get_pending_labels(labels: list[str], processed_labels: list[str]) -> list[str]:
    """Return the batch labels that have not been processed yet, in sorted order."""
    return sorted(set(labels) - set(processed_labels))


def register_feed(
    table: MergedTable, initial_df: DataFrame, feed_df: DataFrame
) -> tuple[Journal, list[str]]:
    """Initialize the table if it is new and record the feed in its journal. Return the journal and all batch labels."""
    spark = feed_df.sparkSession
    journal = Journal(spark, f"{table.versions.path}/journal", feed_df.schema)
    batch_labels, _ = run_concurrently(
        spark, [partial(journal.record, feed_df), partial(table.start_from, initial_df)]
    )
    return journal, batch_labels


def merge_prices(
    spark: SparkSession, prices: str, price_updates: str, table: str, quarantine: str
) -> DataFrame:
    """Incrementally merge the price feed into the table, quarantining updates with an incomplete key."""
    target = MergedTable(spark, table, PRICE_FEED)
    feed_df = read_parquet(spark, price_updates, "price_updates")
    journal, batch_labels = register_feed(
        target, read_parquet(spark, prices, "prices"), feed_df
    )
    pending_batches = {
        label: journal.read([label])
        for label in get_pending_labels(batch_labels, target.versions.labels())
    }

    def write_quarantine(label: str) -> None:
        write_table(
            pending_batches[label].where(~PRICE_FEED.has_key()),
            f"{quarantine}/delivery={label}",
        )

    run_concurrently(
        spark, [partial(write_quarantine, label) for label in pending_batches]
    )
    for label, updates_df in pending_batches.items():
        target.apply(label, updates_df)
    return target.read()


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table after applying all upserts and deletes from the change feed."""
    output_dir = create_scratch_folder(spark, "prices")
    input_paths = table_path(data_dir, "prices"), table_path(data_dir, "price_updates")
    return merge_prices(
        spark, *input_paths, f"{output_dir}/table", f"{output_dir}/quarantine"
    )


def merge_demography(
    spark: SparkSession, demography: str, demography_updates: str, table: str
) -> DataFrame:
    """Incrementally merge the profile feed into the user table."""
    target = MergedTable(spark, table, PROFILE_FEED)
    feed_df = read_parquet(spark, demography_updates, "demography_updates")
    journal, batch_labels = register_feed(
        target, read_parquet(spark, demography, "demography"), feed_df
    )
    for label in get_pending_labels(batch_labels, target.versions.labels()):
        target.apply(label, journal.read([label]))
    return target.read()


def demography_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after merging all profile updates, new accounts and account closures."""
    input_paths = table_path(data_dir, "demography"), table_path(
        data_dir, "demography_updates"
    )
    return merge_demography(spark, *input_paths, create_scratch_folder(spark, "users"))
