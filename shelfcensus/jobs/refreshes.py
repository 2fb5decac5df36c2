"""Derived tables that are refreshed incrementally, one delivery at a time, for the affected keys only."""

from datetime import date
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.money import finite_or_null, is_finite
from shelfcensus.jobs.merges import get_pending_labels, register_feed
from shelfcensus.operators.changes import get_latest_records
from shelfcensus.operators.joins import (
    lookup_join,
    materialise_for_size_stats,
    prefilter,
)
from shelfcensus.operators.stats import merge_totals, price_totals, with_price_summary
from shelfcensus.plans.feeds.movers import get_place_events, build_place_periods
from shelfcensus.plans.pricing.shelves import get_watchlist_ids
from shelfcensus.sources import schemas
from shelfcensus.sources.journal import Journal, month_of
from shelfcensus.sources.merged import PRICE_FEED, MergedTable
from shelfcensus.sources.tables import read_parquet, table_path
from shelfcensus.sources.versioned import VersionedTable
from shelfcensus.storage import (
    releases_scratch,
    create_scratch_folder,
    scratch_scope,
    checkpoint_to_scratch,
)


def _refresh_price_stat(
    previous_df: DataFrame,
    watchlist: DataFrame,
    price_table: MergedTable,
    latest_updates_df: DataFrame,
) -> DataFrame:
    """Return the price report with ``latest_updates_df`` applied, reusing a previous report with fewer deliveries.

    Min and max aggregates cannot be retracted, so updated prices are aggregated separately from the much
    larger set of initial prices. The initial aggregates change only when a city updates a product for the
    first time, which changes updated_cnt, so initial prices are re-read only for those products.
    """
    updates_df = latest_updates_df.withColumn(
        "price", F.when(~F.col("is_deleted"), finite_or_null("price"))
    )
    totals = F.struct(*price_totals("price"))
    updated_totals_df = updates_df.groupBy("product_id").agg(
        F.count("*").alias("updated_cnt"), totals.alias("updated")
    )
    previous_totals_df = previous_df.select(
        "product_id", "updated_cnt", "initial", F.lit(True).alias("is_known")
    )
    watched_df = (
        get_watchlist_ids(watchlist)
        .join(updated_totals_df, "product_id", "left")
        .fillna({"updated_cnt": 0})
    )
    products_df = checkpoint_to_scratch(
        watched_df.join(previous_totals_df, ["product_id", "updated_cnt"], "left")
    )

    stale_ids_df = materialise_for_size_stats(
        products_df.where(F.col("is_known").isNull()).select("product_id")
    )
    if not stale_ids_df.isEmpty():
        initial_df = prefilter(
            price_table.versions.read_full(without=latest_updates_df).where(
                is_finite("price")
            ),
            stale_ids_df,
            "product_id",
        )
        recomputed_df = initial_df.groupBy("product_id").agg(totals.alias("recounted"))
        products_df = products_df.join(recomputed_df, "product_id", "left")
        products_df = products_df.withColumn(
            "initial", F.coalesce("initial", "recounted")
        )
    combined_df = products_df.select(
        "product_id", "updated_cnt", "initial", *merge_totals("initial", "updated")
    )
    return with_price_summary(combined_df)


def refresh_price_stat(
    spark: SparkSession,
    watchlist: str,
    prices: str,
    price_updates: str,
    table: str,
    output: str,
) -> DataFrame:
    """Merge new feed deliveries into the price table and write a price report snapshot for each month.

    A month's report uses only the updates received up to that month. Its version label includes the cumulative
    delivery count, so late data for an earlier month recomputes the reports from that month on.
    """
    price_table = MergedTable(spark, table, PRICE_FEED)
    feed_df = read_parquet(spark, price_updates, "price_updates")
    journal, deliveries = register_feed(
        price_table, read_parquet(spark, prices, "prices"), feed_df
    )
    reports = _get_reports_table(spark, output)
    watchlist_df = read_parquet(spark, watchlist, "watchlist")
    for month in sorted(set(map(month_of, deliveries))):
        deliveries_to_date = [label for label in deliveries if month_of(label) <= month]
        for label in get_pending_labels(
            deliveries_to_date, price_table.versions.labels()
        ):
            price_table.apply(label, journal.read([label]))
        if (
            version := f"{month}_{len(deliveries_to_date):06d}"
        ) not in reports.labels():
            earlier_versions = [label for label in reports.labels() if label < version]
            previous_df = (
                reports.read(max(earlier_versions))
                if earlier_versions
                else reports.read().limit(0)
            )
            with scratch_scope(spark):
                reports.replace(
                    version,
                    _refresh_price_stat(
                        previous_df,
                        watchlist_df,
                        price_table,
                        _get_latest_updates(deliveries_to_date, price_table, journal),
                    ),
                )
    return read_price_stat_versions(spark, output)


def _get_latest_updates(
    deliveries: list[str], price_table: MergedTable, journal: Journal
) -> DataFrame:
    """Return the latest update per key in ``deliveries``, reusing the table unless it applied a later delivery first."""
    applied_labels = price_table.versions.labels()[1 : len(deliveries) + 1]
    if sorted(applied_labels) == deliveries:
        return price_table.versions.read_patched(applied_labels[-1])
    return get_latest_records(
        journal.read(deliveries).where(PRICE_FEED.has_key()),
        PRICE_FEED.keys,
        [PRICE_FEED.time, "update_id"],
    )


def _get_reports_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, schemas.REFRESHED_PRICE_STAT)


def read_price_stat_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the price report for each delivery_month."""
    reports = _get_reports_table(spark, path)

    def read_version(month: date | None, label: str | None) -> DataFrame:
        delivery_month = F.lit(month).cast(schemas.DATE).alias("delivery_month")
        return reports.read(label).select(
            delivery_month, *schemas.COUNTED_PRICE_STAT.names
        )

    latest_labels = {month_of(label): label for label in reports.labels()}
    return (
        reduce(DataFrame.union, starmap(read_version, latest_labels.items()))
        if latest_labels
        else read_version(None, None)
    )


@releases_scratch
def price_stat_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the price report after each monthly delivery of updates."""
    scratch_dir = create_scratch_folder(spark, "price-stat")
    input_paths = [
        table_path(data_dir, name) for name in ("watchlist", "prices", "price_updates")
    ]
    return refresh_price_stat(
        spark, *input_paths, f"{scratch_dir}/table", f"{scratch_dir}/reports"
    )


def refresh_city_history(
    spark: SparkSession, demography_updates: str, output: str
) -> DataFrame:
    """Update the users' stored residence periods with new deliveries from the profile feed.

    A late-arriving update can split any period, so the events are stored too, and the periods of each
    user in a delivery are recomputed from that user's full event history.
    """
    events = Journal(spark, f"{output}/events", schemas.PLACE_EVENTS)
    periods = _get_periods_table(spark, output)
    deliveries = events.record(
        read_parquet(spark, demography_updates, "demography_updates")
    )
    for label in get_pending_labels(deliveries, periods.labels()):
        with scratch_scope(spark):
            affected_users_df = materialise_for_size_stats(
                events.read([label]).select("user_id").distinct()
            )
            user_events_df = lookup_join(
                events.read([*periods.labels(), label]),
                affected_users_df,
                "user_id",
                "semi",
            )
            periods.upsert(label, build_place_periods(get_place_events(user_events_df)))
    return read_city_history(spark, output)


def _get_periods_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{path}/periods", schemas.PLACE_PERIODS, ("user_id",), unique=False
    )


def read_city_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored residence periods. valid_to is exclusive, and null for the current period."""
    return (
        _get_periods_table(spark, path)
        .read()
        .where(~F.col("is_deleted"))
        .drop("is_deleted")
    )


@releases_scratch
def user_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's city history as validity periods (SCD Type 2), so past reports can be reproduced."""
    return refresh_city_history(
        spark,
        table_path(data_dir, "demography_updates"),
        create_scratch_folder(spark, "history"),
    )
