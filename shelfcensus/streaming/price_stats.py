"""Streaming price statistics. Spark's state store holds the running totals; each micro-batch writes only updated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import hours_between, week_start
from shelfcensus.operators.stats import price_totals, with_price_summary
from shelfcensus.plans.pricing.shelves import filter_by_watchlist, filter_product_prices
from shelfcensus.sources import schemas
from shelfcensus.sources.tables import read_parquet
from shelfcensus.sources.versioned import VersionedTable
from shelfcensus.streaming.runner import (
    TriggerConfig,
    create_append_sink,
    read_landing_stream,
    create_foreach_batch_sink,
    deduplicate_updates,
    run_streams,
)


def _open_product_stats_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/stats", schemas.COUNTED_PRICE_STAT, ("product_id",)
    )


def track_price_stat(
    spark: SparkSession,
    watchlist: str,
    landing: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Incrementally update the minimum, maximum and mean price of each watchlist product.

    The watchlist filter runs after aggregation, when a popular product has one row instead of millions.
    """
    watchlist_df = read_parquet(spark, watchlist, "watchlist")
    prices_df = filter_product_prices(
        read_landing_stream(spark, landing, "prices", pace)
    )
    stats_df = with_price_summary(
        prices_df.groupBy("product_id").agg(*price_totals("price"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _open_product_stats_table(spark, output).upsert(
            str(batch_id), filter_by_watchlist(batch_df, watchlist_df)
        )

    run_streams(
        pace,
        create_foreach_batch_sink(
            stats_df, upsert_batch, f"{output}/checkpoint", "update"
        ),
    )


def read_price_stat(spark: SparkSession, output: str) -> DataFrame:
    """Return the current statistics for watchlist products with at least one observed price."""
    return _open_product_stats_table(spark, output).read()


def _open_weekly_stats_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{output}/stats",
        schemas.WEEKLY_PRICE_STAT,
        ("week_start", "product_id"),
    )


def track_weekly_price_stat(
    spark: SparkSession,
    landing: str,
    output: str,
    late_hours: int = 168,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Maintain price statistics per product and observation week, routing late updates to a separate table.

    An update is late if it was received more than ``late_hours`` after it was observed. This check
    depends only on the row, whereas a watermark would depend on micro-batch boundaries.
    """
    observations_df = filter_product_prices(
        read_landing_stream(spark, landing, "price_updates", pace).where(
            ~F.col("is_deleted")
        )
    )
    is_late = hours_between("observed_at", "received_at") > late_hours
    on_time_price = F.when(~is_late, F.col("price")).alias("price")
    projected_df = observations_df.select(
        "update_id",
        week_start("observed_at").alias("week_start"),
        "product_id",
        on_time_price,
    )
    weekly_groups = deduplicate_updates(projected_df).groupBy(
        "week_start", "product_id"
    )
    stats_df = with_price_summary(
        weekly_groups.agg(
            F.count_if(F.col("price").isNull()).alias("late_cnt"),
            *price_totals("price"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _open_weekly_stats_table(spark, output).upsert(str(batch_id), batch_df)

    late_df = deduplicate_updates(observations_df.where(is_late))
    run_streams(
        pace,
        create_foreach_batch_sink(
            stats_df, upsert_batch, f"{output}/checkpoint/stats", "update"
        ),
        create_append_sink(late_df, f"{output}/late", f"{output}/checkpoint/late"),
    )


def read_weekly_price_stat(spark: SparkSession, output: str) -> DataFrame:
    """Return the current weekly statistics, including weeks that can still receive updates."""
    return _open_weekly_stats_table(spark, output).read()


def read_late_updates(spark: SparkSession, output: str) -> DataFrame:
    """Return the deduplicated late updates."""
    return read_parquet(spark, f"{output}/late", "price_updates")
