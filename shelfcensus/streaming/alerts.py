"""Streaming alerts for incoming prices below a watchlist product's average price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.operators.stats import filter_below_average
from shelfcensus.plans.pricing.bargains import compute_watchlist_stats
from shelfcensus.plans.pricing.shelves import filter_product_prices
from shelfcensus.sources import schemas
from shelfcensus.sources.tables import read_parquet
from shelfcensus.sources.versioned import PartitionedTable
from shelfcensus.storage import materialize
from shelfcensus.streaming.runner import (
    TriggerConfig,
    read_landing_stream,
    create_foreach_batch_sink,
    deduplicate_updates,
    run_streams,
)


def _open_alerts_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{output}/alerts", schemas.ALERTS, "batch_id", schemas.LONG
    )


def raise_alerts(
    spark: SparkSession,
    watchlist: str,
    prices: str,
    landing: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Append one alert for each incoming update priced below its product's stored average.

    The averages are computed from ``prices`` on the first run and are not refreshed.
    """
    static_dfs = read_parquet(spark, watchlist, "watchlist"), read_parquet(
        spark, prices, "prices"
    )
    avg_prices_df = materialize(
        spark, f"{output}/means", lambda: compute_watchlist_stats(*static_dfs)
    )
    updates_df = filter_product_prices(
        read_landing_stream(spark, landing, "price_updates", pace).where(
            ~F.col("is_deleted")
        )
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        _open_alerts_table(spark, output).write_part(
            batch_id,
            filter_below_average(avg_prices_df, batch_df, "product_id", "price"),
        )

    projected_df = updates_df.drop("is_deleted", "received_at")
    run_streams(
        pace,
        create_foreach_batch_sink(
            deduplicate_updates(projected_df), write_alerts, f"{output}/checkpoint"
        ),
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts raised so far."""
    return _open_alerts_table(spark, output).read().drop("batch_id")
