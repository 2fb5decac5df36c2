"""Weekly prices and price indices. Weeks start on Monday 00:00 UTC and are based on observation time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcensus.functions.dates import week_start
from shelfcensus.functions.money import is_finite, is_positive
from shelfcensus.operators.changes import get_latest_records
from shelfcensus.operators.effects import member_effects
from shelfcensus.plans.pricing.shelves import has_city_and_product, filter_by_watchlist
from shelfcensus.sources.tables import read_tables


def get_latest_weekly_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each city, product and week_start."""
    with_week = updates.where(has_city_and_product()).withColumn(
        "week_start", week_start("observed_at")
    )
    return get_latest_records(
        with_week.drop("received_at"),
        ["city_id", "product_id", "week_start"],
        ["observed_at", "update_id"],
    )


def weekly_window() -> WindowSpec:
    """Return a window partitioned by city and product and ordered by week.

    Over :func:`get_latest_weekly_updates`, each partition has at most one row per week.
    """
    return Window.partitionBy("city_id", "product_id").orderBy("week_start")


def weekly_offers(watchlist: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the closing price per watchlist product, city and week, unless it is deleted or not positive."""
    offers = filter_by_watchlist(get_latest_weekly_updates(updates), watchlist).where(
        ~F.col("is_deleted") & is_positive("price")
    )
    return offers.select("city_id", "product_id", "week_start", "price")


def forward_fill_weekly_prices(updates: DataFrame) -> DataFrame:
    """Forward-fill weekly closing prices per city and product; ``carried`` flags weeks without an update."""
    last_week = (
        updates.where(has_city_and_product())
        .agg(week_start(F.max("observed_at")))
        .scalar()
    )
    valid_until = F.coalesce(
        F.lead("week_start").over(weekly_window()), F.date_add(last_week, 7)
    )
    intervals = get_latest_weekly_updates(updates).withColumn(
        "days", F.date_diff(valid_until, "week_start")
    )
    active_intervals = intervals.where(~F.col("is_deleted") & is_finite("price"))
    return active_intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("days") - 1, F.lit(7)))
    ).select(
        F.date_add("week_start", "offset").alias("week_start"),
        "city_id",
        "product_id",
        "price",
        "observed_at",
        (F.col("offset") > 0).alias("carried"),
    )


def price_at_week_offset(offset: int) -> Column:
    """Return the next (1) or previous (-1) week's price for the same city and product, or null if missing.

    Intended for the output of :func:`weekly_offers`.
    """
    is_adjacent = (
        F.date_diff(F.lead("week_start", offset).over(weekly_window()), "week_start")
        == 7 * offset
    )
    return F.when(is_adjacent, F.lead("price", offset).over(weekly_window()))


def price_index(watchlist: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute a chained index (base 100) per city and week from the geometric mean of matched price ratios."""
    weekly_changes = (
        weekly_offers(watchlist, updates)
        .withColumn("log_ratio", F.ln("price") - F.ln(price_at_week_offset(-1)))
        .groupBy("city_id", "week_start")
        .agg(
            F.count("log_ratio").alias("matched_cnt"),
            F.zeroifnull(F.avg("log_ratio")).alias("log_ratio"),
        )
    )
    cumulative_window = Window.partitionBy("city_id").orderBy("week_start")
    index_columns = {
        "week_ratio": F.exp("log_ratio"),
        "price_index": 100 * F.exp(F.sum("log_ratio").over(cumulative_window)),
    }
    return weekly_changes.withColumns(index_columns).drop("log_ratio")


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a chained weekly price index per city, using watchlist products observed in consecutive weeks."""
    return price_index(*read_tables(spark, data_dir, "watchlist", "price_updates"))


def drift_free_index(watchlist: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute a weekly price index by fitting log price = week effect + city-product effect.

    A chained index drifts when products drop out during a special offer. This time-product-dummy index compares
    all weeks at once. It is 100 in base_week, the earliest week connected to a given week by shared products.
    """
    log_prices = weekly_offers(watchlist, updates).select(
        F.unix_date("week_start").alias("week"),
        F.concat_ws(":", "city_id", "product_id").alias("shelf"),
        F.ln("price").alias("log_price"),
    )
    base_effect = F.first("effect").over(Window.partitionBy("group_id").orderBy("week"))
    return member_effects(log_prices, "week", "shelf", "log_price").select(
        F.date_from_unix_date("week").alias("week_start"),
        F.date_from_unix_date("group_id").alias("base_week"),
        F.col("item_cnt").alias("price_cnt"),
        (100 * F.exp(F.col("effect") - base_effect)).alias("price_index"),
    )


def national_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a weekly index of watchlist prices across all cities, free of chain drift."""
    return drift_free_index(*read_tables(spark, data_dir, "watchlist", "price_updates"))
