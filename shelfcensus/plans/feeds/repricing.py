"""Week-over-week price changes."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.money import apply_markup, price_gap
from shelfcensus.plans.feeds.weeks import price_at_week_offset, weekly_offers
from shelfcensus.sources.tables import read_tables


def compute_change_frequencies(watchlist: DataFrame, updates: DataFrame) -> DataFrame:
    """Count week-over-week price increases and decreases per product, comparing within each city.

    rise_ratio and cut_ratio are the geometric means of new price / old price, or null if there is no such change.
    """
    with_previous = (
        weekly_offers(watchlist, updates)
        .withColumn("before", price_at_week_offset(-1))
        .dropna(subset="before")
    )
    is_increase = F.col("price") > F.col("before")
    is_decrease = F.col("price") < F.col("before")
    log_ratio = F.ln("price") - F.ln("before")
    return with_previous.groupBy("product_id").agg(
        F.count("*").alias("compared_cnt"),
        F.count_if(is_increase).alias("rise_cnt"),
        F.count_if(is_decrease).alias("cut_cnt"),
        (F.count_if(is_increase | is_decrease) / F.count("*")).alias("change_share"),
        F.exp(F.avg(F.when(is_increase, log_ratio))).alias("rise_ratio"),
        F.exp(F.avg(F.when(is_decrease, log_ratio))).alias("cut_ratio"),
    )


def price_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of price changes per watchlist product, to help schedule price collection."""
    return compute_change_frequencies(
        *read_tables(spark, data_dir, "watchlist", "price_updates")
    )


def find_one_week_dips(
    watchlist: DataFrame, updates: DataFrame, max_ratio: Decimal = Decimal("0.9")
) -> DataFrame:
    """Return weekly prices that are at most ``max_ratio`` times both the previous and the next week's price.

    regular_price is the lower of those two prices, and saving is its rounded difference from the price.
    """
    adjacent_prices = {
        "before": price_at_week_offset(-1),
        "after": price_at_week_offset(1),
    }
    with_adjacent = (
        weekly_offers(watchlist, updates)
        .withColumns(adjacent_prices)
        .dropna(subset=list(adjacent_prices))
    )
    with_regular_price = with_adjacent.withColumn(
        "regular_price", F.least(*adjacent_prices)
    ).drop(*adjacent_prices)
    dips = with_regular_price.where(
        F.col("price") <= apply_markup("regular_price", max_ratio)
    )
    return dips.withColumn("saving", price_gap("price", "regular_price"))


def special_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one-week discounts of at least 10%, which can make an expensive city look cheap."""
    return find_one_week_dips(
        *read_tables(spark, data_dir, "watchlist", "price_updates")
    )
