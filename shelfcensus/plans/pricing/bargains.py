"""Watchlist prices below their product's rounded mean price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.money import price_gap, rounded_ratio
from shelfcensus.operators.ordering import top_per_group
from shelfcensus.operators.stats import compute_stats_by_key, join_computed_average
from shelfcensus.plans.pricing.shelves import aggregate_city_prices
from shelfcensus.sources.tables import read_tables


def compute_watchlist_stats(watchlist: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute statistics over each watchlist product's finite prices, including rows without a city."""
    return compute_stats_by_key(watchlist, prices, "product_id", "price")


def find_below_average_prices(watchlist: DataFrame, prices: DataFrame) -> DataFrame:
    """Return rows priced strictly below their product's mean, with that mean and the rounded saving."""
    below_average = join_computed_average(
        watchlist, prices, "product_id", "price"
    ).where(F.col("price") < F.col("price_avg"))
    return below_average.select(
        *prices.columns, "price_avg", price_gap("price", "price_avg").alias("saving")
    )


def below_average_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every watchlist price below its product's mean, with the saving."""
    return find_below_average_prices(
        *read_tables(spark, data_dir, "watchlist", "prices")
    )


def count_below_average_by_city(watchlist: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the rows and distinct products of :func:`find_below_average_prices` per city_id, including null."""
    counts = F.count("*").alias("cheap_cnt"), F.count_distinct("product_id").alias(
        "product_cnt"
    )
    return find_below_average_prices(watchlist, prices).groupBy("city_id").agg(*counts)


def below_average_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cities that sell a watchlist product below its mean, with price and product counts."""
    return count_below_average_by_city(
        *read_tables(spark, data_dir, "watchlist", "prices")
    )


def find_best_bargains(
    watchlist: DataFrame, prices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each city's ``top_n`` bargains, ranked by the ratio of its minimum price to the product's mean."""
    mean_prices = compute_watchlist_stats(watchlist, prices).select(
        "product_id", "price_avg"
    )
    min_prices = aggregate_city_prices(prices, price=F.min("price")).join(
        mean_prices, "product_id"
    )
    bargains = min_prices.where(F.col("price") < F.col("price_avg"))
    with_ratio = bargains.withColumn("price_ratio", rounded_ratio("price", "price_avg"))
    top_bargains = top_per_group(
        with_ratio, "city_id", ["price_ratio", "product_id"], top_n, "bargain_no"
    )
    return top_bargains.select(
        "city_id", "bargain_no", "product_id", "price", "price_avg", "price_ratio"
    )


def city_best_bargains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten watchlist products in each city with the largest relative discount from their mean price."""
    return find_best_bargains(*read_tables(spark, data_dir, "watchlist", "prices"))
