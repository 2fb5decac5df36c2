"""User-weighted prices, bargain reach and demographics by price tier.

Before joining, prices are aggregated to one row per city and product, and users to one row per city.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import REPORT_DAY
from shelfcensus.operators.joins import lookup_join, materialise_for_size_stats
from shelfcensus.operators.people import HEAD_COUNT_COLUMNS, mean_age, sum_columns
from shelfcensus.operators.stats import join_average
from shelfcensus.plans.population.residents import aggregate_users_by_city
from shelfcensus.plans.pricing.bargains import (
    find_below_average_prices,
    compute_watchlist_stats,
)
from shelfcensus.plans.pricing.shelves import aggregate_city_prices, get_watchlist_ids
from shelfcensus.sources.tables import read_tables

MARKET_TABLES = ("watchlist", "prices", "city_codes", "demography")


def compute_weighted_prices(
    watchlist: DataFrame,
    prices: DataFrame,
    city_codes: DataFrame,
    demography: DataFrame,
) -> DataFrame:
    """Compute each watchlist product's unweighted and user-weighted mean price across cities with users."""
    user_counts = materialise_for_size_stats(
        aggregate_users_by_city(demography, city_codes).select("city_id", "user_cnt")
    )
    mean_prices = (
        lookup_join(
            aggregate_city_prices(prices, price=F.avg("price")), user_counts, "city_id"
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("city_cnt"),
            F.sum("user_cnt").alias("user_cnt"),
            F.avg("price").alias("plain_avg"),
            (F.sum(F.col("price") * F.col("user_cnt")) / F.sum("user_cnt")).alias(
                "weighted_avg"
            ),
        )
    )
    return (
        get_watchlist_ids(watchlist)
        .join(mean_prices, "product_id", "left")
        .fillna(0, ["city_cnt", "user_cnt"])
    )


def population_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean price of each watchlist product, weighting each city by its user count."""
    return compute_weighted_prices(*read_tables(spark, data_dir, *MARKET_TABLES))


def compute_bargain_reach(
    watchlist: DataFrame,
    prices: DataFrame,
    city_codes: DataFrame,
    demography: DataFrame,
) -> DataFrame:
    """Count the cities that sell each watchlist product below its mean price, and the users in those cities."""
    user_counts = materialise_for_size_stats(
        aggregate_users_by_city(demography, city_codes).select(
            "city_id", *HEAD_COUNT_COLUMNS
        )
    )
    below_average = find_below_average_prices(watchlist, prices).where(
        F.col("city_id").isNotNull()
    )
    reach = (
        lookup_join(
            below_average.select("product_id", "city_id").distinct(),
            user_counts,
            "city_id",
            "left",
        )
        .groupBy("product_id")
        .agg(F.count("*").alias("city_cnt"), *sum_columns(HEAD_COUNT_COLUMNS))
    )
    return (
        get_watchlist_ids(watchlist)
        .join(reach, "product_id", "left")
        .fillna(0, ["city_cnt", *HEAD_COUNT_COLUMNS])
    )


def below_average_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many men and women live in cities where each watchlist product sells below its mean price."""
    return compute_bargain_reach(*read_tables(spark, data_dir, *MARKET_TABLES))


def build_tier_profiles(
    watchlist: DataFrame,
    prices: DataFrame,
    city_codes: DataFrame,
    demography: DataFrame,
    report_day: date = REPORT_DAY,
    num_tiers: int = 5,
) -> DataFrame:
    """Aggregate user demographics by city price tier. Higher tiers have a larger share of below-average prices."""
    city_prices = prices.where(F.col("city_id").isNotNull())
    with_average = join_average(
        compute_watchlist_stats(watchlist, prices), city_prices, "product_id", "price"
    )
    below_average_cnt = F.count_if(F.col("price") < F.col("price_avg"))
    tier = F.least(
        F.floor(num_tiers * below_average_cnt / F.count("*")), F.lit(num_tiers - 1)
    ).cast("int")
    city_tiers = with_average.groupBy("city_id").agg(tier.alias("tier"))
    with_demographics = city_tiers.join(
        aggregate_users_by_city(demography, city_codes, report_day), "city_id", "left"
    )
    totals = with_demographics.groupBy("tier").agg(
        F.count("*").alias("city_cnt"), *sum_columns()
    )
    return totals.select(
        "tier", "city_cnt", *HEAD_COUNT_COLUMNS, mean_age().alias("age_avg")
    )


def price_tier_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user demographics by tier, bucketing cities by their share of below-average prices."""
    return build_tier_profiles(*read_tables(spark, data_dir, *MARKET_TABLES))
