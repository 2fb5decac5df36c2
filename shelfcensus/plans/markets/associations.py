"""Associations between product prices and a city's mean age, share of men and user count."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import REPORT_DAY
from shelfcensus.operators.joins import lookup_join, materialise_for_size_stats
from shelfcensus.operators.regression import within_regression
from shelfcensus.plans.markets.audiences import MARKET_TABLES
from shelfcensus.plans.population.residents import city_traits
from shelfcensus.plans.pricing.shelves import aggregate_city_prices, filter_by_watchlist
from shelfcensus.sources.tables import read_tables


def _correlation(x: str, y: str) -> Column:
    """Return Pearson's r, or null if either column is constant.

    Compares min and max because the computed variance of a constant column isn't reliably 0.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def compute_price_correlations(
    watchlist: DataFrame,
    prices: DataFrame,
    city_codes: DataFrame,
    demography: DataFrame,
    report_day: date = REPORT_DAY,
    min_cities: int = 3,
) -> DataFrame:
    """Correlate each watchlist product's minimum price per city with the city's mean age and share of men."""
    city_features = materialise_for_size_stats(
        city_traits(demography, city_codes, report_day).drop("user_cnt")
    )
    correlations = (
        lookup_join(
            aggregate_city_prices(prices, price=F.min("price")),
            city_features,
            "city_id",
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("city_cnt"),
            _correlation("price", "age_avg").alias("age_corr"),
            _correlation("price", "men_share").alias("men_corr"),
        )
    )
    return filter_by_watchlist(
        correlations.where(F.col("city_cnt") >= min_cities), watchlist
    )


def price_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each watchlist product's price correlates with city mean age and share of men."""
    return compute_price_correlations(*read_tables(spark, data_dir, *MARKET_TABLES))


def fit_price_regression(
    prices: DataFrame,
    city_codes: DataFrame,
    demography: DataFrame,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Fit a least-squares regression of log price on three city features, with product fixed effects."""
    city_features = city_traits(demography, city_codes, report_day).withColumn(
        "log_users", F.ln("user_cnt")
    )
    feature_columns = ["age_avg", "men_share", "log_users"]
    log_prices = aggregate_city_prices(
        prices, log_price=F.avg(F.ln("price")), row_cnt=F.count("*")
    )
    with_features = lookup_join(
        log_prices,
        materialise_for_size_stats(city_features.select("city_id", *feature_columns)),
        "city_id",
    )
    return within_regression(
        with_features, "product_id", feature_columns, "log_price", "row_cnt"
    )


def price_demography_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how prices of the same product vary with a city's mean age, share of men and user count."""
    return fit_price_regression(
        *read_tables(spark, data_dir, "prices", "city_codes", "demography")
    )
