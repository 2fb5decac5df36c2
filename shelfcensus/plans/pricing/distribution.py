"""Per-product price statistics that are robust to outliers such as misplaced decimal points."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.operators.clipping import clipped_stats
from shelfcensus.operators.joins import (
    lookup_join,
    materialise_for_size_stats,
    prefilter,
)
from shelfcensus.operators.quantiles import exact_quantiles
from shelfcensus.plans.pricing.shelves import filter_by_watchlist, filter_product_prices
from shelfcensus.sources.tables import read_table, read_tables
from shelfcensus.storage import releases_scratch

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}


def compute_price_distribution(prices: DataFrame) -> DataFrame:
    """Compute counts, quartiles and sample standard deviation per product. Quartiles are not interpolated."""
    aggregations = (
        F.count("*").alias("price_cnt"),
        # The set of cities stays small regardless of the number of prices, and avoids an extra shuffle.
        F.size(F.collect_set("city_id")).cast("long").alias("city_cnt"),
        F.stddev_samp("price").alias("price_stddev"),
    )
    stats = exact_quantiles(
        filter_product_prices(prices), "product_id", "price", QUARTILES, *aggregations
    )
    return stats.select(
        "product_id", "price_cnt", "city_cnt", *QUARTILES, "price_stddev"
    )


def product_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact quartiles and dispersion of each product's prices."""
    return compute_price_distribution(read_table(spark, data_dir, "prices"))


@releases_scratch
def flag_outliers(prices: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return rows priced at 0 or less, or over ``factor`` times above or below the product's median positive price."""
    product_prices = filter_product_prices(prices)
    price = F.col("price")
    median = F.col("median_price")
    medians = exact_quantiles(
        product_prices.where(price > 0),
        "product_id",
        "price",
        {"median_price": Fraction(1, 2)},
    )
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price < median / factor, "too_low")
        .when(price > median * factor, "too_high")
    )
    with_reason = lookup_join(
        product_prices, materialise_for_size_stats(medians), "product_id", "left"
    ).withColumn("reason", reason)
    return with_reason.where(F.col("reason").isNotNull()).select(
        *prices.columns, "median_price", "reason"
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report placeholder prices and misplaced decimal points, which would distort minimum and maximum prices."""
    return flag_outliers(read_table(spark, data_dir, "prices"))


def clip_prices(
    watchlist: DataFrame, prices: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Compute unrounded price statistics per watchlist product after sigma clipping."""
    product_prices = prefilter(filter_product_prices(prices), watchlist, "product_id")
    clipped = clipped_stats(product_prices, "product_id", "price", sigmas)
    renamed = clipped.withColumnsRenamed(
        {"low": "min_price", "high": "max_price", "mean": "price_avg"}
    )
    return filter_by_watchlist(renamed, watchlist)


def clipped_price_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price statistics after iteratively removing outliers until none remain."""
    return clip_prices(*read_tables(spark, data_dir, "watchlist", "prices"))
