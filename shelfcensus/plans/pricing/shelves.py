"""Shared price filters and aggregations used by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.functions.money import is_finite, is_positive


def get_watchlist_ids(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-null product ids on the watchlist."""
    return (
        watchlist.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    )


def filter_by_watchlist(summary: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter an aggregated DataFrame, which is no longer skewed by product, to watchlist products.

    Spark pushes this join below the aggregate if the watchlist is small enough to broadcast.
    """
    return summary.join(get_watchlist_ids(watchlist), "product_id", "semi")


def filter_product_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a non-null product_id and a finite price; city_id may be null."""
    return prices.where(F.col("product_id").isNotNull() & is_finite("price"))


def has_city_and_product() -> Column:
    """Return a predicate that is true when both city_id and product_id are non-null."""
    return F.col("city_id").isNotNull() & F.col("product_id").isNotNull()


def filter_complete_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a city, a product and a finite price."""
    return prices.where(has_city_and_product() & is_finite("price"))


def filter_offers(prices: DataFrame) -> DataFrame:
    """Keep offers: complete rows with a positive price, meaning the product is actually for sale."""
    return prices.where(has_city_and_product() & is_positive("price"))


def aggregate_city_prices(prices: DataFrame, **aggregates: Column) -> DataFrame:
    """Group offers by city and product and compute ``aggregates``.

    A common product has millions of offers but at most one output row per city, so the result can be
    windowed and joined by product without skew handling. It is still skewed by city.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return filter_offers(prices).groupBy("city_id", "product_id").agg(*agg_exprs)
