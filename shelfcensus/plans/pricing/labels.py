"""Price rows enriched with city and product names."""

from pyspark.sql import DataFrame, SparkSession

from shelfcensus.operators.dimensions import lookup_names
from shelfcensus.plans.pricing.shelves import filter_complete_prices
from shelfcensus.sources.tables import read_tables


def label_prices(
    prices: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Add names to complete price rows. Missing names are null; a duplicate id in ``products`` duplicates the row."""
    # Join products first: a large catalogue forces a shuffle of the prices, and city names would widen those rows.
    with_product = lookup_names(
        filter_complete_prices(prices), products, "product_id", "product_name"
    )
    labelled = lookup_names(with_product, cities, "city_id", "city_name")
    return labelled.select(
        "city_id", "city_name", "product_id", "product_name", "price"
    )


def prices_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete price rows, labelled with city and product names."""
    return label_prices(*read_tables(spark, data_dir, "prices", "cities", "products"))
