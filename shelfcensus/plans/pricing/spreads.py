"""Minimum and maximum prices per city and per product, including zero and negative prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcensus.functions.money import price_gap
from shelfcensus.operators.dimensions import lookup_names
from shelfcensus.operators.extremes import (
    argmin_argmax,
    group_extremes,
    rows_at_extremes,
)
from shelfcensus.plans.pricing.shelves import filter_complete_prices
from shelfcensus.sources.tables import read_table, read_tables
from shelfcensus.storage import releases_scratch


def compute_city_spreads(prices: DataFrame) -> DataFrame:
    """Pair every lowest-priced product with every highest-priced product in each city."""
    complete_prices = filter_complete_prices(prices).select(
        "city_id", "product_id", "price"
    )
    extreme_prices = rows_at_extremes(
        complete_prices,
        group_extremes(complete_prices, "city_id", "price"),
        "city_id",
        "price",
    )
    return argmin_argmax(
        extreme_prices.distinct(), "city_id", "price", "product_id"
    ).select(
        "city_id",
        F.col("min_product_id").alias("cheapest_product_id"),
        F.col("max_product_id").alias("dearest_product_id"),
        "min_price",
        "max_price",
        price_gap("min_price", "max_price").alias("price_difference"),
    )


@releases_scratch
def city_cheapest_dearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's cheapest and most expensive products and price spread, including ties."""
    return compute_city_spreads(read_table(spark, data_dir, "prices"))


def find_product_extremes(prices: DataFrame, cities: DataFrame) -> DataFrame:
    """Find the cities with each product's minimum or maximum price, one row per product, ``side`` and city."""
    price_ranges = filter_complete_prices(prices).groupBy("product_id", "city_id")
    price_ranges = price_ranges.agg(
        F.min("price").alias("cheapest"), F.max("price").alias("dearest")
    )
    # After aggregation, even a hot product key has at most one row per city.
    product_window = Window.partitionBy("product_id")
    extreme_structs = [
        F.when(
            F.col(side) == agg_func(side).over(product_window),
            F.struct(F.lit(side), F.col(side).alias("price")),
        )
        for side, agg_func in (("cheapest", F.min), ("dearest", F.max))
    ]
    side_and_price = F.inline(F.array_compact("attained")).alias("side", "price")
    extreme_prices = price_ranges.withColumn(
        "attained", F.array(*extreme_structs)
    ).select("product_id", "city_id", side_and_price)
    with_city_names = lookup_names(extreme_prices, cities, "city_id", "city_name")
    return with_city_names.select("product_id", "side", "city_id", "city_name", "price")


def product_cheapest_dearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities where each product is cheapest and most expensive, including ties."""
    return find_product_extremes(*read_tables(spark, data_dir, "prices", "cities"))
