"""Reconciliation of a new price delivery against the stored prices, before it replaces them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.plans.pricing.shelves import filter_offers
from shelfcensus.plans.quality.validation import validate_price_lines
from shelfcensus.sources.schemas import PRICES
from shelfcensus.sources.tables import read_tables


def reconcile_prices(old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Classify each city and product's set of offer prices as added, missing, same or changed in ``new_prices``.

    Counting both sides per price in one aggregation avoids a join and avoids collecting a hot key's prices.
    """

    def tag_offers(prices: DataFrame, is_new: bool) -> DataFrame:
        return filter_offers(prices).select(
            *PRICES.names, F.lit(is_new).alias("is_new")
        )

    def weighted_mean_price(count_col: str) -> Column:
        return F.try_divide(F.sum(F.col("price") * F.col(count_col)), F.sum(count_col))

    count_exprs = F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias(
        "new"
    )
    price_counts = (
        tag_offers(old_prices, False)
        .union(tag_offers(new_prices, True))
        .groupBy(PRICES.names)
        .agg(*count_exprs)
    )
    status = (
        F.when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "missing")
        .when(F.min(F.least("old", "new")) > 0, "same")
        .otherwise("changed")
    )
    return price_counts.groupBy("city_id", "product_id").agg(
        status.alias("status"),
        *[F.sum(name).alias(f"{name}_cnt") for name in ("old", "new")],
        *[weighted_mean_price(name).alias(f"{name}_price") for name in ("old", "new")],
    )


def price_delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the valid lines of a raw delivery against the stored prices."""
    prices, lines = read_tables(spark, data_dir, "prices", "price_lines")
    return reconcile_prices(prices, validate_price_lines(lines))
