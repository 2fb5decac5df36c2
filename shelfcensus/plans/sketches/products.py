"""Approximate price quantiles and frequency counts for products."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.plans.pricing.shelves import filter_product_prices
from shelfcensus.sources.tables import read_table

QUANTILE_LEVELS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_LANES = 512


def estimate_quantiles(prices: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate quantiles per product, as observed prices with a relative rank error of at most 1/``accuracy``."""
    quantiles = F.percentile_approx("price", list(QUANTILE_LEVELS.values()), accuracy)
    quantile_cols = [
        quantiles[position].alias(name) for position, name in enumerate(QUANTILE_LEVELS)
    ]
    return (
        filter_product_prices(prices)
        .groupBy("product_id")
        .agg(F.count("*").alias("price_cnt"), *quantile_cols)
    )


def approx_product_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's 5th, 50th and 95th percentile price in one pass."""
    return estimate_quantiles(read_table(spark, data_dir, "prices"))


def find_frequent_products(
    prices: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all products whose share of rows is at least ``support``, and none below ``support - error``.

    Each task keeps a fixed-size frequent-items sketch, so the shuffle doesn't grow with the
    catalogue. Sketches are merged per bucket first, so the final task has only a few to combine.
    """
    # A sketch's count error is less than 3 / max_items_tracked of the total row count.
    max_items_tracked = F.lit(math.ceil(12 / error))
    bucket = F.pmod(F.spark_partition_id(), F.lit(_LANES))
    bucketed_products = prices.where(F.col("product_id").isNotNull()).select(
        "product_id", bucket.alias("lane")
    )
    partial_sketches = bucketed_products.groupBy("lane").agg(
        F.count("*").alias("row_cnt"),
        F.call_function(
            "approx_top_k_accumulate", F.col("product_id"), max_items_tracked
        ).alias("sketch"),
    )
    # Group by a constant, because an ungrouped aggregate fails in a task that receives no sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("row_cnt").alias("total_cnt"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate",
        F.col("sketch"),
        F.lit(math.ceil(1 / (support - error))),
    )
    estimates = merged_sketch.select(
        F.inline(top_k).alias("product_id", "row_estimate"), "total_cnt"
    )
    return estimates.where(
        F.col("row_estimate") >= (support - error / 2) * F.col("total_cnt")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products in the prices table, with approximate row counts."""
    return find_frequent_products(read_table(spark, data_dir, "prices"))
