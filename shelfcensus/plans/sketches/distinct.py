"""Approximate distinct counts using HyperLogLog sketches, which merge without double counting."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcensus.functions.dates import week_start
from shelfcensus.plans.pricing.shelves import filter_complete_prices
from shelfcensus.sources.tables import read_table
from shelfcensus.storage import create_scratch_folder, write_table

# Sketches of 2**14 registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def estimate_distinct_users(demography: DataFrame) -> DataFrame:
    """Return exact row counts and estimated distinct users per ``level``: place, country and total.

    Sketches are built once per (place, country) pair and then merged for all three levels.
    """
    sketches = (
        demography.where(F.col("user_id").isNotNull())
        .groupBy("city_id", "country_id")
        .agg(
            F.count("*").alias("row_cnt"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    levels = {
        "place": F.col("city_id"),
        "country": F.col("country_id"),
        "total": F.lit(None).cast("long"),
    }
    grouping_keys = [
        F.struct(F.lit(level).alias("level"), key.alias("group_id"))
        for level, key in levels.items()
    ]
    # The total is reported even when there are no users.
    total_placeholder = demography.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    return (
        sketches.select(F.inline(F.array(*grouping_keys)), "row_cnt", "sketch")
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("level", "group_id")
        .agg(
            F.zeroifnull(F.sum("row_cnt")).alias("row_cnt"),
            _merged_estimate().alias("user_estimate"),
        )
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per place, per country and overall, alongside exact row counts."""
    return estimate_distinct_users(read_table(spark, data_dir, "demography"))


def store_assortment_sketches(updates: DataFrame, path: str) -> DataFrame:
    """Store one sketch of the products priced per city and week, and return the stored table."""
    complete_prices = filter_complete_prices(updates.where(~F.col("is_deleted")))
    by_city_week = complete_prices.groupBy(
        "city_id", week_start("observed_at").alias("week_start")
    )
    return write_table(
        by_city_week.agg(
            F.hll_sketch_agg("product_id", HLL_LG_CONFIG_K).alias("sketch")
        ),
        path,
    )


def estimate_assortment_between(
    sketches: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate distinct products per city over an inclusive range of weeks, using only the stored sketches."""
    sketches_in_range = sketches.where(
        F.col("week_start").between(first_week, last_week)
    )
    return sketches_in_range.groupBy("city_id").agg(
        _merged_estimate().alias("product_estimate")
    )


def estimate_assortment_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct products per city, using only the stored sketches."""
    cumulative_window = Window.partitionBy("city_id").orderBy("week_start")
    return sketches.select(
        "city_id",
        "week_start",
        F.hll_sketch_estimate("sketch").alias("week_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "to_date_estimate"
        ),
    )


def approx_weekly_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products priced in each city, per week and to date."""
    updates = read_table(spark, data_dir, "price_updates")
    return estimate_assortment_to_date(
        store_assortment_sketches(updates, create_scratch_folder(spark, "assortment"))
    )
