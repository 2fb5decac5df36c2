"""Detection and removal of duplicate or conflicting rows for the same key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.money import finite_or_null
from shelfcensus.plans.pricing.shelves import has_city_and_product
from shelfcensus.sources.tables import read_table


def find_duplicate_prices(prices: DataFrame) -> DataFrame:
    """Find (city, product) keys with multiple rows, flagging a conflict if their finite prices differ."""
    key_stats = (
        prices.where(has_city_and_product())
        .withColumn("price", finite_or_null("price"))
        .groupBy("city_id", "product_id")
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_distinct("price").alias("distinct_price_cnt"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    return key_stats.where(F.col("row_cnt") > 1).withColumn(
        "conflicting", F.col("distinct_price_cnt") > 1
    )


def repeated_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (city, product) keys in the prices, which carry extra weight in means."""
    return find_duplicate_prices(read_table(spark, data_dir, "prices"))


def deduplicate_users(demography: DataFrame) -> DataFrame:
    """Keep each user's row with the fewest nulls, adding total and distinct row counts.

    Ties go to the row that sorts first, so the result does not depend on input order.
    """
    value_cols = [name for name in demography.columns if name != "user_id"]
    null_cnt = sum(F.col(name).isNull().cast("int") for name in value_cols)
    versions = (
        demography.where(F.col("user_id").isNotNull())
        .groupBy(demography.columns)
        .count()
    )
    users = versions.groupBy("user_id").agg(
        F.min(F.struct(null_cnt, *value_cols)).alias("best"),
        F.sum("count").alias("row_cnt"),
        F.count("*").alias("version_cnt"),
    )
    return users.select(
        "user_id", *[f"best.{name}" for name in value_cols], "row_cnt", "version_cnt"
    )
