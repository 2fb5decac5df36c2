"""Segment cities by age, gender split, size and price level."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcensus.functions.dates import REPORT_DAY
from shelfcensus.plans.population.residents import city_traits
from shelfcensus.plans.pricing.shelves import aggregate_city_prices
from shelfcensus.sources.tables import read_tables
from shelfcensus.storage import checkpoint_to_scratch


def build_city_features(
    demography: DataFrame,
    city_codes: DataFrame,
    prices: DataFrame,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Return demographic features and the mean log price relative to product averages for each city with offers."""
    city_prices = aggregate_city_prices(
        prices, log_sum=F.sum(F.ln("price")), row_cnt=F.count("*")
    )
    product_window = Window.partitionBy("product_id")
    mean_log_price = F.sum("log_sum").over(product_window) / F.sum("row_cnt").over(
        product_window
    )
    price_levels = (
        city_prices.withColumn(
            "excess", F.col("log_sum") - F.col("row_cnt") * mean_log_price
        )
        .groupBy("city_id")
        .agg((F.sum("excess") / F.sum("row_cnt")).alias("log_price_level"))
    )
    return city_traits(demography, city_codes, report_day).join(price_levels, "city_id")


def segment_cities(
    features: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``segment`` to the output of :func:`build_city_features`, using k-means on the standardised features."""
    # Round the inputs so that standardisation doesn't amplify floating-point noise in a constant feature.
    feature_exprs = [
        F.col("age_avg"),
        F.col("men_share"),
        F.col("log_price_level"),
        F.ln("user_cnt"),
    ]
    input_cols = {
        f"x{index}": F.round(expr, 12) for index, expr in enumerate(feature_exprs)
    }
    points = checkpoint_to_scratch(
        features.withColumns(input_cols).sortWithinPartitions("city_id")
    )
    if points.isEmpty():
        return points.select(*features.columns, F.lit(0).alias("segment"))
    stages = [
        VectorAssembler(inputCols=list(input_cols), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        # The default solver fails if there are fewer distinct cities than segments.
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=200,
            tol=0.0,
            solver="row",
            predictionCol="segment",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(points)
        .transform(points)
        .select(*features.columns, "segment")
    )


def city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five segments by age, gender split, size and price level."""
    return segment_cities(
        build_city_features(
            *read_tables(spark, data_dir, "demography", "city_codes", "prices")
        )
    )
