"""Forecast next week's prices.

Shelf prices are mostly stable, drift up with inflation, and revert after a promotion. A single
city-product pair has too little history to estimate these effects, so one small regression is
fitted on all pairs pooled together and applied to each pair's latest price.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import week_start
from shelfcensus.functions.money import is_positive
from shelfcensus.plans.feeds.weeks import weekly_window, get_latest_weekly_updates
from shelfcensus.plans.pricing.shelves import filter_by_watchlist
from shelfcensus.sources.tables import read_tables
from shelfcensus.storage import checkpoint_to_scratch

# The baseline is the median of this many recent prices. A log deviation beyond the threshold counts as a jump.
_RECENT_PRICE_COUNT = 5
_JUMP_THRESHOLD = 0.12

_FEATURES = ["weeks_ahead", "dip", "spike", "wobble"]


def _build_weekly_features(watchlist: DataFrame, updates: DataFrame) -> DataFrame:
    """Build point-in-time features for each weekly price, labelled with the log ``change`` to the pair's next price.

    A pair's latest price has a null label, and its target week is the one after the feed's last week.
    """
    weekly_updates = filter_by_watchlist(
        get_latest_weekly_updates(updates), watchlist
    ).where(F.col("is_deleted") | is_positive("price"))
    is_withdrawn = F.lead("is_deleted", 1, False).over(weekly_window())
    weekly_prices = weekly_updates.withColumn("withdrawn", is_withdrawn).where(
        ~F.col("is_deleted")
    )

    log_price = F.ln("price")
    recent_log_prices = [
        F.lag(log_price, offset).over(weekly_window())
        for offset in range(_RECENT_PRICE_COUNT)
    ]
    forecast_week = updates.agg(
        F.date_add(week_start(F.max("observed_at")), 7)
    ).scalar()
    enriched_prices = weekly_prices.withColumns(
        {
            "recent": F.sort_array(F.array_compact(F.array(*recent_log_prices))),
            "week_cnt": F.count("*").over(weekly_window()),
            "next_week": F.coalesce(
                F.lead("week_start").over(weekly_window()), forecast_week
            ),
            "change": F.lead(log_price).over(weekly_window()) - log_price,
        }
    )
    deviation = log_price - F.get("recent", F.shiftright(F.size("recent"), 1))
    return enriched_prices.where(~F.col("withdrawn")).select(
        "city_id",
        "product_id",
        "next_week",
        "week_cnt",
        "price",
        "change",
        (F.date_diff("next_week", "week_start") / 7).alias("weeks_ahead"),
        F.when(deviation < -_JUMP_THRESHOLD, deviation).otherwise(0).alias("dip"),
        F.when(deviation > _JUMP_THRESHOLD, deviation).otherwise(0).alias("spike"),
        F.when(F.abs(deviation) <= _JUMP_THRESHOLD, deviation)
        .otherwise(0)
        .alias("wobble"),
    )


def forecast_prices(watchlist: DataFrame, updates: DataFrame) -> DataFrame:
    """Forecast a price per city and watch-listed product still on sale, for the week after the feed ends.

    week_cnt is the number of weeks in which the pair had a price, and last_price is the most recent price.
    """
    features = checkpoint_to_scratch(_build_weekly_features(watchlist, updates))
    labelled = features.where(F.col("change").isNotNull())
    unlabelled = features.where(F.col("change").isNull())
    if labelled.isEmpty():
        forecast = unlabelled.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="change", fitIntercept=False, solver="normal"
        )
        stages = [
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            regression,
        ]
        forecast = Pipeline(stages=stages).fit(labelled).transform(unlabelled)
    return forecast.select(
        "city_id",
        "product_id",
        F.col("next_week").alias("week_start"),
        "week_cnt",
        F.col("price").alias("last_price"),
        (F.col("price") * F.exp("prediction")).alias("forecast_price"),
    )


def weekly_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's price of every watch-listed product in each city from its price history."""
    return forecast_prices(*read_tables(spark, data_dir, "watchlist", "price_updates"))
