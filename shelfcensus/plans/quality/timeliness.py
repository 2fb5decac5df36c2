"""Latency and redelivery metrics for the change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import hours_between, week_start
from shelfcensus.sources.tables import read_table


def compute_weekly_delays(updates: DataFrame, event_time_col: str) -> DataFrame:
    """Summarize distinct updates, redeliveries and arrival delays per week of ``event_time_col``."""
    delay = F.col("delay_hours")
    with_delays = updates.withColumns(
        {
            "week_start": week_start(event_time_col),
            "delay_hours": hours_between(event_time_col, "received_at"),
        }
    )
    delivery_counts = with_delays.groupBy(
        "update_id", "week_start", "delay_hours"
    ).count()
    return delivery_counts.groupBy("week_start").agg(
        F.count("*").alias("update_cnt"),
        F.sum(F.col("count") - 1).alias("redelivered_cnt"),
        F.count_if(delay > 24).alias("day_late_cnt"),
        F.count_if(delay > 7 * 24).alias("week_late_cnt"),
        F.max(delay).alias("max_delay_hours"),
    )


def feed_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and redelivered updates per feed and week, to show when a week's metrics are final."""
    price_delays, profile_delays = (
        compute_weekly_delays(read_table(spark, data_dir, feed), event_time_col).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, event_time_col in (
            ("price_updates", "observed_at"),
            ("demography_updates", "changed_at"),
        )
    )
    return price_delays.union(profile_delays)
