"""User location history and migration between cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.operators.changes import (
    get_latest_records,
    build_validity_periods,
    with_previous_state,
)
from shelfcensus.plans.population.residents import map_to_city_ids
from shelfcensus.sources.tables import read_tables
from shelfcensus.storage import checkpoint_to_scratch


def get_place_events(updates_df: DataFrame) -> DataFrame:
    """Deduplicate updates by user and timestamp, keeping the highest update_id. Deleted accounts get a null city_id."""
    city_id = F.when(~F.col("is_deleted"), F.col("city_id")).alias("city_id")
    events_df = updates_df.select(
        "user_id", "changed_at", "update_id", "is_deleted", city_id
    )
    return get_latest_records(events_df, ["user_id", "changed_at"], ["update_id"])


def build_place_periods(events_df: DataFrame) -> DataFrame:
    """Build validity periods for each user's location, including periods when the account was deleted."""
    return build_validity_periods(
        events_df, "user_id", "changed_at", ["city_id", "is_deleted"]
    )


def detect_moves(updates_df: DataFrame, city_codes_df: DataFrame) -> DataFrame:
    """Return the city changes between each user's consecutive updates. No move is detected across a null city."""
    events_df = map_to_city_ids(get_place_events(updates_df), city_codes_df, "left")
    transitions_df = with_previous_state(
        events_df, "user_id", "changed_at", ["city_id"]
    ).select(
        "user_id",
        "changed_at",
        F.col("previous.city_id").alias("from_city_id"),
        F.col("city_id").alias("to_city_id"),
    )
    return transitions_df.where(F.col("from_city_id") != F.col("to_city_id"))


def count_moves(updates_df: DataFrame, city_codes_df: DataFrame) -> DataFrame:
    """Count moves and distinct users per origin and destination city."""
    grouped_moves = detect_moves(updates_df, city_codes_df).groupBy(
        "from_city_id", "to_city_id"
    )
    return grouped_moves.agg(
        F.count("*").alias("move_cnt"), F.count_distinct("user_id").alias("user_cnt")
    )


def city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user moves between cities, which explain shifts in the city profiles."""
    return count_moves(
        *read_tables(spark, data_dir, "demography_updates", "city_codes")
    )


def compute_migration_balances(moves_df: DataFrame) -> DataFrame:
    """Compute each city's arrivals, departures, net migration and top origin from :func:`count_moves` output."""
    arrivals_df = moves_df.groupBy(F.col("to_city_id").alias("city_id")).agg(
        F.sum("move_cnt").alias("arrival_cnt"),
        F.min_by("from_city_id", F.struct(-F.col("move_cnt"), "from_city_id")).alias(
            "main_origin_id"
        ),
    )
    departures_df = moves_df.groupBy(F.col("from_city_id").alias("city_id")).agg(
        F.sum("move_cnt").alias("departure_cnt")
    )
    joined_df = arrivals_df.join(departures_df, "city_id", "full").fillna(
        0, ["arrival_cnt", "departure_cnt"]
    )
    net_cnt = (F.col("arrival_cnt") - F.col("departure_cnt")).alias("net_cnt")
    return joined_df.select(
        "city_id", "arrival_cnt", "departure_cnt", net_cnt, "main_origin_id"
    )


def city_migration_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's net user migration and the most common origin of its arrivals."""
    return compute_migration_balances(
        checkpoint_to_scratch(city_moves(spark, data_dir).drop("user_cnt"))
    )
