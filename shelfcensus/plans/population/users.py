"""User-level reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import REPORT_DAY, age_years
from shelfcensus.operators.dimensions import lookup_names
from shelfcensus.operators.joins import lookup_join, materialise_for_size_stats
from shelfcensus.operators.ordering import top_per_group
from shelfcensus.plans.population.residents import map_to_city_ids
from shelfcensus.sources.tables import read_table, read_tables


def compute_ages(demography: DataFrame, report_day: date = REPORT_DAY) -> DataFrame:
    """Compute each row's age on ``report_day``; null if the birth date is missing or the age overflows 32 bits."""
    age = age_years("birth_date", report_day).try_cast("int")
    return demography.select("user_id", "birth_date", age.alias("age"))


def user_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each user's birth date, stored as a day count, to an age in years on the report day."""
    return compute_ages(read_table(spark, data_dir, "demography"))


def label_city_codes(city_codes: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each place code with its city id and name; the name is null for an unregistered city."""
    return lookup_names(city_codes, cities, "city_id", "city_name", on="rs_city_id")


def label_users(
    demography: DataFrame,
    city_codes: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Add the city and country to each row, or nulls if unmatched. No rows are dropped or duplicated."""
    users = demography.select(
        "user_id", F.col("city_id").alias("ok_city_id"), "country_id"
    )
    with_city = lookup_join(
        users,
        materialise_for_size_stats(label_city_codes(city_codes, cities)),
        "ok_city_id",
        "left",
    )
    labelled = lookup_names(with_city, countries, "country_id", "country_name")
    return labelled.select(
        "user_id", "ok_city_id", "rs_city_id", "city_name", "country_name"
    )


def users_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user's place code to a city and add the city and country names."""
    return label_users(
        *read_tables(spark, data_dir, "demography", "city_codes", "cities", "countries")
    )


def sample_users(
    demography: DataFrame, city_codes: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` distinct users per city, each weighted by the number of users it represents.

    Selecting the smallest hashes makes the sample deterministic and independent of row order.
    Duplicate rows don't increase a user's selection probability.
    """
    users_with_id = demography.where(F.col("user_id").isNotNull()).select(
        "city_id", "user_id"
    )
    users = map_to_city_ids(users_with_id, city_codes).distinct()
    hash_order = [F.xxhash64(F.lit(seed), "city_id", "user_id"), "user_id"]
    sampled = top_per_group(users, "city_id", hash_order, size, "draw_no")
    totals = users.groupBy("city_id").agg(F.count("*").alias("user_cnt"))
    weight = F.col("user_cnt") / F.least("user_cnt", F.lit(size))
    return sampled.join(totals, "city_id").select(
        "city_id", "user_id", "user_cnt", weight.alias("weight")
    )


def city_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 50 users per city, with weights, for surveys and estimates."""
    return sample_users(*read_tables(spark, data_dir, "demography", "city_codes"))
