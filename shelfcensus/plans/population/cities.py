"""Demographic profiles by city, place and country.

User counts are row counts of the profile export, including duplicates, consistent with the reports.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcensus.functions.dates import REPORT_DAY, age_years, month_start, signup_time
from shelfcensus.operators.dimensions import lookup_names
from shelfcensus.operators.extremes import extreme_rows
from shelfcensus.operators.ordering import with_global_rank
from shelfcensus.operators.people import (
    HEAD_COUNT_COLUMNS,
    PROFILE_COLUMNS,
    sum_columns,
    aggregate_demographics,
    with_profile,
)
from shelfcensus.plans.population.residents import (
    aggregate_users_by_city,
    aggregate_users_by_place,
)
from shelfcensus.plans.population.users import label_city_codes
from shelfcensus.sources.tables import read_tables
from shelfcensus.storage import checkpoint_to_scratch

EXTREME_PROFILE_CRITERIA = {
    "oldest": (F.max, "age_avg"),
    "youngest": (F.min, "age_avg"),
    "most_men": (F.max, "men_share"),
    "most_women": (F.max, "women_share"),
}


def build_registered_city_profiles(
    cities: DataFrame,
    city_codes: DataFrame,
    demography: DataFrame,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Build one profile per registered city. Cities without users get zero counts and null mean age and shares."""
    city_totals = cities.join(
        aggregate_users_by_city(demography, city_codes, report_day), "city_id", "left"
    )
    return with_profile(city_totals.fillna(0, list(HEAD_COUNT_COLUMNS))).select(
        "city_id", "city_name", *PROFILE_COLUMNS
    )


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user count, mean age and gender split for each registered city, across all its place codes."""
    return build_registered_city_profiles(
        *read_tables(spark, data_dir, "cities", "city_codes", "demography")
    )


def rank_places(
    demography: DataFrame, city_codes: DataFrame, cities: DataFrame
) -> DataFrame:
    """Rank place codes by user count and add the cumulative share of users at each rank."""
    place_counts = aggregate_users_by_place(demography).select(
        F.col("city_id").alias("ok_city_id"), "user_cnt"
    )
    labelled = place_counts.join(
        label_city_codes(city_codes, cities), "ok_city_id", "left"
    )
    order_by = [F.desc("user_cnt"), F.asc_nulls_last("city_name"), "ok_city_id"]
    ranking = with_global_rank(labelled, order_by, "place_no", users=F.col("user_cnt"))
    cumulative_share = (F.col("users") / F.col("users_total")).alias("cumulative_share")
    return ranking.select(
        "ok_city_id", "city_name", "user_cnt", "place_no", cumulative_share
    )


def city_user_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all places by user count, showing user concentration and large places not mapped to a city."""
    return rank_places(
        *read_tables(spark, data_dir, "demography", "city_codes", "cities")
    )


def find_extreme_profiles(
    demography: DataFrame, city_codes: DataFrame, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return one row per criterion and city with the extreme value, comparing rounded metrics."""
    profiles = checkpoint_to_scratch(
        with_profile(aggregate_users_by_city(demography, city_codes, report_day))
    )
    return extreme_rows(profiles, EXTREME_PROFILE_CRITERIA).select(
        "criterion", "city_id", "extreme_value", "user_cnt"
    )


def extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cities with the highest and lowest mean age and the highest shares of men and women.

    Ties are included, and each row names the criterion it meets.
    """
    return find_extreme_profiles(
        *read_tables(spark, data_dir, "demography", "city_codes")
    )


def build_regional_profiles(
    demography: DataFrame, countries: DataFrame, report_day: date = REPORT_DAY
) -> DataFrame:
    """Build profiles per region, per country and overall; ``level`` distinguishes subtotals from null groups.

    Users are pre-aggregated by region so that the rollup doesn't triple the user rows.
    """
    keys = ["country_id", "login_region"]
    region_totals = aggregate_demographics(
        demography, keys, age_years("birth_date", report_day)
    )
    level = F.when(F.grouping("country_id") == 1, "total").when(
        F.grouping("login_region") == 1, "country"
    )
    rolled_up = region_totals.rollup(*keys).agg(
        level.otherwise("region").alias("level"), *sum_columns()
    )
    labelled = lookup_names(
        with_profile(rolled_up), countries, "country_id", "country_name"
    )
    return labelled.select("level", *keys, "country_name", *PROFILE_COLUMNS)


def country_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user demographics by country and login region, with country subtotals and a grand total."""
    return build_regional_profiles(
        *read_tables(spark, data_dir, "demography", "countries")
    )


def build_age_pyramids(
    demography: DataFrame,
    city_codes: DataFrame,
    report_day: date = REPORT_DAY,
    band_years: int = 5,
    last_band_start: int = 100,
) -> DataFrame:
    """Count users per city and age band. Unknown and negative ages share a null band."""
    age = age_years("birth_date", report_day)
    age_from = F.when(
        age >= 0,
        F.least(F.floor(age / band_years) * band_years, F.lit(last_band_start)),
    )
    band_totals = aggregate_users_by_city(
        demography, city_codes, age_from=age_from.cast("int")
    )
    city_share = F.col("user_cnt") / F.sum("user_cnt").over(
        Window.partitionBy("city_id")
    )
    return band_totals.select(
        "city_id", "age_from", *HEAD_COUNT_COLUMNS, city_share.alias("city_share")
    )


def city_age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of men and women in each city by five-year age band."""
    return build_age_pyramids(*read_tables(spark, data_dir, "demography", "city_codes"))


def count_monthly_signups(
    demography: DataFrame, city_codes: DataFrame, report_day: date = REPORT_DAY
) -> DataFrame:
    """Count users per city and UTC signup month. Invalid dates are excluded from the running count."""
    monthly_totals = aggregate_users_by_city(
        demography,
        city_codes,
        signup_month=month_start(signup_time("create_date", report_day)),
    )
    has_signup_month = F.col("signup_month").isNotNull()
    cumulative_window = Window.partitionBy("city_id").orderBy(
        F.asc_nulls_last("signup_month")
    )
    running_cnt = F.when(has_signup_month, F.sum("user_cnt").over(cumulative_window))
    return monthly_totals.select(
        "city_id", "signup_month", *HEAD_COUNT_COLUMNS, running_cnt.alias("running_cnt")
    )


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's user growth by month of account creation."""
    return count_monthly_signups(
        *read_tables(spark, data_dir, "demography", "city_codes")
    )
