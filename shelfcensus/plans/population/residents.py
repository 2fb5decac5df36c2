"""User aggregates by place and by city, from which all demographic metrics are derived."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.functions.dates import REPORT_DAY, age_years
from shelfcensus.operators.joins import lookup_join
from shelfcensus.operators.people import mean_age, sum_columns, aggregate_demographics


def map_to_city_ids(
    df: DataFrame, city_codes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace the place code in ``city_id`` with its city id; ``how="left"`` keeps unmapped rows."""
    mapped = lookup_join(
        df.withColumnRenamed("city_id", "ok_city_id"), city_codes, "ok_city_id", how
    )
    return mapped.withColumnRenamed("rs_city_id", "city_id").select(df.columns)


def aggregate_users_by_place(
    demography: DataFrame, report_day: date = REPORT_DAY, **group_columns: Column
) -> DataFrame:
    """Aggregate users by place code and any extra ``group_columns``. The place code stays in ``city_id``."""
    users_with_place = demography.where(F.col("city_id").isNotNull()).withColumns(
        group_columns
    )
    return aggregate_demographics(
        users_with_place,
        ["city_id", *group_columns],
        age_years("birth_date", report_day),
    )


def aggregate_users_by_city(
    demography: DataFrame,
    city_codes: DataFrame,
    report_day: date = REPORT_DAY,
    **group_columns: Column
) -> DataFrame:
    """Aggregate users by city, across all its place codes. Cities without users are omitted."""
    place_totals = map_to_city_ids(
        aggregate_users_by_place(demography, report_day, **group_columns), city_codes
    )
    return place_totals.groupBy("city_id", *group_columns).agg(*sum_columns())


def city_traits(
    demography: DataFrame, city_codes: DataFrame, report_day: date = REPORT_DAY
) -> DataFrame:
    """Compute user_cnt and unrounded age_avg and men_share for each city with at least one known age."""
    cities_with_ages = aggregate_users_by_city(
        demography, city_codes, report_day
    ).where(F.col("age_cnt") > 0)
    men_share = F.col("men_cnt") / F.col("user_cnt")
    return cities_with_ages.select(
        "city_id", "user_cnt", mean_age().alias("age_avg"), men_share.alias("men_share")
    )
