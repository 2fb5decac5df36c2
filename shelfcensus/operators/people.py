"""Demographic aggregates: user counts, mean age and gender split.

Users are pre-aggregated into additive totals that can be rolled up further. Joins then see one row
per location, even for the largest cities, and the profiles are scanned only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.functions.columns import ColumnOrName

# Gender codes used in the profile exports. Any other code counts toward user_cnt but neither gender count.
MAN = 1
WOMAN = 2

HEAD_COUNT_COLUMNS = ("user_cnt", "men_cnt", "women_cnt")
TOTAL_COLUMNS = (*HEAD_COUNT_COLUMNS, "age_cnt", "age_sum")
PROFILE_COLUMNS = (
    "user_cnt",
    "age_avg",
    "men_cnt",
    "women_cnt",
    "men_share",
    "women_share",
)


def aggregate_demographics(
    users_df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    age_expr: Column,
    gender_col: str = "gender",
    weight: Column | int = 1,
) -> DataFrame:
    """Compute additive demographic totals per group. Each row counts as ``weight`` users; -1 retracts one.

    age_sum is a double, which represents whole numbers exactly and won't overflow on implausible birth dates.
    """
    weight = F.lit(weight)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    return users_df.groupBy(*group_cols).agg(
        F.sum(weight).alias("user_cnt"),
        count_where(F.col(gender_col) == MAN).alias("men_cnt"),
        count_where(F.col(gender_col) == WOMAN).alias("women_cnt"),
        count_where(age_expr.isNotNull()).alias("age_cnt"),
        F.sum(age_expr.cast("double") * weight).alias("age_sum"),
    )


def sum_columns(columns: Sequence[str] = TOTAL_COLUMNS) -> list[Column]:
    """Return a sum expression per column, keeping its name and defaulting to 0 for groups with no values."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns]


def mean_age() -> Column:
    """Return the unrounded mean age from age_sum and age_cnt, or null if no ages are known."""
    return F.try_divide("age_sum", "age_cnt")


def with_shares(
    df: DataFrame, numerators: Mapping[str, str], total_col: str, scale: int = 2
) -> DataFrame:
    """Add rounded shares of ``total_col``, null if it is 0. ``numerators`` maps output names to input columns."""
    return df.withColumns(
        {
            name: F.round(F.try_divide(col, total_col), scale)
            for name, col in numerators.items()
        }
    )


def with_profile(totals_df: DataFrame) -> DataFrame:
    """Add age_avg, men_share and women_share to the totals, rounded half away from zero to 2 decimal places."""
    with_age_df = totals_df.withColumn("age_avg", F.round(mean_age(), 2))
    return with_shares(
        with_age_df, {"men_share": "men_cnt", "women_share": "women_cnt"}, "user_cnt"
    )
