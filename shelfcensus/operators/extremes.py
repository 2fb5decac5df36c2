"""Select rows with the minimum or maximum value, globally or per group. All ties are kept."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.functions.money import is_finite
from shelfcensus.operators.joins import (
    STRIPE_ROWS,
    fits_broadcast,
    grid_join,
    lookup_join,
    materialise_for_size_stats,
)
from shelfcensus.storage import estimate_max_scanned_rows, checkpoint_to_scratch

# Maps each criterion name to its aggregate function (F.min or F.max) and input column.
Criteria = Mapping[str, tuple[Callable[[str], Column], str]]


def global_extremes(df: DataFrame, criteria: Criteria) -> DataFrame:
    """Return a single row with one column per criterion, null where there are no values."""
    return df.agg(
        *[agg_func(column).alias(name) for name, (agg_func, column) in criteria.items()]
    )


def extreme_rows(df: DataFrame, criteria: Criteria) -> DataFrame:
    """Return each row once per ``criterion`` it matches, along with the ``extreme_value``.

    Nulls never match. The extremes are computed in a single scalar subquery.
    """
    extremes_subquery = (
        global_extremes(df, criteria).select(F.struct(*criteria)).scalar()
    )
    match_exprs = [
        F.when(
            F.col(column) == F.col("_extremes")[name],
            F.struct(
                F.lit(name).alias("criterion"), F.col(column).alias("extreme_value")
            ),
        )
        for name, (_, column) in criteria.items()
    ]
    with_extremes_df = df.withColumn("_extremes", extremes_subquery)
    return with_extremes_df.select(
        *df.columns, F.inline(F.array_compact(F.array(*match_exprs)))
    )


def group_extremes(facts_df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's minimum and maximum finite value as ``min_<value_col>`` and ``max_<value_col>``."""
    agg_exprs = F.min(value_col).alias(f"min_{value_col}"), F.max(value_col).alias(
        f"max_{value_col}"
    )
    return facts_df.where(is_finite(value_col)).groupBy(group_col).agg(*agg_exprs)


def rows_at_extremes(
    facts_df: DataFrame, extremes_df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the fact rows equal to their group's minimum or maximum, flagged with ``at_min`` and ``at_max``.

    One extra scan finds both, whereas a window would sort each group in a single task.
    """
    flags = {
        f"at_{bound}": F.col(value_col) == F.col(f"{bound}_{value_col}")
        for bound in ("min", "max")
    }
    flagged_df = lookup_join(
        facts_df, materialise_for_size_stats(extremes_df), group_col
    ).withColumns(flags)
    return flagged_df.where(F.col("at_min") | F.col("at_max"))


def argmin_argmax(
    df: DataFrame, group_col: str, value_col: str, item_col: str, *label_cols: str
) -> DataFrame:
    """Pair each group's :func:`rows_at_extremes`: n minimum rows and m maximum rows produce n * m rows.

    The output columns are ``group_col``, ``label_cols``, ``min_<item_col>``, ``min_<value_col>``,
    ``max_<item_col>`` and ``max_<value_col>``.
    """
    df = checkpoint_to_scratch(
        df.select(group_col, *label_cols, item_col, value_col, "at_min", "at_max")
    )
    min_df, max_df = (
        df.where(f"at_{bound}").select(
            group_col,
            *extra_cols,
            *[F.col(c).alias(f"{bound}_{c}") for c in (item_col, value_col)],
        )
        for bound, extra_cols in (("min", label_cols), ("max", ()))
    )
    is_small = fits_broadcast(df) and estimate_max_scanned_rows(df) <= 2 * STRIPE_ROWS
    return (
        min_df.join(max_df, group_col)
        if is_small
        else grid_join(min_df, max_df, group_col)
    )
