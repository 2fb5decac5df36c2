"""Fixed-effects linear regression on a few features, with a separate intercept for each of many groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A feature is identifiable only if the other features leave more than this fraction of its
# variance unexplained, and that variance exceeds floating-point error relative to its magnitude.
_COLLINEARITY_TOLERANCE = 1e-11
_ROUNDING_TOLERANCE = 1e-24


def within_regression(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    target_col: str,
    weight_col: str,
) -> DataFrame:
    """Fit the within estimator and return one row per ``feature`` with its ``coefficient`` and the total weight.

    The intercepts are absorbed by demeaning over a window, so each group must be small: collapse
    duplicates into one weighted row first. A single aggregation then builds the normal equations.
    All coefficients are null if the solution is not unique.
    """
    window = Window.partitionBy(group_col)
    w = F.col(weight_col)
    variables = [*feature_cols, target_col]
    deviations = [
        F.col(name) - F.sum(w * F.col(name)).over(window) / F.sum(w).over(window)
        for name in variables
    ]
    centred_df = df.withColumns(
        {f"_offset{i}": deviation for i, deviation in enumerate(deviations)}
    )
    rows = range(len(feature_cols))
    columns = range(len(variables))

    def cross_moment(i: int, j: int) -> Column:
        return F.sum(w * F.col(f"_offset{i}") * F.col(f"_offset{j}"))

    def pivot_threshold(i: int) -> Column:
        return _COLLINEARITY_TOLERANCE * cross_moment(
            i, i
        ) + _ROUNDING_TOLERANCE * F.sum(w * F.pow(feature_cols[i], 2))

    def get_entry(i: int, j: int) -> Column:
        return F.col(f"m{i}_{j}")

    equations_df = centred_df.agg(
        F.zeroifnull(F.sum(w)).alias(weight_col),
        *[cross_moment(i, j).alias(f"m{i}_{j}") for i in rows for j in columns],
        *[pivot_threshold(i).alias(f"least{i}") for i in rows],
    )
    # Gauss-Jordan elimination. A pivot that is too small becomes null, which propagates to every coefficient.
    for k in rows:
        pivot = F.when(get_entry(k, k) > F.col(f"least{k}"), get_entry(k, k))
        equations_df = equations_df.withColumns(
            {f"m{k}_{j}": get_entry(k, j) / pivot for j in columns}
        )
        equations_df = equations_df.withColumns(
            {
                f"m{i}_{j}": get_entry(i, j) - get_entry(i, k) * get_entry(k, j)
                for i in rows
                if i != k
                for j in columns
            }
        )
    coefficients = [
        F.struct(
            F.lit(feature_cols[i]).alias("feature"),
            get_entry(i, columns[-1]).alias("coefficient"),
        )
        for i in rows
    ]
    return equations_df.select(F.inline(F.array(*coefficients)), weight_col)
