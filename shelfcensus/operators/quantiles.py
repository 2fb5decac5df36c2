"""Exact quantiles per key. Spark's built-in ``percentile`` would hold a hot key's values in one task's memory."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.operators.hot_keys import HOT_KEY_THRESHOLD, split_hot_keys
from shelfcensus.operators.ordering import running_totals

BANDS_PER_DOUBLING = 64

# The smallest positive double is 2**-1074.
_LOWEST_EXPONENT = -1075


def value_band(value: Column) -> Column:
    """Map a finite value to the index of its logarithmic band. Bands are about 1% wide and preserve sort order."""
    band_index = F.floor((F.log2(F.abs(value)) - _LOWEST_EXPONENT) * BANDS_PER_DOUBLING)
    return F.when(value > 0, band_index).when(value < 0, -band_index).otherwise(0)


def exact_quantiles(
    facts_df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *extra_aggs: Column,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute nearest-rank quantiles per key: quantile q of n finite values is the value at rank ceil(q * n).

    For regular keys, ``extra_aggs`` and the quantiles share a single shuffle.
    """
    regular_df, hot_df = split_hot_keys(facts_df, key, hot_rows)
    collected_df = regular_df.groupBy(key).agg(
        F.sort_array(F.collect_list(value_col)).alias("_sorted"), *extra_aggs
    )

    def get_quantile(q: Fraction) -> Column:
        rank = F.ceil(F.size("_sorted").cast("long") * q.numerator / q.denominator)
        return F.element_at("_sorted", F.greatest(rank.cast("int"), F.lit(1)))

    quantiles_df = collected_df.withColumns(
        {name: get_quantile(q) for name, q in quantiles.items()}
    ).drop("_sorted")
    banded_df = _banded_quantiles(hot_df, key, value_col, quantiles)
    return quantiles_df.unionByName(
        banded_df.join(hot_df.groupBy(key).agg(*extra_aggs), key)
        if extra_aggs
        else banded_df
    )


def _banded_quantiles(
    facts_df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute quantiles by counting duplicates before the shuffle, then ranking the distinct values band by band."""
    counts_df = facts_df.groupBy(key, value_col).agg(F.count("*").alias("_copies"))
    ranked_df = running_totals(
        counts_df,
        [key],
        value_band(F.col(value_col)),
        [value_col],
        _position=F.col("_copies"),
    )

    def get_quantile(q: Fraction) -> Column:
        reaches_quantile = (
            F.col("_position") * q.denominator >= F.col("_position_total") * q.numerator
        )
        return F.min(F.when(reaches_quantile, F.col(value_col)))

    return ranked_df.groupBy(key).agg(
        *[get_quantile(q).alias(name) for name, q in quantiles.items()]
    )
