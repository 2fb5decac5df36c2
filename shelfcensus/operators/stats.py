"""Per-key price statistics and filters for below-average prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.functions.money import (
    SUM_PARTS,
    exact_sum,
    is_finite,
    round_money,
    with_mean,
)
from shelfcensus.operators.joins import (
    fits_broadcast,
    lookup_join,
    materialise_for_size_stats,
    prefilter,
)
from shelfcensus.storage import estimate_max_scanned_rows, checkpoint_to_scratch

# At 16 bytes each, this many means are always safe to broadcast.
MAX_BROADCAST_MEANS = 100_000


def price_totals(column: str) -> list[Column]:
    """Return ``count``, ``low``, ``high`` and exact-sum component aggregates. Prices must be finite or null."""
    return [
        F.count(column).alias("count"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
        *exact_sum(column),
    ]


def merge_totals(left: str, right: str) -> list[Column]:
    """Merge two struct columns of :func:`price_totals`, treating a null struct as empty."""
    sums = [
        f"coalesce({left}.{name}, 0) + coalesce({right}.{name}, 0) AS {name}"
        for name in ("count", *SUM_PARTS)
    ]
    bounds = [
        f"least({left}.low, {right}.low) AS low",
        f"greatest({left}.high, {right}.high) AS high",
    ]
    return [F.expr(sql) for sql in sums + bounds]


def with_price_summary(totals_df: DataFrame) -> DataFrame:
    """Replace the :func:`price_totals` columns with price_cnt and the rounded min_price, max_price and price_avg."""
    other_cols = [
        name
        for name in totals_df.columns
        if name not in ("count", "low", "high", *SUM_PARTS)
    ]
    bounds = round_money("low").alias("min_price"), round_money("high").alias(
        "max_price"
    )
    return with_mean(totals_df, "price_avg").select(
        *other_cols, F.col("count").alias("price_cnt"), *bounds, "price_avg"
    )


def _totals_by_key(
    keys_df: DataFrame,
    facts_df: DataFrame,
    key: str,
    value_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute :func:`price_totals` and ``extra_aggs`` per key in either table; ``_listed`` flags those in ``keys_df``.

    The keys are unioned in rather than joined, so hot keys are partially aggregated before the shuffle.
    """
    valid_df = facts_df.where(F.col(key).isNotNull() & is_finite(value_col))
    combined_df = valid_df.unionByName(
        keys_df.select(key, F.lit(True).alias("_listed")), allowMissingColumns=True
    )
    return combined_df.groupBy(key).agg(
        *price_totals(value_col), *extra_aggs, F.bool_or("_listed").alias("_listed")
    )


def compute_stats_by_key(
    keys_df: DataFrame,
    facts_df: DataFrame,
    key: str,
    value_col: str,
    cheapest: str | None = None,
) -> DataFrame:
    """Compute the :func:`with_price_summary` statistics over the finite values of each distinct key in ``keys_df``.

    A null key or a key with no values is kept, with a count of 0 and null statistics.

    If ``cheapest`` names a fact column, ``cheapest_<name>`` holds its value from one of the key's lowest-priced rows,
    or null if that price isn't below price_avg. This saves a scan in :func:`find_below_average_keys`.
    """
    min_aggs = (
        [
            F.min(value_col).alias("_lowest"),
            F.min_by(cheapest, value_col).alias("_cheapest"),
        ]
        if cheapest
        else []
    )
    totals_df = _totals_by_key(
        keys_df, prefilter(facts_df, keys_df, key), key, value_col, *min_aggs
    )
    stats_df = with_price_summary(totals_df.where("_listed").drop("_listed"))
    if not cheapest:
        return stats_df
    cheapest_below_avg = F.when(
        F.col("_lowest") < F.col("price_avg"), F.col("_cheapest")
    )
    return stats_df.withColumn(f"cheapest_{cheapest}", cheapest_below_avg).drop(
        "_lowest", "_cheapest"
    )


def join_computed_average(
    keys_df: DataFrame, facts_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Compute price_avg per key and add it to the fact rows that have a finite value and a key in ``keys_df``.

    Scans the fact table twice regardless of size: the join reuses the first scan's counts to identify hot keys.
    """
    facts_df = prefilter(
        facts_df.where(F.col(key).isNotNull() & is_finite(value_col)), keys_df, key
    )
    stats_df = with_price_summary(_totals_by_key(keys_df, facts_df, key, value_col))
    means_df = materialise_for_size_stats(
        stats_df.select(
            key,
            "price_cnt",
            F.when(F.col("_listed"), F.col("price_avg")).alias("price_avg"),
        )
    )
    return (
        lookup_join(facts_df, means_df, key, weight="price_cnt")
        .where(F.col("price_avg").isNotNull())
        .drop("price_cnt")
    )


def _select_averages(stats_df: DataFrame, key: str) -> DataFrame:
    # Filter after materialising, or the mean would be computed a second time for the predicate.
    return materialise_for_size_stats(stats_df.select(key, "price_avg")).where(
        F.col("price_avg").isNotNull()
    )


def join_average(
    stats_df: DataFrame, facts_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add price_avg from ``stats_df``, keeping only fact rows with a finite value and a non-null average."""
    return lookup_join(
        facts_df.where(is_finite(value_col)), _select_averages(stats_df, key), key
    )


def filter_below_average(
    stats_df: DataFrame, facts_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return the fact rows whose unrounded value is strictly below their key's rounded price_avg."""
    return join_average(stats_df, facts_df, key, value_col).where(
        F.col(value_col) < F.col("price_avg")
    )


def find_below_average_keys(
    stats_df: DataFrame,
    facts_df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    broadcast_means: int = MAX_BROADCAST_MEANS,
) -> DataFrame:
    """Return the distinct values of ``output_col``, including null, that have a fact row below its key's mean.

    One such row is enough to qualify a value. If there are too many means to broadcast, most values are therefore
    resolved first, and only the fact rows of the rest are joined to all the means. The first step uses
    ``cheapest_<output_col>`` from :func:`compute_stats_by_key` if ``stats_df`` has it, and otherwise scans the
    fact table against a subset of the means.
    """

    def select_below_average(df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
        return (
            df.join(thresholds_df, key)
            .where(F.col(value_col) < F.col("price_avg"))
            .select(output_col)
        )

    means_df = _select_averages(stats_df, key)
    facts_df = facts_df.where(is_finite(value_col))
    if (
        fits_broadcast(means_df)
        or estimate_max_scanned_rows(means_df) <= broadcast_means
    ):
        return select_below_average(facts_df, F.broadcast(means_df)).distinct()
    if f"cheapest_{output_col}" in stats_df.columns:
        matches_df = stats_df.select(
            F.col(f"cheapest_{output_col}").alias(output_col)
        ).where(F.col(output_col).isNotNull())
    else:
        matches_df = select_below_average(
            facts_df, F.broadcast(means_df.limit(broadcast_means))
        )
    resolved_df = checkpoint_to_scratch(matches_df.distinct())
    unresolved_min_df = (
        lookup_join(facts_df, resolved_df, output_col, "anti")
        .groupBy(output_col, key)
        .agg(F.min(value_col).alias(value_col))
    )
    return resolved_df.union(
        select_below_average(unresolved_min_df, means_df)
    ).distinct()
