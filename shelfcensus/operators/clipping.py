"""Sigma clipping: iteratively remove each key's outliers until none remain."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.operators.hot_keys import HOT_KEY_THRESHOLD, split_hot_keys
from shelfcensus.operators.joins import lookup_join
from shelfcensus.operators.kernels import clip_sorted
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

# Maximum distinct values per key that one task clips in memory. The values and their counts take 32 MB.
MAX_VALUES_PER_TASK = 2_000_000

# Prevents floating-point error from rejecting a value that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-11

_SUMMARY_SCHEMA = (
    "key long, row_cnt long, kept_cnt long, low double, high double, mean double"
)


@releases_scratch
def clipped_stats(
    facts: DataFrame,
    key: str,
    value: str,
    sigmas: float = 3.0,
    *,
    hot_rows: int = HOT_KEY_THRESHOLD,
    task_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return kept_cnt, dropped_cnt and the low, high and mean of the retained values for each integer key.

    Each iteration drops values more than ``sigmas`` sample standard deviations from the mean of the
    remaining values. Hot keys are pre-aggregated to a count per distinct value. Keys that then fit in
    a single task are clipped in memory; the rest use distributed iterations.
    """
    if sigmas < 1:
        raise ValueError("with sigmas below 1, a pass could drop all values")
    squared_limit = sigmas**2 * _TOLERANCE_FACTOR
    key_values = facts.select(
        F.col(key).cast("long").alias("key"), F.col(value).alias("value")
    )
    regular_values, hot_values = split_hot_keys(key_values, "key", hot_rows)
    hot_counts = checkpoint_to_scratch(
        hot_values.groupBy("key", "value").agg(F.count("*").alias("copies"))
    )
    regular_counts = regular_values.withColumn("copies", F.lit(1))

    if hot_counts.count() <= task_values:
        stats = _clip_in_tasks(regular_counts.unionByName(hot_counts), squared_limit)
    else:
        low_cardinality, high_cardinality = split_hot_keys(
            hot_counts, "key", task_values
        )
        in_memory_stats = _clip_in_tasks(
            regular_counts.unionByName(low_cardinality), squared_limit
        )
        stats = in_memory_stats.unionByName(
            _clip_across_tasks(checkpoint_to_scratch(high_cardinality), squared_limit)
        )
    dropped_cnt = (F.col("row_cnt") - F.col("kept_cnt")).alias("dropped_cnt")
    return stats.select(
        F.col("key").alias(key), "kept_cnt", dropped_cnt, "low", "high", "mean"
    )


def _clip_in_tasks(counts: DataFrame, squared_limit: float) -> DataFrame:
    sorted_counts = counts.repartition("key").sortWithinPartitions("key")
    return sorted_counts.mapInArrow(
        partial(clip_sorted, squared_limit=squared_limit), _SUMMARY_SCHEMA
    )


def _clip_across_tasks(counts: DataFrame, squared_limit: float) -> DataFrame:
    """Run distributed sigma clipping. Retained values always form a range, so checkpoints need only one row per key."""

    def squared_deviation(value: str) -> Column:
        return F.pow(F.col(value) - F.col("mean"), 2)

    def is_outlier(value: str) -> Column:
        return squared_deviation(value) * (
            F.col("kept_cnt") - 1
        ) > squared_limit * F.col("squares")

    remaining = counts
    while True:
        weighted_mean = F.sum(F.col("copies") * F.col("value")) / F.sum("copies")
        means = checkpoint_to_scratch(
            remaining.groupBy("key").agg(weighted_mean.alias("mean"))
        )
        summary = checkpoint_to_scratch(
            lookup_join(remaining, means, "key")
            .groupBy("key", "mean")
            .agg(
                F.sum("copies").alias("kept_cnt"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.sum(F.col("copies") * squared_deviation("value")).alias("squares"),
            )
        )
        if summary.where(is_outlier("low") | is_outlier("high")).isEmpty():
            return summary.drop("squares").join(
                counts.groupBy("key").agg(F.sum("copies").alias("row_cnt")), "key"
            )
        is_inlier = F.col("value").between(F.col("low"), F.col("high")) & ~is_outlier(
            "value"
        )
        remaining = (
            lookup_join(counts, summary, "key").where(is_inlier).select(counts.columns)
        )
