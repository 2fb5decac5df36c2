"""Ranking, running totals and lag/lead for groups too large for one task.

A standard window sorts an entire group in one task. These operators split each group into *slices*
using an expression that is non-decreasing in the sort order. Windows run within each slice, and a
second window, over one or two rows per slice, propagates the results across slice boundaries.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcensus.functions.columns import ColumnOrName
from shelfcensus.storage import checkpoint_to_scratch

# Maximum number of (group, partition) offsets to broadcast. Above this, a shuffle join is used.
_BROADCAST_RUNS = 1_000_000


def top_per_group(
    df: DataFrame, group: str, order_by: Sequence[ColumnOrName], limit: int, number: str
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in the column ``number``.

    Each input partition is reduced to its own top rows before a group is shuffled to one task.
    Spark does this automatically for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """

    def take_top_rows(
        candidates_df: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(number, row_number).where(
            F.col(number) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_rows(
            df.withColumn("_part", F.spark_partition_id()), group, "_part"
        ).drop("_part")
    return take_top_rows(df, group)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_expr: Column,
    order_by: Sequence[ColumnOrName],
    **measures: Column,
) -> DataFrame:
    """Add each measure's cumulative sum as ``<name>`` and its group total as ``<name>_total``.

    Each slice is seeded with an offset row holding the sum of all preceding slices.
    """
    df = df.withColumns({"_slice": slice_expr, **measures})
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums_df = df.groupBy(*group_cols, "_slice").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets_df = slice_sums_df.select(
        *group_cols,
        "_slice",
        F.lit(True).alias("_opening"),
        *[F.sum(name).over(preceding_window).alias(name) for name in measures],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )
    running_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        F.desc("_opening"), *order_by
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_exprs = {
        column: F.sum(column).over(running_window)
        for name in measures
        for column in (name, f"{name}_total")
    }
    totals_df = df.unionByName(offsets_df, allowMissingColumns=True).withColumns(
        sum_exprs
    )
    return totals_df.where(F.col("_opening").isNull()).drop("_slice", "_opening")


def with_global_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], number: str, **measures: Column
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, plus the :func:`running_totals` of ``measures``.

    The slices are Spark's range partitions. Their bounds are sampled, so they are checkpointed to keep them stable.
    """
    sliced_df = checkpoint_to_scratch(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    measures = {number: F.lit(1), **measures}
    return running_totals(sliced_df, [], F.col("_range"), order_by, **measures).drop(
        "_range", f"{number}_total"
    )


@contextmanager
def numbered_in_place(
    in_order: DataFrame, group: str, number: str
) -> Iterator[DataFrame]:
    """Add a 1-based row number per group to input that is sorted within and across partitions.

    This can avoid a shuffle, since each partition only needs its groups' row counts in preceding partitions.
    The rows stay cached until the context exits, which keeps sampled range partition bounds stable.
    """
    position_exprs = {
        "_part": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    indexed_df = in_order.withColumns(position_exprs).persist()
    try:
        runs_df = indexed_df.groupBy(group, "_part").agg(
            F.count("*").alias("_rows"), F.min("_position").alias("_start")
        )
        preceding_cnt = F.sum("_rows").over(
            Window.partitionBy(group).orderBy("_part")
        ) - F.col("_rows")
        offsets_df = checkpoint_to_scratch(
            runs_df.select(
                group, "_part", (preceding_cnt + 1 - F.col("_start")).alias("_shift")
            )
        )
        if offsets_df.count() > _BROADCAST_RUNS:
            joined_df = indexed_df.join(
                offsets_df, [group, "_part"]
            ).repartitionByRange("_position")
        else:
            joined_df = indexed_df.join(F.broadcast(offsets_df), [group, "_part"])
        numbered_df = joined_df.select(
            *in_order.columns, (F.col("_position") + F.col("_shift")).alias(number)
        )
        yield numbered_df.sortWithinPartitions(group, number)
    finally:
        indexed_df.unpersist()


def with_lag(
    df: DataFrame,
    group: str,
    slice_expr: Column,
    order_by: Column,
    value_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` as ``output_col``, or null for the first row of a group.

    ``order_by`` must have no ties. Use a descending order to get the next row's value (lead).
    """
    slice_window = Window.partitionBy(group, "_slice").orderBy(order_by)
    group_window = Window.partitionBy(group).orderBy(order_by)
    flagged_df = df.withColumn("_slice", slice_expr).withColumns(
        {
            output_col: F.lag(value_col).over(slice_window),
            "_first": F.lag(F.lit(False), 1, True).over(slice_window),
            "_last": F.lead(F.lit(False), 1, True).over(slice_window),
        }
    )
    boundary_rows_df = flagged_df.where(F.col("_first") | F.col("_last"))
    first_rows_df = boundary_rows_df.withColumn(
        output_col, F.lag(value_col).over(group_window)
    ).where("_first")
    return (
        flagged_df.where(~F.col("_first"))
        .unionByName(first_rows_df)
        .drop("_slice", "_first", "_last")
    )
