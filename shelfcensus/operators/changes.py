"""Operators for change feeds with late, out-of-order and duplicate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcensus.functions.dates import utc_hour
from shelfcensus.operators.ordering import with_lag


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ordered by ``order_cols`` with nulls first.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(df.columns)


def with_previous_state(
    events: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``state_cols`` from the key's preceding event, or null for its first event.

    Assumes at most one event per key and timestamp. Events are also partitioned by hour, so a hot key
    such as a bot account is spread over many tasks.
    """
    return with_lag(
        events,
        key,
        utc_hour(time_col),
        F.asc(time_col),
        F.struct(*state_cols),
        "previous",
    )


def build_validity_periods(
    events: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each run of consecutive events with equal ``state_cols`` (null-safe) into one SCD Type 2 row.

    valid_from is the run's first timestamp, and valid_to is that of the next run, or null. Runs are detected
    per hour. Only each hour's first and last runs can cross its boundaries, so only those are merged by key.
    """
    hour_window = Window.partitionBy(key, "_hour").orderBy(time_col)
    asc_window, desc_window = (
        Window.partitionBy(key).orderBy(direction(time_col))
        for direction in (F.asc, F.desc)
    )

    def is_state_change(window: WindowSpec) -> Column:
        return ~F.struct(*state_cols).eqNullSafe(
            F.lag(F.struct(*state_cols)).over(window)
        )

    hourly_events = events.select(
        key, time_col, *state_cols, utc_hour(time_col).alias("_hour")
    ).withColumn("_new", is_state_change(hour_window))
    runs = hourly_events.where("_new").withColumns(
        {
            "valid_to": F.lead(time_col).over(hour_window),
            "_opens_hour": F.lag(time_col).over(hour_window).isNull(),
        }
    )
    is_boundary = F.col("_opens_hour") | F.col("valid_to").isNull()
    boundary_runs = runs.where(is_boundary).withColumn(
        "_new", ~F.col("_opens_hour") | is_state_change(asc_window)
    )
    # An open run ends where a new one starts, or where its continuation in a later hour ends.
    end_time = F.when(F.col("_new"), F.col(time_col)).otherwise(F.col("valid_to"))
    next_end_time = F.last(end_time, ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_runs = boundary_runs.withColumn(
        "valid_to", F.coalesce("valid_to", next_end_time)
    ).where("_new")
    return (
        runs.where(~is_boundary)
        .unionByName(merged_runs)
        .select(key, F.col(time_col).alias("valid_from"), "valid_to", *state_cols)
    )
