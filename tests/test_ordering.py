"""Tests that ranks, running totals and lag/lead computed in slices match a single window over each group."""

import random
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcensus.operators.changes import get_latest_records, build_validity_periods
from shelfcensus.operators.ordering import (
    numbered_in_place,
    with_global_rank,
    running_totals,
    top_per_group,
    with_lag,
)
from tests.support import assert_rows, create_session_with


def group_window():
    return Window.partitionBy("key").orderBy("step")


def make_steps_df(session):
    rng = random.Random(3)
    amounts = [None, -3, 0, 1, 8]
    rows = [
        (rng.choice([0, 0, 0, 1, 2, None]), step, rng.choice(amounts))
        for step in rng.sample(range(900), 300)
    ]
    return session.createDataFrame(rows, "key int, step int, amount int")


def test_running_totals_accumulate_across_slices(spark):
    df = make_steps_df(spark)
    actual_df = running_totals(
        df, ["key"], F.floor(F.col("step") / 40), ["step"], sum=F.col("amount")
    )
    expected_df = df.select(
        "*",
        F.sum("amount").over(group_window()),
        F.sum("amount").over(Window.partitionBy("key")),
    )
    assert_rows(actual_df, expected_df)


def test_global_ranks_are_consecutive_across_range_partitions(spark):
    df = make_steps_df(
        create_session_with(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        )
    )
    sorted_rows = sorted(df.collect(), key=lambda row: -row.step)
    assert_rows(
        with_global_rank(df, [F.desc("step")], "place"),
        [(*row, rank) for rank, row in enumerate(sorted_rows, 1)],
    )


@pytest.mark.parametrize("broadcast_runs", [0, 100])
def test_assigns_row_numbers_per_group_and_preserves_sort_order(
    spark, monkeypatch, broadcast_runs
):
    monkeypatch.setattr(
        "shelfcensus.operators.ordering._BROADCAST_RUNS", broadcast_runs
    )
    df = make_steps_df(spark).dropna(subset="key")
    expected = (
        df.withColumn("place", F.row_number().over(group_window()))
        .orderBy("key", "step")
        .collect()
    )
    sorted_df = df.repartitionByRange(7, "key", "step").sortWithinPartitions(
        "key", "step"
    )
    with numbered_in_place(sorted_df, "key", "place") as numbered_df:
        assert numbered_df.collect() == expected


def test_row_numbers_are_stable_after_cache_eviction(spark):
    df = spark.range(50_000).withColumn("key", F.lit(0))
    with numbered_in_place(
        df.repartitionByRange(5, "id").sortWithinPartitions("id"), "key", "place"
    ) as numbered_df:
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        assert cached_rdds
        for rdd in cached_rdds:
            rdd.unpersist()
        assert numbered_df.where("place = id + 1").count() == 50_000


@pytest.mark.parametrize(("order", "neighbour"), [(F.asc, F.lag), (F.desc, F.lead)])
def test_lag_and_lead_cross_slice_boundaries(spark, order, neighbour):
    df = make_steps_df(spark)
    actual_df = with_lag(
        df, "key", F.floor(F.col("step") / 15), order("step"), "amount", "other"
    )
    assert_rows(actual_df, df.select("*", neighbour("amount").over(group_window())))


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group_with_and_without_window_group_limit(spark, threshold):
    df = make_steps_df(
        create_session_with(
            spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
        )
    )
    expected_df = df.withColumn("place", F.row_number().over(group_window())).where(
        "place <= 5"
    )
    assert_rows(top_per_group(df, "key", ["step"], 5, "place"), expected_df)


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    rows = [
        (1, 5, 1, "old"),
        (1, 6, 2, "tie lost"),
        (1, 6, 3, None),
        (1, 6, 3, None),
        (2, None, None, "only"),
    ]
    updates_df = spark.createDataFrame(rows, "key int, time int, id int, value string")
    assert_rows(
        get_latest_records(updates_df, ["key"], ["time", "id"]),
        [(1, 6, 3, None), (2, None, None, "only")],
    )


def test_validity_periods_end_only_on_state_change(spark):
    rng = random.Random(8)
    base_ts = datetime(2022, 8, 1, tzinfo=UTC)
    events, expected = [], []
    for key in range(40):
        timestamps = [
            base_ts + timedelta(minutes=minute)
            for minute in sorted(rng.sample(range(600), key + 1))
        ]
        history = [
            (key, ts, rng.choice(["a", "a", "a", "b", None])) for ts in timestamps
        ]
        change_events = [
            next(run) for _, run in groupby(history, key=lambda event: event[2])
        ]
        end_times = [ts for _, ts, _ in change_events[1:]] + [None]
        events += history
        expected += [
            (key, ts, end_ts, place)
            for (_, ts, place), end_ts in zip(change_events, end_times)
        ]
    events_df = spark.createDataFrame(events, "key int, at timestamp, place string")
    assert_rows(build_validity_periods(events_df, "key", "at", ["place"]), expected)
