"""Tests that skew-resistant joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from shelfcensus.operators.dimensions import lookup_names, map_codes
from shelfcensus.operators.hot_keys import split_hot_keys
from shelfcensus.operators.joins import (
    fits_broadcast,
    grid_join,
    lookup_join,
    materialise_for_size_stats,
    prefilter,
)
from shelfcensus.storage import checkpoint_to_scratch
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    get_physical_plan,
    create_session_with,
    collect_tuples,
)


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Disable broadcast joins and AQE so shuffles keep all eight partitions and skew can be measured."""
    return create_session_with(
        spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    )


def make_skewed_facts(session):
    """Build a fact table where half of the rows have key 0 and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 31 != 0, F.col("id") % 101)
    return session.range(6_000, numPartitions=40).withColumn("key", key)


def largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in collect_tuples(
            df.select(F.spark_partition_id().alias("part")).groupBy("part").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(shuffling, how):
    facts_df = make_skewed_facts(shuffling)
    dimension_rows = [
        (0, "hot"),
        (0, "hot again"),
        (7, "seven"),
        (None, "nobody"),
        (999, "unused"),
    ]
    dimension_df = shuffling.createDataFrame(dimension_rows, "key int, name string")
    expected_df = facts_df.join(dimension_df, "key", how)
    assert_rows(
        lookup_join(facts_df, dimension_df, "key", how).select(expected_df.columns),
        expected_df,
    )


def test_salted_lookup_distributes_hot_key_across_partitions(uncoalesced):
    facts_df = make_skewed_facts(uncoalesced)
    dimension_df = uncoalesced.range(101).toDF("key")
    assert largest_partition_share(facts_df.join(dimension_df, "key")) > 0.5
    assert largest_partition_share(lookup_join(facts_df, dimension_df, "key")) < 0.25


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_broadcasts_only_within_size_threshold(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**12)
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(large_df, small_df, "id")
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(large_df, spark.range(10**11), "id")
    )
    assert prefilter(small_df, large_df, "id") is small_df


def test_materialising_makes_small_aggregate_broadcastable(spark):
    session = create_session_with(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}
    )
    summary_df = session.range(100_000).groupBy((F.col("id") % 3).alias("key")).count()
    assert not fits_broadcast(summary_df)
    assert fits_broadcast(materialise_for_size_stats(summary_df))


def test_grid_join_distributes_key_skewed_on_both_sides(uncoalesced):
    def make_join_input(value_col: str, unmatched_key: int):
        rows = [(0, n % 150) for n in range(200)] + [
            (1, 1),
            (unmatched_key, 1),
            (None, 1),
        ]
        return checkpoint_to_scratch(
            uncoalesced.createDataFrame(rows, f"key int, {value_col} int")
        )

    left_df = make_join_input("a", 2)
    right_df = make_join_input("b", 3)
    joined_df = grid_join(left_df, right_df, "key", stripe_rows=20)
    assert_rows(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


def test_splits_hot_keys_without_losing_rows(spark):
    facts_df = make_skewed_facts(spark).dropna().select("key", "id")
    regular_df, hot_df = split_hot_keys(facts_df, "key", hot_rows=100)
    assert_rows(hot_df, facts_df.where("key = 0"))
    assert_rows(regular_df, facts_df.where("key != 0"))


def test_lookup_names_supports_role_playing_dimension(spark):
    trips_df = spark.createDataFrame(
        [(1, 2), (2, 9), (None, 1)], "origin int, goal int"
    )
    towns_df = spark.createDataFrame(
        [(1, "Alder"), (2, "Birch")], "town int, name string"
    )
    with_origin_df = lookup_names(
        trips_df, towns_df, "town", "name", on="origin", role="origin_name"
    )
    enriched_df = lookup_names(
        with_origin_df, towns_df, "town", "name", on="goal", role="goal_name"
    )
    assert_rows(
        enriched_df,
        [(1, 2, "Alder", "Birch"), (2, 9, "Birch", None), (None, 1, None, "Alder")],
    )


def test_map_codes_returns_one_row_per_match_or_null_if_unmatched(spark):
    df = spark.createDataFrame([(1,), (2,)], "city int")
    mapping_df = spark.createDataFrame(
        [(1, 10), (1, 11), (3, 30)], "office int, network int"
    )
    assert_rows(
        map_codes(df, mapping_df, "city", "office", "network"),
        [(1, 10), (1, 11), (2, None)],
    )
