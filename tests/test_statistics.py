"""Tests for per-key statistics against brute-force results, on both the default and hot-key paths."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfcensus.operators.clipping import clipped_stats
from shelfcensus.operators.extremes import (
    argmin_argmax,
    extreme_rows,
    group_extremes,
    rows_at_extremes,
)
from shelfcensus.operators.quantiles import exact_quantiles
from shelfcensus.operators.stats import find_below_average_keys, compute_stats_by_key
from shelfcensus.sources.tables import read_tables
from tests.support import (
    assert_rows,
    make_input_df,
    create_session_with,
    fetch_sql_rows,
)

QUANTILE_LEVELS = {
    "least": Fraction(0),
    "q1": Fraction(1, 4),
    "median": Fraction(1, 2),
    "most": Fraction(1),
}


def values_by_key() -> dict[int, list[float]]:
    rng = random.Random(5)
    return {
        1: [round(rng.gauss(100, 5), 1) for _ in range(400)]
        + [1_000.0, 10_000.0, -1.0],
        2: [7.1] * 60,
        3: [4.2],
        4: [-5.0, -0.0, 0.0, 5e-324, 1e-9, 1e9],
        # The last value lies exactly three standard deviations from the mean.
        5: [0.1] * 17 + [0.0, 0.2],
        **{
            key: [float(rng.randint(1, 9)) for _ in range(key)] + [500.0]
            for key in range(6, 30)
        },
    }


def make_facts_df(session):
    rows = [(key, value) for key, values in values_by_key().items() for value in values]
    return session.createDataFrame(
        random.Random(1).sample(rows, len(rows)), "id long, amount double"
    )


@pytest.mark.parametrize("hot_rows", [0, 20, 1_000])
def test_exact_quantiles_match_nearest_rank_values(spark, hot_rows):
    actual = exact_quantiles(
        make_facts_df(spark),
        "id",
        "amount",
        QUANTILE_LEVELS,
        F.count("*").alias("n"),
        hot_rows=hot_rows,
    )
    expected = [
        (
            key,
            len(values),
            *[
                sorted(values)[max(math.ceil(level * len(values)), 1) - 1]
                for level in QUANTILE_LEVELS.values()
            ],
        )
        for key, values in values_by_key().items()
    ]
    assert_rows(actual, expected)


def reference_sigma_clip(values: list[float]) -> tuple:
    inliers, previous_inliers = [Fraction(repr(value)) for value in values], None
    while inliers != previous_inliers:
        mean = sum(inliers) / len(inliers)
        sum_of_squares = sum((value - mean) ** 2 for value in inliers)
        previous_inliers, inliers = inliers, [
            value
            for value in inliers
            if (value - mean) ** 2 * (len(inliers) - 1) <= 9 * sum_of_squares
        ]
    return (
        len(inliers),
        len(values) - len(inliers),
        float(min(inliers)),
        float(max(inliers)),
        float(mean),
    )


@pytest.mark.parametrize(
    "limits", [{}, {"hot_rows": 15}, {"hot_rows": 15, "task_values": 2}], ids=str
)
def test_sigma_clipping_iterates_until_no_outliers_remain(spark, limits):
    small_batch_session = create_session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    expected = [
        (key, *reference_sigma_clip(values)) for key, values in values_by_key().items()
    ]
    assert_rows(
        clipped_stats(make_facts_df(small_batch_session), "id", "amount", **limits),
        expected,
    )


@pytest.mark.parametrize("broadcast_means", [0, 1])
def test_finds_below_average_cities_unresolved_by_first_scan(
    shuffling, awkward_dir, statements, broadcast_means
):
    watchlist, prices = read_tables(shuffling, awkward_dir, "watchlist", "prices")
    stats = compute_stats_by_key(watchlist, prices, "product_id", "price")
    below_average_cities = find_below_average_keys(
        stats, prices, "product_id", "price", "city_id", broadcast_means
    )
    assert_rows(
        below_average_cities, fetch_sql_rows(statements["cheap_city_ids"], awkward_dir)
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_finds_below_average_cities_that_are_not_cheapest_for_any_product(
    request, shuffling, statements, folder
):
    data_dir = request.getfixturevalue(folder)
    watchlist, prices = read_tables(shuffling, data_dir, "watchlist", "prices")
    stats = compute_stats_by_key(
        watchlist, prices, "product_id", "price", cheapest="city_id"
    )
    below_average_cities = find_below_average_keys(
        stats, prices, "product_id", "price", "city_id", broadcast_means=0
    )
    assert_rows(
        below_average_cities, fetch_sql_rows(statements["cheap_city_ids"], data_dir)
    )
    assert_rows(
        stats.drop("cheapest_city_id"),
        compute_stats_by_key(watchlist, prices, "product_id", "price"),
    )


def test_cheapest_city_is_included_only_if_below_rounded_mean(shuffling):
    at_mean_rows = [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.01)]
    near_mean_rows = [(4, 2, 0.999), (5, 2, 1.001)]
    null_city_rows = [(None, 3, 1.0), (6, 3, 2.0), (7, 3, 9.0)]
    tied_rows = [(8, 4, 1.0), (8, 4, 1.0), (9, 4, 1.0), (10, 4, 9.0)]
    excluded_rows = [
        (11, 4, -math.inf),
        (11, 4, math.nan),
        (11, 4, None),
        (11, None, 0.1),
        (11, 5, 0.1),
        (12, 5, 9.0),
    ]
    prices = make_input_df(
        shuffling,
        "prices",
        at_mean_rows + near_mean_rows + null_city_rows + tied_rows + excluded_rows,
    )
    watchlist = make_input_df(
        shuffling, "watchlist", [(1,), (2,), (3,), (4,), (4,), (6,), (None,)]
    )
    stats = compute_stats_by_key(
        watchlist, prices, "product_id", "price", cheapest="city_id"
    )
    below_average_cities = find_below_average_keys(
        stats, prices, "product_id", "price", "city_id", broadcast_means=0
    )
    assert_rows(below_average_cities, [(4,), (None,), (6,), (8,), (9,)])


def test_extreme_rows_keeps_ties_and_ignores_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("b", 3, None), ("c", 3, None)], "name string, x int, y int"
    )
    criteria = {"top": (F.max, "x"), "bottom": (F.min, "x"), "unknown": (F.max, "y")}
    actual = extreme_rows(df, criteria).select("name", "criterion", "extreme_value")
    assert_rows(actual, [("a", "bottom", 1), ("b", "top", 3), ("c", "top", 3)])


@pytest.mark.parametrize("tie_cnt", [5, 2_500], ids=["in one join", "in a grid"])
def test_argmin_argmax_pairs_every_min_row_with_every_max_row(spark, tie_cnt):
    rows = [(1, item, 1.0) for item in range(tie_cnt)] + [
        (1, -1, 5.0),
        (1, -2, 9.0),
        (1, -2, 9.0),
        (2, 7, 3.0),
    ]
    facts = spark.createDataFrame(rows, "shop int, item int, cost double")
    ties = rows_at_extremes(
        facts, group_extremes(facts, "shop", "cost"), "shop", "cost"
    )
    expected = [(1, item, 1.0, -2, 9.0) for item in range(tie_cnt)] * 2 + [
        (2, 7, 3.0, 7, 3.0)
    ]
    assert_rows(argmin_argmax(ties, "shop", "cost", "item"), expected)
