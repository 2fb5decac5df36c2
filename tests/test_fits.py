"""Tests for least-squares fits against a NumPy reference with one dummy column per fixed effect."""

import math
import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest

from shelfcensus.operators.effects import member_effects
from shelfcensus.operators.regression import within_regression
from shelfcensus.plans.feeds.weeks import (
    drift_free_index,
    national_price_index,
    price_index,
)
from shelfcensus.plans.markets.associations import price_demography_regression
from shelfcensus.plans.pricing.levels import adjusted_city_price_levels
from shelfcensus.storage import checkpoint_to_scratch
from tests.support import assert_rows, make_input_df, fetch_sql_rows, collect_tuples


def one_hot_encode(labels) -> np.ndarray:
    return (np.array(labels)[:, None] == np.unique(labels)).astype(float)


def reference_effects(observations: list[tuple]) -> dict:
    """Return zero-mean member fixed effects for one connected component of (member, item, value) rows."""
    members, items, values = zip(*observations)
    effects = np.linalg.lstsq(
        np.hstack([one_hot_encode(members), one_hot_encode(items)]), values
    )[0][: len(set(members))]
    return dict(zip(sorted(set(members)), effects - effects.mean()))


@pytest.mark.parametrize("direct_members", [100, 1], ids=["directly", "iteratively"])
def test_effects_are_solved_per_connected_component(spark, direct_members):
    rng = random.Random(6)
    chain_rows = [
        (shop, item, rng.random())
        for shop in (1, 2, 3, 4)
        for item in range(3 * shop, 3 * shop + 5)
    ]
    pair_rows = [(shop, item, rng.random()) for shop in (7, 8) for item in (100, 101)]
    df = checkpoint_to_scratch(
        spark.createDataFrame(
            [*chain_rows, *pair_rows, (9, 200, 1.0)],
            "shop long, item long, value double",
        )
    )
    expected = [
        (shop, 1, 5, effect) for shop, effect in reference_effects(chain_rows).items()
    ]
    expected += [
        (shop, 7, 2, effect) for shop, effect in reference_effects(pair_rows).items()
    ]
    assert_rows(
        member_effects(df, "shop", "item", "value", direct_members),
        [*expected, (9, 9, 1, 0.0)],
    )


def test_adjusted_levels_match_least_squares_solution(spark, awkward_dir, statements):
    mean_log_price_sql = f"SELECT city_id, product_id, avg(ln(price)) FROM ({statements['offers']}) GROUP BY ALL"
    rows = fetch_sql_rows(mean_log_price_sql, awkward_dir)
    connected_rows = [row for row in rows if row[0] != 15]
    expected = [
        (city, 1, sum(row[0] == city for row in rows), math.exp(effect))
        for city, effect in reference_effects(connected_rows).items()
    ]
    assert_rows(
        adjusted_city_price_levels(spark, awkward_dir), [*expected, (15, 15, 1, 1.0)]
    )


def test_national_index_matches_least_squares_solution(spark, awkward_dir, statements):
    weekly_offers = fetch_sql_rows(statements["weekly_offers"], awkward_dir)
    effects = reference_effects(
        [
            (week, f"{city} {product}", math.log(price))
            for city, product, week, price in weekly_offers
        ]
    )
    base_week = min(effects)
    expected = [
        (
            week,
            base_week,
            sum(row[2] == week for row in weekly_offers),
            100 * math.exp(effect - effects[base_week]),
        )
        for week, effect in effects.items()
    ]
    assert_rows(national_price_index(spark, awkward_dir), expected)


def test_national_index_has_no_chain_drift_when_discounted_product_sells_out(spark):
    prices_by_product = {1: [10.0, 10.0, 10.0, 10.0], 2: [8.0, 2.0, None, 8.0]}
    timestamps = [
        datetime(2022, 8, 1, tzinfo=UTC) + timedelta(weeks=week) for week in range(4)
    ]
    changes = [
        (1, product, price, False, ts, ts)
        for product in prices_by_product
        for price, ts in zip(prices_by_product[product], timestamps)
    ]
    updates_df = make_input_df(
        spark,
        "price_updates",
        [(update_id, *change) for update_id, change in enumerate(changes)],
    )
    watchlist_df = make_input_df(spark, "watchlist", [(1,), (2,)])

    def get_final_index(index_fn) -> float:
        return dict(
            collect_tuples(
                index_fn(watchlist_df, updates_df).select("week_start", "price_index")
            )
        )[date(2022, 8, 22)]

    assert get_final_index(price_index) == pytest.approx(50)
    assert get_final_index(drift_free_index) == pytest.approx(100)


def test_price_regression_matches_least_squares_solution(
    spark, awkward_dir, statements
):
    join_sql = (
        f"({statements['offers']}) JOIN ({statements['city_traits']}) USING (city_id)"
    )
    variables_sql = f"SELECT age_avg, men_share, ln(user_cnt), product_id, ln(price) FROM {join_sql}"
    rows = np.array(fetch_sql_rows(variables_sql, awkward_dir))
    scale = rows[:, :3].std(axis=0)
    coefficients = (
        np.linalg.lstsq(
            np.hstack([rows[:, :3] / scale, one_hot_encode(rows[:, 3])]), rows[:, 4]
        )[0][:3]
        / scale
    )
    actual = collect_tuples(price_demography_regression(spark, awkward_dir))
    assert actual == [
        (feature, pytest.approx(coefficient, rel=1e-8, abs=0), len(rows))
        for feature, coefficient in zip(
            ("age_avg", "men_share", "log_users"), coefficients
        )
    ]


@pytest.mark.parametrize(
    "second",
    ["0.1 * x + 7", "0.1 * g", "0.3"],
    ids=["collinear", "fixed per group", "constant"],
)
def test_rank_deficient_regression_returns_null_coefficients(spark, second):
    df = spark.range(30).selectExpr(
        "id % 3 AS g", "sqrt(id) AS x", "sin(id) AS y", "1 + id % 2 AS n"
    )
    coefficients_df = within_regression(
        df.selectExpr("*", f"double({second}) AS z"), "g", ["x", "z"], "y", "n"
    )
    assert collect_tuples(coefficients_df) == [("x", None, 45), ("z", None, 45)]


def test_fits_handle_empty_input(spark, empty_dir):
    assert adjusted_city_price_levels(spark, empty_dir).isEmpty()
    assert [
        row[1:] for row in collect_tuples(price_demography_regression(spark, empty_dir))
    ] == [(None, 0)] * 3
