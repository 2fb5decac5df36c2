"""Tests for monetary calculations against exact rational arithmetic."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shelfcensus.functions.money import (
    finite_or_null,
    is_positive,
    apply_markup,
    price_gap,
    rounded_ratio,
)
from shelfcensus.operators.stats import merge_totals, price_totals, with_price_summary
from tests.support import collect_tuples


def exact(price: float) -> Fraction:
    return Fraction(repr(price))


def round_half_up(amount: Fraction, places: int = 2) -> float:
    return math.copysign(
        math.floor(abs(amount) * 10**places + Fraction(1, 2)) / 10**places, amount
    )


def random_prices(count: int, seed: int) -> list[float]:
    rng = random.Random(seed)
    return [
        round(rng.uniform(1, 10 ** rng.randint(1, 6)), rng.choice([2, 2, 3, 3, 7]))
        for _ in range(count)
    ]


def compute_group_means(spark, groups: list[list[float | None]]) -> list[float | None]:
    rows = [
        (group_id, price) for group_id, prices in enumerate(groups) for price in prices
    ]
    totals_df = (
        spark.createDataFrame(rows, "number int, price double")
        .groupBy("number")
        .agg(*price_totals("price"))
    )
    return [mean for *_, mean in sorted(collect_tuples(with_price_summary(totals_df)))]


def test_mean_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [
            rng.choice([1, 1, -1]) * price
            for price in random_prices(rng.randint(1, 4), n)
        ]
        for n in range(3_000)
    ]
    assert compute_group_means(spark, groups) == [
        round_half_up(sum(map(exact, prices)) / len(prices)) for prices in groups
    ]


def test_mean_rounds_correctly_at_half_cent_boundary(spark):
    groups = [
        [1.005],
        [-1.005],
        [1.00, 1.01],
        [1.0049999999999997],
        [1.00499, 1.00501],
        [0.004, -0.004],
        [None],
    ]
    assert compute_group_means(spark, groups) == [
        1.01,
        -1.01,
        1.01,
        1.0,
        1.01,
        0.0,
        None,
    ]


def test_mean_does_not_overflow_on_extreme_prices(spark):
    groups = [[1e300, 3e300], [8e15] * 4, [1e13, 0.01], [1e20, -1e20]]
    assert compute_group_means(spark, groups) == [
        2e300,
        8e15,
        5_000_000_000_000.01,
        0.0,
    ]


@pytest.mark.parametrize(
    ("prices", "mean"),
    [
        ([5e15, 0.3, -5e15], 0.1),
        ([1e16, 1.0, -1e16], 0.33),
        ([2e16, -9e15, -9e15, -2e15, -0.025], -0.01),
        ([1e16, -9e15, -1e15 - 1, 0.98000000000001], 0.0),
        ([2.0**60, 2048 - 2.0**60, 1.0], 683.0),
        ([1e30, 3e16, -1e30], 1e16),
        ([1.5e308, 1.5e308, -1.5e308, -1.5e308, 0.5], 0.1),
        ([1.5e308, 1.5e308], 1.5e308),
    ],
)
def test_large_prices_cancel_exactly_regardless_of_row_order(spark, prices, mean):
    assert set(compute_group_means(spark, list(permutations(prices)))) == {mean}


def test_mean_of_mixed_magnitudes_is_independent_of_row_order(spark):
    rng = random.Random(2)
    groups = [
        [rng.uniform(-1, 1) * 10.0 ** rng.randrange(300) for _ in range(3)]
        for _ in range(100)
    ]
    means = compute_group_means(
        spark,
        [
            permutation
            for prices in groups
            for permutation in permutations([*prices, -max(prices, key=abs)])
        ],
    )
    assert all(
        len(set(means[start : start + 24])) == 1 for start in range(0, len(means), 24)
    )


def test_partial_totals_merge_without_precision_loss(spark):
    df = spark.createDataFrame(
        [(1e16, -1e16), (0.3, None)], "first double, second double"
    )
    totals_df = df.agg(
        *[F.struct(*price_totals(column)).alias(column) for column in df.columns]
    )
    assert collect_tuples(
        with_price_summary(totals_df.select(merge_totals("first", "second")))
    ) == [(3, -1e16, 1e16, 0.1)]


def test_gap_ratio_and_markup_match_exact_decimal_arithmetic(spark):
    pairs = [
        tuple(sorted(pair))
        for pair in zip(random_prices(3_000, 1), random_prices(3_000, 2))
    ]
    pairs += [(1.0, 2.005), (3.0, 3.3), (0.01, 200.0), (12.345, 100.0)]
    actual_df = spark.createDataFrame(pairs, "low double, high double").select(
        price_gap("low", "high"),
        rounded_ratio("low", "high"),
        apply_markup("low", Decimal("1.1")),
    )
    assert collect_tuples(actual_df) == [
        (
            round_half_up(exact(high) - exact(low)),
            round_half_up(exact(low) / exact(high), 4),
            float(exact(low) * Fraction(11, 10)),
        )
        for low, high in pairs
    ]


def test_price_checks_exclude_null_nan_and_infinity(spark):
    prices_df = spark.createDataFrame(
        [(p,) for p in (None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.5)],
        "p double",
    )
    assert collect_tuples(prices_df.select(finite_or_null("p")).dropna()) == [
        (-1.0,),
        (0.0,),
        (2.5,),
    ]
    assert collect_tuples(prices_df.where(is_positive(F.col("p")))) == [(2.5,)]
