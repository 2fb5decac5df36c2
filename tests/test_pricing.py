"""Tests for price analyses against hand-computed results."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from shelfcensus.plans.feeds.repricing import (
    compute_change_frequencies,
    find_one_week_dips,
)
from shelfcensus.plans.pricing.coverage import find_coverage_gaps
from shelfcensus.plans.pricing.labels import label_prices
from shelfcensus.plans.pricing.levels import compute_basket_costs
from shelfcensus.plans.pricing.packs import extract_pack_sizes
from tests.support import assert_rows, make_input_df


def test_outlier_in_another_city_does_not_affect_complete_basket_cost(spark):
    prices = make_input_df(
        spark, "prices", [(1, 1, 1.01), (1, 2, 2.02), (2, 1, 9e14), (3, 1, 3.03)]
    )
    cities = make_input_df(spark, "cities", [("A", 1), ("C", 3)])
    costs = compute_basket_costs(
        make_input_df(spark, "watchlist", [(1,), (2,), (3,)]), prices, cities
    )
    assert_rows(costs, [(1, 2, 0, 3.03), (3, 1, 1, 5.05)])


@pytest.mark.parametrize("per_city", [3, 70])
def test_coverage_gaps_include_low_ranked_products_up_to_limit(spark, per_city):
    products = range(400)
    gaps_by_city = {1: {390, 399}, 2: set(range(64, 200)), 3: set(products), 4: set()}
    prices = [
        (city, product, 1.0)
        for city, gaps in gaps_by_city.items()
        for product in products
        if product not in gaps
    ]
    ranking = sorted(
        (sum(product in gaps for gaps in gaps_by_city.values()), product)
        for product in products
    )
    expected = [
        (city, rank, product, len(gaps_by_city) - missing_count)
        for city, gaps in gaps_by_city.items()
        for rank, (missing_count, product) in enumerate(
            [entry for entry in ranking if entry[1] in gaps][:per_city], 1
        )
    ]
    inputs = {
        "watchlist": zip(products),
        "prices": prices,
        "cities": [(None, city) for city in gaps_by_city],
    }
    assert_rows(
        find_coverage_gaps(
            *[make_input_df(spark, *table) for table in inputs.items()], per_city
        ),
        expected,
    )


def test_pack_sizes_are_parsed_from_product_names(spark):
    names = [
        "Чай, 250 г, новый",
        "СОК,\u00a00,9\u00a0Л",
        "Мыло, шт.",
        "Ковёр, м²",
        "Лампа, латунь",
        "Соль, 0 кг",
        None,
    ]
    sizes = extract_pack_sizes(
        make_input_df(
            spark,
            "products",
            [(name, product_id) for product_id, name in enumerate(names)] * 2,
        )
    )
    assert_rows(
        sizes, [(0, "kg", 0.25), (1, "l", 0.9), (2, "piece", 1.0), (3, "m2", 1.0)]
    )


def test_repricing_compares_only_adjacent_weeks(spark):
    price_by_week = {0: 1.1, 1: 0.99, 2: 1.98, 3: 1.98, 5: 0.5, 6: 4.0}
    timestamps = {
        week: datetime(2022, 8, 1, tzinfo=UTC) + timedelta(weeks=week)
        for week in price_by_week
    }
    updates = make_input_df(
        spark,
        "price_updates",
        [
            (week, 1, 2, price_by_week[week], False, ts, ts)
            for week, ts in timestamps.items()
        ],
    )
    watchlist = make_input_df(spark, "watchlist", [(2,)])
    assert_rows(
        compute_change_frequencies(watchlist, updates), [(2, 4, 2, 1, 0.75, 4.0, 0.9)]
    )
    assert_rows(
        find_one_week_dips(watchlist, updates),
        [(1, 2, date(2022, 8, 8), 0.99, 1.1, 0.11)],
    )


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_label_prices_keeps_duplicates_and_unmatched_ids_but_drops_incomplete_rows(
    request, session
):
    spark = request.getfixturevalue(session)
    incomplete_rows = [
        (None, 1, 1.0),
        (1, None, 1.0),
        (1, 1, None),
        (1, 1, math.nan),
        (1, 1, math.inf),
    ]
    prices = make_input_df(
        spark,
        "prices",
        [(1, 1, 2.0), (1, 1, 2.0), (9, 2, 0.0), (2, 9, -1.0), *incomplete_rows],
    )
    cities = make_input_df(spark, "cities", [("A", 1), ("", 2)])
    products = make_input_df(
        spark, "products", [("milk", 1), (None, 1), ("", 2), ("lost", None)]
    )
    duplicate_rows = [(1, "A", 1, "milk", 2.0), (1, "A", 1, None, 2.0)] * 2
    assert_rows(
        label_prices(prices, cities, products),
        [*duplicate_rows, (9, None, 2, "", 0.0), (2, "", 9, None, -1.0)],
    )
