"""Tests for pairwise aggregates and connected components against brute-force results."""

import random
from itertools import combinations, pairwise

import pytest

from shelfcensus.operators.components import connected_components
from shelfcensus.operators.pairs import compare_members
from shelfcensus.plans.pricing.comparisons import price_zones
from shelfcensus.storage import checkpoint_to_scratch
from tests.support import assert_rows, make_input_df


@pytest.mark.parametrize(
    "tiling", [{}, {"chunk_items": 7, "block_members": 4}], ids=str
)
def test_pairwise_totals_are_independent_of_tiling(spark, tiling):
    rng = random.Random(2)
    shop_items = {
        shop: {item: float(rng.randint(-2, 3)) for item in rng.sample(range(30), 9)}
        for shop in range(-3, 12)
    }
    expected = []
    for a, b in combinations(shop_items, 2):
        if shared := [
            (shop_items[a][item], shop_items[b][item])
            for item in shop_items[a].keys() & shop_items[b].keys()
        ]:
            sums = map(sum, zip(*shared))
            expected.append(
                (
                    a,
                    b,
                    len(shared),
                    *sums,
                    sum(x < y for x, y in shared),
                    sum(y < x for x, y in shared),
                )
            )

    rows = [
        (shop, f"item {item}", value)
        for shop, items in shop_items.items()
        for item, value in items.items()
    ]
    df = spark.createDataFrame(rows, "shop int, item string, value double")
    pairs_df = compare_members(
        df, "shop", "item", sums=["value"], below={"less": ("value", "value")}, **tiling
    )
    assert_rows(pairs_df, expected)


@pytest.mark.parametrize("chunk_edges", [60, 1_000])
def test_connected_components_labels_long_chains_with_min_node_id(spark, chunk_edges):
    node_ids = random.Random(4).sample(range(-100, 100), 200)
    chains = [node_ids[:150], node_ids[150:199], node_ids[199:]]
    edges_df = checkpoint_to_scratch(
        spark.createDataFrame(
            [edge for chain in chains for edge in pairwise(chain)], "x long, y long"
        )
    )
    components_df = connected_components(
        spark.range(-100, 100), "id", edges_df, "part", chunk_edges
    )
    assert_rows(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )


def test_price_zones_link_cities_transitively_at_exact_thresholds(spark):
    prices_by_city = {
        1: [3.0] * 20,
        2: [3.3] * 20,
        3: [3.63] * 17 + [50.0] * 3,
        4: [3.63] * 16 + [90.0] * 4,
        5: [3.0] * 19,
        6: [2.727] * 20,
    }
    rows = [
        (city, product, price)
        for city, prices in prices_by_city.items()
        for product, price in enumerate(prices)
    ]
    singleton_zones = [(city, city, 1, 0) for city in (4, 5, 6)]
    assert_rows(
        price_zones(make_input_df(spark, "prices", rows)),
        [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), *singleton_zones],
    )
