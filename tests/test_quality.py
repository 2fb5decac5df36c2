"""Handwritten test cases for catalogue deduplication and price delivery reconciliation."""

from shelfcensus.plans.quality.catalogue import unique_products
from shelfcensus.plans.quality.reconciliation import reconcile_prices
from tests.support import assert_rows, make_input_df


def test_products_are_grouped_transitively_by_normalized_name(spark):
    named_rows = [
        ("Café Noir", 3),
        (' "CAFÉ" \tnoir', 2),
        ("Tea", 2),
        ("tea", 1),
        ("TEA", 1),
        ("Milk", 6),
    ]
    incomplete_rows = [('" "', 4), (None, 4), ('" "', 5), ("Milk", None), ("Tea", None)]
    assert_rows(
        unique_products(make_input_df(spark, "products", named_rows + incomplete_rows)),
        [
            (1, "TEA", 1, 1, 3),
            (2, named_rows[1][0], 2, 1, 3),
            (3, "Café Noir", 1, 1, 3),
            (4, None, 0, 4, 1),
            (5, None, 0, 5, 1),
            (6, "Milk", 1, 6, 1),
        ],
    )


def test_offer_is_unchanged_only_when_price_sets_match(spark):
    old_prices = [
        (1, 1, 2.0),
        (1, 1, 2.0),
        (1, 1, 5.0),
        (1, 2, 1.0),
        (1, 2, 3.0),
        (1, 3, 4.0),
        (1, 4, 0.0),
    ]
    new_prices = [(1, 1, 2.0), (1, 1, 5.0), (1, 2, 2.0), (1, 4, 6.0), (None, 3, 4.0)]
    assert_rows(
        reconcile_prices(
            make_input_df(spark, "prices", old_prices),
            make_input_df(spark, "prices", new_prices),
        ),
        [
            (1, 1, "same", 3, 2, 3.0, 3.5),
            (1, 2, "changed", 2, 1, 2.0, 2.0),
            (1, 3, "missing", 1, 0, 4.0, None),
            (1, 4, "added", 0, 1, None, 6.0),
        ],
    )
