"""Tests for the three reports against hand-computed results, covering clean and dirty inputs."""

import math

import pytest

from shelfcensus.plans.reports.recipes import build_all_reports
from tests.support import assert_rows, make_input_df, running_ahead


def make_user(birth_date: int | None, gender: int, city_code: int = 100) -> tuple:
    return None, None, birth_date, gender, None, city_code, None


THIRTY, TWENTY_ONE = 8_341, 11_808

INPUTS = {
    "watchlist": [(1,), (2,), (3,)],
    "prices": [(1, 1, 10.0), (2, 1, 20.0), (1, 2, 5.0), (2, 2, 5.0), (3, 9, 7.0)],
    "city_codes": [(100, 1), (200, 2)],
    "cities": [("A", 1), ("B", 2), ("C", 3)],
    "demography": [make_user(THIRTY, 1), make_user(TWENTY_ONE, 2), make_user(None, 2)],
    "products": [("milk", 1), ("bread", 2)],
}
MILK = (1, 10.0, 20.0, 15.0)
BREAD = (2, 5.0, 5.0, 5.0)
UNPRICED = (3, None, None, None)
PROFILE = ("A", 3, 25.5, 1, 2, 0.33, 0.67)
NO_USERS_PROFILE = ("A", 1, None, 0, 0, 0.0, 0.0)
SPREAD = ("A", "bread", "milk", 5.0)
EXPECTED_REPORTS = {
    "price_stat": [MILK, BREAD, UNPRICED],
    "city_demography": [PROFILE],
    "product_stat": [SPREAD],
}


def extend_inputs(**rows_by_table: list) -> dict[str, list]:
    return {
        name: INPUTS[name] + extra_rows for name, extra_rows in rows_by_table.items()
    }


# Each case is a pair: overrides for INPUTS and the resulting overrides for EXPECTED_REPORTS.
CASES = {
    "clean inputs": ({}, {}),
    "repeats in the watch list change nothing": (
        extend_inputs(watchlist=[(1,), (3,)]),
        {},
    ),
    "prices that are no amounts are skipped": (
        extend_inputs(prices=[(1, 1, math.nan), (1, 1, math.inf), (1, 1, None)]),
        {},
    ),
    "null ids in the watch list give one null row": (
        extend_inputs(watchlist=[(None,), (None,)]),
        {"price_stat": [MILK, BREAD, UNPRICED, (None,) * 4]},
    ),
    "a code without users counts one row": (
        {"demography": []},
        {"city_demography": [NO_USERS_PROFILE]},
    ),
    "a city without a code counts one row": (
        {"city_codes": [(200, 2)]},
        {"city_demography": [NO_USERS_PROFILE]},
    ),
    "userless codes of one name fall together": (
        extend_inputs(city_codes=[(101, 1), (102, 1)]),
        {"city_demography": [PROFILE, ("A", 2, None, 0, 0, 0.0, 0.0)]},
    ),
    "a city with two inhabited codes has two rows but one spread": (
        extend_inputs(city_codes=[(101, 1)], demography=[make_user(THIRTY, 1, 101)]),
        {"city_demography": [PROFILE, ("A", 1, 30.0, 1, 0, 1.0, 0.0)]},
    ),
    "a nameless city counts no users and has no spread": (
        {"cities": [("", 1)]},
        {"city_demography": [(None, 0, 25.5, 1, 2, None, None)], "product_stat": []},
    ),
    "a cheap price without a city gives a null row": (
        extend_inputs(prices=[(None, 1, 1.0)]),
        {
            "price_stat": [(1, 1.0, 20.0, 10.33), BREAD, UNPRICED],
            "city_demography": [PROFILE, (None, 0, None, 0, 0, None, None)],
        },
    ),
    "other genders count only as users": (
        extend_inputs(demography=[make_user(THIRTY, 0)]),
        {"city_demography": [("A", 4, 27.0, 1, 2, 0.25, 0.5)]},
    ),
    "prices are compared with the rounded mean": (
        {"watchlist": [(1,)], "prices": [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.01)]},
        {
            "price_stat": [(1, 1.0, 1.01, 1.0)],
            "city_demography": [],
            "product_stat": [],
        },
    ),
    "ties, repeated rows and repeated product ids multiply": (
        extend_inputs(
            prices=[(1, 4, 5.0), (1, 4, 5.0)], products=[("salt", 4), ("milk", 1)]
        ),
        {"product_stat": [SPREAD] * 2 + [("A", "salt", "milk", 5.0)] * 4},
    ),
    "a repeated product id multiplies even without a name": (
        extend_inputs(products=[("", 1), (None, 1)]),
        {"product_stat": [SPREAD] + [("A", "bread", None, 5.0)] * 2},
    ),
    "a row without a product sets no extreme but can tie with one": (
        extend_inputs(prices=[(1, None, 5.0), (1, None, 0.5)]),
        {"product_stat": [SPREAD, ("A", None, "milk", 5.0)]},
    ),
    "products off the watch list count in the spread": (
        extend_inputs(prices=[(1, 9, 17.005)]),
        {"product_stat": [("A", "bread", None, 12.01)]},
    ),
    "a namesake is reported too": (
        {"cities": [("A", 1), ("A", 2), ("a", 3)]},
        {"product_stat": [SPREAD, ("A", "bread", "milk", 15.0)]},
    ),
    "without prices only the first report has rows": (
        {"prices": []},
        {
            "price_stat": [(product_id, None, None, None) for product_id in (1, 2, 3)],
            "city_demography": [],
            "product_stat": [],
        },
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    def collect_reports(case: str) -> dict[str, list]:
        inputs = {
            name: make_input_df(spark, name, rows)
            for name, rows in (INPUTS | CASES[case][0]).items()
        }
        return {name: df.collect() for name, df in build_all_reports(**inputs).items()}

    with running_ahead(request, test_reports, collect_reports) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES)
def test_reports(outcomes, case):
    actual = outcomes[(case,)].result()
    for report, expected_rows in (EXPECTED_REPORTS | CASES[case][1]).items():
        assert_rows(actual[report], expected_rows)
