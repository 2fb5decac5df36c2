"""Tests for physical plan properties that determine query performance on a large cluster."""

import re

import pytest

from shelfcensus.catalog import QUERIES
from shelfcensus.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast
from shelfcensus.operators.stats import MAX_BROADCAST_MEANS
from shelfcensus.plans.pricing.distribution import clip_prices
from shelfcensus.plans.pricing.labels import label_prices
from shelfcensus.plans.reports.recipes import (
    REPORT_INPUTS,
    build_all_reports,
    price_stat,
)
from shelfcensus.sources.schemas import PRICE_STAT
from shelfcensus.sources.tables import read_tables
from shelfcensus.storage import checkpoint_to_scratch
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    make_input_df,
    find_ancestor_nodes,
    get_physical_plan,
    create_session_with,
    watching,
)

# Render each action's plan as a single tree with untruncated file paths.
PLAN_INSPECTION_SETTINGS = {
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture
def plan(spark, awkward_dir):
    """Return a function that runs a query and captures the plans of all its actions, including scratch writes."""

    def capture_plans(query_name: str, settings: dict[str, str] | None = None) -> str:
        session = create_session_with(
            spark, PLAN_INSPECTION_SETTINGS | (settings or {})
        )
        with watching(session) as captured:
            QUERIES[query_name](session, awkward_dir).collect()
        return "\n".join(captured.plans)

    return capture_plans


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):\w+", scan.split("ReadSchema: ")[1]))


def test_price_report_pushes_down_filters_and_prunes_columns(plan):
    (scan,) = find_table_scans(plan("recipe_price_report"), "prices")
    assert get_scanned_columns(scan) == {"product_id", "price"}
    assert "LessThan(price,Infinity)" in scan


def test_city_report_scans_three_demography_columns_once(plan):
    (scan,) = find_table_scans(plan("recipe_city_demography"), "demography")
    assert get_scanned_columns(scan) == {"birth_date", "gender", "city_id"}


@pytest.mark.parametrize(
    "name", ["users_with_city", "prices_with_names", "user_ages", "named_city_prices"]
)
def test_enrichment_queries_do_not_shuffle(plan, name):
    assert "Exchange hashpartitioning" not in plan(name)


def test_city_names_are_joined_once_without_shuffle(spark, awkward_dir):
    session = create_session_with(spark, PLAN_INSPECTION_SETTINGS)
    large_catalogue = session.range(10**9).selectExpr(
        "id AS product_id", "string(id) AS product_name"
    )
    labelled_prices = label_prices(
        *read_tables(session, awkward_dir, "prices", "cities"), large_catalogue
    )
    (ancestors,) = find_ancestor_nodes(
        get_physical_plan(labelled_prices), "/cities.parquet"
    )
    assert "Exchange" not in ancestors


@pytest.mark.parametrize(
    "name", ["input_key_audit", "input_column_profile", "approx_frequent_products"]
)
def test_audits_scan_prices_once(plan, name):
    assert len(find_table_scans(plan(name), "prices")) == 1


@pytest.mark.parametrize("name", ["city_best_bargains", "city_user_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "recipe_city_demography",
        "extreme_cities",
        "city_basket_cost",
        "city_coverage_gaps",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|InArrow", plan(name))


@pytest.mark.parametrize("name", ["below_average_cities", "below_average_offers"])
def test_below_average_queries_scan_prices_twice_without_broadcast(plan, name):
    assert len(find_table_scans(plan(name, NO_BROADCAST), "prices")) == 2


def test_all_reports_scan_prices_three_times_and_demography_once(plan):
    plans = plan("recipe_all")
    assert [
        len(find_table_scans(plans, table)) for table in ("prices", "demography")
    ] == [3, 1]


@pytest.mark.parametrize("watched", [MAX_BROADCAST_MEANS // 2, MAX_BROADCAST_MEANS + 1])
def test_large_watchlist_adds_no_extra_prices_scan(spark, awkward_dir, watched):
    session = create_session_with(
        spark,
        PLAN_INSPECTION_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "50KB"},
    )
    watchlist, *other_inputs = read_tables(session, awkward_dir, *REPORT_INPUTS)
    padded_watchlist = checkpoint_to_scratch(
        watchlist.union(session.range(-(10**15), -(10**15) + watched))
    )
    with watching(session) as captured:
        reports = build_all_reports(padded_watchlist, *other_inputs)
    assert len(find_table_scans("\n".join(captured.plans), "prices")) == 3
    assert reports["price_stat"].columns == PRICE_STAT.names
    assert_rows(
        reports["city_demography"],
        build_all_reports(watchlist, *other_inputs)["city_demography"],
    )


def test_extreme_city_filter_is_pushed_down_to_prices_scan(plan):
    last_scan = find_table_scans(plan("recipe_all"), "prices")[-1]
    assert re.search(r"PushedFilters: \[.*(In|EqualTo)\(city_id", last_scan)


def test_materialized_report_is_computed_once(plan):
    assert len(find_table_scans(plan("materialized_price_report"), "prices")) == 1


def test_watchlist_is_deduplicated_before_broadcast(spark, awkward_dir):
    report = QUERIES["recipe_price_report"](
        create_session_with(spark, PLAN_INSPECTION_SETTINGS), awkward_dir
    )
    (ancestors,) = [
        nodes
        for nodes in find_ancestor_nodes(
            get_physical_plan(report), "/watchlist.parquet"
        )
        if "BroadcastExchange" in nodes
    ]
    assert ancestors.index("HashAggregate") < ancestors.index("BroadcastExchange")


def test_small_file_with_many_duplicates_is_not_broadcast(spark):
    watchlist = checkpoint_to_scratch(
        spark.range(2 * MAX_BROADCAST_ROWS).selectExpr("1L AS product_id")
    )
    prices = make_input_df(spark, "prices", [(1, 1, 2.0), (1, 2, 5.0)])
    assert not fits_broadcast(watchlist)
    assert_rows(price_stat(watchlist, prices), [(1, 2.0, 2.0, 2.0)])
    assert_rows(
        clip_prices(watchlist, prices).select("product_id", "price_avg"), [(1, 2.0)]
    )
