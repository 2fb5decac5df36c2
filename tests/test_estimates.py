"""Tests that sketch estimates and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcensus.plans.population.users import city_user_sample, sample_users
from shelfcensus.plans.sketches import distinct, products
from shelfcensus.sources.tables import read_table, read_tables
from tests.support import (
    assert_rows,
    make_input_df,
    get_generated_data_dir,
    fetch_sql_rows,
    collect_tuples,
)


@pytest.fixture(params=["awkward", "generated"])
def data_dir(request, awkward_dir) -> str:
    return (
        awkward_dir if request.param == "awkward" else get_generated_data_dir("sf0.01")
    )


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    valid_prices_sql = "prices WHERE product_id IS NOT NULL AND isfinite(price)"
    prices = dict(
        fetch_sql_rows(
            f"SELECT product_id, list(price ORDER BY price) FROM {valid_prices_sql} GROUP BY 1",
            data_dir,
        )
    )
    actual = collect_tuples(products.approx_product_price_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (product, len(values)) for product, values in prices.items()
    }
    for product, count, *quantiles in actual:
        for level, quantile in zip(products.QUANTILE_LEVELS.values(), quantiles):
            min_rank = max(math.floor((level - 0.01) * count), 1)
            max_rank = math.ceil((level + 0.01) * count)
            assert quantile in prices[product][min_rank - 1 : max_rank]


@pytest.mark.parametrize("order", ["id", "hash(id)"])
def test_finds_frequent_products_when_cardinality_exceeds_sketch_size(spark, order):
    total = 300_000
    top_counts = {-1: 100_000, -2: 1_500, -3: 1_199}
    product = (
        F.when(F.col("id") < 100_000, -1)
        .when(F.col("id") < 101_500, -2)
        .when(F.col("id") < 102_699, -3)
    )
    df = spark.range(total + 500).withColumn(
        "product_id", product.when(F.col("id") < total, F.col("id"))
    )
    actual = collect_tuples(
        products.find_frequent_products(df.repartitionByRange(5, F.expr(order)))
    )
    assert sorted(actual) == [
        (key, pytest.approx(top_counts[key], abs=0.001 * total), total)
        for key in (-2, -1)
    ]


def test_frequent_product_counts_are_within_error_bounds(spark, data_dir):
    counts = dict(
        fetch_sql_rows(
            "SELECT product_id, count(*) FROM prices WHERE product_id IS NOT NULL GROUP BY 1",
            data_dir,
        )
    )
    total = sum(counts.values())
    actual = collect_tuples(products.approx_frequent_products(spark, data_dir))
    assert {row[0] for row in actual} >= {
        product for product, count in counts.items() if count >= 0.005 * total
    }
    for product, estimate, total_cnt in actual:
        assert counts[product] >= 0.004 * total
        assert (estimate, total_cnt) == (
            pytest.approx(counts[product], abs=0.001 * total),
            total,
        )


def test_distinct_users_per_place_country_and_in_total(spark, data_dir):
    users_by_group = defaultdict(list)
    for user, place, country in fetch_sql_rows(
        "SELECT user_id, city_id, country_id FROM demography", data_dir
    ):
        for group in (
            (("place", place), ("country", country), ("total", None))
            if user is not None
            else ()
        ):
            users_by_group[group].append(user)
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(distinct.approx_distinct_users(spark, data_dir))
    }
    assert actual == {
        group: (len(user_ids), approx_count(len(set(user_ids))))
        for group, user_ids in users_by_group.items()
    }


def weekly_assortments(statements, data_dir) -> dict[int, dict[date, set]]:
    valid_filter = "NOT is_deleted AND isfinite(price) AND city_id IS NOT NULL AND product_id IS NOT NULL"
    query = f"SELECT city_id, observed_week, product_id FROM ({statements['dated_price_updates']}) WHERE {valid_filter}"
    assortments = defaultdict(lambda: defaultdict(set))
    for city, week, product in fetch_sql_rows(query, data_dir):
        assortments[city][week].add(product)
    return assortments


def count_between(products_by_week: dict[date, set], start: date, end: date) -> int:
    return len(
        set().union(
            *[
                product_ids
                for week, product_ids in products_by_week.items()
                if start <= week <= end
            ]
        )
    )


def test_weekly_and_cumulative_assortment_estimates(spark, statements, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(distinct.approx_weekly_assortment(spark, data_dir))
    }
    assert actual == {
        (city, week): (
            approx_count(len(weeks[week])),
            approx_count(count_between(weeks, date.min, week)),
        )
        for city, weeks in weekly_assortments(statements, data_dir).items()
        for week in weeks
    }


def test_estimates_assortment_for_week_range_from_stored_sketches(
    spark, statements, awkward_dir, tmp_path
):
    distinct.store_assortment_sketches(
        read_table(spark, awkward_dir, "price_updates"), str(tmp_path)
    )
    week_range = date(2022, 8, 29), date(2022, 9, 5)
    actual_df = distinct.estimate_assortment_between(
        spark.read.parquet(str(tmp_path)), *week_range
    )
    expected = weekly_assortments(statements, awkward_dir)
    assert dict(collect_tuples(actual_df)) == {
        city: approx_count(count_between(weeks, *week_range))
        for city, weeks in expected.items()
    }


def test_estimates_handle_empty_input(spark, empty_dir):
    assert collect_tuples(distinct.approx_distinct_users(spark, empty_dir)) == [
        ("total", None, 0, 0)
    ]
    assert collect_tuples(distinct.approx_weekly_assortment(spark, empty_dir)) == []
    assert collect_tuples(products.approx_frequent_products(spark, empty_dir)) == []


def test_sample_has_up_to_fifty_users_per_city_with_weights_summing_to_population(
    spark, statements, data_dir
):
    users_sql = f"SELECT DISTINCT city_id, user_id FROM ({statements['city_users']}) WHERE user_id IS NOT NULL"
    users = set(fetch_sql_rows(users_sql, data_dir))
    city_sizes = Counter(city for city, _ in users)
    sample = collect_tuples(city_user_sample(spark, data_dir))
    sampled_users = {row[:2] for row in sample}
    assert len(sampled_users) == len(sample) and sampled_users <= users
    assert Counter(city for city, _ in sampled_users) == {
        city: min(size, 50) for city, size in city_sizes.items()
    }
    assert all(
        (size, weight) == (city_sizes[city], size / min(size, 50))
        for city, _, size, weight in sample
    )


def test_sample_is_independent_of_row_order_and_duplicates(spark, awkward_dir):
    demography_df, codes_df = read_tables(
        spark, awkward_dir, "demography", "city_codes"
    )
    shuffled_df = demography_df.union(demography_df.where("gender = 1")).repartition(5)
    assert_rows(
        sample_users(shuffled_df, codes_df, size=5),
        sample_users(demography_df, codes_df, size=5),
    )


def test_sample_is_not_biased_towards_low_or_high_ids(spark):
    users_df = spark.range(40_000).select(
        F.col("id").alias("user_id"), (F.col("id") % 100).alias("city_id")
    )
    codes_df = make_input_df(spark, "city_codes", [(code, code) for code in range(100)])
    sampled_ids = [
        user for _, user, *_ in collect_tuples(sample_users(users_df, codes_df))
    ]
    assert sum(user < 20_000 for user in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.5, abs=2 / math.sqrt(len(sampled_ids)))
