"""Tests that models beat simple baselines on holdout data without data leakage."""

from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcensus.functions.dates import utc_midnight
from shelfcensus.models.ages import score_users, user_age_model
from shelfcensus.models.forecast import forecast_prices, weekly_price_forecast
from shelfcensus.models.missing_prices import missing_price_model, score_prices
from shelfcensus.models.segments import city_segments, segment_cities
from shelfcensus.plans.feeds.weeks import weekly_offers
from shelfcensus.sources.tables import read_table, read_tables
from tests.support import (
    assert_rows,
    make_input_df,
    get_generated_data_dir,
    fetch_sql_rows,
    collect_tuples,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def root_mean_square(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_price_model_beats_product_mean_baseline_on_holdout(spark, scale):
    scored_pdf = to_pandas(missing_price_model(spark, get_generated_data_dir(scale)))
    scored_pdf["actual"] = np.log(scored_pdf.actual_price)
    train_pdf = scored_pdf[~scored_pdf.held_out]
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    baseline = holdout_pdf.product_id.map(
        train_pdf.groupby("product_id").actual.mean()
    ).fillna(train_pdf.actual.mean())
    model_mae = (np.log(holdout_pdf.predicted_price) - holdout_pdf.actual).abs().mean()
    assert model_mae <= 0.8 * (baseline - holdout_pdf.actual).abs().mean()


def test_holdout_prices_do_not_leak_into_predictions(spark, awkward_dir):
    prices_df = read_table(spark, awkward_dir, "prices")
    is_holdout = (F.col("city_id") + F.col("product_id")) % 5 == 0
    perturbed_df = prices_df.withColumn(
        "price", F.when(is_holdout, 99).otherwise(1) * F.col("price")
    )
    predictions, perturbed_predictions = (
        collect_tuples(score_prices(df).drop("actual_price"))
        for df in (prices_df, perturbed_df)
    )
    assert_rows(perturbed_predictions, predictions)
    assert all(0 < price < np.inf for *_, price in predictions)


def test_predicts_price_without_training_data(spark):
    assert_rows(
        score_prices(make_input_df(spark, "prices", [(2, 3, 4.0), (2, 3, 9.0)])),
        [(2, 3, True, 6.0, 1.0)],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_age_model_beats_mean_age_baseline_on_holdout(spark, scale):
    scored_pdf = to_pandas(user_age_model(spark, get_generated_data_dir(scale)))
    train_pdf = scored_pdf[scored_pdf.role == "train"]
    holdout_pdf = scored_pdf[scored_pdf.role == "test"]
    baseline_rmse = root_mean_square(holdout_pdf.age - train_pdf.age.mean())
    assert (
        root_mean_square(holdout_pdf.age - holdout_pdf.predicted_age)
        <= 0.8 * baseline_rmse
    )
    assert scored_pdf.predicted_age.between(14, 100).all()


def test_holdout_ages_do_not_leak_into_predictions(spark, statements, awkward_dir):
    users_df = read_table(spark, awkward_dir, "demography")
    perturbed_df = users_df.withColumn(
        "birth_date",
        F.when(F.col("user_id") % 5 == 0, 1).otherwise(F.col("birth_date")),
    )
    scored_df = score_users(users_df)
    assert_rows(
        score_users(perturbed_df).drop("role", "age"), scored_df.drop("role", "age")
    )

    roles_sql = f"""
        SELECT user_id, CASE WHEN known IS NULL THEN 'unknown' WHEN user_id % 5 = 0 THEN 'test' ELSE 'train' END, known
        FROM (SELECT *, CASE WHEN age BETWEEN 14 AND 100 THEN age END AS known FROM ({statements["aged_users"]}))
        WHERE user_id IS NOT NULL
    """
    assert_rows(
        scored_df.where("predicted_age BETWEEN 14 AND 100").drop("predicted_age"),
        fetch_sql_rows(roles_sql, awkward_dir),
    )


@pytest.mark.parametrize(
    ("birth_date", "estimate"), [(None, 57.0), (8_341, 30.0)], ids=["no age", "one age"]
)
def test_predicts_age_with_at_most_one_training_label(spark, birth_date, estimate):
    users_df = make_input_df(
        spark,
        "demography",
        [(1, None, birth_date, *[None] * 4), (2, 5, None, 1, 2, 3, 4)],
    )
    assert_rows(score_users(users_df).select("predicted_age"), [(estimate,)] * 2)


def test_segments_form_five_compact_clusters(spark):
    cities_pdf = to_pandas(city_segments(spark, get_generated_data_dir("sf0.01")))
    features = np.c_[
        cities_pdf.age_avg,
        cities_pdf.men_share,
        cities_pdf.log_price_level,
        np.log(cities_pdf.user_cnt),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cities_pdf.segment) == set(range(5))
    centroids = np.stack(
        [features[cities_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cities_pdf.segment).mean() >= 0.98
    assert ((features - centroids[cities_pdf.segment]) ** 2).sum() <= 0.65 * (
        features**2
    ).sum()


def test_city_segment_features_match_reference_sql(spark, statements, awkward_dir):
    features_sql = f"""
        SELECT city_id, user_cnt, age_avg, men_share, avg(excess)
        FROM (
            SELECT city_id, ln(price) - avg(ln(price)) OVER (PARTITION BY product_id) AS excess
            FROM ({statements["offers"]})
        )
        JOIN ({statements["city_traits"]}) USING (city_id)
        GROUP BY ALL
    """
    assert_rows(
        city_segments(spark, awkward_dir).drop("segment"),
        fetch_sql_rows(features_sql, awkward_dir),
    )


@pytest.mark.parametrize(("city_cnt", "kinds"), [(1, 1), (3, 1), (4, 2)])
def test_identical_cities_share_a_segment(spark, city_cnt, kinds):
    feature_exprs = [
        f"7 + id % {kinds} AS user_cnt",
        "30D AS age_avg",
        "0.1D AS men_share",
        "id * 1e-17 AS log_price_level",
    ]
    segmented = collect_tuples(
        segment_cities(
            spark.range(city_cnt).selectExpr("id AS city_id", *feature_exprs)
        )
    )
    assert len(segmented) == city_cnt
    assert (
        len({row[-1] for row in segmented})
        == len({(row[1], row[-1]) for row in segmented})
        == kinds
    )


def test_forecast_beats_last_price_baseline_on_holdout_week(spark):
    watchlist_df, updates_df = read_tables(
        spark, get_generated_data_dir("sf0.01"), "watchlist", "price_updates"
    )
    forecast_df = forecast_prices(
        watchlist_df,
        updates_df.where(F.col("observed_at") < utc_midnight(date(2022, 10, 17))),
    )
    holdout_pdf = to_pandas(
        forecast_df.join(
            weekly_offers(watchlist_df, updates_df),
            ["city_id", "product_id", "week_start"],
        )
    )
    assert len(holdout_pdf) > 300
    baseline_rmse = root_mean_square(np.log(holdout_pdf.last_price / holdout_pdf.price))
    assert (
        root_mean_square(np.log(holdout_pdf.forecast_price / holdout_pdf.price))
        <= 0.85 * baseline_rmse
    )


def test_forecast_covers_only_active_watchlist_products(spark):
    week1_ts = datetime(2022, 8, 2, tzinfo=UTC)
    week2_ts = datetime(2022, 8, 9, tzinfo=UTC)
    changes = [
        (1, 5.0, False, week1_ts),
        (1, 5.0, False, week2_ts),
        (2, 6.0, False, week1_ts),
        (2, None, True, week2_ts),
    ]
    changes += [
        (3, 7.0, False, week1_ts),
        (3, 0.0, False, week2_ts),
        (4, 8.0, False, week2_ts),
    ]
    updates_df = make_input_df(
        spark,
        "price_updates",
        [(n, 9, *change, change[-1]) for n, change in enumerate(changes)],
    )
    forecast_df = forecast_prices(
        make_input_df(spark, "watchlist", [(1,), (2,), (3,), (None,)]), updates_df
    )
    assert_rows(
        forecast_df,
        [
            (9, 1, date(2022, 8, 15), 2, 5.0, 5.0),
            (9, 3, date(2022, 8, 15), 1, 7.0, 7.0),
        ],
    )


def test_forecast_returns_one_positive_price_per_key_on_edge_case_data(
    spark, awkward_dir
):
    forecast = collect_tuples(weekly_price_forecast(spark, awkward_dir))
    assert len({row[:2] for row in forecast}) == len(forecast) > 0
    assert all(0 < row[-1] < np.inf for row in forecast)


@pytest.mark.parametrize(
    "query", [missing_price_model, user_age_model, city_segments, weekly_price_forecast]
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []
