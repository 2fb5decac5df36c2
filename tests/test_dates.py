"""Test boundary cases for age, week and month calculations."""

from datetime import UTC, date, datetime

import pytest

from shelfcensus.functions.dates import (
    REPORT_DAY,
    age_years,
    to_epoch_day,
    month_start,
    signup_time,
    week_start,
)
from shelfcensus.plans.population.users import compute_ages
from tests.support import create_session_with, collect_tuples

TODAY = to_epoch_day(REPORT_DAY)


def test_age_is_rounded_to_the_nearest_year(spark):
    expected_age_by_days = {
        0: 0,
        182: 0,
        183: 1,
        -182: 0,
        -183: -1,
        7_483: 21,
        10_950: 30,
        44_858: 123,
    }
    births_df = spark.createDataFrame(
        [(TODAY - days,) for days in expected_age_by_days], "birth_date long"
    )
    assert [
        age for (age,) in collect_tuples(births_df.select(age_years("birth_date")))
    ] == list(expected_age_by_days.values())


def test_age_uses_given_reference_date(spark):
    births_df = spark.createDataFrame([(0,)], "birth_date long")
    assert collect_tuples(
        births_df.select(age_years("birth_date", date(1980, 1, 1)))
    ) == [(10,)]


def test_age_is_null_on_int32_overflow(spark):
    users_df = spark.createDataFrame(
        [(1, None), (2, 2**63 - 1), (3, -(2**63))], "user_id long, birth_date long"
    )
    assert [age for *_, age in collect_tuples(compute_ages(users_df))] == [None] * 3


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_weeks_and_months_begin_at_midnight_utc(spark, zone):
    session = create_session_with(spark, {"spark.sql.session.timeZone": zone})
    timestamps = [
        (datetime(2022, 7, 31, 23, 59, 59, 999_999, UTC),),
        (datetime(2022, 8, 1, tzinfo=UTC),),
    ]
    period_starts_df = session.createDataFrame(timestamps, "at timestamp").select(
        week_start("at"), month_start("at")
    )
    assert collect_tuples(period_starts_df) == [
        (date(2022, 7, 25), date(2022, 7, 1)),
        (date(2022, 8, 1), date(2022, 8, 1)),
    ]


def test_signup_time_is_valid_from_epoch_through_report_day(spark):
    cutoff_ms = (TODAY + 1) * 86_400_000
    signups_df = spark.createDataFrame(
        [(-1,), (0,), (cutoff_ms - 1,), (cutoff_ms,), (2**63 - 1,)], "millis long"
    )
    validity_df = signups_df.select(signup_time("millis").isNotNull())
    assert [is_valid for (is_valid,) in collect_tuples(validity_df)] == [
        False,
        True,
        True,
        False,
        False,
    ]
