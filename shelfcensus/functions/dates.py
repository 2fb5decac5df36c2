"""Age, week and month expressions, computed in UTC so they are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcensus.functions.columns import ColumnOrName, as_column

# Default as-of date for age calculations; jobs can override it.
REPORT_DAY = date(2022, 10, 26)

DAYS_PER_YEAR = 365
SECONDS_PER_DAY = 24 * 60 * 60


def to_epoch_day(day: date) -> int:
    """Convert a date to days since 1970-01-01, the storage format for birth dates."""
    return (day - date(1970, 1, 1)).days


def age_years(birth_day: ColumnOrName, as_of: date | Column = REPORT_DAY) -> Column:
    """Compute age as the days from birth to ``as_of`` divided by 365, rounded to the nearest integer.

    This is not the number of completed years: 182 days give 0 and 183 give 1. Implausible and
    negative ages are kept, and the day count cannot overflow.
    """
    days = F.unix_date(F.lit(as_of)) - as_column(birth_day).cast("double")
    return F.rint(days / DAYS_PER_YEAR).cast("long")


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.lit(to_epoch_day(day) * SECONDS_PER_DAY))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / 3600)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 3_600_000_000


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def signup_time(create_date: ColumnOrName, as_of: date = REPORT_DAY) -> Column:
    """Convert a signup time in epoch milliseconds to a timestamp; null before 1970 or after the ``as_of`` date."""
    millis = as_column(create_date)
    end_of_day = (to_epoch_day(as_of) + 1) * SECONDS_PER_DAY * 1000
    return F.timestamp_millis(F.when((millis >= 0) & (millis < end_of_day), millis))
