"""Validation of raw lines, so records that permissive parsing would silently corrupt can be quarantined.

Each validator takes rows with a ``line_text`` and adds a ``status`` and the typed columns, which
are populated only where the status is ``ok``. Any other status names the first failed check.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfcensus.functions.dates import REPORT_DAY, to_epoch_day
from shelfcensus.functions.fields import (
    is_blank,
    is_plain_numeric,
    split_fields,
    parse_strict_integer,
    parse_strict_number,
)
from shelfcensus.functions.money import is_positive
from shelfcensus.sources import schemas
from shelfcensus.sources.delimited import INPUT_LAYOUTS, TextLayout

OK = "ok"


def _validate_lines(
    lines: DataFrame, layout: TextLayout, error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Parse lines and check ``error_conditions`` in order; these may use the typed columns and raw ``_fields``."""
    typed_cols = {
        field.name: _value(raw_field, field.dataType)
        for field, raw_field in zip(layout.schema, _raw_fields(layout))
    }
    status = F.when(is_blank("line_text"), "blank").when(
        F.size("_fields") != len(typed_cols), "field_count"
    )
    for reason, condition in error_conditions.items():
        status = status.when(condition, reason)
    helper_cols = {
        "_fields": split_fields("line_text", layout.sep),
        "_plain": is_plain_numeric("line_text", layout.sep),
    }
    parsed = lines.withColumns(helper_cols).withColumns(typed_cols)
    # A generator evaluates the checks once per line instead of again for each downstream filter.
    result_struct = F.struct(status.otherwise(OK).alias("status"), *typed_cols)
    validated = parsed.select(*lines.columns, F.inline(F.array(result_struct)))
    return validated.withColumns(
        {name: F.when(F.col("status") == OK, F.col(name)) for name in typed_cols}
    )


def _value(raw_field: Column, data_type: DataType) -> Column:
    strict_value = (
        parse_strict_number(raw_field)
        if data_type == schemas.DOUBLE
        else parse_strict_integer(raw_field, data_type)
    )
    return F.when(~F.col("_plain"), strict_value).when(
        raw_field != "", raw_field.try_cast(data_type)
    )


def _raw_fields(layout: TextLayout) -> list[Column]:
    return [F.get("_fields", position) for position in range(len(layout.schema))]


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Flag invalid lines as blank, field_count, bad_city, bad_product or bad_price (not a positive number)."""
    error_conditions = {
        "bad_city": F.col("city_id").isNull(),
        "bad_product": F.col("product_id").isNull(),
        "bad_price": F.col("price").isNull() | ~is_positive("price"),
    }
    return _validate_lines(lines, INPUT_LAYOUTS["prices"], error_conditions)


def validate_profile_lines(
    lines: DataFrame, report_day: date = REPORT_DAY
) -> DataFrame:
    """Flag invalid lines as blank, field_count, bad_value, no_user or future_birth (after ``report_day``)."""
    layout = INPUT_LAYOUTS["demography"]
    parse_failures = [
        F.col(name).isNull() & ~raw_field.isin("", '""')
        for name, raw_field in zip(layout.schema.names, _raw_fields(layout))
    ]
    error_conditions = {
        "bad_value": F.greatest(*parse_failures),
        "no_user": F.col("user_id").isNull(),
        "future_birth": F.col("birth_date") > to_epoch_day(report_day),
    }
    return _validate_lines(lines, layout, error_conditions)
