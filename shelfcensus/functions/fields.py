"""Strict parsing of delimited text fields. Malformed numbers parse to null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfcensus.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    # Blank lines sort before "!", so the comparison short-circuits the expensive trim for nearly all other lines.
    return (as_column(line) < "!") & (F.btrim(line, F.lit(" \t")) == "")


def is_plain_numeric(line: ColumnOrName, sep: str) -> Column:
    """Check whether a line has only digits, decimal points, minus signs and separators, so a plain cast is strict."""
    return as_column(line).rlike(rf"\A[-.0-9{re.escape(sep)}]*+\z")


def split_fields(line: ColumnOrName, sep: str) -> Column:
    """Split a line into fields at every separator, including separators inside quotes."""
    return F.split(line, re.escape(sep) if sep in r".$|()[{^?*+\\" else sep)


def _parse_field(field: Column, pattern: str, data_type: DataType | str) -> Column:
    field_pattern = rf'\A("?){pattern}\1\z'
    return F.when(
        field.rlike(field_pattern), F.replace(field, F.lit('"')).try_cast(data_type)
    )


def parse_strict_integer(field: Column, data_type: DataType | str) -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``. Allows quotes but not padding."""
    return _parse_field(field, _INTEGER_PATTERN, data_type)


def parse_strict_number(field: Column) -> Column:
    """Parse ASCII digits with optional sign, decimal point and exponent. Allows quotes and space padding."""
    return _parse_field(field, _NUMBER_PATTERN, "double")
