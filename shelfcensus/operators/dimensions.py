"""Code mapping and dimension lookups. Unmatched rows are kept, with null in the added column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcensus.operators.joins import lookup_join


def map_codes(
    df: DataFrame,
    mapping_df: DataFrame,
    code_col: str,
    source_col: str,
    target_col: str,
) -> DataFrame:
    """Add ``target_col`` from ``mapping_df`` by matching ``code_col`` against ``source_col``.

    A code with multiple mappings produces one row per mapping.
    """
    return lookup_names(df, mapping_df, source_col, target_col, on=code_col)


def lookup_names(
    df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    name_col: str,
    *,
    on: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """Add ``name_col`` from ``dimension_df`` with a left join on ``key``.

    ``on`` is the join key in ``df`` and ``role`` is the output column name. Together they
    support role-playing dimensions, where one dimension labels several columns.
    """
    on, role = on or key, role or name_col
    lookup_df = dimension_df.select(F.col(key).alias(on), F.col(name_col).alias(role))
    return lookup_join(df, lookup_df, on, "left").select(*df.columns, role)
