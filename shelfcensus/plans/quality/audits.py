"""Column profiling and referential integrity checks for the input tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from shelfcensus.functions.money import finite_or_null
from shelfcensus.sources.tables import read_table

# Foreign keys that the reports join on, as (source column, target column).
REPORT_FOREIGN_KEYS = (
    ("prices.city_id", "cities.city_id"),
    ("prices.city_id", "city_codes.rs_city_id"),
    ("prices.product_id", "products.product_id"),
    ("watchlist.product_id", "prices.product_id"),
    ("demography.city_id", "city_codes.ok_city_id"),
    ("city_codes.ok_city_id", "demography.city_id"),
    ("demography.country_id", "countries.country_id"),
)


def count_values(tables: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Compute value counts for each numeric ``table.column``, scanning each table once.

    Values go in ``whole`` or ``fraction`` depending on their type, so ids don't lose precision. Each
    column also gets a null row with a count of 0, so the columns of an empty table still appear.
    """

    def build_value_struct(column: str) -> Column:
        table, name = column.split(".")
        is_fractional = isinstance(tables[table].schema[name].dataType, FractionalType)
        integral_value, fractional_value = (
            (F.lit(None), finite_or_null(name))
            if is_fractional
            else (F.col(name), F.lit(None))
        )
        return F.struct(
            F.lit(column).alias("column"),
            integral_value.cast("long").alias("whole"),
            fractional_value.cast("double").alias("fraction"),
        )

    table_names = {column.split(".")[0] for column in columns}
    unpivoted_tables = [
        tables[table].select(
            F.inline(
                F.array(
                    *[
                        build_value_struct(c)
                        for c in columns
                        if c.startswith(f"{table}.")
                    ]
                )
            )
        )
        for table in sorted(table_names)
    ]
    counts = (
        reduce(DataFrame.union, unpivoted_tables)
        .groupBy("column", "whole", "fraction")
        .agg(F.count("*").alias("rows"))
    )
    one_row = counts.sparkSession.range(1, numPartitions=1)
    zero_counts = one_row.select(
        F.explode(F.lit(list(columns))).alias("column"), F.lit(0).alias("rows")
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def _sum_where(condition: Column, count_col: str) -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, min and max for every column of numeric tables; NaN and infinity count as null."""
    columns = [f"{table}.{name}" for table, df in tables.items() for name in df.columns]
    value = F.coalesce("fraction", F.col("whole").cast("double"))
    table_name, column_name = (
        F.substring_index("column", ".", index) for index in (1, -1)
    )
    profile = (
        count_values(tables, columns)
        .groupBy("column")
        .agg(
            F.sum("rows").alias("row_cnt"),
            _sum_where(value.isNull(), "rows").alias("null_cnt"),
            F.count(value).alias("distinct_cnt"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    return profile.select(
        table_name.alias("table_name"), column_name.alias("column_name"), "*"
    ).drop("column")


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of prices and demography to detect fields lost or shifted during parsing."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in ("prices", "demography")}
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[tuple[str, str]] = REPORT_FOREIGN_KEYS,
) -> DataFrame:
    """For each foreign key, count the source rows with a null key, an orphaned key or multiple matches.

    Avoids a join by grouping the source and target value counts together by foreign key and value.
    """
    counts = count_values(
        tables,
        sorted({column for foreign_key in foreign_keys for column in foreign_key}),
    )
    foreign_key_structs = [
        F.struct(F.lit(source).alias("source"), F.lit(target).alias("target"))
        for source, target in foreign_keys
    ]
    is_source = F.col("column") == F.col("source")
    is_target = F.col("column") == F.col("target")
    key_counts = (
        counts.select("*", F.inline(F.array(*foreign_key_structs)))
        .where(is_source | is_target)
        .groupBy("source", "target", "whole")
        .agg(
            _sum_where(is_source, "rows").alias("rows"),
            _sum_where(is_target, "rows").alias("matches"),
        )
    )
    is_null = F.col("whole").isNull()
    is_orphan = ~is_null & (F.col("matches") == 0)
    return key_counts.groupBy("source", "target").agg(
        F.sum("rows").alias("row_cnt"),
        _sum_where(is_null, "rows").alias("null_cnt"),
        _sum_where(is_orphan, "rows").alias("orphan_cnt"),
        F.count_if(is_orphan).alias("orphan_key_cnt"),
        _sum_where(~is_null & (F.col("matches") > 1), "rows").alias("multi_cnt"),
    )


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unmatched and ambiguous keys for every foreign key used by the reports."""
    table_names = {
        column.split(".")[0]
        for foreign_key in REPORT_FOREIGN_KEYS
        for column in foreign_key
    }
    return audit_foreign_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
