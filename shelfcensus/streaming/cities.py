"""Per-city aggregates maintained incrementally from a change feed, where a new row retracts the previous one.

Spark's streaming aggregations don't support retractions, so current rows are kept in a merged table and each
micro-batch's changes to it are applied to the aggregates. A batch reads only the buckets containing its keys.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcensus.functions.dates import age_years
from shelfcensus.functions.money import is_finite, price_gap
from shelfcensus.operators.extremes import group_extremes, rows_at_extremes
from shelfcensus.operators.people import (
    PROFILE_COLUMNS,
    TOTAL_COLUMNS,
    sum_columns,
    aggregate_demographics,
    with_profile,
)
from shelfcensus.plans.population.residents import (
    aggregate_users_by_city,
    map_to_city_ids,
)
from shelfcensus.sources import schemas
from shelfcensus.sources.merged import INITIAL, PRICE_FEED, PROFILE_FEED, MergedTable
from shelfcensus.sources.tables import read_parquet
from shelfcensus.sources.versioned import VersionedTable
from shelfcensus.storage import checkpoint_to_scratch
from shelfcensus.streaming.runner import (
    TriggerConfig,
    read_landing_stream,
    create_foreach_batch_sink,
    run_streams,
)

# Store only the user columns needed to compute city profiles.
_RESIDENT_FEED = replace(
    PROFILE_FEED,
    schema=StructType(
        [
            schemas.DEMOGRAPHY[name]
            for name in ("user_id", "birth_date", "gender", "city_id")
        ]
    ),
)


def _open_city_table(
    spark: SparkSession, path: str, schema: StructType
) -> VersionedTable:
    """Open a table with one row per city, which is small enough to store every version as a full snapshot."""
    return VersionedTable(spark, path, schema)


def track_city_profile(
    spark: SparkSession,
    report_day: date,
    demography: str,
    city_codes: str,
    landing: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Incrementally update each city's demographic profile from user inserts, updates and deletes.

    Each batch subtracts its users' previous rows from the totals and adds their new rows; other
    users are never re-aggregated. ``report_day`` and ``city_codes`` must not change between runs.
    """
    city_codes_df = read_parquet(spark, city_codes, "city_codes")
    users_table = MergedTable(spark, f"{output}/users", _RESIDENT_FEED)
    profiles_table = _open_city_table(
        spark, f"{output}/profiles", schemas.CITY_USER_AGGREGATES
    )
    users_table.start_from(read_parquet(spark, demography, "demography"))
    if not profiles_table.labels():
        profiles_table.replace(
            INITIAL,
            with_profile(
                aggregate_users_by_city(users_table.read(), city_codes_df, report_day)
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before_df = checkpoint_to_scratch(users_table.versions.read_keys(batch_df))
        after_df = users_table.winners(batch_df, before_df).drop("is_stored")
        signed_df = after_df.withColumn("sign", F.lit(1)).unionByName(
            before_df.withColumn("sign", F.lit(-1))
        )
        active_df = signed_df.where(~F.col("is_deleted"))
        deltas_df = aggregate_demographics(
            active_df,
            ["city_id"],
            age_years("birth_date", report_day),
            weight=F.col("sign"),
        )
        totals_df = map_to_city_ids(deltas_df, city_codes_df).unionByName(
            profiles_table.read().select("city_id", *TOTAL_COLUMNS)
        )
        # Commit the profiles first: if the job fails between the writes, the replay still sees the previous user rows.
        profiles_table.replace(
            str(batch_id),
            with_profile(totals_df.groupBy("city_id").agg(*sum_columns())).where(
                "user_cnt > 0"
            ),
        )
        users_table.versions.upsert(str(batch_id), after_df)

    updates_df = read_landing_stream(spark, landing, "demography_updates", pace)
    run_streams(
        pace,
        create_foreach_batch_sink(updates_df, process_batch, f"{output}/checkpoint"),
    )


def read_city_profile(spark: SparkSession, output: str) -> DataFrame:
    """Read the current demographic profile of every city that has users."""
    return (
        _open_city_table(spark, f"{output}/profiles", schemas.CITY_USER_AGGREGATES)
        .read()
        .select("city_id", *PROFILE_COLUMNS)
    )


def _filter_active_prices(prices_df: DataFrame) -> DataFrame:
    return prices_df.where(~F.col("is_deleted") & is_finite("price")).select(
        schemas.PRICES.names
    )


def _compute_spreads(prices_df: DataFrame) -> DataFrame:
    """Compute each city's min and max price, their difference, and the products at those prices."""

    def collect_product_ids(flag_col: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col(flag_col), F.col("product_id"))))

    extremes_df = rows_at_extremes(
        prices_df, group_extremes(prices_df, "city_id", "price"), "city_id", "price"
    )
    product_lists_df = extremes_df.groupBy("city_id", "min_price", "max_price").agg(
        collect_product_ids("at_min").alias("cheapest_product_ids"),
        collect_product_ids("at_max").alias("dearest_product_ids"),
    )
    return product_lists_df.withColumn(
        "price_difference", price_gap("min_price", "max_price")
    )


def _find_extreme_candidates(
    spreads_df: DataFrame, changes_df: DataFrame, prices_table: VersionedTable
) -> DataFrame:
    """Return candidate rows for each city's min and max price after applying ``changes_df`` to ``prices_table``.

    The candidates are the unchanged previous extremes plus the changed prices. A city's other prices
    are read only if its candidates no longer cover the previous min-max range.
    """
    price_col_by_ids_col = {
        "cheapest_product_ids": "min_price",
        "dearest_product_ids": "max_price",
    }
    min_df, max_df = (
        spreads_df.select("city_id", F.explode(ids_col), price_col)
        for ids_col, price_col in price_col_by_ids_col.items()
    )

    def apply_changes(prices_df: DataFrame) -> DataFrame:
        return checkpoint_to_scratch(
            prices_df.join(changes_df, list(PRICE_FEED.keys), "anti").union(
                _filter_active_prices(changes_df)
            )
        )

    candidates_df = apply_changes(min_df.union(max_df).toDF(*schemas.PRICES.names))
    bounds_df = candidates_df.groupBy("city_id").agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    rescan_cities_df = spreads_df.join(bounds_df, "city_id", "left").where(
        "low IS NULL OR low > min_price OR high < max_price"
    )
    city_ids = [city_id for (city_id,) in rescan_cities_df.select("city_id").collect()]
    if not city_ids:
        return candidates_df
    return apply_changes(
        candidates_df.union(
            _filter_active_prices(
                prices_table.read().where(F.col("city_id").isin(city_ids))
            )
        )
    )


def track_city_price_spread(
    spark: SparkSession,
    landing: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Incrementally update each city's cheapest and most expensive products from price updates and deletes."""
    prices_table = MergedTable(spark, f"{output}/shelves", PRICE_FEED)
    spreads_table = _open_city_table(spark, f"{output}/spreads", schemas.CITY_SPREAD)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before_df = checkpoint_to_scratch(prices_table.versions.read_keys(batch_df))
        after_df = checkpoint_to_scratch(
            prices_table.winners(batch_df, before_df).drop("is_stored")
        )
        added_df, retracted_df = (
            _filter_active_prices(df).select("city_id", F.lit(sign))
            for df, sign in ((after_df, 1), (before_df, -1))
        )
        counts_df = (
            spreads_table.read()
            .select("city_id", "product_cnt")
            .union(added_df)
            .union(retracted_df)
        )
        counts_df = counts_df.groupBy("city_id").agg(
            F.sum("product_cnt").alias("product_cnt")
        )
        new_spreads_df = _compute_spreads(
            _find_extreme_candidates(
                spreads_table.read(), after_df, prices_table.versions
            )
        ).join(counts_df, "city_id")
        # Commit the spreads first: if the job fails between the writes, the replay still sees the previous price rows.
        spreads_table.replace(str(batch_id), new_spreads_df)
        prices_table.versions.upsert(str(batch_id), after_df)

    updates_df = read_landing_stream(spark, landing, "price_updates", pace)
    run_streams(
        pace,
        create_foreach_batch_sink(updates_df, process_batch, f"{output}/checkpoint"),
    )


def read_city_price_spread(spark: SparkSession, output: str) -> DataFrame:
    """Read the current price spread of every city with at least one active price."""
    return _open_city_table(spark, f"{output}/spreads", schemas.CITY_SPREAD).read()
