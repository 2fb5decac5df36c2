"""The three reports. Each is computed from the one before it.

1. ``price_stat``: price statistics for the watchlist products.
2. ``city_demography``: demographics of the cities that sell a watchlist product below its mean price.
3. ``product_stat``: cheapest and most expensive products in the most demographically extreme of those cities.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import REPORT_DAY
from shelfcensus.functions.money import price_gap
from shelfcensus.operators.dimensions import lookup_names, map_codes
from shelfcensus.operators.extremes import (
    argmin_argmax,
    extreme_rows,
    group_extremes,
    rows_at_extremes,
)
from shelfcensus.operators.joins import lookup_join, materialise_for_size_stats
from shelfcensus.operators.people import sum_columns, with_profile
from shelfcensus.operators.stats import (
    MAX_BROADCAST_MEANS,
    find_below_average_keys,
    compute_stats_by_key,
)
from shelfcensus.plans.population.cities import EXTREME_PROFILE_CRITERIA
from shelfcensus.plans.population.residents import aggregate_users_by_place
from shelfcensus.plans.pricing.shelves import filter_complete_prices
from shelfcensus.sources import schemas
from shelfcensus.sources.tables import read_tables
from shelfcensus.storage import (
    releases_scratch,
    estimate_max_scanned_rows,
    checkpoint_to_scratch,
)

REPORT_INPUTS = (
    "watchlist",
    "prices",
    "city_codes",
    "cities",
    "demography",
    "products",
)


def price_stat(
    watchlist: DataFrame, prices: DataFrame, with_city: bool = False
) -> DataFrame:
    """Compute the min, max and mean price per watchlist product, with nulls for products without a price.

    ``with_city`` adds cheapest_city_id, which saves a scan in :func:`find_below_average_places`
    when there are too many means to broadcast.
    """
    stats = compute_stats_by_key(
        watchlist,
        prices,
        "product_id",
        "price",
        cheapest="city_id" if with_city else None,
    )
    return stats.select(
        schemas.PRICE_STAT.names + (["cheapest_city_id"] if with_city else [])
    )


def _empty_as_null(dimension: DataFrame, name_col: str) -> DataFrame:
    """Replace empty names with null, since the reports' text format does not distinguish the two."""
    return dimension.withColumn(name_col, F.nullif(name_col, F.lit("")))


def find_below_average_places(
    stats: DataFrame, prices: DataFrame, city_codes: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find cities that price a product below its mean in ``stats``, one row per city and place code.

    Cities without a code or name, and prices without a city, are kept with nulls.
    """
    below_average_cities = find_below_average_keys(
        stats, prices, "product_id", "price", "city_id"
    )
    with_city_names = below_average_cities.join(
        _empty_as_null(cities, "city_name"), "city_id", "left"
    )
    return map_codes(with_city_names, city_codes, "city_id", "rs_city_id", "ok_city_id")


def build_place_profiles(places: DataFrame, user_aggregates: DataFrame) -> DataFrame:
    """Build one profile per city name and place code with users, from :func:`aggregate_users_by_place` output.

    The report counts *rows with a non-null city name*. A code without users, or a city without a code,
    counts as one row, and such rows are merged by name. An unnamed city has user_cnt 0 and null
    shares. Use the ``city_profile`` query for plain user counts.
    """
    place_aggregates = user_aggregates.withColumnRenamed("city_id", "place").withColumn(
        "ok_city_id", F.col("place")
    )
    row_cnt = F.when(F.col("city_name").isNotNull(), F.coalesce("user_cnt", F.lit(1)))
    joined = places.join(place_aggregates, "ok_city_id", "left").withColumn(
        "user_cnt", row_cnt
    )
    return with_profile(
        joined.groupBy("city_name", "place").agg(*sum_columns())
    ).select(schemas.CITY_DEMOGRAPHY.names)


def city_demography(
    stats: DataFrame,
    prices: DataFrame,
    city_codes: DataFrame,
    cities: DataFrame,
    demography: DataFrame,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Compute user count, mean age and gender split for :func:`find_below_average_places`, scanning users once."""
    return build_place_profiles(
        find_below_average_places(stats, prices, city_codes, cities),
        aggregate_users_by_place(demography, report_day),
    )


def city_report_order() -> list[Column]:
    """Return the sort order: user count descending, with tiebreakers so that reruns write identical files."""
    return [
        F.desc("user_cnt"),
        *map(F.asc_nulls_last, ("city_name", "age_avg", "men_cnt", "women_cnt")),
    ]


def find_extreme_cities(profiles: DataFrame, cities: DataFrame) -> DataFrame:
    """Match ``cities`` by name to the profiles with the highest or lowest mean age or highest share of men or women.

    Profiles have no ids, so all cities sharing a name match. With one row per place, they need no shuffle.
    """
    city_names = extreme_rows(profiles.coalesce(1), EXTREME_PROFILE_CRITERIA).select(
        "city_name"
    )
    return _empty_as_null(cities, "city_name").join(city_names, "city_name", "semi")


def compute_price_spreads(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Find each city's cheapest and most expensive products and their price difference.

    ``prices`` must include city_name. Only rows with a product determine a city's min and max,
    but every row at either price is reported. Ties, duplicate rows and duplicate ids in
    ``products`` fan out the result.
    """
    extreme_prices = rows_at_extremes(
        prices,
        group_extremes(filter_complete_prices(prices), "city_id", "price"),
        "city_id",
        "price",
    )
    with_product_names = lookup_names(
        extreme_prices,
        _empty_as_null(products, "product_name"),
        "product_id",
        "product_name",
    )
    return argmin_argmax(
        with_product_names, "city_id", "price", "product_name", "city_name"
    ).select(
        "city_name",
        F.col("min_product_name").alias("cheapest_product_name"),
        F.col("max_product_name").alias("most_expensive_product_name"),
        price_gap("min_price", "max_price").alias("price_difference"),
    )


@releases_scratch
def product_stat(
    profiles: DataFrame, prices: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Run :func:`compute_price_spreads` for :func:`find_extreme_cities`, checkpointing their prices in one scan."""
    cities_arrow = find_extreme_cities(profiles, cities).toArrow()
    # Unlike a join, an IN filter is pushed down to the scan, which prunes other cities if prices are stored by city.
    city_prices = prices.where(
        F.col("city_id").isin(cities_arrow["city_id"].to_pylist())
    )
    extreme_cities = materialise_for_size_stats(
        cities.sparkSession.createDataFrame(cities_arrow)
    )
    return compute_price_spreads(
        checkpoint_to_scratch(lookup_join(city_prices, extreme_cities, "city_id")),
        products,
    )


def build_all_reports(
    watchlist: DataFrame,
    prices: DataFrame,
    city_codes: DataFrame,
    cities: DataFrame,
    demography: DataFrame,
    products: DataFrame,
    report_day: date = REPORT_DAY,
) -> dict[str, DataFrame]:
    """Build the three reports, keyed by name. The first two are checkpointed to avoid recomputation."""
    stats = checkpoint_to_scratch(
        price_stat(
            watchlist,
            prices,
            with_city=estimate_max_scanned_rows(watchlist) > MAX_BROADCAST_MEANS,
        )
    )
    profiles = checkpoint_to_scratch(
        city_demography(stats, prices, city_codes, cities, demography, report_day)
    )
    spreads = product_stat(profiles, prices, cities, products)
    return {
        "price_stat": stats.select(schemas.PRICE_STAT.names),
        "city_demography": profiles,
        "product_stat": spreads,
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports, labelling each row with its ``report`` and filling missing columns with null."""
    labelled_reports = [
        df.select(F.lit(name).alias("report"), "*") for name, df in reports.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_reports
    )


def recipe_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``price_stat`` report: min, max and mean price of every watchlist product."""
    return price_stat(*read_tables(spark, data_dir, "watchlist", "prices"))


def recipe_city_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``city_demography`` report for cities that sell a watchlist product below its mean price."""
    inputs = read_tables(
        spark, data_dir, "prices", "city_codes", "cities", "demography"
    )
    return city_demography(recipe_price_report(spark, data_dir), *inputs)


@releases_scratch
def recipe_city_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``product_stat`` report: cheapest and most expensive products in demographically extreme cities."""
    inputs = read_tables(spark, data_dir, "prices", "cities", "products")
    return product_stat(
        checkpoint_to_scratch(recipe_city_demography(spark, data_dir)), *inputs
    )


@releases_scratch
def recipe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three reports in one DataFrame."""
    return union_reports(
        build_all_reports(*read_tables(spark, data_dir, *REPORT_INPUTS))
    )
