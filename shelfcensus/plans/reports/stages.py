"""Queries exposing the reports' intermediate results, for tracing how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import age_years
from shelfcensus.operators.dimensions import lookup_names
from shelfcensus.operators.extremes import (
    argmin_argmax,
    extreme_rows,
    global_extremes,
    group_extremes,
    rows_at_extremes,
)
from shelfcensus.operators.joins import lookup_join
from shelfcensus.operators.ordering import with_global_rank
from shelfcensus.operators.people import (
    HEAD_COUNT_COLUMNS,
    MAN,
    PROFILE_COLUMNS,
    with_shares,
    aggregate_demographics,
    with_profile,
)
from shelfcensus.operators.stats import find_below_average_keys
from shelfcensus.plans.population.cities import EXTREME_PROFILE_CRITERIA
from shelfcensus.plans.population.residents import aggregate_users_by_place
from shelfcensus.plans.pricing.bargains import compute_watchlist_stats
from shelfcensus.plans.pricing.shelves import filter_complete_prices
from shelfcensus.plans.reports import recipes
from shelfcensus.sources.tables import read_table, read_tables
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch


def watched_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``price_stat`` report with a price count for each product."""
    return compute_watchlist_stats(*read_tables(spark, data_dir, "watchlist", "prices"))


def named_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``price_stat`` report with product names, one row per matching catalogue row."""
    products = read_table(spark, data_dir, "products")
    return lookup_names(
        recipes.recipe_price_report(spark, data_dir),
        products,
        "product_id",
        "product_name",
    )


def cheap_city_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the cities covered by the ``city_demography`` report."""
    stats = watched_price_stats(spark, data_dir)
    prices = read_table(spark, data_dir, "prices")
    return find_below_average_keys(stats, prices, "product_id", "price", "city_id")


def cheap_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and place codes of the cities covered by the ``city_demography`` report."""
    inputs = read_tables(spark, data_dir, "prices", "city_codes", "cities")
    return recipes.find_below_average_places(
        watched_price_stats(spark, data_dir), *inputs
    )


def users_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by age in years. Placeholder birth dates show up as spikes."""
    users_with_age = read_table(spark, data_dir, "demography").withColumn(
        "age", age_years("birth_date")
    )
    return aggregate_demographics(users_with_age, ["age"], F.col("age")).select(
        "age", *HEAD_COUNT_COLUMNS
    )


def place_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographic profile of every place code with users, whether or not it maps to a city."""
    profiles = with_profile(
        aggregate_users_by_place(read_table(spark, data_dir, "demography"))
    )
    return profiles.select(F.col("city_id").alias("ok_city_id"), *PROFILE_COLUMNS)


def mapped_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, men and women per mapped place code, filling missing counts with zero."""
    city_codes, demography = read_tables(spark, data_dir, "city_codes", "demography")
    counts = aggregate_users_by_place(demography).select(
        F.col("city_id").alias("ok_city_id"), *HEAD_COUNT_COLUMNS
    )
    return city_codes.join(counts, "ok_city_id", "left").fillna(
        0, list(HEAD_COUNT_COLUMNS)
    )


def mapped_men(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean age of men per mapped place code, or nulls if there are none."""
    city_codes, demography = read_tables(spark, data_dir, "city_codes", "demography")
    male_profiles = with_profile(
        aggregate_users_by_place(demography.where(F.col("gender") == MAN))
    )
    return city_codes.join(
        male_profiles.select(
            F.col("city_id").alias("ok_city_id"), "men_cnt", "age_avg"
        ),
        "ok_city_id",
        "left",
    )


def mapped_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of men, women and all others per mapped place code, or nulls if it has no users."""
    counts = mapped_gender_counts(spark, data_dir)
    counts = counts.withColumn(
        "other_cnt", F.col("user_cnt") - F.col("men_cnt") - F.col("women_cnt")
    )
    share_cols = {
        f"{gender}_share": f"{gender}_cnt" for gender in ("men", "women", "other")
    }
    return with_shares(counts, share_cols, "user_cnt").select("ok_city_id", *share_cols)


@releases_scratch
def ranked_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``city_demography`` report with each row's line number in the output file."""
    return with_global_rank(
        recipes.recipe_city_demography(spark, data_dir),
        recipes.city_report_order(),
        "line_no",
    )


def city_report_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four extreme values in ``city_demography`` used to select cities for ``product_stat``."""
    return global_extremes(
        recipes.recipe_city_demography(spark, data_dir), EXTREME_PROFILE_CRITERIA
    )


@releases_scratch
def extreme_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``city_demography`` rows that qualify a city for ``product_stat``, with the criterion met."""
    return extreme_rows(
        checkpoint_to_scratch(recipes.recipe_city_demography(spark, data_dir)),
        EXTREME_PROFILE_CRITERIA,
    )


def named_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a city name, product and price, which can set a price range in ``product_stat``."""
    prices, cities = read_tables(spark, data_dir, "prices", "cities")
    with_city_names = lookup_join(
        filter_complete_prices(prices),
        cities.where(F.col("city_name") != ""),
        "city_id",
    )
    return with_city_names.select("city_name", *prices.columns)


def city_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's min and max price over its complete rows."""
    return group_extremes(
        filter_complete_prices(read_table(spark, data_dir, "prices")),
        "city_id",
        "price",
    )


@releases_scratch
def extreme_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each city's min-price and max-price rows as in ``product_stat``, keeping duplicates."""
    prices = read_table(spark, data_dir, "prices")
    price_ranges = city_price_ranges(spark, data_dir)
    return argmin_argmax(
        rows_at_extremes(prices, price_ranges, "city_id", "price"),
        "city_id",
        "price",
        "product_id",
    )


@releases_scratch
def registered_city_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``product_stat`` report for all registered cities, not only the demographically extreme ones."""
    cities, prices, products = read_tables(
        spark, data_dir, "cities", "prices", "products"
    )
    return recipes.compute_price_spreads(
        lookup_join(prices, cities, "city_id"), products
    )
