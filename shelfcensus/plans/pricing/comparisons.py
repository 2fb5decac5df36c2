"""Pairwise city comparisons based on the minimum prices of shared products."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.money import apply_markup
from shelfcensus.operators.components import connected_components
from shelfcensus.operators.joins import lookup_join, materialise_for_size_stats
from shelfcensus.operators.pairs import compare_members
from shelfcensus.plans.pricing.shelves import aggregate_city_prices, filter_by_watchlist
from shelfcensus.sources.tables import read_table, read_tables
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch


@releases_scratch
def price_ratios(watchlist: DataFrame, prices: DataFrame) -> DataFrame:
    """For each pair city_a < city_b, compute how often each is cheaper and the geometric mean a / b price ratio."""
    min_prices = checkpoint_to_scratch(
        filter_by_watchlist(
            aggregate_city_prices(prices, price=F.min("price")), watchlist
        )
    )
    log_prices = min_prices.withColumn("log_sum", F.ln("price"))
    pairs = compare_members(
        log_prices,
        "city_id",
        "product_id",
        sums=["log_sum"],
        below={"cheaper_cnt": ("price", "price")},
    )
    return checkpoint_to_scratch(pairs).select(
        F.col("member_a").alias("city_a"),
        F.col("member_b").alias("city_b"),
        "shared_cnt",
        "a_cheaper_cnt",
        "b_cheaper_cnt",
        F.exp((F.col("a_log_sum") - F.col("b_log_sum")) / F.col("shared_cnt")).alias(
            "price_ratio"
        ),
    )


def city_pair_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of cities on the watchlist products that both sell."""
    return price_ratios(*read_tables(spark, data_dir, "watchlist", "prices"))


@releases_scratch
def price_zones(
    prices: DataFrame,
    max_factor: Decimal = Decimal("1.1"),
    min_shared: int = 20,
    min_agreement: Fraction = Fraction(85, 100),
) -> DataFrame:
    """Return each city's price zone, with the zone's size and the city's link count.

    A zone is a connected component of linked cities, identified by its smallest city id.
    Two cities agree on a product if the higher price is at most ``max_factor`` times the lower.
    They are linked if they share at least ``min_shared`` products and agree on at least ``min_agreement`` of them.
    """
    min_prices = checkpoint_to_scratch(
        aggregate_city_prices(prices, price=F.min("price"))
    )
    product_counts = materialise_for_size_stats(min_prices.groupBy("city_id").count())
    eligible_prices = lookup_join(
        min_prices,
        product_counts.where(F.col("count") >= min_shared),
        "city_id",
        "semi",
    )
    with_ceiling = eligible_prices.withColumn(
        "ceiling", apply_markup("price", max_factor)
    )
    pairs = compare_members(
        with_ceiling,
        "city_id",
        "product_id",
        below={"far_cheaper_cnt": ("ceiling", "price")},
    )
    shared_cnt = F.col("shared_cnt")
    agreement_cnt = shared_cnt - F.col("a_far_cheaper_cnt") - F.col("b_far_cheaper_cnt")
    is_edge = (shared_cnt >= min_shared) & (
        agreement_cnt * min_agreement.denominator
        >= shared_cnt * min_agreement.numerator
    )
    edges = checkpoint_to_scratch(pairs.where(is_edge).select("member_a", "member_b"))

    endpoints = edges.select(
        F.explode(F.array("member_a", "member_b")).alias("city_id")
    )
    degrees = endpoints.groupBy("city_id").agg(F.count("*").alias("link_cnt"))
    vertices = product_counts.join(degrees, "city_id", "left").fillna({"link_cnt": 0})
    city_zones = connected_components(vertices, "city_id", edges, "zone_id")
    zone_sizes = city_zones.groupBy("zone_id").agg(F.count("*").alias("zone_size"))
    return lookup_join(city_zones, zone_sizes, "zone_id").select(
        "city_id", "zone_id", "zone_size", "link_cnt"
    )


def city_price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price zones: connected components of cities with similar prices for their shared products."""
    return price_zones(read_table(spark, data_dir, "prices"))
