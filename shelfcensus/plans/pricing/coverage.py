"""Watchlist coverage gaps per city, used to prioritise price collection."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.operators.joins import lookup_join
from shelfcensus.operators.ordering import with_global_rank, top_per_group
from shelfcensus.plans.pricing.shelves import filter_offers, get_watchlist_ids
from shelfcensus.sources.tables import read_tables
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

_WORD_BITS = 64
_FULL_WORD = -1


def find_coverage_gaps(
    watchlist: DataFrame, prices: DataFrame, cities: DataFrame, top_n: int = 10
) -> DataFrame:
    """For each registered city, return the ``top_n`` most widely sold watchlist products with no offer there.

    Listing every gap would take a row per city and product. Instead, products are ranked once, each city's
    offers are encoded as a bitmap over the ranks, and only the first words with an unset bit are expanded.
    """
    product_cities = checkpoint_to_scratch(
        filter_offers(prices)
        .groupBy("product_id")
        .agg(F.collect_set("city_id").alias("cities"))
    )
    city_counts = product_cities.select(
        "product_id", F.size("cities").cast("long").alias("city_cnt")
    )
    watchlist_counts = (
        get_watchlist_ids(watchlist)
        .join(city_counts, "product_id", "left")
        .fillna({"city_cnt": 0})
    )
    position = F.col("rank") - 1
    ranking = checkpoint_to_scratch(
        with_global_rank(
            watchlist_counts, [F.desc("city_cnt"), "product_id"], "rank"
        ).withColumns(
            {
                "word": F.floor(position / _WORD_BITS),
                "bit": F.pmod(position, _WORD_BITS).cast("int"),
            }
        )
    )
    bitmap = (
        product_cities.join(ranking, "product_id")
        .withColumn("city_id", F.explode("cities"))
        .groupBy("city_id", "word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )
    candidate_words = top_per_group(
        _find_non_full_words(bitmap, cities, top_n),
        "city_id",
        ["word"],
        top_n,
        "word_no",
    )
    gaps = candidate_words.join(ranking, "word").where(F.bit_get("bits", "bit") == 0)
    top_gaps = top_per_group(gaps, "city_id", ["rank"], top_n, "gap_no")
    return top_gaps.select("city_id", "gap_no", "product_id", "city_cnt")


def _find_non_full_words(bitmap: DataFrame, cities: DataFrame, top_n: int) -> DataFrame:
    """Return the registered cities' bitmap words that have at least one unset bit.

    The bitmap is sparse and omits all-zero words. Enough of them to hold ``top_n`` gaps are added at
    its start and after each stored word; later words in a run of zeros can't affect the result.
    """
    sentinel_words = cities.select(
        "city_id", F.lit(-1).alias("word"), F.lit(_FULL_WORD).alias("bits")
    )
    offsets = F.sequence(F.lit(0), F.lit(math.ceil(top_n / _WORD_BITS)))
    words = (
        bitmap.unionByName(sentinel_words)
        .withColumn("step", F.explode(offsets))
        .groupBy("city_id", (F.col("word") + F.col("step")).alias("word"))
        .agg(
            F.bit_or(F.when(F.col("step") == 0, F.col("bits")).otherwise(0)).alias(
                "bits"
            )
        )
    )
    return lookup_join(
        words.where(F.col("bits") != _FULL_WORD),
        cities.select("city_id"),
        "city_id",
        "semi",
    )


@releases_scratch
def city_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most widely sold watchlist products missing from each city."""
    return find_coverage_gaps(
        *read_tables(spark, data_dir, "watchlist", "prices", "cities")
    )
