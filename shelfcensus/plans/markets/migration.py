"""Price differences between the origin and destination cities of users who move."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import week_start
from shelfcensus.functions.money import is_positive
from shelfcensus.operators.joins import prefilter
from shelfcensus.operators.pairs import compare_members
from shelfcensus.plans.feeds.movers import detect_moves
from shelfcensus.plans.feeds.weeks import weekly_window, get_latest_weekly_updates
from shelfcensus.plans.pricing.shelves import filter_by_watchlist
from shelfcensus.sources.tables import read_tables
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

_MOVE_CITY_COLUMNS = ("from_city_id", "to_city_id")


def get_opening_prices(
    watchlist: DataFrame, updates: DataFrame, city_weeks: DataFrame
) -> DataFrame:
    """Return watchlist offers as of the start of the week, for at least each week_start and city_id in ``city_weeks``."""
    weeks = city_weeks.agg(F.collect_set("week_start")).scalar()
    watchlist_updates = filter_by_watchlist(
        get_latest_weekly_updates(updates), watchlist
    )
    intervals = watchlist_updates.withColumn(
        "next", F.lead("week_start").over(weekly_window())
    )
    offers = intervals.where(~F.col("is_deleted") & is_positive("price")).withColumn(
        "weeks", weeks
    )
    effective_weeks = F.filter(
        "weeks",
        lambda week: (week > F.col("week_start")) & (week <= F.coalesce("next", week)),
    )
    opening_prices = offers.select(
        "city_id", "product_id", "price", F.explode(effective_weeks).alias("week_start")
    )
    return prefilter(opening_prices, city_weeks, "week_start", "city_id")


@releases_scratch
def price_gaps(moves: DataFrame, watchlist: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the geometric mean of destination price / origin price for each week and route in ``moves``.

    Joining each route to its cities' prices would duplicate those prices for every route. Instead, cities are
    compared as matrices for each week, and the routes are joined to the pairwise totals.
    """
    grouped_moves = moves.groupBy(
        week_start("changed_at").alias("week_start"), *_MOVE_CITY_COLUMNS
    )
    routes = checkpoint_to_scratch(grouped_moves.agg(F.count("*").alias("move_cnt")))
    city_weeks = routes.select(
        "week_start", F.explode(F.array(*_MOVE_CITY_COLUMNS)).alias("city_id")
    )
    log_prices = checkpoint_to_scratch(
        get_opening_prices(watchlist, updates, city_weeks)
    ).withColumn("log_sum", F.ln("price"))
    pairs = compare_members(
        log_prices, "city_id", "product_id", sums=["log_sum"], within="week_start"
    )

    pair_keys = {
        "member_a": F.least(*_MOVE_CITY_COLUMNS),
        "member_b": F.greatest(*_MOVE_CITY_COLUMNS),
    }
    direction = F.when(F.col("from_city_id") < F.col("to_city_id"), 1).otherwise(-1)
    return checkpoint_to_scratch(
        routes.withColumns(pair_keys).join(pairs, ["week_start", *pair_keys], "left")
    ).select(
        *routes.columns,
        F.zeroifnull("shared_cnt").alias("shared_cnt"),
        F.exp(
            direction * (F.col("b_log_sum") - F.col("a_log_sum")) / F.col("shared_cnt")
        ).alias("price_ratio"),
    )


def move_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether users move to cheaper cities, using watchlist prices at the start of the week of the move."""
    moves = detect_moves(
        *read_tables(spark, data_dir, "demography_updates", "city_codes")
    )
    return price_gaps(
        moves, *read_tables(spark, data_dir, "watchlist", "price_updates")
    )
