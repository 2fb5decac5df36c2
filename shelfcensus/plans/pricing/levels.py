"""Overall price levels and basket costs per city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcensus.operators.effects import member_effects
from shelfcensus.plans.pricing.shelves import aggregate_city_prices, filter_by_watchlist
from shelfcensus.sources.tables import read_table, read_tables
from shelfcensus.storage import checkpoint_to_scratch


def _with_national_price(watchlist: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the mean price per city and product, with the mean across all cities that sell the product.

    is_first_seller flags one row per product, for sums that must count each product once.
    """
    product_window = Window.partitionBy("product_id")
    return filter_by_watchlist(
        aggregate_city_prices(prices, price=F.avg("price")), watchlist
    ).withColumns(
        {
            "national_price": F.avg("price").over(product_window),
            "is_first_seller": F.col("city_id")
            == F.min("city_id").over(product_window),
        }
    )


def compute_price_levels(watchlist: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the geometric mean of local price / national price per city; below 1 is cheaper than average."""
    price_level = F.exp(F.avg(F.ln("price") - F.ln("national_price")))
    by_city = _with_national_price(watchlist, prices).groupBy("city_id")
    return by_city.agg(
        F.count("*").alias("product_cnt"), price_level.alias("price_level")
    )


def city_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's watchlist price level relative to the products' mean prices across cities."""
    return compute_price_levels(*read_tables(spark, data_dir, "watchlist", "prices"))


def compute_basket_costs(
    watchlist: DataFrame, prices: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute the total cost of one unit of each priced watchlist product in every registered city.

    Missing products are never materialised: their cost is the national basket minus the products the city sells.
    Integer and fractional parts are subtracted separately, so an extreme price cancels without floating-point error.
    """
    integer_part = F.rint("national_price")
    parts = {
        "cnt": F.lit(1),
        "whole": integer_part,
        "fraction": F.col("national_price") - integer_part,
    }
    city_totals = checkpoint_to_scratch(
        _with_national_price(watchlist, prices)
        .groupBy("city_id")
        .agg(
            F.sum("price").alias("own_cost"),
            *[F.sum(part).alias(f"priced_{name}") for name, part in parts.items()],
            *[
                F.sum(F.when(F.col("is_first_seller"), part)).alias(f"first_{name}")
                for name, part in parts.items()
            ],
        )
    )
    national_basket = city_totals.agg(
        F.struct(*[F.zeroifnull(F.sum(f"first_{name}")).alias(name) for name in parts])
    ).scalar()
    imputed = {name: F.col("basket")[name] - F.col(f"priced_{name}") for name in parts}
    with_basket = (
        cities.join(city_totals, "city_id", "left")
        .fillna(0)
        .withColumn("basket", national_basket)
    )
    cost = F.col("own_cost") + imputed["whole"] + imputed["fraction"]
    return with_basket.select(
        "city_id",
        "priced_cnt",
        imputed["cnt"].alias("filled_cnt"),
        cost.alias("basket_cost"),
    )


def city_basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of the full watchlist in each city, imputing missing prices with the national price."""
    return compute_basket_costs(
        *read_tables(spark, data_dir, "watchlist", "prices", "cities")
    )


def fit_adjusted_price_levels(prices: DataFrame) -> DataFrame:
    """Estimate price levels from a least-squares fit of log price = city effect + product effect.

    Cities connected by shared products form a group, whose levels are normalised to a geometric mean of 1.
    """
    log_prices = aggregate_city_prices(prices, log_price=F.avg(F.ln("price")))
    return member_effects(log_prices, "city_id", "product_id", "log_price").select(
        "city_id",
        "group_id",
        F.col("item_cnt").alias("product_cnt"),
        F.exp("effect").alias("price_level"),
    )


def adjusted_city_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city price levels adjusted for differences in product mix."""
    return fit_adjusted_price_levels(read_table(spark, data_dir, "prices"))
