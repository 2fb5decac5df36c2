"""Impute a product's missing price in a city as its baseline price times the city's price level."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcensus.operators.joins import lookup_join
from shelfcensus.plans.pricing.shelves import aggregate_city_prices
from shelfcensus.sources.tables import read_table
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

# Clip each product's log residual to this magnitude, so misplaced decimal points don't distort a city's effect.
_LARGEST_PULL = 0.3

# Smoothing pseudo-count: each city is treated as having this many extra products with zero residual.
_PRIOR_PRODUCTS = 1


@dataclass(frozen=True)
class PriceModel:
    """Log price = product_effect + city_effect. Both are stored as DataFrames, as they grow with the data."""

    products: DataFrame
    cities: DataFrame

    @classmethod
    def fit(cls, city_prices: DataFrame, num_iterations: int = 2) -> "PriceModel":
        """Fit on one ``log_price`` per city and product, alternately updating the two effects.

        A product's effect is a median across cities, and a city's effect is a clipped mean across products.
        """
        with_city_effects = city_prices.withColumn("city_effect", F.lit(0.0))
        adjusted_log_price = F.col("log_price") - F.col("city_effect")
        for _ in range(num_iterations):
            residual = adjusted_log_price - F.median(adjusted_log_price).over(
                Window.partitionBy("product_id")
            )
            clipped_residual = F.greatest(
                F.lit(-_LARGEST_PULL), F.least("residual", F.lit(_LARGEST_PULL))
            )
            effect = F.max("city_effect") + F.sum(clipped_residual) / (
                F.count("*") + _PRIOR_PRODUCTS
            )
            by_city = with_city_effects.withColumn("residual", residual).groupBy(
                "city_id"
            )
            city_effects = checkpoint_to_scratch(
                by_city.agg(effect.alias("city_effect"))
            )
            with_city_effects = lookup_join(city_prices, city_effects, "city_id")
        return cls(
            checkpoint_to_scratch(
                with_city_effects.groupBy("product_id").agg(
                    F.median(adjusted_log_price).alias("product_effect")
                )
            ),
            city_effects,
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add predicted_price. Unseen cities and products are treated as average."""
        mean_product_effect = self.products.agg(F.avg("product_effect")).scalar()
        with_effects = lookup_join(
            lookup_join(pairs, self.cities, "city_id", "left"),
            self.products,
            "product_id",
            "left",
        )
        log_price = F.coalesce(
            "product_effect", mean_product_effect, F.lit(0.0)
        ) + F.zeroifnull("city_effect")
        return with_effects.select(
            *pairs.columns, F.exp(log_price).alias("predicted_price")
        )


@releases_scratch
def score_prices(prices: DataFrame, folds: int = 5) -> DataFrame:
    """Return the actual and predicted price for each city-product pair.

    Pairs whose ids sum to a multiple of ``folds`` are excluded from training and flagged as held_out.
    """
    city_prices = checkpoint_to_scratch(
        aggregate_city_prices(prices, log_price=F.avg(F.ln("price")))
    )
    fold = F.pmod(F.pmod("city_id", folds) + F.pmod("product_id", folds), folds)
    city_prices = city_prices.withColumn("held_out", fold == 0)
    predictions = PriceModel.fit(city_prices.where(~F.col("held_out"))).predict(
        city_prices
    )
    actual_price = F.exp("log_price").alias("actual_price")
    return predictions.select(
        "city_id", "product_id", "held_out", actual_price, "predicted_price"
    )


def missing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual prices per city and product, including those held out from training."""
    return score_prices(read_table(spark, data_dir, "prices"))
