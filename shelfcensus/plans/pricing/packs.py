"""Unit prices per kilogram, litre, piece or square metre, for comparing different pack sizes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.operators.quantiles import exact_quantiles
from shelfcensus.plans.pricing.shelves import filter_product_prices
from shelfcensus.sources.tables import read_tables

# Maps each catalogue unit abbreviation to (base unit, units per base unit).
UNITS = {
    "кг": ("kg", 1),
    "г": ("kg", 1000),
    "л": ("l", 1),
    "мл": ("l", 1000),
    "шт": ("piece", 1),
    "м²": ("m2", 1),
}

# The pack size follows a comma and whitespace: "Чай Утро, 250 г". A missing quantity defaults to 1.
_PACK_SIZE_PATTERN = (
    rf"(?iu),\h+([0-9]+(?:[.,][0-9]+)?)?\h*({'|'.join(UNITS)})(?:\P{{L}}|$)"
)


def extract_pack_sizes(products: DataFrame) -> DataFrame:
    """Parse each product's distinct ``pack_size`` values from its names, converted to the base ``unit``."""
    raw_amount, raw_unit = (
        F.regexp_extract("product_name", _PACK_SIZE_PATTERN, group) for group in (1, 2)
    )
    abbreviation = F.translate(raw_unit, "".join(UNITS).upper(), "".join(UNITS))
    amount = F.when(raw_amount == "", 1.0).otherwise(
        F.translate(raw_amount, ",", ".").cast("double")
    )
    conversions = [
        F.struct(F.lit(unit).alias("unit"), F.lit(divisor).alias("parts"))
        for unit, divisor in UNITS.values()
    ]
    conversion = F.try_element_at(
        F.map_from_arrays(F.lit(list(UNITS)), F.array(*conversions)), abbreviation
    )
    pack_sizes = products.select(
        "product_id",
        conversion.unit.alias("unit"),
        (amount / conversion.parts).alias("pack_size"),
    )
    return pack_sizes.where(F.col("pack_size") > 0).distinct()


def compute_unit_prices(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Divide each product's median positive price by its pack size, dropping products that lack either."""
    positive_prices = filter_product_prices(prices).where(F.col("price") > 0)
    medians = exact_quantiles(
        positive_prices, "product_id", "price", {"median_price": Fraction(1, 2)}
    )
    pack_prices = extract_pack_sizes(products).join(medians, "product_id")
    return pack_prices.withColumn(
        "unit_price", F.col("median_price") / F.col("pack_size")
    )


def product_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price per kilogram, litre, piece or square metre, using the pack size in its name."""
    return compute_unit_prices(*read_tables(spark, data_dir, "prices", "products"))
