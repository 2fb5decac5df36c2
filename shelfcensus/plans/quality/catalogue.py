"""Deduplication of the product catalogue, which contains both duplicate ids and duplicate names."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.operators.components import connected_components
from shelfcensus.operators.joins import lookup_join, materialise_for_size_stats
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch


def normalize_name(name_col: str) -> Column:
    """Lowercase the name, apply Unicode NFC, remove double quotes, collapse whitespace and trim."""

    # Spark has no built-in function for Unicode normalization.
    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    unquoted = F.replace(normalize_nfc(F.lower(name_col)), F.lit('"'), F.lit(""))
    return F.trim(F.regexp_replace(unquoted, r"\p{IsWhite_Space}+", " "))


@releases_scratch
def unique_products(products: DataFrame) -> DataFrame:
    """Return each product_id's minimum non-blank name, count of distinct normalized names and duplicate group.

    Ids whose names match after :func:`normalize_name` are grouped transitively. Each id gets an edge only to the
    minimum id with that name, so the edge count is linear rather than quadratic in the number of ids sharing it.
    """
    normalized_name = F.nullif(normalize_name("product_name"), F.lit(""))
    normalized_products = products.where(F.col("product_id").isNotNull()).withColumn(
        "form", normalized_name
    )
    name_variants = checkpoint_to_scratch(
        normalized_products.groupBy("product_id", "form").agg(
            F.min("product_name").alias("product_name")
        )
    )
    non_blank_names = name_variants.where(F.col("form").isNotNull())
    name_stats = non_blank_names.groupBy("form").agg(
        F.min("product_id").alias("least_id"), F.count("*").alias("id_cnt")
    )
    duplicates = lookup_join(
        non_blank_names,
        materialise_for_size_stats(name_stats.where("id_cnt > 1")),
        "form",
        weight="id_cnt",
    ).where("product_id != least_id")
    edges = checkpoint_to_scratch(
        duplicates.select("product_id", "least_id").distinct()
    )

    canonical_name = F.min(
        F.when(F.col("form").isNotNull(), F.col("product_name"))
    ).alias("product_name")
    vertices = name_variants.groupBy("product_id").agg(
        canonical_name, F.count("form").alias("name_cnt")
    )
    components = connected_components(vertices, "product_id", edges, "group_id")
    group_sizes = materialise_for_size_stats(
        components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    return lookup_join(components, group_sizes, "group_id", weight="group_size").select(
        *components.columns, "group_size"
    )
