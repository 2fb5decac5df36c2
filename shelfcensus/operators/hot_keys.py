"""Detect hot (skewed) keys that have too many rows for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcensus.operators.joins import lookup_join
from shelfcensus.storage import checkpoint_to_scratch

# A key with more rows than this is considered hot.
HOT_KEY_THRESHOLD = 50_000


def split_hot_keys(
    facts_df: DataFrame, key: str, hot_rows: int = HOT_KEY_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts_df`` into regular-key rows and hot-key rows. ``key`` must be non-null.

    Counts are exact and take one scan, so no regular key has more than ``hot_rows`` rows.
    """
    hot_keys_df = checkpoint_to_scratch(
        facts_df.groupBy(key).count().where(F.col("count") > hot_rows).select(key)
    )
    return lookup_join(facts_df, hot_keys_df, key, "anti"), lookup_join(
        facts_df, hot_keys_df, key, "semi"
    )
