"""Skew-resistant joins that broadcast a table only after checking its size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcensus.session import get_shuffle_partitions
from shelfcensus.storage import estimate_max_scanned_rows, checkpoint_to_scratch

# Maximum number of rows to broadcast, regardless of compressed size.
MAX_BROADCAST_ROWS = 5_000_000

# A salted join hashes its keys into NUM_KEY_BUCKETS buckets and allocates NUM_SALTS salts among
# them by weight, so the salt table has fewer than NUM_SALTS rows for any input.
NUM_KEY_BUCKETS = 2**16
NUM_SALTS = 2**14

# Target rows per side in one grid join cell, and the maximum number of stripes per side.
STRIPE_ROWS = 1_000
MAX_STRIPES = 4_096


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size known for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold`` and ``BROADCAST_ROWS``.

    Runs no job. For a stored table these are its bytes and rows on disk; for a derived one,
    filters and aggregates are taken to remove nothing.
    """
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes <= threshold_bytes
        and estimate_max_scanned_rows(df) <= MAX_BROADCAST_ROWS
    )


def materialise_for_size_stats(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to get accurate size statistics, unless it is already known to be small.

    The optimizer estimates a few hundred cities aggregated from terabytes at terabytes, and would
    shuffle the fact table to join them. Once materialised, they are broadcast if small enough.
    """
    return df if fits_broadcast(df) else checkpoint_to_scratch(df)


def lookup_join(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join a skewed fact table to a dimension table with few rows per key.

    ``how`` is inner, left, semi or anti. The dimension is broadcast if it passes the size check; otherwise a
    salted shuffle join is used (see :class:`Salts`). Salting needs an extra scan of the fact keys, unless
    ``weight`` names a dimension column holding the fact row count of every frequent key.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension_df):
        return facts_df.join(F.broadcast(dimension_df), join_keys, how)
    weight_source = (dimension_df, F.col(weight)) if weight else (facts_df, F.lit(1))
    salts = Salts.weighing(*weight_source, facts_df.select(join_keys).schema)
    return (
        salts.spread(facts_df)
        .join(salts.copied(dimension_df), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter(facts_df: DataFrame, keys_df: DataFrame, *on: str) -> DataFrame:
    """Drop fact rows with no match in ``keys_df`` ahead of a join, unless that would shuffle the fact table."""
    keys_df = keys_df.select(*on).distinct()
    return (
        facts_df.join(F.broadcast(keys_df), list(on), "semi")
        if fits_broadcast(keys_df)
        else facts_df
    )


def _key_bucket(key_schema: StructType) -> Column:
    # Equal keys of different integer widths must hash to the same bucket.
    typed_keys = [F.col(field.name).try_cast(field.dataType) for field in key_schema]
    # Unlike modulo, a bitmask is non-nullable, which lets both uses of the weights share one scan.
    return F.xxhash64(*typed_keys).bitwiseAND(NUM_KEY_BUCKETS - 1).alias("_bucket")


@dataclass(frozen=True)
class Salts:
    """Salt allocation that distributes each join key across tasks in proportion to its share of the fact rows.

    ``keys`` is the join key schema. ``heavy`` holds the number of ``_salts`` for each key ``_bucket`` that needs
    more than one. Shares come from exact counts, so both sides of a join always get the same allocation.
    """

    heavy: DataFrame
    keys: StructType

    @classmethod
    def weighing(
        cls,
        df: DataFrame,
        weight: Column,
        key_schema: StructType,
        num_salts: int = NUM_SALTS,
    ) -> "Salts":
        """Allocate ``num_salts`` salts to the key buckets in proportion to their total ``weight``."""
        weights_df = df.groupBy(_key_bucket(key_schema)).agg(
            F.sum(weight).alias("_rows")
        )
        share = F.try_divide("_rows", weights_df.agg(F.sum("_rows")).scalar())
        return cls(
            weights_df.select(
                "_bucket", F.ceil(share * num_salts).alias("_salts")
            ).where(F.col("_salts") > 1),
            key_schema,
        )

    def spread(self, facts_df: DataFrame) -> DataFrame:
        """Add a ``_salt`` based on the partition ID, not randomness or row order, so retries are deterministic."""
        return self._salted(
            facts_df, F.pmod(F.spark_partition_id(), F.coalesce("_salts", F.lit(1)))
        )

    def copied(self, dimension_df: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` of its key."""
        return self._salted(
            dimension_df, _explode_range(F.coalesce("_salts", F.lit(1)))
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = df.withColumn("_bucket", _key_bucket(self.keys)).join(
            F.broadcast(self.heavy), "_bucket", "left"
        )
        return bucketed_df.withColumn("_salt", salt).drop("_bucket", "_salts")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def grid_join(
    left_df: DataFrame, right_df: DataFrame, on: str, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides, as with tied prices.

    Each side's rows for a key are split into stripes, and each pair of stripes is joined separately,
    so no single task produces all the matches for a hot key. Both inputs are read more than once.
    """
    sides_df = left_df.select(on, F.lit("_row").alias("_side")).union(
        right_df.select(on, F.lit("_column"))
    )

    def count_stripes(side: str) -> Column:
        num_stripes = F.floor(F.count_if(F.col("_side") == side) / stripe_rows) + 1
        return F.least(num_stripes, F.lit(MAX_STRIPES)).alias(side)

    grid_df = materialise_for_size_stats(
        sides_df.groupBy(on).agg(count_stripes("_row"), count_stripes("_column"))
    )
    cell_keys = [on, "_row", "_column"]

    def assign_cells(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        stripe_id = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.col(axis))
        replicated_df = (
            lookup_join(df, grid_df, on)
            .withColumn(axis, stripe_id)
            .withColumn(other_axis, _explode_range(F.col(other_axis)))
        )
        # Set the partition count explicitly, or Spark would coalesce the partitions because their input is small.
        return replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), *cell_keys
        )

    joined_df = assign_cells(left_df, "_row", "_column").join(
        assign_cells(right_df, "_column", "_row"), cell_keys
    )
    return joined_df.drop("_row", "_column")
