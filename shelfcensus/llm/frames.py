"""DataFrame helpers shared by the operators, such as building document keys and joining findings back to rows.

A result column always overwrites an input column of the same name; all other input columns are unchanged.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcensus.operators.joins import fits_broadcast
from shelfcensus.storage import checkpoint_to_scratch

# Spark's default 64 MB batch is held in several copies, off-heap and in each Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 * 10**6

ResultColumns = Callable[[Column], dict[str, Column]]


def configure_arrow_batch_size(df: DataFrame) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured. Does not affect results."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by ``doc_id``, nulls first."""
    # Match the nullability of a stored key, or joining to one would add a cast and an unnecessary shuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(F.col("doc_id").alias("doc_id"), text_hash.alias("text_hash"))


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(length: Column) -> Column:
    """Return the array 0 .. ``length`` - 1, or an empty array if ``length`` is not positive."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(
        F.array().cast("array<int>")
    )


def covered_positions(spans: Column) -> Column:
    """Return the sorted, distinct positions covered by an array of inclusive (``first``, ``last``) spans."""
    return F.sort_array(
        F.array_distinct(
            F.flatten(
                F.transform(spans, lambda span: F.sequence(span.first, span.last))
            )
        )
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers`` from ``text``."""

    def get_remaining_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), line_numbers),
            lambda index: lines[index],
        )

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")


def materialise_for_merge_join(df: DataFrame) -> DataFrame:
    """Materialise a table that grows with the corpus and hint a sort-merge join regardless of its size.

    Spark would broadcast it while its files are small, but compressed size does not bound memory usage.
    """
    return checkpoint_to_scratch(df).hint("merge")


def materialise_for_lookup(df: DataFrame) -> DataFrame:
    """Materialise a lookup table and broadcast it only if both its byte size and row count are small enough."""
    lookup_df = checkpoint_to_scratch(df)
    return lookup_df.hint("broadcast" if fits_broadcast(lookup_df) else "merge")


def sample_by_hash(df: DataFrame, sample_size: int, *key_cols: str) -> DataFrame:
    """Sample about ``sample_size`` rows (all, if there are fewer) by a hash of ``key_cols``, added as ``draw``.

    A top-k alone would send k rows from every partition to one task. Sampling first cuts that to about k in total.
    """
    hashed_df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64(*key_cols), 11))
    return hashed_df.where(F.col("draw") < 2**53 * sample_size / max(df.count(), 1))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with enough underscores to avoid a collision with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        candidate
        for length in count(1)
        if (candidate := "_" * length + name) not in existing_names
    )


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ResultColumns
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from a single expensive expression, ``value``."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(build_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_findings(
    df: DataFrame, key: Column, findings_df: DataFrame, build_columns: ResultColumns
) -> DataFrame:
    """Left join ``findings_df`` and add the columns derived from each row's finding struct (null if unmatched).

    ``findings_df`` must have at most one row per value of its ``key`` column.
    """
    left_key, right_key, finding_col = (
        unique_column_name(df, name) for name in ("own_key", "their_key", "finding")
    )
    right_df = findings_df.select(
        F.col("key").alias(right_key),
        F.struct(*findings_df.drop("key").columns).alias(finding_col),
    )
    joined_df = df.withColumn(left_key, key).join(
        right_df, F.col(left_key) == F.col(right_key), "left"
    )
    return joined_df.withColumns(build_columns(F.col(finding_col))).drop(
        left_key, right_key, finding_col
    )
