"""Pairwise comparison of members (e.g. cities) over their shared items (e.g. products).

A self-join on the item would emit one row per item and member pair. Instead, each task pivots a
chunk of items into a matrix and computes partial aggregates per pair, which Spark then sums.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcensus.operators.joins import lookup_join, materialise_for_size_stats
from shelfcensus.operators.kernels import compare_tile
from shelfcensus.operators.ordering import with_global_rank
from shelfcensus.storage import checkpoint_to_scratch

# A task's matrices have about CHUNK_ITEMS rows and up to twice BLOCK_MEMBERS columns: 32 MB each.
CHUNK_ITEMS = 4_096
BLOCK_MEMBERS = 512


def compare_members(
    df: DataFrame,
    member: str,
    item: str,
    *,
    sums: Sequence[str] = (),
    below: Mapping[str, tuple[str, str]] | None = None,
    within: str | None = None,
    chunk_items: int = CHUNK_ITEMS,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return one row per pair member_a < member_b with shared items, with shared_cnt and totals over those items.

    Each total is reported for both members, as ``a_<name>`` and ``b_<name>``. ``sums`` lists the
    columns to sum for each member. ``below`` maps output names to column pairs, and counts the items
    where the member's first column is less than the other member's second. If ``within`` names a
    column, such as a week, members are compared separately for each of its values.

    ``df`` must have one row per member and item, integer member IDs and no nulls. It is read more
    than once; the first pass sizes the matrices.
    """
    below = dict(below or {})
    group_cols = [within] if within else []
    value_cols = sorted(set(sums).union(group_cols, *below.values()))
    df = df.select(
        F.col(member).cast("long").alias("member"),
        F.col(item).alias("item"),
        *value_cols,
    )
    chunk_cnt_expr = (F.floor(F.approx_count_distinct("item") / chunk_items) + 1).alias(
        "chunks"
    )
    member_cnt, chunk_cnt = df.agg(
        F.approx_count_distinct("member"), chunk_cnt_expr
    ).first()
    if member_cnt <= block_members:
        single_tile_cols = dict.fromkeys(("block", "partner", "tile"), F.lit(0))
        tiled_df = df.withColumns({**single_tile_cols, "chunks": F.lit(chunk_cnt)})
    else:
        tiled_df = checkpoint_to_scratch(_assign_tiles(df, block_members))
        tiled_df = lookup_join(
            tiled_df,
            materialise_for_size_stats(tiled_df.groupBy("tile").agg(chunk_cnt_expr)),
            "tile",
        )
    chunked_df = tiled_df.withColumn(
        "chunk", F.pmod(F.xxhash64("item"), "chunks")
    ).drop("chunks")

    metric_types = dict.fromkeys(sums, "double") | dict.fromkeys(below, "long")
    agg_types = {"shared_cnt": "long"} | {
        f"{side}_{name}": dtype for name, dtype in metric_types.items() for side in "ab"
    }
    output_types = (
        {"member_a": "long", "member_b": "long"}
        | agg_types
        | dict(df.select(group_cols).dtypes)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    grouped_tiles = chunked_df.groupBy("chunk", "tile", *group_cols)
    partial_df = grouped_tiles.applyInArrow(
        lambda tile: compare_tile(tile, sums, below, group_cols), schema
    )
    return partial_df.groupBy(*group_cols, "member_a", "member_b").agg(
        *[F.sum(name).alias(name) for name in agg_types]
    )


def _assign_tiles(df: DataFrame, block_members: int) -> DataFrame:
    """Split members into blocks and replicate each row to one tile per block that contains its item."""
    ranked_df = with_global_rank(df.select("member").distinct(), ["member"], "number")
    blocks_df = ranked_df.select(
        "member", F.floor((F.col("number") - 1) / block_members).alias("block")
    )
    blocked_df = lookup_join(df, materialise_for_size_stats(blocks_df), "member")
    item_blocks_df = blocked_df.select(
        "item", F.col("block").alias("partner")
    ).distinct()
    tile_id = F.shiftleft(F.least("block", "partner"), 32) + F.greatest(
        "block", "partner"
    )
    return lookup_join(
        blocked_df, materialise_for_size_stats(item_blocks_df), "item"
    ).withColumn("tile", tile_id)
