"""Two-way fixed effects: least squares for ``value = member effect + item effect``.

Items are assumed to far outnumber members. Demeaning by item eliminates the item effects exactly,
leaving one normal equation per member, with coefficients summed over shared items. The large table
is scanned iteratively only when there are too many members to build those equations in memory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcensus.operators.components import connected_components
from shelfcensus.operators.dimensions import lookup_names
from shelfcensus.operators.joins import lookup_join, materialise_for_size_stats
from shelfcensus.operators.kernels import solve_group
from shelfcensus.operators.pairs import compare_members
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

# Largest group to solve directly. Its coefficient matrix takes 32 MB.
MAX_DIRECT_SOLVE_MEMBERS = 2_000

# Conjugate gradient tolerance on the squared residual, relative to the larger of its initial value and 1.
_TOLERANCE = 1e-22


@releases_scratch
def member_effects(
    cells: DataFrame,
    member: str,
    item: str,
    value: str,
    direct_members: int = MAX_DIRECT_SOLVE_MEMBERS,
) -> DataFrame:
    """Return each member's group_id, item_cnt and effect, given one row per member and item.

    A group is a connected component of members linked by shared items, identified by its smallest
    member ID. Effects are comparable within a group and have zero mean in each group.
    """
    item_window = Window.partitionBy(item)
    centred_df = checkpoint_to_scratch(
        cells.select(
            F.col(member).cast("long").alias("member"),
            F.col(item).alias("item"),
            (F.col(value) - F.avg(value).over(item_window)).alias("offset"),
            (1 / F.count("*").over(item_window)).alias("weight"),
            F.min(member).over(item_window).cast("long").alias("first_member"),
        )
    )
    totals_df = centred_df.groupBy("member").agg(
        F.count("*").alias("item_cnt"), F.sum("offset").alias("offset")
    )
    edges_df = checkpoint_to_scratch(
        centred_df.select("member", "first_member").distinct()
    )
    members_df = connected_components(totals_df, "member", edges_df, "group_id")

    large_groups_df = (
        members_df.groupBy("group_id").count().where(F.col("count") > direct_members)
    )
    solver = _solve_directly if large_groups_df.isEmpty() else _solve_iteratively
    effects_df = members_df.join(solver(members_df, centred_df), "member")
    return checkpoint_to_scratch(
        effects_df.select(
            F.col("member").alias(member), "group_id", "item_cnt", "effect"
        )
    )


def _solve_directly(members: DataFrame, cells: DataFrame) -> DataFrame:
    pairs_df = compare_members(cells, "member", "item", sums=["weight"])
    edges_df = pairs_df.select(
        "member_a", "member_b", F.col("a_weight").alias("weight")
    )
    group_edges_df = edges_df.join(
        members.select("member", "group_id").toDF("member_a", "link_group"), "member_a"
    )
    cogrouped = members.groupBy("group_id").cogroup(
        group_edges_df.groupBy("link_group")
    )
    return cogrouped.applyInArrow(solve_group, "member long, effect double")


def _solve_iteratively(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients, keeping every vector in a DataFrame."""
    degrees_df = cells.groupBy("member").agg(F.sum(1 - F.col("weight")).alias("degree"))
    scaled_residual = F.zeroifnull(F.try_divide("residual", "degree"))
    initial_df = members.withColumnRenamed("offset", "residual").join(
        degrees_df, "member"
    )
    state_df = checkpoint_to_scratch(
        initial_df.withColumns({"effect": F.lit(0.0), "direction": scaled_residual})
    )

    error = state_df.agg(F.sum(F.col("residual") * scaled_residual)).first()[0]
    error_threshold = _TOLERANCE * max(error, 1.0)
    while error > error_threshold:
        directions_df = lookup_names(cells, state_df, "member", "direction")
        item_means_df = materialise_for_size_stats(
            directions_df.groupBy("item").agg(F.avg("direction").alias("mean"))
        )
        sums_df = (
            lookup_join(cells, item_means_df, "item")
            .groupBy("member")
            .agg(F.sum("mean").alias("pull"))
        )
        matvec = F.col("item_cnt") * F.col("direction") - F.col("pull")
        state_df = checkpoint_to_scratch(
            state_df.join(sums_df, "member").withColumn("image", matvec).drop("pull")
        )
        step_size = (
            error / state_df.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        )
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("image"),
            }
        )
        previous_error = error
        error = state_df.agg(F.sum(F.col("residual") * scaled_residual)).first()[0]
        state_df = state_df.withColumn(
            "direction", scaled_residual + error / previous_error * F.col("direction")
        )

    group_means_df = state_df.groupBy("group_id").agg(F.avg("effect").alias("centre"))
    effects_df = lookup_names(state_df, group_means_df, "group_id", "centre")
    return effects_df.select(
        "member", (F.col("effect") - F.col("centre")).alias("effect")
    )
