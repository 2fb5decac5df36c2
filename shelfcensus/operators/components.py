"""Connected components by iterative graph contraction."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcensus.operators.dimensions import lookup_names
from shelfcensus.operators.joins import lookup_join
from shelfcensus.operators.kernels import link_to_smallest
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

# Approximate number of edges that a task contracts at a time (4 MB).
CHUNK_EDGES = 250_000


@releases_scratch
def connected_components(
    nodes: DataFrame,
    node: str,
    edges: DataFrame,
    name: str,
    chunk_edges: int = CHUNK_EDGES,
) -> DataFrame:
    """Add the column ``name`` to ``nodes``, holding the smallest node id in each node's connected component.

    ``edges`` must have two bigint columns and no duplicates, and is scanned more than once. Each iteration
    merges the nodes connected within each chunk of edges, keeping only the edges between different groups.
    The number of iterations is logarithmic in the number of nodes, regardless of the graph's diameter.
    """
    labelled = nodes.withColumn(name, F.col(node))
    edges = edges.toDF("a", "b")
    while True:
        num_chunks = max(1, math.ceil(edges.count() / chunk_edges))
        edges_by_chunk = edges.withColumn(
            "chunk", F.pmod(F.xxhash64("a", "b"), F.lit(num_chunks))
        ).groupBy("chunk")
        parents = edges_by_chunk.applyInArrow(
            link_to_smallest, "node long, parent long"
        )
        if num_chunks == 1:
            return checkpoint_to_scratch(_replace_with_parent(labelled, name, parents))
        roots = _compress_paths(
            checkpoint_to_scratch(
                parents.groupBy("node").agg(F.min("parent").alias("parent"))
            )
        )
        labelled = checkpoint_to_scratch(_replace_with_parent(labelled, name, roots))
        contracted = _replace_with_parent(
            _replace_with_parent(edges, "a", roots), "b", roots
        )
        edges = checkpoint_to_scratch(
            contracted.where(F.col("a") != F.col("b")).distinct()
        )


def _replace_with_parent(df: DataFrame, node_col: str, parents: DataFrame) -> DataFrame:
    """Replace the node in ``node_col`` with its parent, if it has one."""
    with_parents = lookup_names(
        df, parents, "node", "parent", on=node_col, role="_parent"
    )
    return with_parents.withColumn(node_col, F.coalesce("_parent", node_col)).drop(
        "_parent"
    )


@releases_scratch
def _compress_paths(parents: DataFrame) -> DataFrame:
    """Link every node to the root of its tree by pointer jumping, halving the depth in each iteration."""
    while not lookup_join(
        parents, parents.select(F.col("node").alias("parent")), "parent", "semi"
    ).isEmpty():
        parents = checkpoint_to_scratch(
            _replace_with_parent(parents, "parent", parents)
        )
    return parents
