"""Traversal of parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.operators.joins import join_on
from lotlake.scratch import snapshot_and_measure


def find_nearest_marked_ancestor(nodes_df: DataFrame) -> DataFrame:
    """Find each node's nearest marked ancestor, which may be the node itself.

    Uses pointer jumping: each iteration extends every unresolved path by the path of its current ancestor,
    doubling its length. A chain of depth ``d`` takes about ``log2(d)`` joins.

    Args:
        nodes_df: One row per ``node``, with its ``parent`` and a boolean ``marked`` flag.

    Returns:
        ``node``, its marked ``ancestor`` and the distance in ``steps``. Nodes are omitted if their path ends at
        a null or unknown parent, or cycles without reaching a marked node.
    """
    is_marked = F.col("marked")
    is_resolved = F.col("arrived")
    paths_df, should_continue = _materialize_iteration(
        nodes_df.select(
            "node",
            F.when(is_marked, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("ancestor"),
            F.when(is_marked, 0).otherwise(1).cast("bigint").alias("steps"),
            is_marked.alias("arrived"),
        ).filter(F.col("ancestor").isNotNull())
    )
    resolved_df = paths_df.filter(is_resolved)
    while should_continue:
        unresolved_df = paths_df.filter(~is_resolved)
        paths_df, should_continue = _materialize_iteration(
            _jump_pointers(unresolved_df, resolved_df.unionByName(unresolved_df))
        )
        resolved_df = resolved_df.unionByName(paths_df.filter(is_resolved))
    return resolved_df.drop("arrived")


def _materialize_iteration(paths_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return a snapshot of one iteration and whether it resolved some, but not all, paths.

    Ancestor distances are contiguous, so if an iteration resolves no paths, no later iteration will.
    """
    snapshot_df, is_partially_resolved = snapshot_and_measure(
        paths_df, F.bool_or("arrived") & ~F.bool_and("arrived")
    )
    return snapshot_df, bool(is_partially_resolved)


def _jump_pointers(paths_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    next_hop_df = all_paths_df.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "steps", "arrived").alias("onward"),
    )
    return join_on(paths_df, next_hop_df, "ancestor").select(
        "node",
        "onward.ancestor",
        (F.col("steps") + F.col("onward.steps")).alias("steps"),
        "onward.arrived",
    )
