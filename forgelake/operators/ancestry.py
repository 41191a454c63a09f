"""Resolve nodes to their roots in a parent-child graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from forgelake.operators.skew import skew_safe_join
from forgelake.storage.scratch import ScratchSpace, materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of every node in ``edges`` (``node``, ``parent``; one row per ``node``).

    A root maps to itself at depth 0. Both values are null for a node whose ancestry contains a cycle.

    Uses pointer jumping: each iteration points unresolved nodes at their ancestor's ancestor, doubling the distance
    covered. A chain has nodes at every depth, so if an iteration resolves none, all remaining nodes lead to cycles.
    """
    with ScratchSpace(edges.sparkSession, "ancestry") as scratch:
        state = scratch.save(_init_ancestors(edges))
        resolved, unresolved = state.filter("at_root"), state.filter("NOT at_root")
        remaining, prev_remaining = unresolved.count(), None
        while remaining not in (0, prev_remaining):
            state = scratch.save(
                _jump_pointers(unresolved, resolved.unionByName(unresolved))
            )
            resolved, unresolved = resolved.unionByName(
                state.filter("at_root")
            ), state.filter("NOT at_root")
            remaining, prev_remaining = unresolved.count(), remaining
        roots = resolved.select("node", col("ancestor").alias("root"), "depth")
        return materialize(
            roots.unionByName(unresolved.select("node"), allowMissingColumns=True),
            "roots",
        )


def _init_ancestors(edges: DataFrame) -> DataFrame:
    """Initialize each node's ``ancestor`` to its parent, or to itself if it has none."""
    as_child = struct("node", "parent")
    as_parent = struct(col("parent").alias("node"), lit(None).alias("parent"))
    nodes = (
        edges.select(inline(array(as_child, as_parent)))
        .groupBy("node")
        .agg(F.max("parent").alias("parent"))
    )
    return nodes.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        col("parent").isNotNull().cast("bigint").alias("depth"),
        col("parent").isNull().alias("at_root"),
    )


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    lookup = all_nodes.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "at_root").alias("onward"),
    )
    depth = (col("depth") + col("onward.depth")).alias("depth")
    return skew_safe_join(unresolved, lookup, "ancestor").select(
        "node", "onward.ancestor", depth, "onward.at_root"
    )
