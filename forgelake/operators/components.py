"""Compute connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from forgelake.operators.skew import skew_safe_join
from forgelake.storage.scratch import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected ``edges`` (``node``, ``neighbour``) with its ``component``.

    The label is an arbitrary node of the component. Nodes that only have self-loops are omitted.

    Each iteration assigns every node to the highest-degree node among itself and its neighbours, and the edges between
    the resulting groups form the next, smaller graph. A hub and its neighbours contract in a single iteration. Ties are
    broken by a hash reseeded on each iteration, which halves a chain each time, so the iteration count scales with the
    logarithm of the graph's size rather than with its diameter
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        assignment_history: list[DataFrame] = []
        remaining_edges = scratch.save(_normalize_edges(edges))
        while not remaining_edges.isEmpty():
            assignments = scratch.save(
                _assign_to_best_neighbour(remaining_edges, seed=len(assignment_history))
            )
            assignment_history.append(assignments)
            remaining_edges = scratch.save(
                _normalize_edges(
                    _relabel(
                        _relabel(remaining_edges, assignments, "node"),
                        assignments,
                        "neighbour",
                    )
                )
            )

        labels = (
            assignment_history.pop()
            if assignment_history
            else remaining_edges.select("node", col("neighbour").alias("component"))
        )
        for assignments in reversed(assignment_history):
            labels = _relabel(assignments, labels, "component")
        return materialize(labels.select("node", "component"), "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = ("node", "neighbour")
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return non_loop_edges.select(
        least(*endpoint_cols).alias("node"), greatest(*endpoint_cols).alias("neighbour")
    ).distinct()


def _assign_to_best_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    degrees = symmetric_edges.groupBy("node").agg(count("*").alias("degree"))
    candidates = skew_safe_join(symmetric_edges, degrees, "node").unionByName(
        degrees.withColumn("neighbour", col("node"))
    )
    best_node = F.max(
        struct("degree", xxhash64("node", lit(seed)).alias("lot"), "node")
    )["node"]
    return (
        candidates.groupBy("neighbour")
        .agg(best_node.alias("component"))
        .withColumnRenamed("neighbour", "node")
    )


def _relabel(df: DataFrame, assignments: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its assigned component. Unassigned nodes are left unchanged."""
    mapping = assignments.select(
        col("node").alias(column), col("component").alias("_group")
    )
    return (
        skew_safe_join(df, mapping, column, "left")
        .withColumn(column, coalesce("_group", column))
        .drop("_group")
    )
