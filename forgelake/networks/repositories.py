"""Build repository and actor graphs from typed events and run graph algorithms on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by

from forgelake.functions.events import (
    FORK,
    STAR,
    event_sort_key,
    is_contribution,
    is_human,
    is_type,
    get_payload_integer,
)
from forgelake.operators.ancestry import find_roots
from forgelake.operators.centrality import bipartite_rank
from forgelake.operators.columns import with_column_evaluated_once
from forgelake.operators.components import connected_components
from forgelake.operators.similarity import nearest_by_overlap
from forgelake.operators.skew import skew_safe_join
from forgelake.storage.scratch import ScratchSpace, materialize


def fork_network_roots(events: DataFrame) -> DataFrame:
    """Return the root repository, depth and network size for every fork and fork parent.

    If several events report the same fork, the earliest is used. All three values are null if the ancestry has a cycle.
    """
    fork_events = with_column_evaluated_once(
        events.filter(is_type(FORK)), "node", get_payload_integer("forkee.id")
    )
    per_fork = fork_events.filter(col("node") != col("repo_id")).groupBy("node")
    roots = find_roots(
        per_fork.agg(min_by("repo_id", event_sort_key()).alias("parent"))
    )
    network_sizes = roots.groupBy("root").agg(F.count("*").alias("network_size"))
    return skew_safe_join(roots, network_sizes, "root", "left").select(
        col("node").alias("repo_id"),
        col("root").alias("root_repo_id"),
        col("depth").cast("int"),
        "network_size",
    )


def contributor_communities(events: DataFrame) -> DataFrame:
    """Group repositories with human contributions into connected components linked by shared contributors.

    The community id is the component's lowest repository id. Each contributor's repositories are linked to a single
    anchor repository, which yields the same components as linking all pairs.
    """
    with ScratchSpace(events.sparkSession, "communities") as scratch:
        memberships = scratch.save(_human_repo_edges(events, is_contribution()))
        anchors = memberships.groupBy("member").agg(F.min("item").alias("home"))
        edges = skew_safe_join(memberships, anchors, "member").select(
            col("item").alias("node"), col("home").alias("neighbour")
        )
        anchored_actor_counts = edges.groupBy("node").agg(
            count_if(col("node") == col("neighbour")).alias("residents")
        )
        labelled = anchored_actor_counts.join(
            connected_components(edges), "node", "left"
        )
        repos = materialize(
            labelled.withColumn("component", coalesce("component", "node")),
            "communities",
        )
    communities = repos.groupBy("component").agg(
        F.min("node").alias("community_id"),
        F.count("*").alias("community_repos"),
        F.sum("residents").alias("community_actors"),
    )
    return (
        skew_safe_join(repos, communities, "component")
        .drop("component", "residents")
        .withColumnRenamed("node", "repo_id")
    )


def repo_influence_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each repository's PageRank in the bipartite graph of human actors and the repositories they acted in."""
    ranked = bipartite_rank(_human_repo_edges(events, lit(True)), iterations, damping)
    return ranked.withColumnsRenamed({"item": "repo_id", "members": "actors"})


def related_repos(events: DataFrame, count: int = 5, min_shared: int = 2) -> DataFrame:
    """Return each repository's top ``count`` related repositories by Jaccard similarity of their human stargazers."""
    nearest = nearest_by_overlap(
        _human_repo_edges(events, is_type(STAR)), count, min_shared
    )
    return nearest.withColumnsRenamed({"item": "repo_id", "other": "related_repo_id"})


def _human_repo_edges(events: DataFrame, condition: Column) -> DataFrame:
    matching_events = events.filter(condition & is_human() & col("repo_id").isNotNull())
    return matching_events.select(
        col("repo_id").alias("item"), col("actor_id").alias("member")
    ).distinct()
