"""Predefined graph queries that run on a lake (a warehouse directory or a directory of exported tables)."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.networks import repositories
from forgelake.sources.lake import open_lake


def fork_network_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fork to its root repository."""
    return repositories.fork_network_roots(open_lake(spark, data_dir).events)


def contributor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into communities connected by shared human contributors."""
    return repositories.contributor_communities(open_lake(spark, data_dir).events)


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories by their centrality in the actor-repository graph."""
    return repositories.repo_influence_rank(open_lake(spark, data_dir).events)


def related_repos(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each repository's ``count`` most similar repositories by stargazer overlap."""
    return repositories.related_repos(open_lake(spark, data_dir).events, count)
