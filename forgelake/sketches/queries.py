"""Entry points for approximate queries on a lake: a warehouse directory or a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.sketches import audience, repositories
from forgelake.sources.lake import open_lake
from forgelake.storage.warehouse import Warehouse


def approx_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active actors from daily sketches stored in a scratch warehouse."""
    warehouse = Warehouse.scratch(spark)
    audience.rebuild_daily_sketches(warehouse, open_lake(spark, data_dir).events)
    return audience.active_actors(warehouse.read(audience.DAILY_ACTOR_SKETCHES))


def approx_language_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined and shared actor counts for each pair of languages."""
    lake = open_lake(spark, data_dir)
    return audience.language_overlap(lake.events, lake.repo_versions)


def approx_repo_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of events per repository."""
    return repositories.activity_percentiles(open_lake(spark, data_dir).daily_counts)


def approx_hot_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which repositories account for at least 0.5% of a week's events."""
    return repositories.hot_repos(open_lake(spark, data_dir).events)
