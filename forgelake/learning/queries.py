"""Entry points for running the models on a data lake. Each logs its metrics and returns its predictions."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.learning.forecast import forecast_stars
from forgelake.learning.people import predict_returns, score_bots
from forgelake.learning.segments import segment_repos
from forgelake.sources.lake import open_lake


def star_forecast(
    spark: SparkSession, data_dir: str, days_held_out: int = 7
) -> DataFrame:
    """Return each repository's one-week star forecast, with the actual counts for that week and the previous one."""
    return forecast_stars(
        open_lake(spark, data_dir).daily_counts, days_held_out
    ).reported("the star forecast")


def contributor_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a contributor is active in weeks 3-4, based on their first two weeks."""
    return predict_returns(open_lake(spark, data_dir).events).reported(
        "the return model"
    )


def bot_behaviour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for bot-like behaviour, regardless of its login."""
    return score_bots(open_lake(spark, data_dir).events).reported("the bot model")


def repo_activity_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster active repositories into segments by event type distribution."""
    return segment_repos(open_lake(spark, data_dir).events, segments).reported(
        "the repository segments"
    )
